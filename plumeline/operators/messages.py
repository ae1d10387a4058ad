"""Encode records as topic messages and decode them, for both batch and streaming DataFrames."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    octet_length,
    shiftright,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from plumeline.functions.numbers import spelled_number, strict_number
from plumeline.operators.records import (
    has_invalid_number,
    parse_records,
    read_coordinates,
    flatten_maps,
)
from plumeline.schemas import MESSAGE_KEYS, OFFSET_COLUMNS, RECORD_FIELDS


def to_keyless_messages(
    df: DataFrame, payload: Column, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Convert each row to a message with a null `key` and the UTF-8 `payload` as its `value`."""
    key = lit(None).cast("binary")
    return df.select(*keep, key.alias("key"), payload.cast("binary").alias("value"))


def measurement_encode(
    records: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Serialise each record's eight fields, including nulls, as a keyless UTF-8 JSON message."""
    payload = to_json(struct(*MESSAGE_KEYS), {"ignoreNullFields": "false"})
    return to_keyless_messages(records, payload, keep)


def raw_encode(records: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Encode the raw JSON in `record` as a keyless message, preserving all fields."""
    return to_keyless_messages(records, col("record"), keep)


def payload_to_text(
    messages: DataFrame, alias: str = "measurement", keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    return messages.select(
        *keep, try_validate_utf8(col("value").cast("string")).alias(alias)
    )


def parse_payloads(
    messages: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `parse_records` to message payloads, keeping the columns in `keep`."""
    return parse_records(
        payload_to_text(messages, "_text", keep), "_text", fields
    ).drop("_text")


def typed_fields() -> list[Column]:
    """Return a parsed record's eight fields in the typed schema, which rejects quoted numbers."""
    return _record_fields(
        coordinates=read_coordinates(strict_number), value=strict_number(col("value"))
    )


def has_wrong_type() -> Column:
    """Check whether a parsed record has a field that the typed schema would set to null."""
    return col("misshapen") | has_invalid_number(strict_number)


def measurement_decode(
    df: DataFrame, column: str = "measurement", keep_corrupt: bool = False
) -> DataFrame:
    """Replace the text in `column` with the struct `json`, decoded using the typed schema.

    No rows are dropped. Fields of the wrong type become null, as do all fields if the text is not a
    single JSON object. With `keep_corrupt`, the `corrupt` field holds the raw text in both cases.
    """
    fields = typed_fields()
    if keep_corrupt:
        is_corrupt = ~col("is_object") | has_wrong_type()
        fields.append(when(is_corrupt, col(column)).alias("corrupt"))
    passthrough_cols = [name for name in df.columns if name != column]
    return parse_records(df, column).select(
        *passthrough_cols, struct(*fields).alias("json")
    )


def measurement_decode_loose(df: DataFrame, column: str = "measurement") -> DataFrame:
    """Replace the text in `column` with the struct `measurement_data`, using the loose schema.

    `value` stays a string to preserve entries such as `n/a`. Coordinates are single precision.
    """
    fields = _record_fields(
        coordinates=read_coordinates(lambda token: token.try_cast("float"))
    )
    passthrough_cols = [name for name in df.columns if name != column]
    parsed = parse_records(df, column, value_as_text=True)
    return parsed.select(*passthrough_cols, struct(*fields).alias("measurement_data"))


def measurement_flatten(df: DataFrame, column: str = "json") -> DataFrame:
    """Expand a decoded struct into columns; `date` and `coordinates` stay maps."""
    missing = [
        name for name in RECORD_FIELDS if name not in df.schema[column].dataType.names
    ]
    if missing:
        raise ValueError(
            f"{column} is not a decoded record: it lacks {', '.join(missing)}"
        )
    return df.select(*(f"{name}.*" if name == column else name for name in df.columns))


def decode_messages(
    messages: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Decode messages with the typed schema into the columns in `keep` and the eight fields."""
    return measurement_flatten(measurement_decode(payload_to_text(messages, keep=keep)))


def flatten_loose_records(decoded: DataFrame) -> DataFrame:
    """Flatten loose-schema records to scalar columns, adding `value` as a number if it parses."""
    flattened = flatten_maps(measurement_flatten(decoded, "measurement_data"))
    return flattened.withColumn("value_number", spelled_number(col("value")))


def fingerprint_messages(messages: DataFrame) -> DataFrame:
    """Replace each payload with its size and MD5 digest, for comparing copies of a topic."""
    return messages.select(
        *OFFSET_COLUMNS,
        "sent_at",
        col("key").isNull().alias("keyless"),
        payload_bytes().alias("payload_bytes"),
        md5("value").alias("payload_md5"),
    )


def union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Union messages from several topics, adding a `topic` column with the source name."""
    labelled = (df.withColumn("topic", lit(name)) for name, df in topics.items())
    return functools.reduce(DataFrame.unionByName, labelled)


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("value"), lit(0))


def payload_may_contain(word: str) -> Column:
    """Check whether a JSON string in the payload may contain the alphanumeric `word`.

    There are no false negatives, and a byte search is far cheaper than parsing, so this makes a
    good prefilter.
    """
    payload = col("value").cast("string")
    return payload.contains(word) | payload.contains("\\u00")


def offset_block() -> Column:
    """Bucket a topic partition's offsets into ordered blocks of at most 262,144 messages."""
    return shiftright("msg_offset", 18)


def _record_fields(**overrides: Column) -> list[Column]:
    return [overrides.get(name, col(name)).alias(name) for name in RECORD_FIELDS]
