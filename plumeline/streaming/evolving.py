"""Schema evolution for a streaming table, preserving fields outside the fixed schema.

Data files have one numbered column per (key, value kind) pair, and the table schema records the
mapping. A new key or type therefore only adds a column, no file is rewritten, and keys that differ
only in case remain distinct. Readers get one column per key.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    inline,
    lit,
    map_entries,
    reverse,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions import json_text
from plumeline.operators.frames import with_once
from plumeline.operators.messages import payload_to_text
from plumeline.schemas import OFFSET_COLUMNS
from plumeline.sources.topics import Topic
from plumeline.sources.versioned import Batch, VersionedTable
from plumeline.streaming.runner import StreamSettings, batch_sink
from plumeline.workspace import cached

# JSON value kinds that map to a Spark type. All others are stored as JSON text.
_SPARK_TYPES = {"string": "string", "number": "double", "boolean": "boolean"}
# An integer with enough digits that it could lose precision as a double.
_LONG_NUMBER = "long number"
_CELLS_TYPE = "array<struct<field:string,column_type:string,value_json:string>>"


def land_all_fields(
    topic: Topic, path: str, settings: StreamSettings, max_columns: int = 2000
) -> StreamingQuery:
    """Append each JSON object payload as a row, adding columns for new fields.

    For duplicate keys in an object, the last value is used. Rather than drop a field, the stream
    fails if the table would exceed `max_columns`, e.g. when a feed uses IDs as keys.
    """
    stream = _with_entries(settings.subscribe(topic))
    table = VersionedTable(topic.spark, path)
    table.create(stream.select(*OFFSET_COLUMNS).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        fields = list(_get_field_metadata(table.read()).values())
        with cached(batch_df):
            batch_fields = (
                batch_df.select(inline("entries"))
                .filter("kind != 'null'")
                .select("key", "kind")
            )
            fields += sorted(
                set(map(tuple, batch_fields.distinct().take(max_columns + 1)))
                - set(fields)
            )
            if len(fields) > max_columns:
                raise ValueError(
                    f"the feed's fields need more than {max_columns} columns"
                )
            columns = (
                _stored_column(index, *field) for index, field in enumerate(fields)
            )
            table.append(batch_df.select(*OFFSET_COLUMNS, *columns), batch)

    return batch_sink(stream, process_batch, table, settings)


def read_all_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with one column per key, using sanitized, case-insensitively unique names.

    A key whose values are all strings, all numbers or all booleans gets that type; any other key
    is returned as JSON text. Column metadata holds the original `key`, its `json_type` and an
    `is_json` flag.
    """
    df = VersionedTable(spark, path).read()
    columns_by_key: dict[str, dict[str, Column]] = defaultdict(dict)
    for name, (key, kind) in _get_field_metadata(df).items():
        columns_by_key[key][kind] = col(name)

    columns, used_names = [], set(OFFSET_COLUMNS)
    for key, columns_by_kind in columns_by_key.items():
        name = re.sub(r"\W", "_", key, flags=re.ASCII)
        while not name or name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        is_json = (
            len(columns_by_kind) > 1
            or not columns_by_kind.keys() <= _SPARK_TYPES.keys()
        )
        value_columns = [
            _as_json(column) if is_json and kind in _SPARK_TYPES else column
            for kind, column in columns_by_kind.items()
        ]
        json_types = {
            "number" if kind == _LONG_NUMBER else kind for kind in columns_by_kind
        }
        metadata = {
            "key": key,
            "json_type": "mixed" if len(json_types) > 1 else json_types.pop(),
        }
        columns.append(
            coalesce(*value_columns).alias(
                name, metadata={**metadata, "is_json": is_json}
            )
        )
    return df.select(*OFFSET_COLUMNS, *columns)


def unpivot_non_null_cells(df: DataFrame) -> DataFrame:
    """Unpivot non-null cells of `read_all_fields` into `field`, `column_type` and `value_json`."""
    cells = []
    for field in df.schema.fields[len(OFFSET_COLUMNS) :]:
        metadata = field.metadata
        value = col(field.name)
        text = value if metadata["is_json"] else _as_json(value)
        cells.append(
            struct(lit(metadata["key"]), lit(metadata["json_type"]), text.alias("text"))
        )
    unpivoted = df.select(*OFFSET_COLUMNS, inline(array(*cells).cast(_CELLS_TYPE)))
    return unpivoted.filter(col("value_json").isNotNull())


def _with_entries(messages: DataFrame) -> DataFrame:
    """Return each JSON object's offset columns and `entries` (`key`, `kind` and marked `text`)."""

    def to_typed_entry(entry: Column) -> Column:
        text = entry["value"]
        is_long = text.rlike(r"^-?\d{16,}$")
        kind = when(is_long, _LONG_NUMBER).otherwise(
            json_text.infer_marked_json_type(text)
        )
        key = json_text.strip_string_marker(entry["key"])
        return struct(key.alias("key"), kind.alias("kind"), text.alias("text"))

    wrapped_json = json_text.parse_wrapped_json(
        json_text.mark_strings(col("text")), "map<string,string>"
    )
    parsed_df = with_once(
        payload_to_text(messages, "text", OFFSET_COLUMNS), "frame", wrapped_json
    )
    entries = map_entries(json_text.unwrap_json_object(col("frame")))
    objects_df = parsed_df.filter(entries.isNotNull())
    entries_df = with_once(
        objects_df, "entries", reverse(transform(entries, to_typed_entry))
    )
    keys = col("entries")["key"]
    deduplicated = F.filter(
        "entries", lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )
    return entries_df.select(*OFFSET_COLUMNS, deduplicated.alias("entries"))


def _stored_column(index: int, key: str, kind: str) -> Column:
    matches = F.filter(
        "entries", lambda entry: (entry["key"] == key) & (entry["kind"] == kind)
    )
    text = get(matches, 0)["text"]
    value = (
        json_text.strip_string_marker(text)
        if kind == "string"
        else json_text.unmark_strings(text)
    )
    typed_value = value.try_cast(_SPARK_TYPES.get(kind, "string"))
    return typed_value.alias(f"field_{index}", metadata={"key": key, "kind": kind})


def _get_field_metadata(df: DataFrame) -> dict[str, tuple[str, str]]:
    fields = df.schema.fields[len(OFFSET_COLUMNS) :]
    return {
        field.name: (field.metadata["key"], field.metadata["kind"]) for field in fields
    }


def _as_json(value: Column) -> Column:
    return to_json(value.cast("variant"))
