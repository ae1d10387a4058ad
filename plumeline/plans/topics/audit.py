"""Topic audits: field profiling, provider attribution, offset gaps and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    inline,
    map_entries,
    map_keys,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

from plumeline.functions import json_text
from plumeline.functions.numbers import is_finite, lenient_number
from plumeline.functions.times import utc_day
from plumeline.operators.frames import with_once
from plumeline.operators.messages import (
    union_topics,
    offset_block,
    parse_payloads,
    payload_to_text,
)
from plumeline.operators.ordered import with_running_aggregates
from plumeline.operators.readings import READING_KEY, SEND_ORDER, filter_keyed_readings
from plumeline.schemas import RECORD_FIELDS


def field_census(messages: DataFrame) -> DataFrame:
    """Count messages per top-level payload key and JSON type, with first and last send times."""
    marked_text = json_text.mark_strings(col("text"))
    payloads = payload_to_text(messages, "text", keep=["sent_at"])
    parsed = with_once(
        payloads,
        "frame",
        json_text.parse_wrapped_json(marked_text, "map<string,string>"),
    )
    objects = parsed.select(
        "sent_at", json_text.unwrap_json_object(col("frame")).alias("object")
    )
    return (
        objects.select("sent_at", inline(_last_entry_per_key(col("object"))))
        .groupBy(
            json_text.strip_string_marker(col("key")).alias("field"),
            json_text.infer_marked_json_type(col("value")).alias("json_type"),
        )
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .withColumn("in_schema", col("field").isin(*RECORD_FIELDS))
    )


def attribution_counts(messages: DataFrame) -> DataFrame:
    """Count messages, distinct locations and distinct parameters per data provider and day."""
    parsed = parse_payloads(
        messages, ("location", "parameter", "attribution"), ["sent_at"]
    )
    providers = array_distinct(array_compact(transform("attribution", _provider_name)))
    return (
        parsed.filter("is_object")
        .withColumn("provider", explode_outer(providers))
        .groupBy(
            "provider", utc_day("sent_at").alias("sent_day"), "location", "parameter"
        )
        .count()
        .groupBy("provider", "sent_day")
        .agg(
            F.sum("count").alias("messages"),
            count_distinct("location").alias("locations"),
            count_distinct("parameter").alias("parameters"),
        )
    )


def reconcile_topics(typed: DataFrame, raw: DataFrame) -> DataFrame:
    """Count typed-only, raw-only, matching and mismatched readings per location and parameter."""
    combined = union_topics({"typed": typed, "raw": raw})
    parsed = parse_payloads(
        combined, ("location", "parameter", "date", "value"), ["topic", *SEND_ORDER]
    )
    number = lenient_number(col("value"))
    message = struct(*SEND_ORDER, when(is_finite(number), number).alias("value"))
    latest_messages = (
        filter_keyed_readings(parsed)
        .select(*READING_KEY, "topic", message.alias("message"))
        .groupBy(*READING_KEY)
        .agg(
            *(
                F.max(when(col("topic") == name, col("message"))).alias(name)
                for name in ("typed", "raw")
            )
        )
    )
    match_status = (
        when(col("raw").isNull(), "typed_only")
        .when(col("typed").isNull(), "raw_only")
        .when(col("typed.value").eqNullSafe(col("raw.value")), "agreeing")
        .otherwise("differing")
    )
    statuses = ("typed_only", "raw_only", "agreeing", "differing")
    return latest_messages.groupBy("location", "parameter").agg(
        *(count_if(match_status == name).alias(name) for name in statuses)
    )


def offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find offset gaps in the given topics, which may indicate lost messages."""
    partition_key = ["topic", "partition_id"]
    with_previous = with_running_aggregates(
        union_topics(topics).select(*partition_key, "msg_offset", "sent_at"),
        partition_key,
        ["msg_offset"],
        maxima={"previous": struct("msg_offset", "sent_at")},
        slice_by=offset_block(),
    )
    offset = col("msg_offset")
    prev_offset = col("previous.msg_offset")
    return with_previous.filter(prev_offset + 1 < offset).select(
        *partition_key,
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        col("previous.sent_at").alias("sent_before"),
        col("sent_at").alias("sent_after"),
    )


def _last_entry_per_key(parsed_map: Column) -> Column:
    """Return the last map entry for each key, since JSON parsing preserves duplicate keys."""
    keys = map_keys(parsed_map)
    entries = map_entries(parsed_map)
    deduplicated = F.filter(
        entries,
        lambda entry, i: ~array_contains(F.slice(keys, i + 2, size(keys)), entry.key),
    )
    return when(size(array_distinct(keys)) < size(keys), deduplicated).otherwise(
        entries
    )


def _provider_name(entry: Column) -> Column:
    is_string = (
        schema_of_variant(try_variant_get(entry, "$.name", "variant")) == "STRING"
    )
    return when(is_string, try_variant_get(entry, "$.name", "string"))
