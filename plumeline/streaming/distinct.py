"""Streams that emit each thing once: readings, alerts and pairs.

A repeat may arrive at any time, so by default these jobs never forget a key. The keys live in
RocksDB, are spread over all state partitions and survive restarts with the checkpoint.
"""

from __future__ import annotations

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    current_timestamp,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.times import epoch_hour, hour_start, format_utc
from plumeline.operators.joins import salted_grid_join
from plumeline.operators.messages import to_keyless_messages, payload_may_contain
from plumeline.operators.readings import (
    SERIES_KEY,
    parse_valid_messages,
    join_unit_attributes,
)
from plumeline.sources.topics import Topic
from plumeline.streaming.runner import StreamSettings, append_sink, topic_sink

ALERT_SCHEMA = "location string, parameter string, unit string, hour_start timestamp, hourly_limit double"


def deduplicate_stream(
    stream: DataFrame, forget_after: timedelta | None = None
) -> DataFrame:
    """Each distinct row of a stream, when it is first seen.

    `forget_after` bounds the state: a row may pass again once that long has gone by since it was
    first processed. This goes by the processing clock, so no row is ever dropped for being late.

    Unlike an aggregation, streaming deduplication shuffles every copy of a row to one task. So
    each reading task first drops the copies within its own Arrow batches.
    """

    def drop_copies(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    thinned = stream.mapInArrow(drop_copies, stream.schema)
    if forget_after is None:
        return thinned.dropDuplicates()
    return (
        thinned.withColumn("seen_at", current_timestamp())
        .withWatermark("seen_at", f"{forget_after.total_seconds():f} seconds")
        .dropDuplicatesWithinWatermark(stream.columns)
        .drop("seen_at")
    )


def dedup_readings(
    topic: Topic,
    sink: str | None,
    settings: StreamSettings,
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Append each reading once. A revised value is a row of its own."""
    readings = parse_valid_messages(settings.subscribe(topic))
    return append_sink(deduplicate_stream(readings, forget_after), sink, settings)


def limit_alerts(
    topic: Topic,
    units: DataFrame,
    alerts: Topic,
    settings: StreamSettings,
    forget_after: timedelta | None = None,
) -> StreamingQuery:
    """Publish one alert per series and hour, at the first reading above the hourly limit."""
    breaches = (
        join_unit_attributes(
            parse_valid_messages(settings.subscribe(topic)), units, "hourly_limit"
        )
        .filter(col("value") > col("hourly_limit"))
        .select(*SERIES_KEY, epoch_hour("ts").alias("hour"))
    )
    # The limit is no part of the remembered key, so changing it does not raise an alert again.
    firsts = join_unit_attributes(
        deduplicate_stream(breaches, forget_after), units, "hourly_limit"
    )
    start = concat(format_utc(hour_start(col("hour"))), lit("Z")).alias("hour_start")
    text = to_json(struct(*SERIES_KEY, start, "hourly_limit"))
    return topic_sink(to_keyless_messages(firsts, text), alerts, settings)


def decode_alerts(alerts: DataFrame) -> DataFrame:
    """The messages of an alert topic as rows."""
    alert = from_json(col("value").cast("string"), ALERT_SCHEMA)
    return alerts.select(inline(array(alert)))


def particle_pairs(
    topic: Topic, sink: str | None, settings: StreamSettings, lanes: int = 1
) -> StreamingQuery:
    """Pair pm25 with pm10 readings of one location, unit and instant, as each pair completes.

    Fine particles are part of the coarse ones, so a pair with more of them is `implausible`.
    Repeats are dropped before the join; only a revised value makes a further pair.

    Spark splits no hot key of a stream. Where a stuck clock gives one instant countless values,
    `lanes` spreads them over a grid of state keys, at the price of storing each that many times.
    The pairs are the same, but a stream must keep the number with which it first started.
    """
    messages = settings.subscribe(topic)
    shared = ["location", "unit", "ts"]

    def values_of(parameter: str) -> DataFrame:
        readings = parse_valid_messages(messages.filter(payload_may_contain(parameter)))
        own = readings.filter(col("parameter") == parameter)
        return deduplicate_stream(own.select(*shared, col("value").alias(parameter)))

    fine = values_of("pm25")
    coarse = values_of("pm10")
    joined = (
        salted_grid_join(fine, coarse, shared, lanes)
        if lanes > 1
        else fine.join(coarse, shared)
    )
    pairs = joined.withColumns(
        {
            "fine_share": try_divide("pm25", "pm10"),
            "implausible": col("pm25") > col("pm10"),
        }
    )
    return append_sink(pairs, sink, settings)
