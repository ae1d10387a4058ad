"""Streams that incrementally maintain aggregate tables.

Each stream appends partial aggregates per micro-batch, so write volume scales with the batch.
Read each table through its `*_table` function, which defines how the partial aggregates merge.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, explode, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions import times
from plumeline.operators.frames import last_per_key
from plumeline.operators.messages import union_topics, parse_payloads, payload_bytes
from plumeline.operators.readings import (
    SEND_ORDER,
    SERIES_KEY,
    parse_valid_messages,
    with_concentration,
)
from plumeline.sources.topics import Topic
from plumeline.sources.versioned import VersionedTable
from plumeline.streaming.distinct import deduplicate_stream
from plumeline.streaming.runner import StreamSettings, summary_sink

SESSION_GAP = timedelta(hours=2)

_CITY_KEY = ("country", "city", "parameter")


def hourly_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of count, mean, min and max per series and event-time hour."""

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*SERIES_KEY, "hour_start", "day").agg(
            F.sum("readings").alias("readings"),
            _weighted_mean("mean_value", "readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )

    return VersionedTable(spark, path, "day", combine=merge_aggregates)


def hourly_means(
    topic: Topic,
    path: str,
    settings: StreamSettings,
    state_ttl: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the `hourly_table` at `path` from deduplicated readings."""

    def summarize(readings: DataFrame) -> DataFrame:
        return readings.select(
            *SERIES_KEY,
            times.hour_start(times.epoch_hour("ts")).alias("hour_start"),
            times.utc_day("ts").alias("day"),
            lit(1).cast("long").alias("readings"),
            *(col("value").alias(f"{name}_value") for name in ("mean", "min", "max")),
        )

    stream = deduplicate_stream(
        parse_valid_messages(settings.subscribe(topic)), state_ttl
    )
    return summary_sink(stream, summarize, hourly_table(topic.spark, path), settings)


def city_window_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of mean and max concentration per city, pollutant and window."""

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy(*_CITY_KEY, "window_start", "day").agg(
            F.sum("messages").alias("messages"),
            _weighted_mean("mean_concentration", "messages"),
            F.max("max_concentration").alias("max_concentration"),
        )

    return VersionedTable(spark, path, "day", combine=merge_aggregates)


def sliding_city_means(
    topic: Topic,
    units: DataFrame,
    path: str,
    settings: StreamSettings,
    window_hours: int = 24,
) -> StreamingQuery:
    """Maintain the `city_window_table` at `path`, with windows of `window_hours` sliding hourly."""

    def summarize(readings: DataFrame) -> DataFrame:
        # Explode hourly aggregates into windows; a sliding `window` would duplicate every message.
        hourly = readings.groupBy(*_CITY_KEY, times.epoch_hour("ts").alias("hour")).agg(
            count("*").alias("messages"),
            avg("concentration").alias("mean_concentration"),
            F.max("concentration").alias("max_concentration"),
        )
        hour = col("hour")
        windows = hourly.withColumn(
            "hour", explode(sequence(hour - (window_hours - 1), hour))
        )
        return windows.withColumns(
            {
                "window_start": times.hour_start(hour),
                "day": times.epoch_hour_to_date(hour),
            }
        ).drop("hour")

    city_readings = parse_valid_messages(
        settings.subscribe(topic), ["country", "city"]
    ).dropna(subset=_CITY_KEY)
    table = city_window_table(topic.spark, path)
    return summary_sink(
        with_concentration(city_readings, units), summarize, table, settings
    )


def latest_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of the latest reading per location and pollutant, using its last revision."""

    def get_latest_readings(df: DataFrame) -> DataFrame:
        return last_per_key(df, ["location", "parameter"], ["ts", *SEND_ORDER])

    return VersionedTable(spark, path, combine=get_latest_readings)


def latest_readings(
    topic: Topic, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the `latest_table` at `path`."""
    stream = parse_valid_messages(settings.subscribe(topic), keep=SEND_ORDER)
    return summary_sink(
        stream, lambda df: df, latest_table(topic.spark, path), settings
    )


def session_table(
    spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
) -> VersionedTable:
    """Open the table of reporting sessions per location, split by inactivity longer than `gap`."""

    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("location").orderBy("session_start", "session_end")
        previous_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = col("session_start") > times.add_duration(previous_end, gap)
        return (
            partial_sessions.withColumn("opens", is_new_session)
            .withColumn("session", count_if("opens").over(window))
            .groupBy("location", "session")
            .agg(*_session_columns("session_start", "session_end", F.sum("messages")))
            .drop("session")
        )

    return VersionedTable(spark, path, combine=merge_sessions)


def reporting_sessions(
    topic: Topic, path: str, settings: StreamSettings, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain the `session_table` at `path`."""

    def summarize(readings: DataFrame) -> DataFrame:
        # Readings in a time bucket of length `gap` always belong to the same session, so even
        # the busiest location produces at most one partial session per bucket.
        buckets = readings.groupBy(
            "location", times.time_bucket_index("ts", gap).alias("slot")
        )
        return buckets.agg(*_session_columns("ts", "ts", count("*"))).drop("slot")

    stream = parse_valid_messages(settings.subscribe(topic)).select("location", "ts")
    return summary_sink(
        stream, summarize, session_table(topic.spark, path, gap), settings
    )


def throughput_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of messages, bytes and malformed payloads per topic, partition and window."""

    def merge_aggregates(df: DataFrame) -> DataFrame:
        return df.groupBy("topic", "partition_id", "window_start", "day").agg(
            *(
                F.sum(name).alias(name)
                for name in ("messages", "payload_bytes", "broken")
            ),
            F.min("min_offset").alias("min_offset"),
            F.max("max_offset").alias("max_offset"),
        )

    return VersionedTable(spark, path, "day", combine=merge_aggregates)


def topic_throughput(
    topics: Mapping[str, Topic],
    path: str,
    settings: StreamSettings,
    window_duration: str = "10 minutes",
) -> StreamingQuery:
    """Maintain the `throughput_table` at `path`."""
    messages = union_topics(
        {name: settings.subscribe(topic) for name, topic in topics.items()}
    )
    passthrough_columns = [
        "topic",
        *SEND_ORDER,
        payload_bytes().cast("long").alias("payload_bytes"),
    ]
    message_metrics = parse_payloads(
        messages, ["location"], passthrough_columns
    ).select(
        "topic",
        "partition_id",
        F.window("sent_at", window_duration)["start"].alias("window_start"),
        lit(1).cast("long").alias("messages"),
        "payload_bytes",
        (~col("is_object")).cast("long").alias("broken"),
        col("msg_offset").alias("min_offset"),
        col("msg_offset").alias("max_offset"),
    )
    stream = message_metrics.withColumn("day", times.utc_day("window_start"))
    table = throughput_table(stream.sparkSession, path)
    return summary_sink(stream, lambda df: df, table, settings)


def _weighted_mean(mean_col: str, count_col: str) -> Column:
    return (F.sum(col(mean_col) * col(count_col)) / F.sum(count_col)).alias(mean_col)


def _session_columns(
    start_col: str, end_col: str, message_count: Column
) -> list[Column]:
    bounds = [
        F.min(start_col).alias("session_start"),
        F.max(end_col).alias("session_end"),
    ]
    return [*bounds, message_count.alias("messages")]
