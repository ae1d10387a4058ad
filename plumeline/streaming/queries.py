"""Streaming jobs that process all available messages in a data directory and then stop."""

from __future__ import annotations

import functools
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators import messages
from plumeline.operators.pages import RAW, TYPED
from plumeline.operators.records import flatten_maps
from plumeline.schemas import OFFSET_COLUMNS
from plumeline.sources.tables import read_recording, read_table, table_topic
from plumeline.sources.topics import FolderTopic, StartingOffsets
from plumeline.sources.versioned import VersionedTable
from plumeline.streaming import archiving, distinct, evolving, monitors, runner, tables
from plumeline.streaming.city_report import CityReport
from plumeline.streaming.runner import StreamSettings, read_sink, await_termination
from plumeline.workspace import scratch_folder


def topic_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed topic from the earliest offset and fingerprint every message."""
    topic, sink, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(
        runner.append_sink(
            messages.fingerprint_messages(settings.subscribe(topic)), sink, settings
        )
    )
    return read_sink(spark, sink)


def append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the text of every raw message into a sink."""
    topic, sink, settings = _prepare_one_time_stream(spark, data_dir, "raw_messages")
    text_df = messages.payload_to_text(
        settings.subscribe(topic), "message", keep=OFFSET_COLUMNS
    )
    await_termination(runner.append_sink(text_df, sink, settings))
    return read_sink(spark, sink)


def stream_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the typed topic into a new archive and return it without the ingestion timestamp."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(archiving.archive_messages(topic, path, settings))
    return flatten_maps(VersionedTable(spark, path).read()).drop("received_at")


def stream_dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings from the typed topic."""
    topic, sink, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(distinct.dedup_readings(topic, sink, settings))
    return read_sink(spark, sink)


def stream_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the limit alerts generated from the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    units = read_table(spark, data_dir, "parameter_units")
    alerts_topic = FolderTopic(spark, path)
    await_termination(distinct.limit_alerts(topic, units, alerts_topic, settings))
    return distinct.decode_alerts(alerts_topic.read())


def stream_particle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of fine and coarse particle readings from the typed topic."""
    topic, sink, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(distinct.particle_pairs(topic, sink, settings))
    return read_sink(spark, sink)


def stream_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly statistics from the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(tables.hourly_means(topic, path, settings))
    return tables.hourly_table(spark, path).read().drop("day")


def stream_sliding_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city means over 24-hour sliding windows from the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    units = read_table(spark, data_dir, "parameter_units")
    await_termination(tables.sliding_city_means(topic, units, path, settings))
    return tables.city_window_table(spark, path).read().drop("day")


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per location and pollutant from the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(tables.latest_readings(topic, path, settings))
    latest_df = tables.latest_table(spark, path).read()
    return latest_df.select("location", "parameter", "ts", "value", "unit", "sent_at")


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting sessions from the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    await_termination(tables.reporting_sessions(topic, path, settings))
    return tables.session_table(spark, path).read()


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the throughput of the typed and raw topics in ten-minute windows."""
    typed_topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    topics = {"typed": typed_topic, "raw": table_topic(spark, data_dir, "raw_messages")}
    await_termination(tables.topic_throughput(topics, path, settings))
    return tables.throughput_table(spark, path).read().drop("day")


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side table of late messages from the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    side_table = VersionedTable(spark, path)
    await_termination(monitors.late_messages(topic, side_table, settings))
    return side_table.read()


def stream_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent locations (heavy hitters) in the typed topic."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir)
    summary = VersionedTable(spark, path)
    await_termination(monitors.count_locations(topic, summary, settings))
    return monitors.frequent_locations(summary.read())


def raw_topic_to_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily report per city and pollutant from the raw topic, with revisions applied."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir, "raw_messages")
    report = CityReport(spark, path)
    await_termination(
        report.follow(topic, read_table(spark, data_dir, "parameter_units"), settings)
    )
    return report.read()


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic with schema evolution and return one row per non-null cell."""
    topic, path, settings = _prepare_one_time_stream(spark, data_dir, "raw_messages")
    await_termination(evolving.land_all_fields(topic, path, settings))
    return evolving.unpivot_non_null_cells(evolving.read_all_fields(spark, path))


def _prepare_one_time_stream(
    spark: SparkSession, data_dir: str, table: str = "typed_messages"
) -> tuple[FolderTopic, str, StreamSettings]:
    """Return a topic, a new output path, and settings that read the whole topic and then stop."""
    scratch_dir = scratch_folder(spark, "stream")
    settings = StreamSettings(f"{scratch_dir}/checkpoint", "earliest", drain=True)
    return table_topic(spark, data_dir, table), f"{scratch_dir}/output", settings
