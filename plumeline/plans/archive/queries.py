"""Entry points that run the archive jobs on the measurements in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, when

from plumeline.functions.times import HOUR, to_timestamp_column
from plumeline.operators import messages, records
from plumeline.operators.records import flatten_maps
from plumeline.plans.archive import arrivals, checks, export, maintenance, summaries
from plumeline.schemas import MESSAGE_KEYS
from plumeline.sources.tables import read_archive, read_table
from plumeline.sources.topics import FolderTopic
from plumeline.sources.versioned import VersionedTable
from plumeline.workspace import scratch_folder


def trailing_window_filter(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 1, 28, tzinfo=UTC),
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return the archived rows whose event time is in the trailing window."""
    measurements = read_table(spark, data_dir, "measurements")
    return flatten_maps(records.trailing_window_filter(measurements, as_of, lookback))


def geo_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows that have both latitude and longitude."""
    return flatten_maps(records.geo_filter(read_table(spark, data_dir, "measurements")))


def measurement_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each archived row as a one-sentence label."""
    labelled = records.measurement_label(read_table(spark, data_dir, "measurements"))
    return labelled.select("row_id", "label")


def measurement_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived row as a typed message."""
    encoded = messages.measurement_encode(
        read_table(spark, data_dir, "measurements"), ["row_id"]
    )
    is_keyless = col("key").isNull().alias("keyless")
    return messages.payload_to_text(encoded, "message", keep=["row_id", is_keyless])


def archive_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into a new topic, then decode each message and list its null fields."""
    topic = FolderTopic(spark, scratch_folder(spark, "replay"))
    export.replay_archive(read_table(spark, data_dir, "measurements"), topic)
    parsed = records.parse_records(
        messages.payload_to_text(topic.read(), "message"), "message"
    )
    null_fields = concat_ws(
        ",", *(when(col(key).isNull(), key) for key in MESSAGE_KEYS)
    )
    decoded = parsed.select(
        *messages.typed_fields(), null_fields.alias("null_fields"), "message"
    )
    return flatten_maps(decoded)


def archive_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into clean and quarantine tables, and return per-row validation results."""
    output_dir = scratch_folder(spark, "validation")
    clean = VersionedTable(spark, f"{output_dir}/clean")
    quarantine = VersionedTable(spark, f"{output_dir}/quarantine")
    checks.split_by_validity(*read_archive(spark, data_dir), clean, quarantine)
    combined = (
        clean.read().withColumn("reasons", lit("")).unionByName(quarantine.read())
    )
    return combined.select("row_id", (col("reasons") == "").alias("valid"), "reasons")


def unit_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived value to micrograms per cubic metre."""
    normalized = checks.normalize_units(*read_archive(spark, data_dir))
    return normalized.select("row_id", "parameter", "concentration", "outcome")


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive into a table with one row per reading."""
    table = maintenance.daily_table(spark, scratch_folder(spark, "compacted"))
    maintenance.compact(read_table(spark, data_dir, "measurements"), table)
    return table.read().select(
        "row_id", "location", "parameter", "ts", "reading_day", "value", "copies"
    )


def archive_upsert_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the typed topic into the latest archived readings and return the result."""
    table = maintenance.daily_table(spark, scratch_folder(spark, "current"))
    maintenance.store_current_readings(
        read_table(spark, data_dir, "measurements"), table
    )
    maintenance.upsert_messages(read_table(spark, data_dir, "typed_messages"), table)
    return table.read().drop("reading_day")


def daily_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = datetime(2024, 1, 27, tzinfo=UTC),
) -> DataFrame:
    """Build the daily rollup from rows received before `built_at`, then refresh with the rest."""
    measurements = read_table(spark, data_dir, "measurements")
    in_initial_load = col("received_at") < to_timestamp_column(built_at)
    rollup = maintenance.DailyRollup(spark, scratch_folder(spark, "rollup"))
    rollup.build(measurements.filter(in_initial_load))
    rollup.refresh(measurements.filter(~in_initial_load))
    return rollup.read()


def country_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV partitioned by country, and read it back."""
    path = scratch_folder(spark, "csv")
    export.write_country_csv(read_table(spark, data_dir, "measurements"), path)
    return export.read_country_csv(spark, path)


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose value was revised."""
    return arrivals.reading_revisions(read_table(spark, data_dir, "measurements"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay percentiles per country."""
    return arrivals.arrival_delays(read_table(spark, data_dir, "measurements"))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reading and location counts per country from stored daily sketches."""
    sketches = VersionedTable(spark, scratch_folder(spark, "sketches"))
    sketches.replace(
        summaries.distinct_sketches(read_table(spark, data_dir, "measurements"))
    )
    return summaries.distinct_estimates(sketches.read())


def approx_concentration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate concentration quantiles per country and pollutant."""
    return summaries.concentration_quantiles(*read_archive(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to twenty random rows per country and pollutant."""
    return summaries.stratified_sample(read_table(spark, data_dir, "measurements"))
