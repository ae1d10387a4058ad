"""Entry points that run the topic batch jobs on the two message tables in a data directory."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from plumeline.functions.times import HOUR
from plumeline.operators import messages, records
from plumeline.operators.records import flatten_maps
from plumeline.plans.topics import audit, decode
from plumeline.schemas import OFFSET_COLUMNS
from plumeline.sources.tables import read_table, read_tables
from plumeline.sources.topics import FolderTopic
from plumeline.workspace import scratch_folder


def recent_geolocated_measurements(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2024, 1, 31, tzinfo=UTC),
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return the typed topic's geolocated measurements within the trailing window."""
    typed = read_table(spark, data_dir, "typed_messages")
    return flatten_maps(decode.recent_geolocated(typed, as_of, lookback))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the raw topic into a new topic and fingerprint the mirrored messages."""
    mirror = FolderTopic(spark, scratch_folder(spark, "mirror"))
    mirror.publish(read_table(spark, data_dir, "raw_messages"))
    return messages.fingerprint_messages(mirror.read())


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload of each typed message as text."""
    return messages.payload_to_text(read_table(spark, data_dir, "typed_messages"))


def measurement_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each typed message, keeping the text of those that do not match the schema."""
    payloads = messages.payload_to_text(
        read_table(spark, data_dir, "typed_messages"), keep=OFFSET_COLUMNS
    )
    decoded = messages.measurement_decode(payloads, keep_corrupt=True)
    return flatten_maps(messages.measurement_flatten(decoded))


def measurement_decode_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message, keeping its value as a string."""
    payloads = messages.payload_to_text(read_table(spark, data_dir, "raw_messages"))
    return messages.flatten_loose_records(messages.measurement_decode_loose(payloads))


def measurement_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the typed topic into a table of measurements."""
    return flatten_maps(
        messages.decode_messages(read_table(spark, data_dir, "typed_messages"))
    )


def measurement_conform(
    spark: SparkSession, data_dir: str, missing_value: float | None = 0.0
) -> DataFrame:
    """Conform each raw message to the typed schema, or mark it as rejected."""
    raw = read_table(spark, data_dir, "raw_messages")
    payloads = messages.payload_to_text(raw, "record", keep=OFFSET_COLUMNS)
    return flatten_maps(
        records.measurement_conform(payloads, missing_value=missing_value)
    )


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair typed messages that contain quoted numbers."""
    return flatten_maps(
        decode.repair_quoted_numbers(read_table(spark, data_dir, "typed_messages"))
    )


def raw_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types of the raw topic."""
    return audit.field_census(read_table(spark, data_dir, "raw_messages"))


def source_attribution_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's daily contributions to the raw topic."""
    return audit.attribution_counts(read_table(spark, data_dir, "raw_messages"))


def topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the typed and raw topics by reading key."""
    return audit.reconcile_topics(
        *read_tables(spark, data_dir, "typed_messages", "raw_messages")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the typed and raw topics."""
    typed, raw = read_tables(spark, data_dir, "typed_messages", "raw_messages")
    return audit.offset_gaps({"typed": typed, "raw": raw})
