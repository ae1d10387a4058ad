"""Tables derived from the append-only archive, partitioned by the UTC day of each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from plumeline.functions.numbers import parse_unquoted_number
from plumeline.functions.times import utc_day
from plumeline.operators.frames import last_per_key
from plumeline.operators.messages import parse_payloads
from plumeline.operators.readings import (
    ARRIVAL_ORDER,
    READING_KEY,
    SEND_ORDER,
    SERIES_KEY,
    filter_keyed_readings,
    is_series_reading,
    has_reading_key,
    latest_readings,
    with_event_time,
)
from plumeline.session import tasks_sized_for
from plumeline.sources.versioned import VersionedTable
from plumeline.workspace import cached

DAY = "reading_day"


def daily_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table partitioned by `reading_day` and sorted by location and parameter."""
    return VersionedTable(spark, path, DAY, sort_by=["location", "parameter"])


def compact(measurements: DataFrame, table: VersionedTable) -> None:
    """Overwrite `table` with the latest row per reading and its delivery count in `copies`.

    Rows without a reading key cannot be deduplicated and are all kept. A rerun rewrites only the
    partitions that have changed.
    """
    keyless_row_id = when(~has_reading_key(), col("row_id"))
    df = with_event_time(measurements).withColumn("on_its_own", keyless_row_id)
    latest = last_per_key(
        df, [*READING_KEY, "on_its_own"], ARRIVAL_ORDER, count("*").alias("copies")
    )
    compacted = latest.select(
        *measurements.columns, "ts", "copies", utc_day("ts").alias(DAY)
    )
    with tasks_sized_for(measurements):
        table.refresh(compacted)


def store_current_readings(measurements: DataFrame, table: VersionedTable) -> None:
    """Overwrite `table` with the latest archived readings, as a target for `upsert_messages`."""
    with tasks_sized_for(measurements):
        table.replace(
            _to_current_schema(latest_readings(measurements), "received_at", "kept")
        )


def upsert_messages(messages: DataFrame, table: VersionedTable) -> None:
    """Upsert readings from typed messages into `table`, keeping the latest arrival per key.

    `action` records whether a row was `kept` from the archive, `inserted` or `replaced`. The
    existing row takes precedence on a tie, which makes the upsert idempotent.
    """
    parsed = parse_payloads(messages, (*SERIES_KEY, "date", "value"), SEND_ORDER)
    readings = filter_keyed_readings(parsed).withColumn(
        "value", parse_unquoted_number(col("value"))
    )
    updates = readings.dropna(subset="value").select(
        *READING_KEY, *SEND_ORDER, "value", "unit"
    )

    def resolve_conflicts(df: DataFrame) -> DataFrame:
        # Incoming rows have a null action, which sorts first, so ties keep the existing row.
        latest = last_per_key(
            df, READING_KEY, ["arrived_at", "action"], count("action").alias("stored")
        )
        new_action = when(col("stored") > 0, "replaced").otherwise("inserted")
        return latest.withColumn("action", coalesce("action", new_action)).select(
            *df.columns
        )

    table.merge(
        _to_current_schema(
            last_per_key(updates, READING_KEY, SEND_ORDER), "sent_at", None
        ),
        resolve_conflicts,
    )


class DailyRollup:
    """Incrementally maintained count, mean and maximum per series and day.

    A revision must replace the previous value in the mean, so the latest row per reading is stored
    alongside the aggregates. A refresh reads and rewrites only the affected day partitions and
    never scans the archive. Loads are idempotent, even when retried after a partial failure.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._readings = daily_table(spark, f"{path}/readings")
        self._means = daily_table(spark, f"{path}/means")

    def read(self) -> DataFrame:
        """Read the daily aggregates. `refreshed` marks groups recomputed since the last build."""
        return self._means.read()

    def build(self, measurements: DataFrame) -> None:
        """Build the rollup from an initial load, overwriting any existing data."""
        with tasks_sized_for(measurements):
            self._readings.replace(_latest_readings_with_day(measurements))
        self._means.replace(_daily_means(self._readings.read(), refreshed=False))

    def refresh(self, new_rows: DataFrame) -> None:
        """Apply an incremental load of new, late or revised rows."""
        group_key = ["location", "parameter", DAY]
        with cached(_latest_readings_with_day(new_rows)) as updates:
            affected_keys = updates.select(*group_key).distinct()
            days = self._readings.partitions_of(updates)
            combined = self._readings.read(days).unionByName(updates)
            self._readings.replace(
                last_per_key(combined, READING_KEY, ARRIVAL_ORDER), days
            )

            recomputed = _daily_means(self._readings.read(days), refreshed=True)
            changed = recomputed.join(affected_keys, group_key, "left_semi")
            unchanged = self._means.read(days).join(
                affected_keys, group_key, "left_anti"
            )
            self._means.replace(
                changed.unionByName(unchanged).select(*recomputed.columns), days
            )


def _to_current_schema(
    readings: DataFrame, arrival_col: str, action: str | None
) -> DataFrame:
    return readings.select(
        "location",
        "parameter",
        "ts",
        "value",
        "unit",
        col(arrival_col).alias("arrived_at"),
        lit(action).cast("string").alias("action"),
        utc_day("ts").alias(DAY),
    )


def _latest_readings_with_day(measurements: DataFrame) -> DataFrame:
    return latest_readings(measurements).withColumn(DAY, utc_day("ts"))


def _daily_means(readings: DataFrame, refreshed: bool) -> DataFrame:
    return (
        readings.filter(is_series_reading())
        .groupBy(*SERIES_KEY, DAY)
        .agg(
            count("*").alias("readings"),
            avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn("refreshed", lit(refreshed))
    )
