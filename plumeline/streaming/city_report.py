"""An end-to-end consumer that maintains a landing table, current readings and a city report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.numbers import is_usable, lenient_number
from plumeline.functions.times import utc_day
from plumeline.operators.frames import last_per_key
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.messages import parse_payloads
from plumeline.operators.readings import (
    READING_KEY,
    SEND_ORDER,
    SERIES_KEY,
    filter_keyed_readings,
    has_valid_city,
    with_concentration,
)
from plumeline.sources.topics import Topic
from plumeline.sources.versioned import Batch, VersionedTable
from plumeline.streaming.runner import StreamSettings, batch_sink
from plumeline.workspace import scratch_scope, materialize_parquet

_DAY = "reading_day"
_GROUP_KEY = ["country", "city", "parameter", _DAY]


class CityReport:
    """Daily concentrations per city and pollutant, updated as readings are revised.

    Three tables are stored under `path`. `landing` holds every raw message. `readings` holds the
    latest message per reading, even if its value is invalid, so a revision can move a reading to
    another city or retract it. Each micro-batch appends its readings, and adds a row to `report`
    for each affected group.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.landing = VersionedTable(spark, f"{path}/landing")
        self.readings = VersionedTable(
            spark, f"{path}/readings", _DAY, combine=_deduplicate_readings
        )
        self._groups = VersionedTable(
            spark, f"{path}/report", _DAY, combine=_get_latest_summaries
        )

    def read(self) -> DataFrame:
        """Return each group's reading and location counts, mean of location means, and maximum."""
        return self._groups.read().filter(col("readings") > 0).drop("revision")

    def follow(
        self, topic: Topic, units: DataFrame, settings: StreamSettings
    ) -> StreamingQuery:
        """Start a stream that applies each message to all three tables exactly once, even on retry."""
        stream = settings.subscribe(topic)
        self.landing.create(stream.schema)
        self.readings.create(_readings(stream).schema)
        self._groups.create(_aggregate_by_city_day(self.readings.read(), units).schema)

        def process_batch(messages: DataFrame, batch: Batch) -> None:
            if not self.landing.has_applied(batch):
                self.landing.append(messages, batch)
            with scratch_scope(topic.spark):
                changes = materialize_parquet(
                    _deduplicate_readings(_readings(messages))
                )
                # Update the report first, while stored readings still show their previous groups.
                if not self._groups.has_applied(batch):
                    self._groups.append(self._revised_groups(changes, units), batch)
                self.readings.append(changes, batch)

        return batch_sink(stream, process_batch, self.readings, settings)

    def _revised_groups(self, changes: DataFrame, units: DataFrame) -> DataFrame:
        """Recompute the old and new groups of changed readings. Empty groups get null counts."""
        existing = self.readings.read(self.readings.partitions_of(changes))
        revised = existing.join(changes, list(READING_KEY), "left_semi")
        affected_groups = materialize_parquet(
            changes.select(*_GROUP_KEY)
            .union(revised.select(*_GROUP_KEY))
            .dropna()
            .distinct()
        )
        merged = _deduplicate_readings(existing.unionByName(changes))
        summaries = _aggregate_by_city_day(
            merged.join(prepare_lookup(affected_groups), _GROUP_KEY, "left_semi"), units
        )
        revision = lit(self._groups.version()).cast("long")
        return affected_groups.join(summaries, _GROUP_KEY, "left").withColumn(
            "revision", revision
        )


def _readings(messages: DataFrame) -> DataFrame:
    parsed = parse_payloads(
        messages, (*SERIES_KEY, "date", "value", "country", "city"), SEND_ORDER
    )
    value = lenient_number(col("value")).alias("value")
    day = utc_day("ts").alias(_DAY)
    return filter_keyed_readings(parsed).select(
        *READING_KEY, *SEND_ORDER, "unit", "country", "city", value, day
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return last_per_key(readings, READING_KEY, SEND_ORDER)


def _get_latest_summaries(groups: DataFrame) -> DataFrame:
    return last_per_key(groups, _GROUP_KEY, ["revision"])


def _aggregate_by_city_day(readings: DataFrame, units: DataFrame) -> DataFrame:
    valid_readings = with_concentration(
        readings.filter(is_usable(col("value")) & has_valid_city()), units
    )
    location_stats = valid_readings.groupBy(*_GROUP_KEY, "location").agg(
        count("*").alias("readings"),
        avg("concentration").alias("mean"),
        F.max("concentration").alias("highest"),
    )
    return location_stats.groupBy(*_GROUP_KEY).agg(
        F.sum("readings").alias("readings"),
        count("*").alias("locations"),
        avg("mean").alias("mean_concentration"),
        F.max("highest").alias("max_concentration"),
    )
