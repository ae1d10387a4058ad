"""Process a backlog of runs in resumable loads without publishing duplicate messages.

A ledger records each run as started before any of its messages are published, and as finished or
failed afterwards. A run left in the started state may be partially published. Messages include
their `origin`, so a restart looks up which ones are already in the topic and sends only the rest.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from plumeline.functions.numbers import lenient_number
from plumeline.functions.times import HOUR, utc_day
from plumeline.operators.frames import first_per_key
from plumeline.operators.pages import RAW
from plumeline.operators.readings import SERIES_KEY, with_event_time
from plumeline.plans.feed.ingest import RunPlan, judged_records, to_messages
from plumeline.sources.topics import Topic
from plumeline.sources.versioned import VersionedTable
from plumeline.workspace import checkpoint_df, scratch_scope

STARTED = "started"
FINISHED = "finished"
FAILED = "failed"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backlog:
    """Publishes the runs of one profile to a topic, tracking progress in `state_dir`.

    With `skip_repeats`, readings are deduplicated within and across loads: a reading that an
    endpoint redelivers with the same value is published only once.
    """

    topic: Topic
    state_dir: str
    profile: str = RAW
    lookback: timedelta = HOUR
    skip_repeats: bool = False

    @cached_property
    def ledger(self) -> VersionedTable:
        """The run state log, with columns `run_id`, `state` and, for failed runs, `failure`."""
        return VersionedTable(self.topic.spark, f"{self.state_dir}/ledger")

    def pending(self, runs: DataFrame) -> DataFrame:
        """Return the runs of this profile that have neither finished nor failed."""
        profile_runs = runs.filter(col("profile") == self.profile)
        if not self.ledger.exists():
            return profile_runs
        return profile_runs.join(
            self.ledger.read().filter(col("state") != STARTED), "run_id", "left_anti"
        )

    def work_off(
        self,
        runs: DataFrame,
        log: DataFrame,
        runs_per_load: int = 100_000,
        max_loads: int | None = None,
    ) -> int:
        """Publish pending runs, oldest first, and return the number of loads processed.

        `max_loads` stops the job early; a later call resumes with the remaining runs.
        """
        boundaries = _get_load_boundaries(self.pending(runs), runs_per_load)[:max_loads]
        self.topic.create()
        for upper_bound in boundaries:
            with scratch_scope(self.topic.spark):
                self._load(
                    self.pending(runs).filter(unix_micros("as_of") <= upper_bound), log
                )
        return len(boundaries)

    def _load(self, runs: DataFrame, log: DataFrame) -> None:
        plan = RunPlan(runs, log)
        sent_origins = self._origins_sent(plan.runs)
        null_failure = lit(None).cast("string").alias("failure")
        self.ledger.append(
            plan.runs.select("run_id", lit(STARTED).alias("state"), null_failure)
        )

        if self.skip_repeats:
            dedup_table = VersionedTable(
                self.topic.spark, f"{self.state_dir}/published", "reading_day"
            )
            messages = self._new_readings(plan, dedup_table)
            self._publish(messages, sent_origins)
            dedup_table.append(messages.select("reading", "reading_day"))
        else:
            records = judged_records(plan.good_pages(), self.profile, self.lookback)
            self._publish(to_messages(records, self.profile), sent_origins)

        state = when(col("failure").isNull(), FINISHED).otherwise(FAILED)
        self.ledger.append(plan.runs.select("run_id", state.alias("state"), "failure"))
        _logger.info(
            "loaded %d runs, of which %d failed", plan.run_count, plan.failed_count
        )

    def _origins_sent(self, runs: DataFrame) -> DataFrame | None:
        """Return published origins in the interrupted runs' ID range, or None if none started."""
        if not self.ledger.exists():
            return None
        interrupted = self.ledger.read().join(runs, "run_id", "left_semi")
        min_run_id, max_run_id = interrupted.agg(
            F.min("run_id"), F.max("run_id")
        ).first()
        if min_run_id is None:
            return None
        published = self.topic.read().filter(
            col("origin.run_id").between(min_run_id, max_run_id)
        )
        return checkpoint_df(published.select("origin"))

    def _publish(self, messages: DataFrame, sent_origins: DataFrame | None) -> None:
        if sent_origins is not None:
            messages = messages.join(sent_origins, "origin", "left_anti")
        self.topic.publish(messages)

    def _new_readings(self, plan: RunPlan, dedup_table: VersionedTable) -> DataFrame:
        """Return the first message per reading, excluding readings published by earlier loads."""
        records = judged_records(
            plan.good_pages(), self.profile, self.lookback, (*SERIES_KEY, "value")
        )
        # Wrapping the key fields in a struct makes their comparison null-safe.
        dedup_key = struct(
            "ts", "endpoint", *SERIES_KEY, lenient_number(col("value")).alias("value")
        )
        dedup_cols = [
            dedup_key.alias("reading"),
            utc_day("ts").alias("reading_day"),
            "as_of",
        ]
        messages = to_messages(with_event_time(records), self.profile, keep=dedup_cols)
        deduplicated = checkpoint_df(
            first_per_key(messages, ["reading"], ["as_of", "origin"])
        )
        if not dedup_table.exists():
            return deduplicated
        published = dedup_table.read(dedup_table.partitions_of(deduplicated))
        return checkpoint_df(deduplicated.join(published, "reading", "left_anti"))


def _get_load_boundaries(pending: DataFrame, runs_per_load: int) -> list[int]:
    """Return inclusive `as_of` upper bounds, in epoch microseconds, for roughly equal loads."""
    start_micros = unix_micros("as_of")
    run_count, max_start = pending.agg(count("*"), F.max(start_micros)).first()
    num_loads = math.ceil(run_count / runs_per_load)
    if num_loads <= 1:
        return [max_start] * num_loads
    quantiles = [i / num_loads for i in range(1, num_loads)]
    return sorted(
        {*pending.agg(percentile_approx(start_micros, quantiles)).first()[0], max_start}
    )
