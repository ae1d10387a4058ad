"""Test that a backlog publishes each message exactly once, regardless of where the job fails."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.functions import col

from plumeline.plans.feed import queries
from plumeline.plans.feed.backlog import FAILED, Backlog
from plumeline.sources.tables import read_recording
from plumeline.sources.topics import FolderTopic
from plumeline.sources.versioned import VersionedTable
from plumeline.sql import get_query_sql
from tests.comparing import assert_same_rows, run_sql, sql_rows


class SimulatedFailure(Exception):
    """A made-up failure."""


def assert_topic_is_complete(backlog: Backlog, data_dir) -> None:
    query = queries.ingest_resume_after_stop
    if backlog.skip_repeats:
        query = queries.ingest_without_repeats
    expected = run_sql(get_query_sql(query), data_dir).select(["run_id", "page", "pos"])
    assert_same_rows(backlog.topic.read().select("origin.*").toArrow(), expected)


def create_backlog(spark, base_dir, **options) -> Backlog:
    return Backlog(
        FolderTopic(spark, str(base_dir / "topic")), str(base_dir / "state"), **options
    )


@pytest.mark.parametrize("skip_repeats", [False, True])
def test_resumes_partially_published_runs(
    spark, awkward_dir, tmp_path, monkeypatch, skip_repeats
):
    recording = read_recording(spark, awkward_dir)
    backlog = create_backlog(spark, tmp_path, skip_repeats=skip_repeats)
    original_publish = FolderTopic.publish

    def publish_subset_then_fail(topic, messages_df):
        original_publish(topic, messages_df.filter(col("origin.pos") < 2))
        raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(FolderTopic, "publish", publish_subset_then_fail)
        backlog.work_off(*recording)
    assert not backlog.topic.read().isEmpty()

    assert backlog.work_off(*recording, runs_per_load=20) == 2
    assert backlog.work_off(*recording) == 0
    assert_topic_is_complete(backlog, awkward_dir)


@pytest.mark.parametrize("fatal_write", [2, 3])
def test_crash_between_publish_and_state_commit_creates_no_duplicates(
    spark, awkward_dir, tmp_path, monkeypatch, fatal_write
):
    recording = read_recording(spark, awkward_dir)
    backlog = create_backlog(spark, tmp_path, skip_repeats=True)
    original_append = VersionedTable.append
    write_counter = itertools.count(1)

    def append_or_fail(table, df):
        if next(write_counter) == fatal_write:
            raise SimulatedFailure
        original_append(table, df)

    monkeypatch.setattr(VersionedTable, "append", append_or_fail)
    with pytest.raises(SimulatedFailure):
        backlog.work_off(*recording)
    backlog.work_off(*recording)
    assert_topic_is_complete(backlog, awkward_dir)


def test_failed_runs_are_recorded_and_not_retried(spark, awkward_dir, tmp_path):
    runs_df, pages_df = read_recording(spark, awkward_dir)
    backlog = create_backlog(spark, tmp_path, profile="typed")
    backlog.work_off(runs_df, pages_df)
    recorded_failures = backlog.ledger.read().filter(col("state") == FAILED).collect()
    statement = "SELECT run_id FROM sized_runs WHERE profile = 'typed' AND n_pages = 0"
    expected_failures = sql_rows(statement, awkward_dir)
    assert {row.run_id for row in recorded_failures} == {
        row["run_id"] for row in expected_failures
    }
    assert backlog.pending(runs_df).isEmpty()
