"""Check that streaming results are consistent across micro-batches, restarts and crash recovery."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql.functions import col, input_file_name, ntile

from plumeline.operators.readings import series_readings
from plumeline.sources.tables import read_table, table_path, table_topic
from plumeline.sources.topics import FolderTopic
from plumeline.sources.versioned import VersionedTable
from plumeline.sql import get_query_sql
from plumeline.streaming import archiving, distinct, evolving, monitors, queries, tables
from plumeline.streaming.runner import StreamSettings, read_sink, await_termination
from tests.comparing import assert_same_rows, run_sql, sql_rows
from tests.samples import as_messages, make_df, record


def run_with_restarts(spark, query, source_dir, work_dir):
    """Publish each topic in three batches, restarting the query after each batch."""
    read_table(spark, source_dir, "parameter_units").write.parquet(
        table_path(work_dir, "parameter_units")
    )
    batch_id_col = (
        ntile(3).over(Window.partitionBy("partition_id").orderBy("msg_offset")) - 1
    )
    for batch_id in range(3):
        for name in ("typed_messages", "raw_messages"):
            messages_df = read_table(spark, source_dir, name).withColumn(
                "third", batch_id_col
            )
            table_topic(spark, work_dir, name).publish(
                messages_df.filter(col("third") == batch_id)
            )
        result_df = query(spark, work_dir)
        if batch_id == 1:
            # Simulate a crash after the batch is written but before the checkpoint commit.
            commit_files = list(
                (work_dir / "job" / "checkpoint" / "query" / "commits").glob("*1*")
            )
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    return result_df.toArrow()


def test_schema_evolution_adds_and_widens_columns(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = str(tmp_path / "table")
    settings = StreamSettings(str(tmp_path), "earliest", drain=True)
    evolved_payload = {
        "value": "2",
        "City": ['"s"'],
        "a.`b": 2**70,
        "msg_offset": True,
        "": {"x": "y"},
    }
    messages = as_messages(
        [b'{"city": 1, "c\\u0069ty": "T", "value": 2}', b"[]", evolved_payload]
    )
    snapshots = []
    for batch in (messages[:2], messages[2:]):
        topic.publish(make_df(spark, "raw_messages", batch))
        await_termination(evolving.land_all_fields(topic, path, settings))
        snapshots.append(evolving.read_all_fields(spark, path))
    assert snapshots[0].select("city", "value").collect() == [("T", 2.0)]
    cells = sorted(evolving.unpivot_non_null_cells(snapshots[1]).collect())
    assert [
        (x.msg_offset, x.field, x.column_type, json.loads(x.value_json)) for x in cells
    ] == [
        (0, "city", "string", "T"),
        (0, "value", "mixed", 2),
        (2, "", "object", {"x": "y"}),
        (2, "City", "array", ['"s"']),
        (2, "a.`b", "number", 2**70),
        (2, "msg_offset", "boolean", True),
        (2, "value", "mixed", "2"),
    ]


def test_revisions_move_readings_between_cities_and_drop_empty_groups(
    spark, units, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "job"))
    units.write.parquet(table_path(tmp_path, "parameter_units"))
    initial = [
        record(0, value=10),
        record(1, value="20"),
        record(location="B", city="Wrong"),
    ]
    revised = [
        record(1, value=-999),
        record(2, value=30),
        record(location="B", value=50),
    ]
    messages = as_messages(initial + revised)
    reports = []
    for batch in (messages[:3], messages[3:]):
        table_topic(spark, tmp_path, "raw_messages").publish(
            make_df(spark, "raw_messages", batch)
        )
        report_df = queries.raw_topic_to_city_report(spark, tmp_path)
        reports.append(
            sorted(report_df.drop("country", "parameter", "reading_day").collect())
        )
    assert reports[0] == [("Town", 2, 1, 15, 20), ("Wrong", 1, 1, 10.5, 10.5)]
    assert reports[1] == [("Town", 3, 2, 35, 50)]


def test_series_readings_use_latest_archived_revision(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = str(tmp_path / "archive")
    revisions = as_messages(record(value=value) for value in (3, 1, 2))
    topic.publish(make_df(spark, "typed_messages", revisions))
    settings = StreamSettings(str(tmp_path), "earliest", drain=True)
    await_termination(archiving.archive_messages(topic, path, settings))
    readings_df = series_readings(VersionedTable(spark, path).read())
    assert [row.value for row in readings_df.collect()] == [2]


def test_late_message_merges_two_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "job"))
    topic = table_topic(spark, tmp_path, "typed_messages")
    session_sizes = []
    for hours in ([0, 4, 6.001], [2]):
        topic.publish(make_df(spark, "typed_messages", as_messages(map(record, hours))))
        sessions_df = queries.stream_reporting_sessions(spark, tmp_path).orderBy(
            "session_start"
        )
        session_sizes.append([row.messages for row in sessions_df.collect()])
    assert session_sizes == [[1, 1, 1], [3, 1]]


@pytest.mark.parametrize(
    "query, most",
    [
        (queries.stream_hourly_means, 1),
        (queries.stream_sliding_city_means, 24),
        (queries.stream_latest_readings, 1),
        (queries.stream_reporting_sessions, 1),
    ],
)
def test_single_message_has_bounded_write_amplification(
    spark, units, tmp_path, monkeypatch, query, most
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "job"))
    units.write.parquet(table_path(tmp_path, "parameter_units"))
    topic = table_topic(spark, tmp_path, "typed_messages")
    rows_written = []
    for count in (300, 1):
        payloads = (
            record(location=str(n), city=str(n), value=count) for n in range(count)
        )
        topic.publish(make_df(spark, "typed_messages", as_messages(payloads)))
        assert query(spark, tmp_path).count() == 300 * most
        files = (tmp_path / "job" / "output").rglob("*.parquet")
        rows_written.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert rows_written == [300 * most, 301 * most]


def test_late_message_detection_is_independent_of_file_order(
    spark, awkward_dir, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path / "topic"), max_files_per_batch=1)
    topic.publish(read_table(spark, awkward_dir, "typed_messages").repartition(3))
    late_table = VersionedTable(spark, str(tmp_path / "late"))
    settings = StreamSettings(str(tmp_path), "earliest", drain=True)
    query = monitors.late_messages(topic, late_table, settings, step_offsets=2**22)
    await_termination(query)
    assert query.lastProgress.batchId == 2
    expected = run_sql(get_query_sql(queries.stream_late_messages), awkward_dir)
    assert_same_rows(late_table.read().toArrow(), expected)


def test_late_message_detection_fails_on_offset_regression(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path / "job"))
    topic = table_topic(spark, tmp_path, "typed_messages")
    first, second = as_messages([record(0), record(5)])
    topic.publish(make_df(spark, "typed_messages", [second]))
    queries.stream_late_messages(spark, tmp_path)
    topic.publish(make_df(spark, "typed_messages", [first]))
    with pytest.raises(
        StreamingQueryException, match="partition 0 went back to offset 0"
    ):
        queries.stream_late_messages(spark, tmp_path)


@pytest.mark.parametrize("seconds, counts", [(3600, [1, 1, 1]), (0.001, [1, 2, 1])])
def test_dedup_state_expiry_allows_duplicates_without_dropping_late_data(
    spark, tmp_path, seconds, counts
):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    path = str(tmp_path / "table")
    settings = StreamSettings(str(tmp_path), "earliest", drain=True)
    for hours in ([0, 0], [900], [0, -900]):
        topic.publish(make_df(spark, "typed_messages", as_messages(map(record, hours))))
        await_termination(
            tables.hourly_means(topic, path, settings, timedelta(seconds=seconds))
        )
    rows = tables.hourly_table(spark, path).read().orderBy("hour_start").collect()
    assert [row.readings for row in rows] == counts


def test_dedup_treats_signed_zeros_as_equal(spark, tmp_path):
    payload = json.dumps(record()).encode()
    messages = as_messages(
        payload.replace(b"10.5", zero) for zero in (b"0", b"-0.0", b"-0e0")
    )
    table_topic(spark, tmp_path, "typed_messages").publish(
        make_df(spark, "typed_messages", messages)
    )
    assert queries.stream_dedup_readings(spark, tmp_path).count() == 1


def test_particle_join_handles_json_escaped_parameter_names(spark, tmp_path):
    escaped = json.dumps(record(value=30)).replace("pm25", "p\\u006d25").encode()
    messages = as_messages([escaped, record(parameter="pm10", value=0)])
    table_topic(spark, tmp_path, "typed_messages").publish(
        make_df(spark, "typed_messages", messages)
    )
    pairs_df = queries.stream_particle_pairs(spark, tmp_path).drop(
        "location", "unit", "ts"
    )
    assert pairs_df.collect() == [(30.0, 0.0, None, True)]


def test_salting_spreads_skewed_join_key_across_tasks(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    sink = str(tmp_path / "sink")
    records = [record(value=n) for n in range(300)]
    records += [record(parameter="pm10", value=n) for n in (7, 8, 8)]
    topic.publish(make_df(spark, "typed_messages", as_messages(records)))
    settings = StreamSettings(str(tmp_path / "checkpoint"), "earliest", drain=True)
    await_termination(distinct.particle_pairs(topic, sink, settings, lanes=8))
    pairs = read_sink(spark, sink).select("pm25", "pm10", input_file_name()).collect()
    assert sorted(row[:2] for row in pairs) == [
        (n, m) for n in range(300) for m in (7, 8)
    ]
    assert max(Counter(row[2] for row in pairs).values()) < 0.6 * len(pairs)


def test_frequency_sketch_stays_within_error_bound_across_batches(spark, tmp_path):
    rng, num_counters = random.Random(0), 19
    topic = FolderTopic(spark, str(tmp_path / "topic"), max_files_per_batch=1)
    exact_counts = Counter()
    for batch_id in range(4):
        names = ["steady"] * 40 + ["burst"] * 200 * (batch_id == 1)
        names += [f"rare {rng.randrange(150)}" for _ in range(300)]
        exact_counts.update(names)
        payloads = [*({"location": name} for name in names), {}, None]
        topic.publish(
            make_df(spark, "typed_messages", as_messages(payloads)).coalesce(1)
        )

    sketch_table = VersionedTable(spark, str(tmp_path / "summary"))
    settings = StreamSettings(str(tmp_path / "checkpoint"), "earliest", drain=True)
    query = monitors.count_locations(topic, sketch_table, settings, num_counters)
    await_termination(query)
    assert query.lastProgress.batchId == 3
    estimates = dict(sketch_table.read().collect())
    assert estimates.pop(None) == exact_counts.total()
    assert len(estimates) <= num_counters
    assert all(
        0 <= n - estimates.get(x, 0) <= exact_counts.total() / (num_counters + 1)
        for x, n in exact_counts.items()
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_frequent_locations_have_no_false_negatives(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    location_rows = sql_rows(
        "SELECT location FROM typed_decoded WHERE location IS NOT NULL", data_dir
    )
    exact_counts = Counter(row["location"] for row in location_rows)
    total = len(location_rows)
    actual = queries.stream_frequent_locations(spark, data_dir).collect()
    assert {row.location for row in actual} >= {
        x for x, n in exact_counts.items() if n >= 0.002 * total
    }
    for row in actual:
        assert row.total_messages == total
        assert exact_counts[row.location] >= 0.001 * total
        assert math.isclose(
            row.messages_estimate, exact_counts[row.location], abs_tol=0.001 * total
        )
