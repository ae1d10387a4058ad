"""Test archive reruns, upserts, round trips and summary accuracy."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from plumeline import session
from plumeline.operators.records import flatten_maps
from plumeline.plans.archive import export, maintenance, queries, summaries
from plumeline.schemas import MESSAGE_KEYS
from plumeline.sources.tables import read_table
from plumeline.sql import get_query_sql
from tests.comparing import assert_same_rows, run_sql, sql_rows
from tests.samples import as_archive_rows, at, make_df, record, to_arrow
from tests.strategies import any_records

parametrize_data_dirs = pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])


def test_compaction_overwrites_existing_table(spark, awkward_dir, tmp_path):
    measurements_df = read_table(spark, awkward_dir, "measurements")
    table = maintenance.daily_table(spark, str(tmp_path))
    maintenance.compact(
        make_df(spark, "measurements", as_archive_rows([record(-999)])), table
    )
    maintenance.compact(measurements_df, table)
    expected = run_sql(get_query_sql(queries.archive_compaction), awkward_dir)
    assert_same_rows(table.read().select(*expected.column_names).toArrow(), expected)
    assert set(measurements_df.columns) < set(table.read().columns)
    assert all("/reading_day=" in path for path in table.read().inputFiles())


@pytest.mark.parametrize("size", [1000, 3000])
def test_compaction_task_count_scales_with_archive_size(
    spark, monkeypatch, tmp_path, size
):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rows = to_arrow(
        "measurements", as_archive_rows(record(n / 60) for n in range(size))
    )
    pq.write_table(rows, tmp_path / "measurements.parquet", row_group_size=50)
    measurements_df = read_table(spark, tmp_path, "measurements")
    table = maintenance.daily_table(spark, str(tmp_path / "table"))
    original_conf = spark.conf.getAll
    maintenance.compact(measurements_df.withColumn("task", spark_partition_id()), table)
    rows_per_task = Counter(row.task for row in table.read().select("task").collect())
    assert rows_per_task.total() == size
    assert max(rows_per_task.values()) <= 200
    assert spark.conf.getAll == original_conf


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    table = maintenance.daily_table(spark, str(tmp_path))
    maintenance.store_current_readings(
        read_table(spark, awkward_dir, "measurements"), table
    )
    expected = run_sql(get_query_sql(queries.archive_upsert_from_topic), awkward_dir)
    assert set(expected["action"].to_pylist()) == {"kept", "inserted", "replaced"}
    for _ in range(2):
        maintenance.upsert_messages(
            read_table(spark, awkward_dir, "typed_messages"), table
        )
        assert_same_rows(table.read().drop("reading_day").toArrow(), expected)


def test_rollup_refresh_updates_or_clears_only_affected_partitions(spark, tmp_path):
    rollup = maintenance.DailyRollup(spark, str(tmp_path))
    initial_records = [
        record(0),
        record(24),
        record(25),
        record(24, location="B"),
        record(48),
    ]
    rollup.build(make_df(spark, "measurements", as_archive_rows(initial_records)))
    unaffected_files = {
        path for path in rollup.read().inputFiles() if "2024-01-24" in path
    }

    late_arrival = {"received_at": at(600)}
    revisions = [
        record(24, value=20.5, **late_arrival),
        record(48, value=-999.0, **late_arrival),
    ]
    revisions_df = make_df(spark, "measurements", as_archive_rows(revisions))
    for _ in range(2):
        rollup.refresh(revisions_df)
        daily_df = rollup.read().drop("parameter", "unit", "max_value")
        assert sorted(daily_df.collect()) == [
            ("A", date(2024, 1, 24), 1, 10.5, False),
            ("A", date(2024, 1, 25), 2, 15.5, True),
            ("B", date(2024, 1, 25), 1, 10.5, False),
        ]
    assert unaffected_files and unaffected_files <= set(rollup.read().inputFiles())


@settings(max_examples=8, deadline=None, database=None, phases=[Phase.generate])
@given(rows=st.lists(any_records, min_size=10, max_size=20))
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, rows):
    texts = [
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "null",
        "\ufeff",
        "é" * 3000,
    ]
    texts += ['"\x00', "#", "NaN"]
    rows = rows + [record(location=x, country=x, city=x, value=math.nan) for x in texts]
    measurements_df = make_df(spark, "measurements", as_archive_rows(rows))
    path = str(tmp_path_factory.mktemp("csv") / "export")
    export.write_country_csv(measurements_df, path)
    expected = flatten_maps(measurements_df).drop("received_at").collect()
    assert repr(sorted(export.read_country_csv(spark, path).collect())) == repr(
        expected
    )


def test_csv_country_directories_are_distinct_on_case_insensitive_filesystems(
    spark, tmp_path
):
    countries = ["XA", "xa", "", None, "unknown", "../up"]
    rows = as_archive_rows(record(country=country) for country in countries)
    export.write_country_csv(
        make_df(spark, "measurements", rows), str(tmp_path / "export")
    )
    files = list((tmp_path / "export").glob("*/*.csv"))
    assert len({file.parent.name.lower() for file in files}) == len(countries)
    assert all(file.read_text().startswith("row_id,location,") for file in files)


@parametrize_data_dirs
def test_replayed_and_encoded_messages_match_archive(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    non_finite_strings = {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}
    source_records = {
        row.row_id: {key: row[key] for key in MESSAGE_KEYS}
        | {"value": non_finite_strings.get(str(row.value), row.value)}
        for row in read_table(spark, data_dir, "measurements").collect()
    }
    encoded = queries.measurement_encode(spark, data_dir).collect()
    assert {row.row_id: json.loads(row.message) for row in encoded} == source_records

    replayed = queries.archive_replay_to_topic(spark, data_dir).toArrow()
    expected = run_sql(
        get_query_sql(queries.country_csv_export), data_dir
    ).drop_columns("row_id")
    assert_same_rows(replayed.select(expected.column_names), expected)
    assert Counter(replayed["message"].to_pylist()) == Counter(
        row.message for row in encoded
    )
    for row in replayed.select(["null_fields", "message"]).to_pylist():
        null_fields = [
            key for key, value in json.loads(row["message"]).items() if value is None
        ]
        assert row["null_fields"] == ",".join(null_fields)


@parametrize_data_dirs
def test_distinct_estimates_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = """
        SELECT country, received_at::DATE AS day, count(*) AS row_count,
               count(DISTINCT (location, parameter, ts)) AS readings,
               count(DISTINCT location) AS locations
        FROM archive_rows WHERE is_reading AND country IS NOT NULL GROUP BY country, ROLLUP (day)"""
    estimates = queries.approx_distinct_readings(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        (x["country"], x["day"]): (
            x["row_count"],
            pytest.approx(x["readings"], rel=0.05),
            pytest.approx(x["locations"], rel=0.05),
        )
        for x in sql_rows(statement, data_dir)
    }


@parametrize_data_dirs
def test_approx_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statement = """
        SELECT country, parameter, list(concentration ORDER BY concentration) AS ranked
        FROM concentration_rows WHERE country IS NOT NULL GROUP BY ALL"""
    groups = {
        (x["country"], x["parameter"]): x["ranked"]
        for x in sql_rows(statement, data_dir)
    }
    estimates = queries.approx_concentration_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.readings for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * row.readings), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * row.readings) + 1, row.readings
            )
            assert (
                groups[row[:2]][min_rank - 1]
                <= estimate
                <= groups[row[:2]][max_rank - 1]
            )


@parametrize_data_dirs
def test_stratified_sample_is_complete_unbiased_and_deterministic(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    measurements_df = read_table(spark, data_dir, "measurements")
    strata = defaultdict(list)
    for row in sorted(
        measurements_df.select("country", "parameter", "row_id").dropna().collect()
    ):
        strata[row[:2]].append(row.row_id)

    sample = sorted(queries.stratified_audit_sample(spark, data_dir).collect())
    assert [row[:4] for row in sample] == [
        (*stratum, sample_rank, len(ids))
        for stratum, ids in sorted(strata.items())
        for sample_rank in range(1, min(20, len(ids)) + 1)
    ]
    assert len({row.row_id for row in sample}) == len(sample)
    ranks = [
        (strata[row[:2]].index(row.row_id) + 0.5) / row.stratum_rows for row in sample
    ]
    assert sum(ranks) / len(ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(ranks))
    )
    assert (
        sorted(summaries.stratified_sample(measurements_df.repartition(5)).collect())
        == sample
    )
    assert (
        sorted(summaries.stratified_sample(measurements_df, seed=1).collect()) != sample
    )
