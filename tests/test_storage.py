"""Tests for versioned tables and the shared workspace directory."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, raise_error, when, xxhash64

from plumeline import workspace
from plumeline.session import overridden
from plumeline.sources.files import SharedPath
from plumeline.sources.versioned import Batch, VersionedTable
from tests.samples import make_df


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, "day int, amount bigint", pairs)


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), "day")


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.merge(rows((1, 1), (2, 1), (None, 1)), add_up)
    unaffected_files = table.read([1]).inputFiles()
    table.merge(rows((2, 10), (3, 10), (None, 10)), add_up)
    assert dict(table.read().collect()) == {1: 1, 2: 11, 3: 10, None: 11}
    assert table.read().count() == 4
    assert table.read([1]).inputFiles() == unaffected_files


def test_skewed_partition_is_written_by_multiple_tasks(spark, table):
    day = when(col("id") % 10 < 8, 0).otherwise(col("id") % 10).cast("int").alias("day")
    skewed_df = spark.range(400_000, numPartitions=8).select(
        day, xxhash64("id").alias("amount")
    )
    with overridden(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}):
        table.append(skewed_df)
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    max_file_rows, total_rows = rows_per_file_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 400_000 and max_file_rows <= total_rows / 8


def test_merge_handles_extreme_partition_dates(spark, table):
    days = "array(DATE '0000-12-31', DATE '1500-01-01', DATE '+10000-01-01')"
    changes_df = spark.sql(f"SELECT explode({days}) AS day, 1L AS amount")
    table.merge(changes_df, add_up)
    table.merge(changes_df, add_up)
    assert [row.amount for row in table.read().select("amount").collect()] == [2, 2, 2]


def test_replace_drops_empty_partitions(table, rows):
    table.replace(rows((1, 1), (2, 2)))
    table.replace(rows(), partitions=[2])
    assert table.read().collect() == [(1, 1)]
    table.replace(rows())
    assert table.read().collect() == []
    assert table.read().dtypes == rows().dtypes


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(rows((1, 2)).filter(raise_error("made-up failure").isNull()))
    assert table.read().collect() == [(1, 1)]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((1, 1)))
    snapshot_df = table.read()
    table.replace(rows((1, 2)))
    assert snapshot_df.collect() == [(1, 1)]


def test_applied_batches_are_tracked_per_stream(spark, table, rows, tmp_path):
    table.append(rows((1, 1)), Batch("one", 0))
    table.append(rows((1, 1)))
    reopened = VersionedTable(spark, str(tmp_path), "day")
    assert reopened.has_applied(Batch("one", 0))
    assert not reopened.has_applied(Batch("one", 1))
    assert not reopened.has_applied(Batch("other", 0))
    assert reopened.read().count() == 2


def test_writer_cleans_up_only_its_own_old_versions(spark, table, rows, tmp_path):
    (tmp_path / "notes.txt").touch()
    VersionedTable(spark, str(tmp_path), "day").replace(rows((1, 0)))
    existing_paths = set(tmp_path.rglob("*"))
    for amount in range(14):
        table.replace(rows((1, amount)))
    assert table.read().collect() == [(1, 13)]
    assert existing_paths <= set(tmp_path.rglob("*"))
    assert len(list(tmp_path.glob("data/*"))) == 1 + 10 + 1


def test_cleanup_preserves_current_partitions(table, rows):
    table.replace(rows((1, 0), (2, 0)))
    for amount in range(12):
        table.replace(rows((1, amount)), partitions=[1])
    assert sorted(table.read().collect()) == [(1, 11), (2, 0)]


def test_small_appends_are_compacted_without_rewriting_large_base(
    spark, rows, tmp_path
):
    totals_table = VersionedTable(spark, str(tmp_path), combine=add_up)
    totals_table.append(rows(*((day, day) for day in range(50_000))))
    base_files = set(totals_table.read().inputFiles())
    for batch_id in range(20):
        totals_table.append(rows((1, 1), (1, 1)), Batch("one", batch_id))
    files = set(totals_table.read().inputFiles())
    assert base_files < files and len({file.rpartition("/")[0] for file in files}) <= 8
    assert (
        totals_table.read().count(),
        totals_table.read().filter("day = 1").first().amount,
    ) == (50_000, 41)
    assert totals_table.next_batch("one") == Batch("one", 20)
    with pytest.raises(ValueError, match="combine"):
        VersionedTable(spark, str(tmp_path)).read()


def test_compaction_preserves_all_rows_in_every_partition(table, rows):
    for amount in range(9):
        table.append(rows((None, 0), (amount % 2, amount)))
    assert (len(table.read([None]).inputFiles()), table.read([None]).count()) == (2, 9)
    assert sorted(row.amount for row in table.read([0, 1]).collect()) == list(range(9))


def test_refresh_stores_only_changed_partitions_and_reports_superseded_folders(
    spark, rows, tmp_path
):
    def refresh_table(*pairs):
        table = VersionedTable(spark, str(tmp_path), "day")
        table.refresh(rows(*pairs))
        return table

    for _ in range(3):
        assert refresh_table((1, 1), (None, 2)).superseded_folders() == []
    assert spark.read.parquet(str(tmp_path / "data")).count() == 2
    updated_table = refresh_table((1, 5), (None, 2))
    assert dict(updated_table.read().collect()) == {1: 5, None: 2}
    assert updated_table.superseded_folders() == [
        str(x) for x in tmp_path.glob("data/write=v1-*/day=1")
    ]


def test_reading_missing_table_or_creating_existing_file_raises(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        table.read()
    file = SharedPath(spark, str(tmp_path)) / "file"
    file.create("é")
    with pytest.raises(FileExistsError):
        file.create("other")
    assert file.read_text() == "é"


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize_parquet(spark.range(3)).inputFiles()
    )
    assert workspace.checkpoint_df(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    (unscoped_file,) = workspace.materialize_parquet(
        spark.range(1, numPartitions=1)
    ).inputFiles()
    with workspace.scratch_scope(spark):
        (scoped_file,) = workspace.materialize_parquet(
            spark.range(1, numPartitions=1)
        ).inputFiles()
    assert [
        SharedPath(spark, path).exists() for path in (unscoped_file, scoped_file)
    ] == [True, False]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
