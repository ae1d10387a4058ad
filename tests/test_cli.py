"""End-to-end CLI tests, from a synthetic feed recording to a sink."""

from __future__ import annotations

import pytest

from plumeline.catalog import QUERIES
from plumeline.cli import main
from plumeline.sources.versioned import VersionedTable
from tests.samples import record


def test_superseded_prints_directories_of_replaced_versions(spark, tmp_path, capsys):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    main(["superseded", str(tmp_path)])
    assert capsys.readouterr().out.split() == [
        str(x) for x in tmp_path.glob("data/write=v1-*")
    ]


def test_run_writes_query_result(spark, awkward_dir, tmp_path):
    main(["run", "fetch_counts", str(awkward_dir), f"--output={tmp_path}/counts"])
    result_df = spark.read.parquet(f"{tmp_path}/counts")
    assert result_df.columns == ["run_id", "page", "found", "fetched"]


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
