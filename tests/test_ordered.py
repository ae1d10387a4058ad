"""Test runs, running aggregates and quantiles against plain Python on multi-partition groups."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, floor, lit

from plumeline import session
from plumeline.operators.ordered import collapse_runs, with_running_aggregates
from plumeline.operators.quantiles import exact_quantiles, histogram
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def generate_series(
    change_probability: float,
) -> dict[str | None, list[tuple[int, float]]]:
    """Generate series for skewed keys; `change_probability` controls value changes and gaps."""
    rng = random.Random(change_probability)
    groups = defaultdict(list)
    for key, size in {"hot": 900, None: 300, "small": 9, "single": 1}.items():
        position, value = 0, 1.0
        for _ in range(size):
            position += 3 if rng.random() < change_probability / 2 else 1
            value = (
                float(rng.randrange(400))
                if rng.random() < change_probability
                else value
            )
            groups[key].append((position, value))
    return groups


def create_series_df(spark, groups):
    rows = [(key, *row) for key, group in groups.items() for row in group]
    random.Random(0).shuffle(rows)
    return make_df(spark, "key string, position bigint, value double", rows)


@pytest.mark.parametrize("change, shortest", [(0.0, 1), (0.004, 1), (0.1, 8), (0.9, 2)])
def test_runs_are_merged_across_partitions(spark, change, shortest):
    groups = generate_series(change)
    expected = []
    for key, group in groups.items():
        runs = []
        for position, value in group:
            if runs and runs[-1][-1][1] == value and position - runs[-1][-1][0] <= 2:
                runs[-1].append((position, value))
            else:
                runs.append([(position, value)])
        expected += [
            (key, run[0][1], run[0][0], run[-1][0], len(run))
            for run in runs
            if len(run) >= shortest
        ]

    runs_df = collapse_runs(
        create_series_df(spark, groups),
        ["key"],
        "position",
        same=["value"],
        adjacent=lambda previous, current: current - previous <= 2,
        keep=col("length") >= shortest,
    )
    assert sorted(map(tuple, runs_df.collect()), key=repr) == sorted(expected, key=repr)


def test_equal_runs_are_not_merged_across_filtered_out_run(spark):
    group = [(position, float(position % 50 == 25)) for position in range(350)]
    runs_df = collapse_runs(
        create_series_df(spark, {"k": group}),
        ["key"],
        "position",
        ["value"],
        keep=col("length") > 1,
    )
    assert sorted(row.length for row in runs_df.collect()) == [24, 25] + [49] * 6


@pytest.mark.parametrize("block", [None, 64])
def test_running_aggregates_cover_all_preceding_rows(spark, block):
    groups = generate_series(0.5)
    result_df = with_running_aggregates(
        create_series_df(spark, groups),
        ["key"],
        ["position"],
        maxima={"highest": col("value")},
        slice_by=block and floor(col("position") / block),
    )
    assert {
        row[:2]: (row.rows_before, row.rows_total, row.highest)
        for row in result_df.collect()
    } == {
        (key, position): (
            index,
            len(group),
            max((v for _, v in group[:index]), default=None),
        )
        for key, group in groups.items()
        for index, (position, _) in enumerate(group)
    }


@pytest.mark.parametrize("change", [0.0, 0.02, 1.0])
def test_quantiles_are_exact(spark, change):
    groups = generate_series(change)
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.98, "most": 1.0}
    histogram_df = histogram(create_series_df(spark, groups), ["key"], col("value"))
    actual = {
        key: stats
        for key, *stats in exact_quantiles(
            histogram_df, ["key"], probabilities
        ).collect()
    }
    assert actual == {
        key: pytest.approx(
            [len(group), *np.quantile([v for _, v in group], [*probabilities.values()])]
        )
        for key, group in groups.items()
    }


def test_partition_count_scales_with_row_count_without_changing_runs(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "TASK_ROWS", 50)
    for row_count in (500, 1500):
        df = spark.range(row_count).withColumns(
            {"key": lit("hot"), "value": expr("id div 125")}
        )
        runs_df = collapse_runs(df, ["key"], "id", same=["value"])
        assert runs_df.rdd.getNumPartitions() == row_count // 50
        assert sorted(runs_df.collect()) == [
            ("hot", start // 125, start, start + 124, 125)
            for start in range(0, row_count, 125)
        ]
