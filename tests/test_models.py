"""Model tests for held-out accuracy, data leakage and agreement with brute-force solutions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from plumeline.operators.readings import POLLUTANTS
from plumeline.operators.records import measured_at
from plumeline.operators.regression import fit_median_regression
from plumeline.plans.models import apportionment, bias, clusters, forecasts, queries
from plumeline.sources.tables import read_archive
from plumeline.sql import with_shared_ctes
from tests.comparing import assert_same_rows, run_sql, sql_rows
from tests.samples import make_df

CUTOFF = datetime(2024, 1, 27, tzinfo=UTC)


def assert_matches_sql(actual, sql, data_dir) -> None:
    expected = run_sql(with_shared_ctes(sql), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(actual.select(expected.column_names), expected)


def inflate_values(measurements_df, condition):
    return measurements_df.withColumn(
        "value", when(condition, 3).otherwise(1) * col("value")
    )


def mean_absolute_error(table, prediction_column) -> float:
    return np.nanmean(
        np.abs(table[prediction_column].to_numpy() - table["actual"].to_numpy())
    )


@pytest.mark.parametrize(
    "folder, allowed", [("sample_dir", 0.95), ("awkward_dir", 1.1)]
)
def test_forecast_error_is_within_allowed_ratio_of_persistence_baseline(
    spark, request, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    forecast = queries.next_hour_forecast(spark, data_dir).toArrow()
    sql = """
        WITH hourly AS (
            SELECT location, hour_start, avg(concentration) AS mean
            FROM concentration_rows WHERE parameter = 'pm25' GROUP BY ALL)
        SELECT location, a.hour_start, a.mean AS actual, b.mean AS previous
        FROM hourly a JOIN hourly b USING (location)
        WHERE a.hour_start = b.hour_start + INTERVAL 1 HOUR AND a.hour_start >= '2024-01-27'"""
    assert_matches_sql(forecast, sql, data_dir)
    assert all(0 <= value < math.inf for value in forecast["predicted"].to_pylist())
    assert mean_absolute_error(forecast, "predicted") < allowed * mean_absolute_error(
        forecast, "previous"
    )


def test_forecast_has_no_target_leakage(spark, sample_dir):
    measurements_df, units_df = read_archive(spark, sample_dir)
    noon = CUTOFF.replace(hour=12)
    original_forecast_df, perturbed_forecast_df = (
        forecasts.next_hour_forecast(df, units_df, CUTOFF).where(
            col("hour_start") <= noon
        )
        for df in (
            measurements_df,
            inflate_values(measurements_df, measured_at() >= noon),
        )
    )
    assert_same_rows(
        perturbed_forecast_df.drop("actual").toArrow(),
        original_forecast_df.drop("actual").toArrow(),
    )


def test_risk_ranks_exceedance_days_higher_without_target_leakage(spark, sample_dir):
    risks_df = queries.next_day_exceedance_risk(spark, sample_dir)
    risks_table = risks_df.toArrow()
    sql = """
        SELECT location, parameter, unit, reading_day, avg(value) > max(daily_limit) AS exceeded
        FROM concentration_rows WHERE daily_limit IS NOT NULL
        GROUP BY location, parameter, unit, reading_day
        QUALIFY reading_day >= '2024-01-26' AND reading_day - 1 = lag(reading_day)
            OVER (PARTITION BY location, parameter, unit ORDER BY reading_day)"""
    assert_matches_sql(risks_table, sql, sample_dir)
    probability = risks_table["probability"].to_numpy()
    exceeded = risks_table["exceeded"].to_numpy()
    assert ((0 <= probability) & (probability <= 1)).all()
    assert (probability[exceeded][:, None] > probability[~exceeded]).mean() > 0.8

    measurements_df, units_df = read_archive(spark, sample_dir)
    inflated_df = inflate_values(measurements_df, measured_at() >= CUTOFF)
    perturbed_risks_df = forecasts.exceedance_risk(
        inflated_df, units_df, date(2024, 1, 26)
    )
    assert_same_rows(
        perturbed_risks_df.drop("exceeded").toArrow(),
        risks_table.drop_columns("exceeded"),
    )


def test_risk_defaults_to_50_percent_without_training_data(spark, awkward_dir):
    risks_df = forecasts.exceedance_risk(
        *read_archive(spark, awkward_dir), date(2020, 1, 1)
    )
    assert {row.probability for row in risks_df.collect()} == {0.5}


def test_pm25_estimate_beats_median_baseline_without_target_leakage(spark, sample_dir):
    estimates = queries.pm25_from_other_pollutants(spark, sample_dir).toArrow()
    hourly_sql = """
        SELECT location, hour_start, avg(concentration) FILTER (parameter = 'pm10') AS pm10,
               avg(concentration) FILTER (parameter = 'pm25') AS actual
        FROM concentration_rows GROUP BY location, hour_start HAVING pm10 IS NOT NULL"""
    assert_matches_sql(
        estimates, f"{hourly_sql} AND hour_start >= '2024-01-27'", sample_dir
    )
    training_pdf = pd.DataFrame(
        sql_rows(f"{hourly_sql} AND hour_start < '2024-01-27'", sample_dir)
    )
    baseline_mae = np.nanmean(
        np.abs(estimates["actual"].to_numpy() - training_pdf["actual"].median())
    )
    assert all(0 <= value < math.inf for value in estimates["estimate"].to_pylist())
    assert mean_absolute_error(estimates, "estimate") < 0.6 * baseline_mae

    measurements_df, units_df = read_archive(spark, sample_dir)
    is_held_out_pm25 = (measured_at() >= CUTOFF) & (col("parameter") == "pm25")
    inflated_df = inflate_values(measurements_df, is_held_out_pm25)
    perturbed_estimates_df = forecasts.pm25_from_other_pollutants(
        inflated_df, units_df, CUTOFF
    )
    assert_same_rows(
        perturbed_estimates_df.drop("actual").toArrow(),
        estimates.drop_columns("actual"),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_biases_match_penalized_least_squares_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT country, city, location, hour_start, ln(1 + avg(concentration)) AS y
        FROM concentration_rows
        WHERE parameter = 'pm25' AND country IS NOT NULL AND city IS NOT NULL GROUP BY ALL"""
    expected = {}
    for city_key, group in pd.DataFrame(sql_rows(sql, data_dir)).groupby(
        ["country", "city"]
    ):
        location_dummies = pd.get_dummies(group["location"])
        hour_dummies = pd.get_dummies(group["hour_start"])
        design = np.hstack([location_dummies, hour_dummies]).astype(float)
        design = np.vstack([design, np.eye(location_dummies.shape[1], design.shape[1])])
        coefficients = np.linalg.lstsq(
            design, np.pad(group["y"], (0, location_dummies.shape[1]))
        )[0]
        for location, log_bias in zip(location_dummies.columns, coefficients):
            expected[*city_key, location] = (
                location_dummies[location].sum(),
                pytest.approx(math.exp(log_bias), rel=0.003),
            )

    biases = bias.location_biases(*read_archive(spark, data_dir)).collect()
    assert {row[:3]: row[3:] for row in biases} == expected


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_each_location_is_assigned_to_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT location, sum(n) AS readings, list(mean ORDER BY hour) AS cycle
        FROM (SELECT location, date_local[12:13] AS hour, count(*) AS n, avg(concentration) AS mean
              FROM concentration_rows
              WHERE parameter = 'pm25' AND local_ts IS NOT NULL GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 AND max(mean) > 0 ORDER BY location"""
    expected = sql_rows(sql, data_dir)
    rows = sorted(queries.location_profile_clusters(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (x["location"], x["readings"]) for x in expected
    ]

    cycles = np.array([x["cycle"] for x in expected])
    labels = np.array([row.cluster for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    profiles = cycles / cycles.mean(axis=1, keepdims=True)
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert [row.distance for row in rows] == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )
    rerun_rows = sorted(queries.location_profile_clusters(spark, data_dir).collect())
    assert [row.cluster for row in rerun_rows] == list(labels)


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_cluster_count_is_limited_by_distinct_profiles(spark, shapes):
    peaks = [1.0] * 30 + [1.001, 1.002, 20.0][: shapes - 1]
    rows = [(str(i), 24, [peak] + [1.0] * 23) for i, peak in enumerate(peaks)]
    profiles_df = make_df(
        spark, "location string, readings bigint, profile array<double>", rows
    )
    assignments = clusters.cluster_profiles(profiles_df).collect()
    assert {row.cluster for row in assignments} == set(range(shapes))


def test_apportionment_recovers_synthetic_sources_and_imputes_held_out_values(spark):
    rng = np.random.default_rng(0)
    # Synthetic source profiles: traffic, heating and summer smog.
    true_profiles = [
        [5, 9, 30, 0, 0, 300, 2],
        [15, 20, 2, 0, 12, 150, 1],
        [1, 4, 0, 60, 0, 0, 0],
    ]
    true_strengths = rng.gamma(1.0, size=(600, 3))
    truth = true_strengths @ true_profiles * rng.normal(1, 0.03, (600, 7))
    held_out_mask = (rng.random(truth.shape) < 0.1) & np.isin(
        POLLUTANTS, ["pm25", "pm10", "co", "bc"]
    )
    rows = [
        ("XA", "Town", hour, *np.where(held_out_mask[hour], None, x))
        for hour, x in enumerate(truth)
    ]
    pollutant_schema = ", ".join(f"{name} double" for name in POLLUTANTS)
    city_means_df = make_df(
        spark, f"country string, city string, hour bigint, {pollutant_schema}", rows
    )

    result = (
        apportionment.apportion_sources(city_means_df)
        .orderBy("hour_start", "source")
        .toArrow()
    )
    fitted_strengths = result["strength"].to_numpy().reshape(600, 3)
    assert (
        np.corrcoef(true_strengths.T, fitted_strengths.T)[:3, 3:].max(axis=1) > 0.95
    ).all()
    assert set(result["marker"].to_pylist()) == {"no2", "so2", "o3"}
    fitted_profiles = np.column_stack(
        [result[name].to_numpy()[:3] for name in POLLUTANTS]
    )
    assert (
        np.abs(
            (fitted_strengths @ fitted_profiles)[held_out_mask] / truth[held_out_mask]
            - 1
        ).mean()
        < 0.06
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_source_shares_sum_to_one_per_polluted_city_hour(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT country, city, hour_start, max(concentration) > 0 AS polluted
        FROM concentration_rows
        WHERE country IS NOT NULL AND city NOT IN ('', 'N/A') GROUP BY ALL"""
    share_totals = defaultdict(float)
    for row in (
        queries.source_factor_apportionment(spark, data_dir).toArrow().to_pylist()
    ):
        assert all(
            row[name] is None or row[name] >= 0 for name in (*POLLUTANTS, "strength")
        )
        share_totals[
            row["country"], row["city"], row["hour_start"].replace(tzinfo=None)
        ] += row["share"]
    assert share_totals == {
        (x["country"], x["city"], x["hour_start"]): pytest.approx(
            float(x["polluted"]), abs=1e-6
        )
        for x in sql_rows(sql, data_dir)
    }


def test_apportionment_converges_and_is_independent_of_hour_order(spark, sample_dir):
    city_means_df = apportionment.city_pollutant_means(*read_archive(spark, sample_dir))

    def collect_markers(df, **kwargs):
        sources_df = apportionment.apportion_sources(df, **kwargs)
        return set(
            sources_df.select("city", "source", "marker", "converged")
            .distinct()
            .collect()
        )

    original_markers = collect_markers(city_means_df)
    assert all(row.converged for row in original_markers)
    assert (
        collect_markers(city_means_df.withColumn("hour", -col("hour")))
        == original_markers
    )
    assert not any(
        row.converged for row in collect_markers(city_means_df, max_sweeps=1)
    )


def test_median_regression_converges_despite_outliers(spark):
    rows = [(x / 10, 0.0 if x % 5 < 2 else 50 + x / 10) for x in range(100)]
    training_df = make_df(spark, "x double, y double", rows)
    prediction = fit_median_regression(training_df, col("y"), [col("x")])
    assert training_df.where("x = 5").select(prediction).first()[0] == pytest.approx(
        55, abs=1.5
    )
