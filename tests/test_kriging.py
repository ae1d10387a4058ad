"""Tests for kriging on a synthetic field with a known variogram, evaluated at held-out points."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from plumeline.operators import tiles
from plumeline.plans.spatial import queries
from plumeline.plans.spatial.kriging import Variogram, fit_variograms, krige
from tests.comparing import distances_km, sql_rows
from tests.samples import make_df

TRUE_VARIOGRAM = Variogram(nugget=0.02, sill=0.3, range_km=80.0)
LEVELS_SCHEMA = "parameter string, reading_day date, latitude double, longitude double, level double"
STATIONS, HELD_OUT, DAYS = 250, 60, 30
SCALES = {"pm25": 1, "o3": 2}


def date_from_offset(days: int) -> date:
    return date(2024, 1, 1) + timedelta(days)


@pytest.fixture(scope="module")
def field(spark):
    """Return station levels, held-out places, and the true held-out levels by place and day."""
    rng = np.random.default_rng(0)
    coords = rng.uniform((40, 177), (46, 183), (STATIONS + HELD_OUT, 2))
    coords[:, 1] = (coords[:, 1] + 180) % 360 - 180
    covariance = TRUE_VARIOGRAM.sill * np.exp(
        -distances_km(coords, coords) / TRUE_VARIOGRAM.range_km
    )
    covariance += TRUE_VARIOGRAM.nugget * np.eye(len(coords))
    levels = 3 + np.linalg.cholesky(covariance) @ rng.normal(size=(len(coords), DAYS))
    observations = [
        (parameter, date_from_offset(day), *coords[i], scale * levels[i, day])
        for parameter, scale in SCALES.items()
        for i in range(STATIONS)
        for day in range(DAYS)
    ]
    places = [(i, None, *point, None) for i, point in enumerate(coords[STATIONS:])]
    return (
        make_df(spark, LEVELS_SCHEMA, observations),
        make_df(spark, "places", places),
        levels[STATIONS:],
    )


def test_fit_recovers_variogram_for_each_pollutant(field):
    lags_km = np.array([15.0, 50.0, 150.0, 400.0])
    variograms = fit_variograms(field[0])
    assert variograms["pm25"].at(lags_km) == pytest.approx(
        TRUE_VARIOGRAM.at(lags_km), rel=0.2
    )
    assert variograms["o3"].at(lags_km) == pytest.approx(
        4 * TRUE_VARIOGRAM.at(lags_km), rel=0.2
    )


def test_estimates_beat_daily_mean_and_intervals_have_90_percent_coverage(field):
    levels_df, places_df, held_out_levels = field
    result_df = krige(places_df, levels_df, fit_variograms(levels_df)).orderBy(
        "place_id", "reading_day"
    )
    by_parameter = result_df.toArrow().to_pandas().groupby("parameter")
    for parameter, scale in SCALES.items():
        group, truth = by_parameter.get_group(parameter), scale * held_out_levels
        estimate, lower, upper = (
            np.log1p(group[name].to_numpy()).reshape(truth.shape)
            for name in ("concentration", "lower", "upper")
        )
        assert (
            np.abs(estimate - truth).mean()
            < 0.65 * np.abs(truth - truth.mean(axis=0)).mean()
        )
        assert ((lower <= truth) & (truth <= upper)).mean() == pytest.approx(
            0.9, abs=0.04
        )


def test_single_station_estimate_equals_station_value(spark):
    levels_df = make_df(
        spark, LEVELS_SCHEMA, [("bc", date_from_offset(0), 10.0, 10.0, np.log1p(20))]
    )
    places_df = make_df(
        spark, "places", [(1, None, -10.0, -170.0, None), (2, None, None, 0.0, None)]
    )
    (row,) = krige(places_df, levels_df, fit_variograms(levels_df)).collect()
    assert (row.place_id, row.stations, row.concentration) == (1, 1, pytest.approx(20))


def test_kriging_output_is_not_shuffled(spark, field, as_on_a_cluster, capsys):
    levels_df, places_df, _ = field
    krige(places_df, levels_df, dict.fromkeys(SCALES, TRUE_VARIOGRAM)).explain()
    last_stage = capsys.readouterr().out.partition("Exchange")[0]
    assert "Arrow" in last_stage


@pytest.mark.parametrize("allowed", [0, 150, 1024])
def test_each_place_is_estimated_from_its_nearest_stations(spark, monkeypatch, allowed):
    monkeypatch.setattr(tiles, "CANDIDATES_PER_TILE", allowed)
    monkeypatch.setattr(tiles, "CANDIDATES_PER_POINT", 0)
    rng = np.random.default_rng(1)
    regions = [
        ((-90, -180), (90, 180)),
        ((48, 11), (48.5, 11.5)),
        ((-5, 179), (5, 180)),
    ]
    station_coords, place_coords = (
        np.vstack([rng.uniform(*bounds, (n, 2)) for bounds in regions])
        for n in (120, 60)
    )
    place_coords = np.vstack(
        [place_coords, [(90, 0), (0, -180), station_coords[0]], [(48.2, 11.2)] * 40]
    )
    levels = rng.uniform(2, 4, len(station_coords))
    stations_by_day = {
        date_from_offset(0): np.arange(360),
        date_from_offset(1): np.arange(0, 360, 3),
        date_from_offset(2): np.arange(3),
    }
    observations = [
        ("o3", day, *station_coords[i], levels[i])
        for day, stations in stations_by_day.items()
        for i in stations
    ]
    places_df = make_df(
        spark,
        "places",
        [(i, None, *point, None) for i, point in enumerate(place_coords)],
    )

    rows = sorted(
        krige(
            places_df,
            make_df(spark, LEVELS_SCHEMA, observations),
            {"o3": TRUE_VARIOGRAM},
            tile_size=16,
        ).collect()
    )
    assert [row[:3] for row in rows] == [
        (i, "o3", day) for i in range(len(place_coords)) for day in stations_by_day
    ]
    place_distances = distances_km(place_coords, station_coords)
    station_distances = distances_km(station_coords, station_coords)
    for row in rows:
        stations, distances = (
            stations_by_day[row.reading_day],
            place_distances[row.place_id],
        )
        nearest = stations[np.argsort(distances[stations])[:8]]
        kriging_matrix = np.pad(
            TRUE_VARIOGRAM.at(station_distances[np.ix_(nearest, nearest)]),
            (0, 1),
            constant_values=1,
        )
        np.fill_diagonal(kriging_matrix, 0)
        weights = np.linalg.solve(
            kriging_matrix, [*TRUE_VARIOGRAM.at(distances[nearest]), 1]
        )[:-1]
        assert (row.stations, row.nearest_km) == (
            len(nearest),
            pytest.approx(distances[nearest[0]]),
        )
        assert row.concentration == pytest.approx(np.expm1(weights @ levels[nearest]))


def test_includes_tied_stations_and_preserves_duplicate_places(spark):
    observations = [
        ("o3", date_from_offset(0), 0.0, longitude, level)
        for longitude, level in [(-1, 1), (1, 3), (2, 9)]
    ]
    places_df = make_df(
        spark, "places", [(i, None, 0.0, 0.0, None) for i in (1, 1, None)]
    )
    result_df = krige(
        places_df,
        make_df(spark, LEVELS_SCHEMA, observations),
        {"o3": TRUE_VARIOGRAM},
        stations=1,
    )
    rows = (
        result_df.orderBy("place_id")
        .select("place_id", "stations", "concentration")
        .collect()
    )
    assert rows == [(i, 2, pytest.approx(np.expm1(2))) for i in (None, 1, 1)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_map_covers_every_geolocated_place_pollutant_and_day(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT place_id, parameter, reading_day, min(distance_km) AS nearest_km
        FROM distances
        JOIN (SELECT location FROM positions WHERE latitude <> 0 OR longitude <> 0) USING (location)
        JOIN (SELECT DISTINCT location, parameter, reading_day FROM concentration_rows)
            USING (location)
        WHERE place_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    expected = sql_rows(sql, data_dir)
    rows = sorted(queries.kriged_concentration_map(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [tuple(x.values())[:3] for x in expected]
    assert [row.nearest_km for row in rows] == pytest.approx(
        [x["nearest_km"] for x in expected]
    )
    assert all(
        0 <= row.lower <= row.concentration <= row.upper < np.inf for row in rows
    )
