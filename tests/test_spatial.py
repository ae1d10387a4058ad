"""Check spatial searches and connected components against brute force on skewed synthetic data."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from plumeline.operators import joins
from plumeline.operators.components import with_component
from plumeline.operators.nearest import find_nearest_neighbours
from plumeline.operators.neighbourhoods import EXACT_RANKS, neighbourhood_histograms
from plumeline.operators.proximity import join_within_distance
from plumeline.plans.spatial import queries
from plumeline.plans.spatial.neighbours import nearest_locations
from plumeline.sql import get_query_sql
from tests.comparing import assert_same_rows, distances_km, run_sql
from tests.samples import as_archive_rows, make_df, record, write_tables

POINTS_SCHEMA = "latitude double, longitude double"


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate distinct points in two clusters, near the antimeridian and a pole, and worldwide."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(48, 0.1), rng.gauss(11, 0.1)),
        lambda: (rng.gauss(48, 0.004), rng.gauss(11, 0.004)),
        lambda: (rng.gauss(0, 0.1), rng.gauss(0, 0.1) % 360 - 180),
        lambda: (90 - rng.random() / 4, rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [(90.0, 0.0), (0.0, 180.0), *(rng.choice(samplers)() for _ in range(count))]


@pytest.mark.parametrize("budget", [0, 10**6])
def test_nearest_neighbours_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, budget
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", budget)
    query_points = generate_points(1, 150)
    targets = generate_points(2, 400)
    result_df = find_nearest_neighbours(
        make_df(spark, POINTS_SCHEMA, query_points),
        make_df(spark, POINTS_SCHEMA, targets),
        3,
        leaf_size=4,
    )
    nearest = np.argsort(distances_km(query_points, targets))[:, :3]
    assert sorted(row[:4] for row in result_df.collect()) == sorted(
        (*point, *targets[index])
        for point, indices in zip(query_points, nearest)
        for index in indices
    )


def test_nearest_neighbours_keep_ties_and_handle_fewer_than_k_targets(spark):
    query_df = make_df(spark, POINTS_SCHEMA, [(0.0, 0.0)])
    targets_df = make_df(spark, POINTS_SCHEMA, [(0.0, 1.0), (0.0, -1.0)])
    assert find_nearest_neighbours(query_df, targets_df, 1, leaf_size=1).count() == 2
    assert find_nearest_neighbours(query_df, targets_df, 5, leaf_size=1).count() == 2


def test_longitudes_180_and_minus_180_are_equidistant(spark):
    longitudes = {"a": 180.0, "b": -180.0, "c": 180.0, "d": -180.0}
    rows = [
        record(location=x, coordinates={"latitude": 1, "longitude": longitudes[x]})
        for x in longitudes
    ]
    places_df = make_df(
        spark, "places", [(1, None, 2.0, 179.3, 0), (2, None, 2.0, -179.3, 0)]
    )
    nearest_df = nearest_locations(
        places_df, make_df(spark, "measurements", as_archive_rows(rows))
    )
    assert "".join(row.location for row in sorted(nearest_df.collect())) == "abcabc"


@pytest.mark.parametrize("radius_km", [0.2, 25.0])
def test_distance_join_returns_each_pair_within_radius_once(
    spark, as_on_a_cluster, radius_km
):
    left = generate_points(3, 200)
    right = generate_points(4, 200)
    pairs_df = join_within_distance(
        make_df(spark, POINTS_SCHEMA, left),
        make_df(spark, POINTS_SCHEMA, right),
        radius_km,
        9,
    )
    expected_indices = np.argwhere(distances_km(left, right) <= radius_km)
    assert sorted(row[:4] for row in pairs_df.collect()) == sorted(
        (*left[i], *right[j]) for i, j in expected_indices
    )


def compute_histograms(spark, points, values, crowd) -> dict[tuple, list]:
    points_df = make_df(
        spark,
        f"{POINTS_SCHEMA}, value double",
        [(*x, v) for x, v in zip(points, values)],
    )
    histograms = defaultdict(list)
    for row in neighbourhood_histograms(points_df, [], 25.0, crowd).collect():
        histograms[row.latitude, row.longitude].append((row.value, row.weight))
    return histograms


def test_histograms_preserve_neighbourhood_size_and_values_near_median(spark):
    points = generate_points(9, 900)
    values = (
        np.random.default_rng(9).integers(300, size=len(points))
        + 1e3 * np.array(points)[:, 0]
    )
    histograms = compute_histograms(spark, points, values, crowd=20)
    for point, distances in zip(points, distances_km(points, points)):
        expected = np.sort(values[distances <= 25])
        actual = np.repeat(*zip(*sorted(histograms[point])))
        near_median = (
            np.abs(np.arange(len(expected)) - len(expected) / 2) <= EXACT_RANKS
        )
        assert len(actual) == len(expected)
        assert list(actual[near_median]) == list(expected[near_median])


def test_histogram_size_is_bounded_for_dense_clusters(spark):
    rng = random.Random(10)
    points = [(rng.uniform(48, 48.1), rng.uniform(11, 11.1)) for _ in range(1000)]
    histograms = compute_histograms(spark, points, map(float, range(1000)), crowd=64)
    assert {sum(weight for _, weight in bins) for bins in histograms.values()} == {1000}
    assert max(map(len, histograms.values())) <= 2 * EXACT_RANKS + 4


def test_connected_components_of_path_star_and_random_graphs(spark, as_on_a_cluster):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(300)] + [
        (-1, -node) for node in range(2, 200)
    ]
    edges += [(rng.randrange(400, 900), rng.randrange(400, 900)) for _ in range(260)]
    rng.shuffle(edges)
    component_by_node = {node: {node} for node in range(-210, 900)}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    nodes_df = make_df(spark, "node bigint", [(node,) for node in component_by_node])
    actual = defaultdict(set)
    for row in with_component(
        nodes_df, make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        actual[row.component].add(row.node)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, component_by_node.values())
    )


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a skewed dataset with many locations at one point and many more in a tight cluster."""
    rng = random.Random(6)
    dense_cluster = [
        (rng.gauss(48, 0.0004), rng.gauss(11.02, 0.0004)) for _ in range(150)
    ]
    points = generate_points(7, 300) + [(48.0, 11.0)] * 150 + dense_cluster
    rows = [
        record(
            24 * day,
            location=f"site {site_id}",
            coordinates={"latitude": latitude, "longitude": longitude},
            value=float(rng.randrange(60)),
        )
        for site_id, (latitude, longitude) in enumerate(points)
        for day in rng.sample(range(4), 2)
    ]
    places = [
        (place_id, None, *point, 10)
        for place_id, point in enumerate(generate_points(8, 200))
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(data_dir, measurements=as_archive_rows(rows), places=places)


@pytest.mark.parametrize(
    "query",
    [
        queries.nearest_locations,
        queries.place_exposure,
        queries.neighbour_deviation,
        queries.colocated_location_groups,
        queries.regional_pollution_events,
    ],
)
def test_queries_match_reference_sql_on_skewed_data(spark, crowded_dir, query):
    assert_same_rows(
        query(spark, crowded_dir).toArrow(), run_sql(get_query_sql(query), crowded_dir)
    )
