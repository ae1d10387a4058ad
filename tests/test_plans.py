"""Tests for physical plan properties that affect scalability."""

from __future__ import annotations

import re

import pytest

from plumeline.catalog import QUERIES
from plumeline.operators import pages
from plumeline.sources.tables import read_recording

PARSING_QUERIES = [
    "recent_geolocated_measurements",
    "measurement_decode",
    "measurement_decode_loose",
    "measurement_conform",
    "quarantine_repair",
]
ARCHIVE_QUERIES = [
    "geo_filter",
    "measurement_encode",
    "measurement_label",
    "unit_normalization",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", PARSING_QUERIES + ARCHIVE_QUERIES)
def test_row_level_queries_have_no_shuffles_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 0
    assert not re.search("Python|Pandas|Arrow", plan)


@pytest.mark.parametrize(
    "name", [*PARSING_QUERIES, "topic_reconciliation", "raw_field_census"]
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


def test_fetch_counts_does_not_shuffle_response_bodies(plan_of):
    (shuffle_input,) = re.findall(r"\) Exchange\nInput.*", plan_of("fetch_counts"))
    assert "body" not in shuffle_input


def test_decoding_pages_shuffles_response_bodies_once(spark, sample_dir, capsys):
    pages.decode_latest_pages(read_recording(spark, sample_dir)[1]).explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput(.*)\nArguments(.*)", capsys.readouterr().out
    )
    # When attempts are deduplicated, the body is shuffled inside the max aggregation buffer.
    (partitioning,) = [
        arguments
        for columns, arguments in exchanges
        if re.search("body#|max#", columns)
    ]
    assert re.search(r"hashpartitioning\(run_id#\w+, page#", partitioning)


def test_duplicate_readings_are_partially_aggregated_before_shuffle(plan_of):
    plan = plan_of("hourly_pollutant_table")
    assert plan.index("partial_max(") < plan.index(") Exchange")
    assert count_shuffles(plan) == 2


def test_filters_and_projections_are_pushed_down_to_scan(plan_of):
    plan = plan_of("ozone_daily_max_8h")
    assert re.search(
        r"measurements.parquet\]\nPushedFilters:.*EqualTo\(parameter,o3\)", plan
    )
    assert not re.search("ReadSchema.*(coordinates|city)", plan)


@pytest.mark.parametrize("name", ["most_polluted_cities", "stratified_audit_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["nearest_locations", "place_exposure", "daily_pollution_index"]
)
def test_distance_and_range_lookups_use_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(name))
