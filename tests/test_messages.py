"""Tests for decoding, conforming and encoding records. All payloads are synthetic."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.operators import messages, records
from plumeline.plans.topics.audit import field_census
from plumeline.schemas import MESSAGE_KEYS, RECORD_FIELDS, RECORD_SCHEMA
from tests.samples import JSON_INJECTIONS, BROKEN_PAYLOADS, as_messages, make_df, record
from tests.strategies import any_records

INVALID_JSON_PAYLOADS = [
    *BROKEN_PAYLOADS,
    b'{"value": NaN}',
    b'{"value": 1,}',
    b'{"value": 01}',
    b"{} // x",
]
INVALID_JSON_PAYLOADS += [
    b'{"location":"a"}' + suffix.encode() for suffix in JSON_INJECTIONS
]
NULL_RECORD = dict.fromkeys(RECORD_FIELDS)


def topic(spark, payloads):
    return make_df(spark, "typed_messages", as_messages(payloads))


def collect_as_dicts(df) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def test_invalid_json_payloads_decode_to_nulls(spark):
    assert collect_as_dicts(
        messages.decode_messages(topic(spark, INVALID_JSON_PAYLOADS))
    ) == [NULL_RECORD] * len(INVALID_JSON_PAYLOADS)


def test_typed_schema_nulls_only_mismatched_fields(spark):
    with_elevation = {"latitude": 1, "longitude": None, "elevation": 30}
    cases = [
        ({"value": "2.5"}, {"value": None}),
        ({"value": "+INF"}, {"value": None}),
        ({"value": ""}, {"value": None}),
        ({"value": [1]}, {"value": None}),
        ({"value": True}, {"value": None}),
        ({"value": "-Infinity"}, {"value": -math.inf}),
        ({"value": 7}, {"value": 7.0}),
        ({"location": 90210}, {"location": "90210"}),
        ({"Location": "other", "note": {"value": 1}}, {}),
        ({"date": "today"}, {"date": None}),
        ({"coordinates": {}}, {"coordinates": {}}),
        ({"coordinates": [1, 2]}, {"coordinates": None}),
        ({"coordinates": {"latitude": "1.5", "longitude": 2}}, {"coordinates": None}),
        ({"coordinates": with_elevation}, {"coordinates": with_elevation}),
    ]
    decoded_df = messages.decode_messages(
        topic(spark, [record(**fields) for fields, _ in cases])
    )
    assert decoded_df.columns == list(RECORD_FIELDS)
    assert collect_as_dicts(decoded_df) == [record(**expected) for _, expected in cases]


def test_keep_corrupt_preserves_raw_text_of_corrupt_messages(spark):
    text_df = messages.payload_to_text(topic(spark, [b"{}", b'{"value": "2"}', b"{"]))
    decoded_df = messages.measurement_decode(text_df, keep_corrupt=True)
    assert [row.json.corrupt for row in decoded_df.collect()] == [
        None,
        '{"value": "2"}',
        "{",
    ]


def test_loose_schema_keeps_values_as_strings_in_single_struct(spark):
    payloads = [
        record(value="n/a"),
        record(value=12.5, coordinates={"latitude": "NaN"}),
    ]
    decoded_df = messages.measurement_decode_loose(
        messages.payload_to_text(topic(spark, payloads))
    )
    assert collect_as_dicts(decoded_df) == [
        {"measurement_data": record(value="n/a")},
        {"measurement_data": record(value="12.5", coordinates=None)},
    ]


def test_flatten_rejects_struct_with_missing_record_fields(spark):
    with pytest.raises(ValueError, match="lacks parameter"):
        messages.measurement_flatten(
            spark.sql("SELECT named_struct('location', 'A') AS json")
        )


@pytest.mark.parametrize("missing_value", [0.0, None])
def test_conform_casts_numeric_strings_and_rejects_invalid_values(spark, missing_value):
    accepted = {"value_defaulted": False, "rejected": False}
    defaulted = {
        **accepted,
        "value": missing_value,
        "value_defaulted": missing_value is not None,
    }
    rejected = {**NULL_RECORD, "value_defaulted": None, "rejected": True}
    cases = [
        (record(value="2.5", sourceName="dropped"), {**record(value=2.5), **accepted}),
        (
            record(coordinates={"latitude": "1.5", "longitude": 2.5}),
            {**record(), **accepted},
        ),
        (record(value=-999), {**record(value=-999.0), **accepted}),
        (record(value=None), {**record(), **defaulted}),
        ({}, {**NULL_RECORD, **defaulted}),
        (record(value="12,5"), rejected),
        (record(coordinates={"latitude": "north"}), rejected),
        (record(date="today"), rejected),
        *((payload, rejected) for payload in INVALID_JSON_PAYLOADS),
    ]
    text_df = messages.payload_to_text(
        topic(spark, [payload for payload, _ in cases]), "record"
    )
    conformed_df = records.measurement_conform(text_df, missing_value=missing_value)
    assert collect_as_dicts(conformed_df) == [expected for _, expected in cases]


@settings(max_examples=10, deadline=None, database=None)
@given(rows=st.lists(any_records, min_size=5, max_size=20))
def test_encode_decode_round_trip(spark, rows):
    encoded_df = messages.measurement_encode(make_df(spark, RECORD_SCHEMA, rows))
    assert collect_as_dicts(messages.decode_messages(encoded_df)) == rows
    for message in encoded_df.collect():
        assert message.key is None
        assert tuple(json.loads(message.value)) == MESSAGE_KEYS


def test_trailing_window_truncates_start_to_second_and_has_no_upper_bound(spark):
    included = [
        "2024-01-30T23:00:00Z",
        "2024-01-31T05:00:00+05:30",
        "2024-02-01T00:00:00Z",
    ]
    excluded = ["2024-01-30T22:59:59.999Z", "2024-01-31T00:00:00", None]
    df = make_df(
        spark,
        RECORD_SCHEMA,
        [record(date={"utc": timestamp}) for timestamp in included + excluded],
    )
    recent_df = records.trailing_window_filter(
        df, datetime(2024, 1, 31, 0, 0, 0, 900_000, UTC)
    )
    assert [row.date["utc"] for row in recent_df.collect()] == included


def test_geo_filter_requires_both_coordinates_without_range_check(spark):
    complete = [
        {"latitude": 0.0, "longitude": 0.0},
        {"latitude": 99.0, "longitude": 999.0},
    ]
    incomplete = [None, {}, {"latitude": 1.0}, {"latitude": 1.0, "longitude": None}]
    df = make_df(
        spark,
        RECORD_SCHEMA,
        [record(coordinates=coords) for coords in complete + incomplete],
    )
    assert [row.coordinates for row in records.geo_filter(df).collect()] == complete


def test_labels_use_six_decimals_and_render_nulls_as_text(spark):
    formatted_values = {
        0.0078125: "0.007813",
        -1.0000005: "-1.000001",
        1e21: "1000000000000000000000.000000",
        math.nan: "NaN",
        -math.inf: "-Infinity",
        None: "null",
    }
    df = make_df(
        spark,
        RECORD_SCHEMA,
        [record(value=x, city=None, unit="%") for x in formatted_values],
    )
    assert [row.label for row in records.measurement_label(df).collect()] == [
        f"Measurement: Param=pm25, Value={text} % at A, null, XA."
        for text in formatted_values.values()
    ]


def test_field_census_distinguishes_types_and_uses_last_value_of_duplicate_keys(spark):
    payloads = [
        rb'{"a": 1, "a": "1", "\u0062": {"x": 1, "x": 2}, "": null}',
        rb'{"a": "true", "b": "{\"x\": \\\"", "B": [], "c": false, "d": 1e999}',
        b'{"a": "' + rb"\"long\" " * 5000 + b'"}',
        *INVALID_JSON_PAYLOADS,
    ]
    field_counts_df = field_census(topic(spark, payloads)).select(
        "field", "json_type", "messages"
    )
    assert sorted(field_counts_df.collect()) == [
        ("", "null", 1),
        ("B", "array", 1),
        ("a", "string", 3),
        ("b", "object", 1),
        ("b", "string", 1),
        ("c", "boolean", 1),
        ("d", "number", 1),
    ]
