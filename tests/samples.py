"""Small test tables. All data, including the corrupted payloads, is synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumeline.schemas import TABLE_SCHEMAS

START = datetime(2024, 1, 24, tzinfo=UTC)
UGM3 = "µg/m³"

UNITS = [
    ("pm25", UGM3, 1.0, 50.01, 25.01),
    ("pm10", UGM3, 1.0, 90.01, 50.01),
    ("no2", UGM3, 1.0, None, None),
    ("so2", UGM3, 1.0, None, None),
    ("co", UGM3, 1.0, None, None),
    ("o3", UGM3, 1.0, 120.01, None),
    ("o3", "ppb", 2.0, 60.01, 40.01),
]
BANDS = [
    ("pm25", 0.0, 0.0, 2.0, "clear"),
    ("pm25", 25.003, 50.0, 1.0, "hazy"),
    ("pm10", 0.0, 0.0, 1.1, "clear"),
    ("o3", 70.003, 20.0, 0.5, "fair"),
]

BROKEN_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"17",
    b"plain text",
    b'[{"location": "A"}]',
    b'{"location": "A", "value": 1',
    b'{"location": "A"} trailing',
    b'{"location": "A"}{"location": "B"}',
    b'{"location": "A"},{"location": "B"}',
    b'{"location": "A"}]',
    b"{'location': 'A'}",
    b'{"location": "\xff\xfe"}',
]

# Payload suffixes that try to break out of a parser's enclosing JSON wrapper.
JSON_INJECTIONS = [
    '],"x":[',
    '],"frame_end":true}',
    "]}",
    ',{"x":[',
    '],"frame_items":[{}',
    ",{}]}",
]

# Coordinate edge cases: antimeridian, pole, co-located stations, chained neighbours and (0, 0).
STATIONS = {
    "Date Line West": (10.0, 179.9995),
    "Date Line East": (10.0, -179.9995),
    "date line east": (10.0, -179.9995),
    "Date Line Far": (10.07, -179.93),
    ' Quay, "Old"\n': (10.11, 179.9),
    "Pole A": (89.9995, 10.0),
    "Pole B": (89.9993, -170.0),
    "Chain 3": (-33.0, 20.0),
    "Chain 1": (-33.0015, 20.0),
    "Chain 2": (-33.003, 20.0),
    "测站": (-33.02, 20.03),
    "Nowhere": (0.0, 0.0),
    "": (95.0, 20.0),
}

_FIELD_EDGE_CASES = [
    {"location": None},
    {"parameter": None},
    {"parameter": "PM25"},
    {"unit": None},
    {"unit": "unknown"},
    {"country": None},
    {"country": ""},
    {"country": "a/b=c"},
    {"city": None},
    {"city": ""},
    {"city": "N/A"},
    {"date": None},
    {"date": {}},
    {"date": {"utc": "2024-02-30T10:00:00Z", "local": None}},
    {"date": {"utc": "2024-01-25T10:00:00", "local": "2024-01-25T10:00:00Z"}},
    {"date": {"utc": "2024-01-25T10:00:00.25Z", "local": "n/a"}},
    {"date": {"utc": "2024-02-02T10:00:00Z", "local": "2024-02-02T10:00:00+01:00"}},
    {"coordinates": None},
    {"coordinates": {}},
    {"coordinates": {"latitude": 1.0}},
    {"coordinates": {"latitude": 1.0, "longitude": None}},
    {"coordinates": {"latitude": 1.0, "longitude": 200.0, "elevation": 3.0}},
    {"value": None},
    {"value": -999.0},
    {"value": 0.0},
    {"value": 4000.5},
]
_JSON_EDGE_CASES = [
    {"location": 90210},
    {"value": "2.5"},
    {"value": "n/a"},
    {"value": "NaN"},
    {"value": 7},
    {"value": True},
    {"date": "yesterday"},
    {"coordinates": [1, 2]},
    {"coordinates": {"latitude": "1.5", "longitude": 2.5}},
    {"coordinates": {"latitude": "1.5", "longitude": 2.5}, "value": "3"},
    {"coordinates": {"latitude": "north", "longitude": 2.5}},
    {"City": "Wrong Case", "note": {"deep": [1, "{"]}},
    {
        "attribution": [
            {"name": "Ré"},
            {"name": "Ré"},
            {"name": 4},
            "x",
            None,
            {"name": "B"},
        ]
    },
    {"attribution": {"name": "Not A List"}},
]


def at(hours: float) -> datetime:
    """Return the timestamp `hours` after `START`."""
    return START + timedelta(hours=hours)


def record(hours: float = 0, **fields) -> dict:
    """Build a complete, valid record measured `hours` after `START`, with `fields` as overrides."""
    ts = at(hours)
    local_ts = ts.astimezone(timezone(timedelta(hours=5, minutes=30)))
    return {
        "location": "A",
        "parameter": "pm25",
        "date": {
            "utc": ts.isoformat().replace("+00:00", "Z"),
            "local": local_ts.isoformat(),
        },
        "value": 10.5,
        "unit": UGM3,
        "coordinates": {"latitude": 1.5, "longitude": 2.5},
        "country": "XA",
        "city": "Town",
        **fields,
    }


def page_body(records: list, found) -> str:
    """Build the JSON response body for a feed page."""
    return json.dumps({"meta": {"found": found}, "results": records})


def as_archive_rows(records: Iterable[dict]) -> list[dict]:
    """Convert records to archive rows, assigning row IDs in input order."""
    return [
        {"row_id": i, "received_at": at(500), **row} for i, row in enumerate(records)
    ]


def as_messages(payloads: Iterable[dict | bytes | None]) -> list[tuple]:
    """Convert payloads to messages in a single partition, assigning offsets in input order."""
    return [
        (0, offset, at(500), None, _encode_payload(x))
        for offset, x in enumerate(payloads)
    ]


def to_arrow(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows using `to_arrow`."""
    return spark.createDataFrame(to_arrow(schema, rows))


def write_tables(data_dir: Path, **tables: list) -> Path:
    """Write all tables as Parquet. Omitted tables are empty, except for the two lookup tables."""
    tables = {"parameter_units": UNITS, "index_bands": BANDS, **tables}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the input tables with far more invalid records and edge cases than real data."""
    rng = random.Random(seed)
    runs, pages = _make_edge_case_feed(rng)
    places = [
        (10.02, 180.0),
        (10.02, -180.0),
        (90.0, 0.0),
        (-90.0, 5.0),
        (0.0, 0.0),
        (-33.1, 20.1),
    ]
    places += [(-33.1, 20.1), (None, 3.0), (91.0, 0.0), (math.nan, 1.0), (45.0, -100.0)]
    return {
        "measurements": _make_edge_case_archive(rng),
        "typed_messages": _make_edge_case_topic(rng),
        "raw_messages": _make_edge_case_topic(rng),
        "ingest_runs": runs,
        "feed_pages": pages,
        "places": [
            (i, None, *coords, rng.choice([None, 0, 500]))
            for i, coords in enumerate(places)
        ],
    }


def _encode_payload(payload: dict | bytes | None) -> bytes | None:
    return json.dumps(payload).encode() if isinstance(payload, dict) else payload


def _make_edge_case_archive(rng: random.Random) -> list[dict]:
    edge_cases = [
        *_FIELD_EDGE_CASES,
        {"value": math.nan},
        {"value": math.inf},
        {"value": -math.inf},
    ]
    rows = []
    for station_index, (location, coords) in enumerate(STATIONS.items()):
        station = {
            "location": location,
            "coordinates": dict(zip(("latitude", "longitude"), coords)),
            "country": f"X{'AB'[station_index % 2]}",
            "city": f"Town {station_index // 4}",
        }
        for parameter, unit in (("pm25", UGM3), ("pm10", UGM3), ("o3", "ppb"))[
            : 1 + station_index % 3
        ]:
            hours, value = 0.0, 30.0
            while (
                hours := hours + rng.choice([0.25, 0.5, 1, 1, 1] * 8 + [2, 3, 4, 6])
            ) < 96:
                if not 30 < hours < 40 and rng.random() < 0.7:
                    value = round(abs(value + rng.gauss(0, 9) + (38 - value) / 8), 1)
                row = record(
                    hours, parameter=parameter, unit=unit, value=value, **station
                )
                for _ in range(rng.choice([1] * 8 + [2, 4])):
                    row = {
                        **row,
                        "received_at": at(hours + rng.choice([0.1, 0.1, 2, 50])),
                    }
                    rows.append(
                        {**row, **rng.choice(edge_cases)} if rng.random() < 0.1 else row
                    )
                    equivalent_date = {
                        "utc": row["date"]["local"],
                        "local": row["date"]["local"],
                    }
                    row = {
                        **row,
                        "date": equivalent_date,
                        "value": value + rng.choice([0, 0, 1]),
                    }
    rng.shuffle(rows)
    return [{**row, "row_id": (i - 100) * 2**33} for i, row in enumerate(rows)]


def _make_edge_case_record(rng: random.Random, hours: float) -> dict:
    fields = {
        "location": rng.choice(list(STATIONS)[:5]),
        "parameter": rng.choice(["pm25", "pm10"]),
        "value": rng.choice([12.5, 60.25, 95.0]),
    }
    edge_case = (
        rng.choice(_FIELD_EDGE_CASES + _JSON_EDGE_CASES) if rng.random() < 0.3 else {}
    )
    return {**record(hours, **fields), **edge_case} if rng.random() < 0.99 else {}


def _make_edge_case_topic(rng: random.Random) -> list[tuple]:
    rows = []
    for partition, offset in ((0, 0), (1, 2**18 - 150), (7, 2**40)):
        broken_payloads = list(BROKEN_PAYLOADS)
        for step in range(330):
            hours = 88 + step // 4
            offset += rng.choice([1] * 30 + [2, 2**19])
            payload = _make_edge_case_record(
                rng, hours - rng.choice([0] * 8 + [1, 2, 30])
            )
            if broken_payloads and step % 20 == 3:
                payload = broken_payloads.pop()
            rows.append(
                (
                    partition,
                    offset,
                    at(hours + rng.random() * 2),
                    None,
                    _encode_payload(payload),
                )
            )
    rng.shuffle(rows)
    return rows


def _make_edge_case_feed(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    runs, pages = [], []
    for run_id in range(60):
        hours = 100 + rng.randrange(40) / 2
        limit = rng.choice([4, 4, 4, 6, None, 0, -1])
        found = rng.choice([0, 8, 9, 13, 17, -3])
        profile = rng.choice(["typed", "raw"])
        as_of = at(hours) + timedelta(seconds=rng.choice([0, 0.9]))
        if run_id != 7:
            planned_total = rng.choice([found, None, 25_000])
            endpoint = f"https://feed{run_id % 2}.example"
            runs.append((run_id, endpoint, profile, as_of, limit, planned_total))
        for page in rng.sample(range(7), 6):
            for attempt in rng.sample([1, 2, 3], rng.choice([1, 1, 2])):
                results = [
                    _make_edge_case_record(rng, hours - rng.randrange(4) / 2)
                    for _ in range(4)
                ]
                non_object_results = [None, 17, "17", [], json.dumps(record(hours))]
                results += rng.sample(non_object_results, rng.choice([0, 0, 0, 1, 2]))
                total = rng.choice(
                    [found] * 9 + [str(found), found + 1, ">9", None, 2.5]
                )
                body = page_body(results, total)
                malformed_bodies = [
                    None,
                    "",
                    "<html>",
                    body[:-9],
                    f"{body} x",
                    page_body(None, found),
                ]
                malformed_bodies += [
                    page_body([], found),
                    '{"meta": 3, "results": [{}]}',
                ]
                body = rng.choice(malformed_bodies) if rng.random() < 0.15 else body
                status = rng.choice([200] * 20 + [206, 206, 404, 429, 500, None])
                row = (
                    run_id,
                    page,
                    attempt,
                    as_of + timedelta(minutes=7 * page),
                    status,
                    body,
                )
                pages += [row] * rng.choice([1] * 9 + [3])
    rng.shuffle(pages)
    return runs, pages
