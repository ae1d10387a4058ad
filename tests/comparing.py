"""Helpers to compute reference results with DuckDB or by brute force, and compare against them."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from plumeline.sql import with_shared_ctes


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: Path | str) -> list[dict]:
    """Run a SQL statement that may reference the shared CTEs and return its rows as dicts."""
    return run_sql(with_shared_ctes(statement), data_dir).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual_table = _normalize_table(actual)
    expected_table = _normalize_table(expected)
    assert list(zip(actual_table.column_names, actual_table.schema.types)) == list(
        zip(expected_table.column_names, expected_table.schema.types)
    )
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected_table)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def distances_km(coords_a, coords_b) -> np.ndarray:
    """Compute pairwise great-circle distances between coordinates using cross and dot products."""

    def to_unit_vectors(coords) -> np.ndarray:
        lat, lon = np.radians(coords).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    a = to_unit_vectors(coords_a)
    b = to_unit_vectors(coords_b)
    return 6371 * np.arctan2(np.linalg.norm(np.cross(a[:, None], b), axis=2), a @ b.T)


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
