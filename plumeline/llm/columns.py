"""Text column expressions and helpers for adding derived columns to any DataFrame."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_count,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plumeline.llm.words import NOT_SPACE, Texts, slice_by_bytes
from plumeline.operators.frames import with_once
from plumeline.workspace import ship_package


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return regexp_count(null_to_empty(text), lit(f"{NOT_SPACE}+")).cast("long")


def row_key() -> Column:
    """Build a short, non-null string key from `doc_id` and a hash of `text`."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_text_fields(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Mapping[str, Sequence]],
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to `text` in batches of about 1 MB.

    `compute` receives a `Texts` batch and an Arrow array for each of `extra_cols`. No other columns
    are sent to Python workers, and downstream filters do not re-evaluate the UDF.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_fields = to_arrow_type(output_schema).fields

    def compute_batch(*batch: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in slice_by_bytes(batch[0]):
            texts, *extra_arrays = (column[row_slice] for column in batch)
            values = compute(Texts(texts.to_pylist()), *extra_arrays)
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    temp_col = unique_column_name(df, "fields")
    udf_result = arrow_udf(compute_batch, output_schema)(
        col("text").cast("binary"), *extra_cols
    )
    output_cols = {name: col(temp_col)[name] for name in output_schema.names}
    return with_once(df, temp_col, udf_result).withColumns(output_cols).drop(temp_col)
