"""Synthetic text generators and DataFrame helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ke mi do lu ran ter sol vin ga pé nü".split()
FUNCTION_WORDS = "the of a in to and".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  two",
    "é\u00a0日本 😀 \x00",
    "x" * 70_000,
    "a b " * 40,
]


def prose(seed: int, count: int) -> str:
    """Generate sentences totaling `count` words. Different seeds share no long word n-grams."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if i % 3 == 1
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(count)
    ]
    separators = {0: ".\n", 10: ". ", 20: ". "}
    return "".join(
        word + separators.get(n % 30, " ") for n, word in enumerate(words, 1)
    ).strip()


def junk(seed: int, count: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, selected by `seed`."""
    words = prose(seed, count).split()
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:3] for _ in range(count // 3)),
    ][seed % 4]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, much faster to reread than one built from a list."""
    arrow_schema = to_arrow_schema(spark_schema := StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one whose name needs quoting, all set to the literal "own"."""
    return df.withColumns({name: lit("own") for name in (*names, "odd.name")})


def by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
