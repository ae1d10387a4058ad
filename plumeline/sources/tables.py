"""Readers for the input tables, each a Parquet file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.schemas import TABLE_SCHEMAS
from plumeline.sources.topics import FolderTopic


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_recording(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ingest runs and their page log."""
    return read_tables(spark, data_dir, "ingest_runs", "feed_pages")


def read_archive(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the archived measurements and the unit lookup table."""
    return read_tables(spark, data_dir, "measurements", "parameter_units")


def table_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Wrap a message table as a topic so that it can be read as a stream."""
    return FolderTopic(spark, table_path(data_dir, name))
