"""Export archived measurements to a topic or to CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    regexp_replace,
    substring,
    when,
    xxhash64,
)

from plumeline.operators.messages import measurement_encode
from plumeline.operators.records import flatten_maps
from plumeline.sources.topics import Topic

CSV_SCHEMA = (
    "row_id bigint, location string, parameter string, date_utc string, date_local string, "
    "latitude double, longitude double, unit string, country string, city string, value double"
)

# Escape quotes by doubling them, preserve whitespace, and format non-finite numbers as in messages.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
_PARTITION_COLUMN = "country_folder"


def replay_archive(measurements: DataFrame, topic: Topic) -> None:
    """Publish every archived row as a typed message, including duplicates and invalid rows."""
    topic.publish(measurement_encode(measurements))


def write_country_csv(
    measurements: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write flattened rows as CSV to the new directory `path`, partitioned by country.

    Nulls are written as empty fields and empty strings as `""`. Multiline CSV files are not
    splittable, so large partitions are written by multiple tasks into files of bounded size.
    """
    df = (
        flatten_maps(measurements)
        .drop("received_at")
        .withColumn(_PARTITION_COLUMN, _country_partition_value())
    )
    writer = df.hint("rebalance", _PARTITION_COLUMN).write.partitionBy(
        _PARTITION_COLUMN
    )
    writer.options(maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS).csv(path)


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_country_csv`, preserving every field value."""
    # Spark reads any string equal to `nullValue` as null. Use a sentinel that never occurs in the
    # data, so that only unquoted empty fields become null.
    reader = spark.read.options(
        multiLine=True, nullValue=uuid.uuid4().hex, **_CSV_OPTIONS
    )
    return reader.schema(CSV_SCHEMA).option("recursiveFileLookup", True).csv(path)


def _country_partition_value() -> Column:
    """Return country codes as is; make other strings path-safe and add a hash for uniqueness."""
    country = col("country")
    safe_prefix = substring(regexp_replace(country, "[^A-Za-z0-9]", "_"), 1, 24)
    return (
        when(country.isNull(), "unknown")
        .when(country.rlike(r"^[A-Z]{2,3}\z"), country)
        .otherwise(concat_ws("-", safe_prefix, F.hex(xxhash64(country))))
    )
