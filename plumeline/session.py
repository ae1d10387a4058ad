"""SparkSession builders, and helpers for partition sizing and temporary config overrides."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"
# Target rows per task, sized so that sorting and grouping fit in a few hundred MB.
TASK_ROWS = 250_000

JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Page bodies reach 4 MB, and by default a scan holds 4,096 rows in memory at a time.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Streaming and iterative jobs rerun the same plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows planning down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def job_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the job defaults, using the master set by `spark-submit`."""
    builder = SparkSession.builder.appName("plumeline")
    return builder.config(map={**JOB_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    defaults = {
        "spark.master": f"local[{cores}]",
        SHUFFLE_PARTITIONS: str(cores),
        "spark.sql.session.timeZone": "UTC",
        # A megabyte of compressed JSON takes seconds to process, so split even small inputs.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
    return job_session({**defaults, **(settings or {})})


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive execution cannot coalesce partitions.

    Uses the session's setting. If that is unset in local mode, uses one partition per core.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and is_single_machine(spark):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def estimate_partition_count(spark: SparkSession, total: int, each: int) -> int:
    """Estimate partitions for `total` items at `each` per task, at least `shuffle_partitions`."""
    return max(shuffle_partitions(spark), math.ceil(total / each))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks from the row count of `df`, which should be cheap to count."""
    return estimate_partition_count(df.sparkSession, df.count(), TASK_ROWS)


@contextmanager
def tasks_sized_for(df: DataFrame) -> Iterator[None]:
    """Temporarily raise scan and shuffle parallelism to suit the row count of `df`.

    Spark splits files by compressed size, but rows take tens of times more memory during a sort.
    A scan cannot be split below a row group, and small shuffle partitions are still coalesced.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / TASK_ROWS)
    settings = {}
    if n_tasks > int(
        spark.conf.get(_SCAN_PARTITIONS, None) or spark.sparkContext.defaultParallelism
    ):
        # Spark treats `openCostInBytes` as the minimum split size, so lower it too.
        settings |= {
            _SCAN_PARTITIONS: str(n_tasks),
            "spark.sql.files.openCostInBytes": "4k",
        }
    if n_tasks > int(spark.conf.get(SHUFFLE_PARTITIONS)):
        settings[SHUFFLE_PARTITIONS] = str(n_tasks)
    with overridden(spark, settings):
        yield


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
