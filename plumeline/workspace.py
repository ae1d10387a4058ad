"""What must outlive any executor is kept in one shared folder: `spark.checkpoint.dir`."""

from __future__ import annotations

import atexit
import functools
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plumeline.session import is_single_machine
from plumeline.sources.files import SharedPath

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    Only a single-machine session may leave it unset, in which case a temporary directory is used.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _temporary_folder()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory, without creating it."""
    path = f"{shared_folder(spark)}/plumeline-{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch directories allocated inside a `with` block when it exits.

    DataFrames read those directories lazily, so they must be consumed inside the block.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_folders.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_paths:
            SharedPath(spark, path).remove()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, truncating its lineage so that all later uses see the same rows."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint_df`, but as Parquet so Spark gets accurate size statistics.

    Iterative algorithms need this: a checkpoint inherits its plan's size estimate, and joins
    multiply it on every iteration until computing it takes longer than processing the data.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lost blocks are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{shared_folder(spark)}/plumeline-{uuid.uuid4().hex}.zip"
        SharedPath(spark, path).create(buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


@functools.cache
def _temporary_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="plumeline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
