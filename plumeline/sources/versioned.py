"""Versioned Parquet tables with atomic overwrite, append and merge.

Overwriting Parquet in place loses data when a job fails midway, and does not record whether a
micro-batch was already applied. Instead, every change is written to a new directory and committed
by a small version file that lists the directories making up the table:

    data/write=v3-9f2c/reading_day=2024-01-27/part-*.parquet
    _versions/0000000003.json

A change is not visible until its version file exists. A table supports only one writer at a
time.

An append writes only its own rows. A partition's newest directories are compacted into one when
the result is at least twice the size of the largest input. Both the directory count and the write
amplification therefore grow logarithmically with the number of appends.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from plumeline.sources.files import SharedPath
from plumeline.workspace import cached

Partition = date | int | str | None

# How many superseded versions stay readable, for readers that started before a commit.
_RETAINED_VERSIONS = 10
_MIN_FOLDERS_TO_COMPACT = 8
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """The identifier of a stream's micro-batch. A table applies each at most once."""

    stream: str
    number: int


class _Version(NamedTuple):
    number: int = 0
    schema: dict | None = None
    folders: tuple[str, ...] = ()
    batches: dict[str, int] | None = None
    is_combined: bool = False


class VersionedTable:
    """A versioned Parquet table, optionally partitioned by one date or integer column.

    `sort_by` orders the rows within a partition's files to improve compression and data skipping.

    With `combine`, appended rows are partial results, such as the sums of one micro-batch. The
    function reduces the rows of whole partitions, and is applied on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._partition_by = partition_by
        self._sort_by = sort_by
        self._combine = combine
        self._written_here: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().schema is not None

    def version(self) -> int:
        """Return the current version number, which increases with every commit."""
        return self._current().number

    def next_batch(self, stream: str) -> Batch:
        """Return the stream's next uncommitted micro-batch."""
        return Batch(stream, (self._current().batches or {}).get(stream, -1) + 1)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch < self.next_batch(batch.stream)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Version(), schema, ())

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current version, optionally limited to the given partitions."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"there is no table at {self._root}")
        if version.is_combined and self._combine is None:
            raise ValueError(
                f"the rows at {self._root} are parts; open it with its `combine`"
            )
        folders = (
            version.folders
            if partitions is None
            else self._folders_of(version, partitions)
        )
        return self._rows(StructType.fromJson(version.schema), folders)

    def superseded_folders(self) -> list[str]:
        """List directories the current version does not reference, for the table owner to delete.

        A writer deletes only its own output, so directories from earlier jobs accumulate.
        """
        active_folders = set(self._current().folders)
        write_dirs = (self._root / "data").names()
        folders = (
            folder
            for write_dir in write_dirs
            for folder in self._folders_in(f"data/{write_dir}")
        )
        return [
            str(self._root / folder)
            for folder in folders
            if folder not in active_folders
        ]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in `df` (dates or bucket numbers) as strings."""
        values = df.select(self._partition_by).distinct()
        return [row[0] for row in values.select(values[0].cast("string")).collect()]

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, then compact any eligible directories."""
        self.replace(
            self._combine(df) if self._combine else df, partitions=(), batch=batch
        )
        current = self._current()
        to_compact = [
            folder
            for group in _group_by_partition(current.folders)
            for folder in self._pile_among(group)
        ]
        if to_compact:
            rows = self._rows(df.schema, to_compact)
            new_folders = self._write(
                rows if self._partition_by else rows.hint("rebalance"), current
            )
            self._commit(
                current,
                df.schema,
                (*_exclude_folders(current.folders, to_compact), *new_folders),
            )

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Partition] | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with `df`."""
        current = self._current()
        replaced = (
            current.folders
            if partitions is None
            else self._folders_of(current, partitions)
        )
        folders = (
            *_exclude_folders(current.folders, replaced),
            *self._write(df, current),
        )
        self._commit(current, df.schema, folders, batch)

    def refresh(self, df: DataFrame) -> None:
        """Overwrite a partitioned table, reusing the existing files of unchanged partitions."""
        current = self._current()
        if not current.folders or self.read().dtypes != df.dtypes:
            self.replace(df)
            return
        new_folders = self._write(df, current)
        old_digests, new_digests = (
            self._digests(self._rows(df.schema, x))
            for x in (current.folders, new_folders)
        )
        unchanged = self.partitions_of(old_digests.intersect(new_digests))
        redundant = self._folders_of(current._replace(folders=new_folders), unchanged)
        self._commit(
            current,
            df.schema,
            (
                *self._folders_of(current, unchanged),
                *_exclude_folders(new_folders, redundant),
            ),
        )
        self._remove_own(set(redundant))

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Merge `changes` into a partitioned table, rewriting only the affected partitions.

        `changes` must have the table's columns. `combine` receives the union of `changes` and the
        existing rows of those partitions, and returns the rows to store.
        """
        if not self._current().folders:
            self.replace(combine(changes), batch=batch)
            return
        with cached(changes):
            if affected := self.partitions_of(changes):
                self.replace(
                    combine(self.read(affected).unionByName(changes)), affected, batch
                )

    def _current(self) -> _Version:
        version_files = [
            name
            for name in (self._root / "_versions").names()
            if name.endswith(".json")
        ]
        if not version_files:
            return _Version()
        return _Version(
            **json.loads((self._root / "_versions" / version_files[-1]).read_text())
        )

    def _folders_of(
        self, version: _Version, partitions: Iterable[Partition]
    ) -> list[str]:
        values = (_NULL_PARTITION if value is None else value for value in partitions)
        partition_dirs = {f"{self._partition_by}={value}" for value in values}
        return [
            folder
            for folder in version.folders
            if folder.rpartition("/")[2] in partition_dirs
        ]

    def _folders_in(self, write_dir: str) -> list[str]:
        names = [name for name in (self._root / write_dir).names() if "=" in name]
        return (
            [f"{write_dir}/{name}" for name in names]
            if names or self._partition_by
            else [write_dir]
        )

    def _rows(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_columns = (
                lit(None)
                .cast(field.dataType)
                .alias(field.name, metadata=field.metadata)
                for field in schema
            )
            return self._spark.range(0).select(*null_columns)
        reader = self._spark.read.schema(schema).option(
            "basePath", str(self._root / "data")
        )
        df = reader.parquet(*(str(self._root / folder) for folder in folders)).select(
            *schema.names
        )
        if self._combine and len(_group_by_partition(folders)) < len(folders):
            return self._combine(df).select(*schema.names)
        return df

    def _digests(self, df: DataFrame) -> DataFrame:
        row_json = to_json(
            struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
        )
        return df.groupBy(self._partition_by).agg(
            F.sum(xxhash64(row_json).cast("decimal(38)"))
        )

    def _pile_among(self, folders: Sequence[str]) -> Sequence[str]:
        """Select directories to compact: the longest suffix where none exceeds half its size."""
        starts = range(len(folders) - _MIN_FOLDERS_TO_COMPACT + 1)
        sizes = [(self._root / folder).size() for folder in folders if starts]
        return next(
            (folders[i:] for i in starts if 2 * max(sizes[i:]) <= sum(sizes[i:])), ()
        )

    def _write(self, df: DataFrame, current: _Version) -> list[str]:
        write_dir = f"data/write=v{current.number + 1}-{uuid.uuid4().hex[:12]}"
        if self._partition_by is None:
            df.write.parquet(str(self._root / write_dir))
        else:
            # Rebalancing splits large partitions across tasks and coalesces small ones.
            rebalanced_df = df.hint("rebalance", self._partition_by)
            sorted_df = rebalanced_df.sortWithinPartitions(
                self._partition_by, *self._sort_by
            )
            sorted_df.write.partitionBy(self._partition_by).parquet(
                str(self._root / write_dir)
            )
        new_folders = self._folders_in(write_dir)
        self._written_here.update(new_folders)
        return new_folders

    def _commit(
        self,
        current: _Version,
        schema: StructType,
        folders: tuple,
        batch: Batch | None = None,
    ) -> None:
        batches = {
            **(current.batches or {}),
            **({batch.stream: batch.number} if batch else {}),
        }
        new_version = _Version(
            current.number + 1,
            schema.jsonValue(),
            folders,
            batches,
            bool(self._combine),
        )
        (self._root / _version_file(new_version)).create(
            json.dumps(new_version._asdict())
        )
        self._written_here.add(_version_file(new_version))
        self._superseded.append(
            {_version_file(current), *current.folders} - set(new_version.folders)
        )
        if len(self._superseded) > _RETAINED_VERSIONS:
            self._remove_own(self._superseded.popleft())

    def _remove_own(self, paths: set[str]) -> None:
        """Delete the given paths if this instance wrote them, leaving earlier runs' output intact."""
        for path in paths & self._written_here:
            self._written_here.remove(path)
            write_dir = "/".join(path.split("/")[:2])
            still_in_use = any(
                other.startswith(write_dir) for other in self._written_here
            )
            (self._root / (path if still_in_use else write_dir)).remove()


def _version_file(version: _Version) -> str:
    return f"_versions/{version.number:010d}.json"


def _group_by_partition(folders: Iterable[str]) -> list[list[str]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[tuple(folder.split("/")[2:])].append(folder)
    return list(groups.values())


def _exclude_folders(folders: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_set = set(excluded)
    return [folder for folder in folders if folder not in excluded_set]
