"""Topics: append-only message logs backed by Kafka or a directory of Parquet files.

Both backends return `partition_id, msg_offset, sent_at, key, value, origin`. To publish, pass `key`
and `value`, and optionally `origin`: the run, page and position that a record came from.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from plumeline.functions.times import to_timestamp_column, to_utc
from plumeline.operators.joins import prepare_lookup, materialise_lookup
from plumeline.schemas import MESSAGE_SCHEMA, ORIGIN_TYPE
from plumeline.sources.files import SharedPath
from plumeline.sources.versioned import VersionedTable

# Where a new subscriber starts: the earliest offsets, the latest offsets, or a timestamp.
StartingOffsets = Literal["earliest", "latest"] | datetime

# Kafka producer defaults: wait for all replicas, and batch sends in a 32 MiB buffer.
PRODUCER_SETTINGS = {
    "kafka.acks": "all",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1",
    "kafka.buffer.memory": "33554432",
}

_TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, origin {ORIGIN_TYPE}"
_STREAM_LOG = "_spark_metadata"
_ROW_NUMBER_MASK = (1 << 33) - 1


class Topic(Protocol):
    """The interface that jobs use to read from and write to a topic."""

    spark: SparkSession

    def create(self) -> None:
        """Ensure that the topic can be subscribed to."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        """Read the topic as a stream. `starting_offsets` applies only to a new checkpoint."""

    def look_ahead(self, checkpoint: str) -> DataFrame | None:
        """Return a subscription's current messages, or None if batches arrive in offset order."""

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages, and raise if any cannot be sent."""

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream of messages."""


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic, written by either one batch job at a time or a single stream.

    Subscribers read at most `max_files_per_batch` files per micro-batch; None means no limit.
    """

    spark: SparkSession
    path: str
    max_files_per_batch: int | None = 10_000

    def create(self) -> None:
        """Create the topic directory if it does not exist."""
        topic_dir = SharedPath(self.spark, self.path)
        if not topic_dir.exists():
            topic_dir.make_folder()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        return self.spark.read.schema(_TOPIC_SCHEMA).parquet(self.path)

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        """Read the topic as a stream. `starting_offsets` applies only to a new checkpoint."""
        reader = self.spark.readStream.schema(_TOPIC_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        state_dir = self._joining(checkpoint)
        if not (state_dir / "time").exists():
            self._record_joining(state_dir, starting_offsets)
        return self._after(state_dir, reader.parquet(self._stream_path()))

    def look_ahead(self, checkpoint: str) -> DataFrame:
        """Return a subscription's current messages. Micro-batches may read files in any order."""
        return self._after(self._joining(checkpoint), self.read())

    def publish(self, messages: DataFrame) -> None:
        """Append a batch of messages, and raise if any cannot be written.

        Existing offsets are preserved. Otherwise each Spark partition maps to a topic partition,
        and new offsets continue from that partition's last offset.
        """
        topic_dir = SharedPath(self.spark, self.path)
        if (topic_dir / _STREAM_LOG).exists():
            raise ValueError(
                f"a stream feeds {self.path}; its readers would not see a batch"
            )
        if "msg_offset" not in messages.columns:
            row_number = monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
            offset_columns = {
                "partition_id": spark_partition_id(),
                "msg_offset": row_number,
            }
            messages = messages.withColumns(offset_columns)
            if topic_dir.exists():
                joined = messages.join(
                    materialise_lookup(_get_end_offsets(self.read())),
                    "partition_id",
                    "left",
                )
                offset = col("msg_offset") + zeroifnull(col("end_offset") + 1)
                messages = joined.withColumn("msg_offset", offset)
        _to_topic_schema(messages).write.mode("append").parquet(self.path)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each message of a stream exactly once."""
        entries = SharedPath(self.spark, self.path).names()
        if entries and _STREAM_LOG not in entries:
            raise ValueError(
                f"batches feed {self.path}; a stream would hide their messages"
            )
        return (
            _to_topic_schema(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _stream_path(self) -> str:
        """Return the source path. Spark cannot stream a single file, so that becomes a glob."""
        if not SharedPath(self.spark, self.path).is_file():
            return self.path
        parent, slash, name = self.path.rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def _joining(self, checkpoint: str) -> SharedPath:
        path_hash = hashlib.sha256(self.path.encode()).hexdigest()[:16]
        return SharedPath(self.spark, checkpoint) / f"joined-{path_hash}"

    def _after(self, state_dir: SharedPath, messages: DataFrame) -> DataFrame:
        start_time = (state_dir / "time").read_text()
        if start_time == "earliest":
            return messages
        # A partition with no end offset was empty at the start. Null offsets fall back to sent_at.
        is_after_start = coalesce(
            col("msg_offset") > col("end_offset"),
            col("msg_offset").isNotNull()
            | (
                col("sent_at")
                >= to_timestamp_column(datetime.fromisoformat(start_time))
            ),
        )
        end_offsets = prepare_lookup(
            VersionedTable(self.spark, str(state_dir / "ends")).read()
        )
        return (
            messages.join(end_offsets, "partition_id", "left")
            .filter(is_after_start)
            .drop("end_offset")
        )

    def _record_joining(
        self, state_dir: SharedPath, starting_offsets: StartingOffsets
    ) -> None:
        """Persist the starting position so that a restart does not skip to later offsets."""
        if starting_offsets == "earliest":
            (state_dir / "time").create("earliest")
            return
        if starting_offsets == "latest":
            start_time = datetime.now(UTC)
            prior_messages = self.read()
        else:
            start_time = _resolve_start_time(starting_offsets)
            prior_messages = self.read().filter(
                col("sent_at") < to_timestamp_column(start_time)
            )
        VersionedTable(self.spark, str(state_dir / "ends")).replace(
            _get_end_offsets(prior_messages)
        )
        (state_dir / "time").create(start_time.isoformat())


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's connector, with at-least-once writes.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or `kafka.*` settings.
    """

    spark: SparkSession
    name: str
    servers: str = "localhost:9092"
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Do nothing: brokers create a topic on first use, unless auto-creation is disabled."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""
        reader = self.spark.read.format("kafka").options(
            **self.reader_options("earliest")
        )
        return from_kafka(reader.load())

    def subscribe(
        self, checkpoint: str, starting_offsets: StartingOffsets = "latest"
    ) -> DataFrame:
        """Read the topic as a stream. The connector checkpoints the starting offsets itself."""
        options = self.reader_options(starting_offsets)
        return from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def look_ahead(self, checkpoint: str) -> None:
        """Return None, since the connector delivers each partition in offset order."""

    def publish(self, messages: DataFrame) -> None:
        """Send a batch of messages, and raise unless the brokers acknowledge all of them."""
        to_kafka(messages).write.format("kafka").options(**self.writer_options()).save()

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that sends a stream of messages to Kafka."""
        return (
            to_kafka(messages)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )

    def reader_options(self, starting_offsets: StartingOffsets) -> dict[str, str]:
        """Return the Kafka source options. Large partitions are split across several tasks."""
        if starting_offsets in ("earliest", "latest"):
            start_options = {"startingOffsets": starting_offsets}
        else:
            start_options = {
                "startingTimestamp": str(
                    int(_resolve_start_time(starting_offsets).timestamp() * 1000)
                ),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "maxRecordsPerPartition": "500000",
            **start_options,
            **self.options,
        }

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        target_options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**target_options, **PRODUCER_SETTINGS, **self.options}


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port/name`, or a `FolderTopic` for any other path."""
    if not uri.startswith("kafka://"):
        return FolderTopic(spark, uri)
    servers, _, name = uri.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/name, not {uri}")
    return KafkaTopic(spark, name, servers)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema, encoding any `origin` as a JSON header."""
    if "origin" not in messages.columns:
        return messages.select("key", "value")
    header = struct(
        lit("origin").alias("key"), to_json("origin").cast("binary").alias("value")
    )
    return messages.select("key", "value", array(header).alias("headers"))


def from_kafka(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the common topic schema."""
    header = get(F.filter("headers", lambda entry: entry["key"] == "origin"), 0)
    return df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("sent_at"),
        "key",
        "value",
        from_json(header["value"].cast("string"), ORIGIN_TYPE).alias("origin"),
    )


def _get_end_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("partition_id").agg(F.max("msg_offset").alias("end_offset"))


def _resolve_start_time(starting_offsets: StartingOffsets) -> datetime:
    if not isinstance(starting_offsets, datetime):
        raise ValueError(
            f"start at 'earliest', 'latest' or a datetime, not {starting_offsets!r}"
        )
    return to_utc(starting_offsets)


def _to_topic_schema(messages: DataFrame) -> DataFrame:
    column_exprs = {
        "sent_at": current_timestamp(),
        **{name: col(name) for name in messages.columns},
    }
    return messages.select(
        *(
            column_exprs.get(column.name, lit(None))
            .cast(column.dataType)
            .alias(column.name)
            for column in StructType.fromDDL(_TOPIC_SCHEMA)
        )
    )
