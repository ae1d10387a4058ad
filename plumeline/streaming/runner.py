"""Settings, lifecycle helpers and sinks for streaming queries."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plumeline.session import SHUFFLE_PARTITIONS, overridden, shuffle_partitions
from plumeline.sources.files import SharedPath
from plumeline.sources.topics import StartingOffsets, Topic
from plumeline.sources.versioned import Batch, VersionedTable

# Keep state on disk instead of the heap, and upload only each batch's changelog.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SCHEMA_FILE = "_schema.json"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    `checkpoint` is a directory on shared storage; a query restarted with the same one resumes
    where it stopped. With `drain`, the query ends after processing all available data. Otherwise
    it runs until stopped, triggering a batch every `interval`, or as soon as messages arrive.
    """

    checkpoint: str
    starting_offsets: StartingOffsets = "latest"
    drain: bool = False
    interval: str = "0 seconds"

    def subscribe(self, topic: Topic) -> DataFrame:
        """Read the topic as a stream from the configured starting offsets."""
        return topic.subscribe(self.checkpoint, self.starting_offsets)

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a writer with this checkpoint and trigger."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.checkpoint}/query"
        )
        defaults = {
            k: v for k, v in _STATE_DEFAULTS.items() if spark.conf.get(k, None) is None
        }
        with overridden(
            spark, {**defaults, SHUFFLE_PARTITIONS: str(shuffle_partitions(spark))}
        ):
            query = writer.start()
        _logger.info("stream %s: %s", query.id, query.status["message"])
        return query


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, raising its exception if it failed."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
        _logger.info("stream %s: %s", query.id, query.status["message"])


def append_sink(
    stream: DataFrame, sink: str | None, settings: StreamSettings
) -> StreamingQuery:
    """Append each row exactly once to the Parquet directory `sink`, or to the console if None."""
    writer = stream.writeStream.outputMode("append")
    if sink is None:
        return settings.start(stream.sparkSession, writer.format("console"))
    schema_file = SharedPath(stream.sparkSession, sink) / _SCHEMA_FILE
    if not schema_file.exists():
        schema_file.create(stream.schema.json())
    return settings.start(
        stream.sparkSession, writer.format("parquet").option("path", sink)
    )


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Read the rows that `append_sink` has committed so far. Also works on an empty sink."""
    schema = json.loads((SharedPath(spark, sink) / _SCHEMA_FILE).read_text())
    return spark.read.schema(StructType.fromJson(schema)).parquet(sink)


def topic_sink(
    messages: DataFrame, topic: Topic, settings: StreamSettings
) -> StreamingQuery:
    """Publish a stream of messages."""
    return settings.start(messages.sparkSession, topic.stream_writer(messages))


def batch_sink(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    commit_table: VersionedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch not yet committed to `commit_table`.

    `commit_table` must be the last table that `process_batch` writes to.
    """
    sc = stream.sparkSession.sparkContext

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        if commit_table.has_applied(batch):
            # A replayed batch still has to run so that stateful operators rebuild their state.
            batch_df.write.format("noop").mode("append").save()
        else:
            process_batch(batch_df, batch)

    return settings.start(
        stream.sparkSession, stream.writeStream.foreachBatch(handle_batch)
    )


def summary_sink(
    stream: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    table: VersionedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append the result of `summarize` for each micro-batch to a merge-on-read table.

    The table is the only state, and batches do not read it. No watermark is needed to bound
    memory, so late messages are never dropped.
    """
    table.create(summarize(stream).schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(summarize(batch_df), batch)

    return batch_sink(stream, process_batch, table, settings)
