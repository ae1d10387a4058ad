"""Streaming ingestion into the archive that all batch analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plumeline.operators.messages import decode_messages, offset_block
from plumeline.operators.ordered import with_running_aggregates
from plumeline.schemas import OFFSET_COLUMNS, TABLE_SCHEMAS
from plumeline.sources.topics import Topic
from plumeline.sources.versioned import Batch, VersionedTable
from plumeline.streaming.runner import StreamSettings, batch_sink


def archive_messages(
    topic: Topic, path: str, settings: StreamSettings
) -> StreamingQuery:
    """Append every message, decoded but not cleaned, to a table with the `measurements` schema.

    Row IDs increase with the offset within each partition. When two messages share a micro-batch,
    the one sent later counts as the later arrival, so a revision supersedes the original.
    """
    archive = VersionedTable(topic.spark, path)
    archive.create(StructType.fromDDL(TABLE_SCHEMAS["measurements"]))
    id_counter = VersionedTable(topic.spark, f"{path}/row_ids")

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        # Reserve IDs before using them, so a crash can leave gaps but never duplicates.
        first_id = id_counter.read().first()["next_id"] if id_counter.exists() else 0
        id_counter.replace(messages.agg((count("*") + first_id).alias("next_id")))

        slice_key = array("partition_id", offset_block())
        numbered = with_running_aggregates(
            messages, [], OFFSET_COLUMNS, slice_by=slice_key
        )
        decoded = decode_messages(
            numbered, keep=[(col("rows_before") + first_id).alias("row_id")]
        )
        archive.append(decoded.withColumn("received_at", current_timestamp()), batch)

    stream = settings.subscribe(topic).select(*OFFSET_COLUMNS, "value")
    return batch_sink(stream, process_batch, archive, settings)
