"""Topic monitoring streams that keep only a small summary as state between micro-batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    rank,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from plumeline.functions.times import HOUR, seconds_between, add_duration
from plumeline.operators.joins import prepare_lookup
from plumeline.operators.messages import offset_block, parse_payloads
from plumeline.operators.ordered import with_running_aggregates
from plumeline.operators.readings import SEND_ORDER, parse_valid_messages
from plumeline.schemas import OFFSET_COLUMNS
from plumeline.sources.topics import Topic
from plumeline.sources.versioned import Batch, VersionedTable
from plumeline.streaming.runner import StreamSettings, batch_sink
from plumeline.workspace import cached, scratch_scope, materialize_parquet


def late_messages(
    topic: Topic,
    side_table: VersionedTable,
    settings: StreamSettings,
    allowed_lateness: timedelta = HOUR,
    step_offsets: int = 2**26,
) -> StreamingQuery:
    """Copy messages more than `allowed_lateness` behind their partition watermark to `side_table`.

    The watermark, `high_mark`, is the latest event time at a lower offset. It ignores event times
    later than their own send time, so that one skewed clock cannot make all other messages late.

    Messages are processed in ascending steps of at most `step_offsets` offsets per partition, and
    each step is committed. Offset gaps in a micro-batch are backfilled from the topic, so files may
    arrive out of order. The stream fails only if a message is published at or below the last
    processed offset.
    """
    stream = settings.subscribe(topic).select(*SEND_ORDER, "value")
    template_df = _select_watermark_inputs(stream.withColumn("step", lit(1)))
    # `ahead` counts the messages that were processed before a micro-batch delivered them.
    watermarks = VersionedTable(topic.spark, f"{settings.checkpoint}/high_marks")
    watermarks.create(
        template_df.select(
            *OFFSET_COLUMNS, "mark", lit(0).cast("long").alias("ahead")
        ).schema
    )
    side_table.create(
        _filter_late_messages(template_df, watermarks.read(), allowed_lateness).schema
    )

    def process_step(messages: DataFrame, blocks: DataFrame, step: Batch) -> None:
        if not side_table.has_applied(step):
            side_table.append(
                _filter_late_messages(messages, watermarks.read(), allowed_lateness),
                step,
            )
        watermarks.replace(
            _aggregate_watermarks(watermarks.read(), blocks, messages), batch=step
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with scratch_scope(topic.spark):
            offset_ranges = materialize_parquet(
                _get_offset_ranges(batch_df, watermarks.read())
            )
            is_contiguous = offset_ranges.filter("has_holes").isEmpty()
            source_df = None if is_contiguous else topic.look_ahead(settings.checkpoint)
            messages, blocks = _split_offset_ranges(
                batch_df if source_df is None else source_df,
                offset_ranges,
                step_offsets,
            )
            for step_index in range(blocks.agg(F.max("step")).first()[0] or 0):
                in_step = col("step") == step_index + 1
                step = watermarks.next_batch(f"{batch.stream}/steps")
                process_step(messages.filter(in_step), blocks.filter(in_step), step)
            ahead_deltas = offset_ranges.select(
                "partition_id", (-col("delivered")).alias("ahead")
            )
            watermarks.replace(
                _aggregate_watermarks(watermarks.read(), ahead_deltas), batch=batch
            )

    return batch_sink(stream, process_batch, watermarks, settings)


def count_locations(
    topic: Topic,
    summary: VersionedTable,
    settings: StreamSettings,
    max_counters: int = 2_000,
) -> StreamingQuery:
    """Maintain a Misra-Gries summary of message counts per location in at most `max_counters` rows.

    Each count is underestimated by at most total / (`max_counters` + 1). The exact total is stored
    in an extra row with a null location. Use `frequent_locations` to query the summary.
    """
    locations = parse_payloads(settings.subscribe(topic), ["location"]).dropna(
        subset="location"
    )
    stream = locations.select("location", lit(1).cast("long").alias("messages"))
    summary.create(stream.schema)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with_total = batch_df.withColumn(
            "location", explode(array("location", lit(None)))
        )
        merged = summary.read().unionByName(with_total)
        counts = merged.groupBy("location").agg(F.sum("messages").alias("messages"))
        # The total sorts first, followed by the locations to retain and the first one to evict.
        with cached(
            counts.orderBy(desc("messages"), "location").limit(max_counters + 2)
        ) as top_counts:
            num_rows, min_count = top_counts.agg(count("*"), F.min("messages")).first()
            evicted_count = min_count if num_rows == max_counters + 2 else 0
            decrement = when(col("location").isNull(), 0).otherwise(evicted_count)
            decremented = top_counts.withColumn("messages", col("messages") - decrement)
            summary.replace(decremented.filter(col("messages") > 0), batch=batch)

    return batch_sink(stream, process_batch, summary, settings)


def frequent_locations(summary: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the locations whose estimated count is at least `min_share` of all messages."""
    total = (
        summary.filter(col("location").isNull()).agg(F.sum("messages")).first()[0] or 0
    )
    frequent = summary.filter(
        col("location").isNotNull() & (col("messages") >= min_share * total)
    )
    return frequent.select(
        "location",
        col("messages").alias("messages_estimate"),
        lit(total).cast("long").alias("total_messages"),
    )


def _get_offset_ranges(batch_df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the last processed offset (`done`) and the batch's `end` offset for each partition."""
    progress = prepare_lookup(
        watermarks.select("partition_id", col("msg_offset").alias("done"), "ahead")
    )
    offset = col("msg_offset")
    processed_offset = col("done")
    overlap_count = count_if(offset <= processed_offset)
    error_message = format_string(
        "partition %d went back to offset %d", "partition_id", F.min(offset)
    )
    is_contiguous = (
        greatest(F.max(offset), processed_offset) - processed_offset
        == count("*") - overlap_count
    )
    return (
        batch_df.join(progress, "partition_id", "left")
        .groupBy("partition_id", "done", "ahead")
        .agg(
            count(offset).alias("delivered"),
            when(overlap_count > col("ahead"), raise_error(error_message))
            .otherwise(F.max(offset))
            .alias("end"),
            (~is_contiguous.eqNullSafe(True)).alias("has_holes"),
        )
    )


def _split_offset_ranges(
    source_df: DataFrame, offset_ranges: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges' valid messages and per-partition offset blocks, tagged with `step`."""
    offset = col("msg_offset")
    processed_offset = col("done")
    pending = (
        source_df.join(
            prepare_lookup(offset_ranges.select("partition_id", "done", "end")),
            "partition_id",
        )
        .filter(
            (processed_offset.isNull() | (offset > processed_offset))
            & (offset <= col("end"))
        )
        .withColumn("block", offset - pmod(offset, lit(block_size)))
    )
    blocks = materialize_parquet(
        pending.groupBy("partition_id", "block")
        .agg(F.max(offset).alias("msg_offset"), count("*").alias("ahead"))
        .withColumn(
            "step", rank().over(Window.partitionBy("partition_id").orderBy("block"))
        )
    )
    steps = prepare_lookup(blocks.select("partition_id", "block", "step"))
    return (
        materialize_parquet(
            _select_watermark_inputs(pending.join(steps, ["partition_id", "block"]))
        ),
        blocks,
    )


def _select_watermark_inputs(messages: DataFrame) -> DataFrame:
    watermark_candidate = when(col("ts") <= col("sent_at"), col("ts")).alias("mark")
    valid_df = parse_valid_messages(messages, keep=[*SEND_ORDER, "step"])
    return valid_df.select(
        *OFFSET_COLUMNS, "step", "location", "parameter", "ts", watermark_candidate
    )


def _aggregate_watermarks(watermarks: DataFrame, *updates: DataFrame) -> DataFrame:
    for update_df in updates:
        watermarks = watermarks.unionByName(update_df, allowMissingColumns=True)
    max_exprs = (F.max(name).alias(name) for name in ("msg_offset", "mark"))
    return watermarks.groupBy("partition_id").agg(
        *max_exprs, F.sum("ahead").alias("ahead")
    )


def _filter_late_messages(
    messages: DataFrame, watermarks: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    running_max_df = with_running_aggregates(
        messages,
        ["partition_id"],
        ["msg_offset"],
        maxima={"high_mark": col("mark")},
        slice_by=offset_block(),
    )
    previous_watermarks = watermarks.select(
        "partition_id", col("mark").alias("earlier_mark")
    )
    return (
        running_max_df.join(prepare_lookup(previous_watermarks), "partition_id", "left")
        .withColumn("high_mark", greatest("high_mark", "earlier_mark"))
        .filter(add_duration(col("ts"), allowed_lateness) < col("high_mark"))
        .withColumn("behind_seconds", seconds_between("ts", "high_mark"))
        .select(
            *OFFSET_COLUMNS,
            "location",
            "parameter",
            "ts",
            "high_mark",
            "behind_seconds",
        )
    )
