"""Test that shuffle blocks deliver the same records to each receiver with direct or relayed routing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from plumeline.llm.parcels import (
    OWNERSHIP_DTYPE,
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleChannel,
    build_ownership_records,
    dealt_by,
    get_receiver_id,
)
from plumeline.workspace import ship_package


@pytest.mark.parametrize(
    "senders, receivers, reach", [(9, 23, 1), (9, 23, 5), (3, 700, 300)]
)
def test_records_are_delivered_exactly_once_with_sender_id(
    spark, senders, receivers, reach
):
    ship_package(spark)
    channel = ShuffleChannel(OWNERSHIP_DTYPE, senders, receivers, reach)

    def pack_records(group):
        sender_id = group["id"][0].as_py()
        receiver_ids = np.arange(receivers, dtype=np.uint64)
        return channel.pack(
            sender_id, receiver_ids, build_ownership_records(receiver_ids, sender_id)
        )

    def check_records(blocks):
        sender_ids, records = channel.unpack(blocks)
        is_valid = (records["key"] == get_receiver_id(blocks)) & (
            records["owner"] == sender_ids
        )
        return pa.table(
            {"origins": [sorted(sender_ids.tolist())], "right": [bool(is_valid.all())]}
        )

    senders_df = spark.range(senders).selectExpr("int(id) AS id")
    blocks_df = dealt_by(senders_df, "id", senders).applyInArrow(
        pack_records, SHUFFLE_BLOCK_SCHEMA
    )
    result = channel.deliver(blocks_df).applyInArrow(
        check_records, "origins array<long>, right boolean"
    )
    assert [tuple(row) for row in result.collect()] == receivers * [
        (list(range(senders)), True)
    ]


def test_blocks_batch_many_records_with_millions_of_receivers():
    channel = ShuffleChannel.between(
        np.dtype("<u4"), senders=26_000_000, receivers=13_000_000
    )
    receiver_ids = np.random.default_rng(0).integers(channel.receivers, size=600_000)
    blocks = channel.pack(channel.senders - 1, receiver_ids, receiver_ids.astype("<u4"))
    assert len(receiver_ids) / len(blocks) > 150


@pytest.mark.parametrize("reach", [1, 4])
def test_empty_input_produces_no_blocks(reach):
    channel = ShuffleChannel(OWNERSHIP_DTYPE, 16, 16, reach)
    blocks = channel.pack(3, np.empty(0, np.uint64), np.empty(0, OWNERSHIP_DTYPE))
    assert [len(part) for part in (blocks, *channel.unpack(blocks))] == [0, 0, 0]
