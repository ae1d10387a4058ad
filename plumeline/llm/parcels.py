"""Shuffle billions of small records without creating a Spark row for each.

The corpus is partitioned into *chunks* and the hash space into *buckets*, with enough of both to
keep each one small. A shuffle *block* is one row holding all records sent from a chunk to a bucket,
or vice versa. Chunks deduplicate their fingerprints before sending, so even the most frequent
passage in the corpus adds only one record per chunk to its bucket.

Blocks shrink as the number of receivers grows, so a large corpus uses a two-stage shuffle. Blocks
first go to a *relay* (the `depot` column) that serves a range of receivers, which merges them with
those of other senders and forwards them. With 10 million receivers, each stage then has a fan-out
of only about 3,000.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from plumeline.session import shuffle_partitions

SHUFFLE_BLOCK_SCHEMA = "sender int, receiver int, records binary"
# A fingerprint, its minimum owner id, and whether it has multiple owners.
OWNERSHIP_DTYPE = np.dtype([("key", "<u8"), ("owner", "<i8"), ("contested", "?")])
# Up to this limit, a chunk of a few megabytes still has dozens of records per receiver.
MOST_DIRECT_RECEIVERS = 16_384


def partition_count(spark: SparkSession, total: int | None, each: int) -> int:
    """Return the number of partitions of size `each` needed for `total`, at least one per core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil((total or 0) / each))


def dealt_by(df: DataFrame, column: str, count: int) -> GroupedData:
    """Group by a chunk or bucket id below `count`, spreading groups evenly across partitions."""
    num_partitions = min(count, shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_partitions, column).groupBy(column)


def get_receiver_id(blocks: pa.Table) -> int:
    """Return the id of the chunk or bucket that received these blocks."""
    return blocks["receiver"][0].as_py()


@dataclass(frozen=True)
class ShuffleChannel:
    """Routes records of dtype `kind` from senders to receivers, both identified by integer ids.

    Senders call `pack`, `deliver` shuffles the blocks, and receivers call `unpack`. Each relay
    serves `reach` receivers, and a reach of 1 skips the relay stage. The records received do not
    depend on `reach`.
    """

    kind: np.dtype
    senders: int
    receivers: int
    reach: int = 1

    @classmethod
    def between(cls, kind: np.dtype, senders: int, receivers: int) -> ShuffleChannel:
        """Create a direct channel, or a balanced two-stage one if blocks would be too small."""
        reach = (
            1 if receivers <= MOST_DIRECT_RECEIVERS else math.ceil(math.sqrt(receivers))
        )
        return cls(kind, senders, receivers, reach)

    def pack(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize one sender's records into `SHUFFLE_BLOCK_SCHEMA` rows for their receivers."""
        if self.reach == 1:
            return pack(sender, receivers, records)
        range_ids, offsets = np.divmod(receivers, self.reach)
        return pack(sender, range_ids, self._tagged(records, offsets))

    def deliver(self, blocks: DataFrame) -> GroupedData:
        """Shuffle the `SHUFFLE_BLOCK_SCHEMA` rows from all senders and group them by receiver."""
        if self.reach > 1:
            # Each relay handles one range from as many senders as there are ranges, so its load
            # matches that of a single sender.
            relay_id = col("sender") - col("sender") % self._ranges + col("receiver")
            relays = dealt_by(
                blocks.withColumn("depot", relay_id), "depot", self._depots
            )
            blocks = relays.applyInArrow(
                lambda group: self._forward(group), SHUFFLE_BLOCK_SCHEMA
            )
        return dealt_by(blocks, "receiver", self.receivers)

    def unpack(self, blocks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize one receiver's blocks into parallel arrays of sender ids and records."""
        if self.reach == 1:
            senders, _, records = unpack(blocks, self.kind)
            return senders, records
        base_senders, _, tagged = unpack(blocks, self._tagged_kind)
        return base_senders + tagged["tag"], tagged["record"].copy()

    def _forward(self, blocks: pa.Table) -> pa.Table:
        """Repack a relay's records by receiver, switching tags from receiver to sender offsets."""
        senders, _, tagged = unpack(blocks, self._tagged_kind)
        receivers = get_receiver_id(blocks) * self.reach + tagged["tag"].astype(
            np.int64
        )
        tagged["tag"] = senders % self._ranges
        return pack(senders[0] - tagged["tag"][0], receivers, tagged)

    def _tagged(self, records: np.ndarray, tags: np.ndarray) -> np.ndarray:
        tagged = np.empty(len(records), self._tagged_kind)
        tagged["record"], tagged["tag"] = records, tags
        return tagged

    @property
    def _tagged_kind(self) -> np.dtype:
        tag_dtype = np.min_scalar_type(max(self.reach, self._ranges))
        return np.dtype([("record", self.kind), ("tag", tag_dtype.newbyteorder("<"))])

    @property
    def _ranges(self) -> int:
        return math.ceil(self.receivers / self.reach)

    @property
    def _depots(self) -> int:
        return math.ceil(self.senders / self._ranges) * self._ranges


def pack(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize records into one block per receiver.

    Blocks are byte-transposed: the first byte of every record, then the second, and so on. This
    makes Spark's shuffle compression effective on bytes that rarely vary.
    """
    receivers = receivers.astype(np.int32)
    order = np.argsort(receivers, kind="stable")
    starts = np.flatnonzero(np.diff(receivers[order], prepend=-1))
    rows = np.take(records.view(np.uint8).reshape(-1, records.itemsize), order, axis=0)
    payloads = [part.T.tobytes() for part in np.split(rows, starts)[1:]]
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[order[starts]],
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack(
    blocks: pa.Table, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize blocks into parallel arrays of sender ids, receiver ids and records."""
    parts = [
        np.frombuffer(payload, np.uint8).reshape(kind.itemsize, -1)
        for payload in blocks["records"].to_pylist()
    ]
    sizes = np.array([part.shape[1] for part in parts], np.int64)
    byte_planes = np.concatenate(
        [np.empty((kind.itemsize, 0), np.uint8), *parts], axis=1
    )
    senders, receivers = (
        np.repeat(blocks[x].to_numpy(), sizes) for x in ("sender", "receiver")
    )
    return senders, receivers, byte_planes.T.ravel().view(kind)


def build_ownership_records(keys: np.ndarray, owners: np.ndarray | int) -> np.ndarray:
    """Build one `OWNERSHIP_DTYPE` record per fingerprint occurrence, with `contested` false."""
    records = np.zeros(len(keys), OWNERSHIP_DTYPE)
    records["key"], records["owner"] = keys, owners
    return records


def merge_ownership_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one merged record per fingerprint, and each input record's index in that result."""
    keys, inverse = np.unique(records["key"], return_inverse=True)
    min_owners = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(min_owners, inverse, records["owner"].copy())
    merged = build_ownership_records(keys, min_owners)
    is_contested = records["contested"] | (records["owner"] != min_owners[inverse])
    merged["contested"][inverse[is_contested]] = True
    return merged, inverse
