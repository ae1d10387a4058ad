"""Remove passages duplicated from earlier documents, using fixed-block anchors to find them.

Every document is split into non-overlapping blocks of half a window, called *anchors*. Each window
contains a complete anchor, so each duplicate passage does too, regardless of its offset.

1. *Index and probe.* Anchors and sliding n-grams of the same length are shuffled to buckets as
   four-byte records. An n-gram is a *hit* if it matches an anchor and occurs in multiple documents.
2. *Extend.* Each hit is expanded to all windows that contain it. Only these candidate windows are
   shuffled with a full fingerprint to find their owner, the earliest document containing them. This
   avoids pairwise comparisons between the occurrences of a frequent anchor.
3. *Cut.* Overlapping or adjacent duplicate windows are merged into maximal spans and removed.

The texts are shuffled into chunks once, and all three steps reuse that shuffle output.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from plumeline.llm.arrays import range_coverage_mask, index_in, concat_ranges
from plumeline.llm.columns import row_key
from plumeline.llm.parcels import (
    OWNERSHIP_DTYPE,
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleChannel,
    build_ownership_records,
    dealt_by,
    merge_ownership_records,
    partition_count,
    get_receiver_id,
)
from plumeline.llm.words import SPANS_TYPE, Texts, Words
from plumeline.operators.joins import prepare_lookup
from plumeline.workspace import ship_package, materialize_parquet

_REMOVAL_SCHEMA = f"n_words long, n_removed long, removed {SPANS_TYPE}"
# A probe packs the bits of an n-gram's key that its bucket id does not encode, then two flag bits.
_PROBE, _KEY_BITS = np.dtype("<u4"), 30
_IS_ANCHOR, _IS_SHARED = 2, 1


def remove_repeats(
    docs: DataFrame, window: int = 50, chunk_bytes: int = 4 * 2**20
) -> DataFrame:
    """Remove every run of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared verbatim against the original input. `text` is
    replaced by the remaining text, with spacing preserved. Adds the columns `n_words`, `n_removed`
    and `removed` (the removed word spans).

    Duplicates within a document are kept, and rows with the same id are not deduplicated against
    each other. Rows with a null id are excluded from matching. Null text stays null and has no words.
    A task holds about `chunk_bytes` of text at a time, or one document if that is larger. If the
    copies of a row would overflow a chunk, it is processed once and the result applies to all copies.

    Windows are considered equal when their 64-bit hashes match within a chunk or bucket. Neither
    grows with the corpus, so the false positive rate stays below one in 10^12 windows at any scale.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    rows = docs.select(
        row_key().alias("key"),
        col("doc_id").cast("long"),
        col("text").cast("binary"),
        struct("*").withField("text", lit("")).alias("row"),
    )
    size = F.sum(zeroifnull(octet_length("text")) + 64)
    is_hot_key = (count("*") > 1) & (size > chunk_bytes)
    key_sizes = materialize_parquet(
        rows.groupBy("key").agg(size.alias("size"), is_hot_key.alias("is_pile"))
    )
    total_bytes, has_hot_keys = key_sizes.agg(F.sum("size"), bool_or("is_pile")).first()
    num_chunks = partition_count(spark, total_bytes, chunk_bytes)
    search = _RepeatSearch(
        window, num_chunks, partition_count(spark, total_bytes, 2 * chunk_bytes)
    )
    if has_hot_keys:
        deduplicated = _search_repeats_with_hot_keys(
            rows, key_sizes.filter("is_pile").select("key"), search
        )
    else:
        deduplicated = _search_repeats(rows, search)

    row = col("row").withField("text", col("text").cast("string"))
    for name in StructType.fromDDL(_REMOVAL_SCHEMA).names:
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


def _search_repeats(rows: DataFrame, search: _RepeatSearch) -> DataFrame:
    """Return each row's `key` and `row`, with its deduplicated `text` and removal statistics."""
    ship_package(rows.sparkSession)
    chunk_id = pmod(xxhash64("key"), lit(search.chunks)).cast("int")
    corpus = dealt_by(rows.withColumn("chunk", chunk_id), "chunk", search.chunks)
    probes = corpus.applyInArrow(
        lambda chunk: search.probes(chunk), SHUFFLE_BLOCK_SCHEMA
    )
    hits = search.probing.deliver(probes).applyInArrow(
        lambda bucket: search.hits(bucket), SHUFFLE_BLOCK_SCHEMA
    )
    candidate_windows = corpus.cogroup(search.hitting.deliver(hits)).applyInArrow(
        lambda chunk, shuffle_blocks: search.extended(chunk, shuffle_blocks),
        SHUFFLE_BLOCK_SCHEMA,
    )
    duplicate_windows = search.claiming.deliver(candidate_windows).applyInArrow(
        lambda bucket: search.repeated(bucket), SHUFFLE_BLOCK_SCHEMA
    )
    schema = StructType(
        [
            *rows.select("key", "row", "text").schema,
            *StructType.fromDDL(_REMOVAL_SCHEMA),
        ]
    )
    return corpus.cogroup(search.ruling.deliver(duplicate_windows)).applyInArrow(
        lambda chunk, shuffle_blocks: search.cut(chunk, shuffle_blocks), schema
    )


def _search_repeats_with_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, search: _RepeatSearch
) -> DataFrame:
    """Run `_search_repeats` with one row per hot key, then join its result back to all copies."""
    hot_keys = prepare_lookup(hot_keys)
    hot_rows, other_rows = (
        rows.join(hot_keys, "key", how) for how in ("left_semi", "left_anti")
    )
    results = materialize_parquet(
        _search_repeats(other_rows.union(hot_rows.dropDuplicates(["key"])), search)
    )
    hot_key_results = results.join(hot_keys, "key", "left_semi").drop("row")
    hot_row_results = hot_rows.select("key", "row").join(hot_key_results, "key")
    return results.join(hot_keys, "key", "left_anti").unionByName(hot_row_results)


class _RepeatSearch:
    """The alternating per-chunk and per-bucket stages, and the shuffle channels between them."""

    def __init__(self, window: int, chunks: int, buckets: int) -> None:
        self.window = window
        self.block = (window + 1) // 2
        self.chunks, self.buckets = chunks, buckets
        self.probing = ShuffleChannel.between(_PROBE, chunks, buckets)
        self.hitting = ShuffleChannel.between(_PROBE, buckets, chunks)
        self.claiming = ShuffleChannel.between(OWNERSHIP_DTYPE, chunks, buckets)
        self.ruling = ShuffleChannel.between(OWNERSHIP_DTYPE, buckets, chunks)

    def probes(self, chunk: pa.Table) -> pa.Table:
        """Send a probe for each distinct block-length n-gram to its bucket."""
        words, doc_ids, words_remaining = _extract_chunk_words(chunk)
        is_full_block = words_remaining >= self.block
        records, inverse = merge_ownership_records(
            build_ownership_records(
                self._block_keys(words)[is_full_block], doc_ids[is_full_block]
            )
        )
        flags = records["contested"] * np.uint32(_IS_SHARED)
        flags[
            inverse[concat_ranges(0, words.counts)[is_full_block] % self.block == 0]
        ] |= _IS_ANCHOR
        keys = records["key"]
        probes = (keys << 2).astype(_PROBE) | flags
        return self.probing.pack(_get_chunk_id(chunk), keys >> _KEY_BITS, probes)

    def hits(self, bucket: pa.Table) -> pa.Table:
        """Return the probes that match an anchor and occur in at least two documents."""
        chunk_ids, probes = self.probing.unpack(bucket)
        anchor_idx = index_in(probes >> 2, probes[probes & _IS_ANCHOR > 0] >> 2)
        matched_idx = np.flatnonzero(anchor_idx >= 0)
        doc_counts = np.bincount(
            anchor_idx[matched_idx], 1 + (probes[matched_idx] & _IS_SHARED)
        )
        hit_idx = matched_idx[doc_counts[anchor_idx[matched_idx]] > 1]
        return self.hitting.pack(
            get_receiver_id(bucket), chunk_ids[hit_idx], probes[hit_idx]
        )

    def extended(self, chunk: pa.Table, hits: pa.Table) -> pa.Table:
        """Emit each window containing a hit, with its earliest document in this chunk as owner."""
        words, doc_ids, words_remaining = _extract_chunk_words(chunk)
        bucket_ids, probes = self.hitting.unpack(hits)
        keys = bucket_ids.astype(np.uint64) << _KEY_BITS | probes >> 2
        hit_idx = np.flatnonzero(index_in(self._block_keys(words), keys) >= 0)
        leftmost = np.maximum(hit_idx - (self.window - self.block), 0)
        is_start = range_coverage_mask(leftmost, hit_idx + 1, len(words)) & (
            words_remaining >= self.window
        )
        fingerprints = words.window_hashes(self.window)[is_start]
        records, inverse = merge_ownership_records(
            build_ownership_records(fingerprints, doc_ids[is_start])
        )
        bucket_ids = np.empty(len(records), np.uint64)
        bucket_ids[inverse] = (
            words.window_hashes(self.window, seed=1)[is_start] % self.buckets
        )
        return self.claiming.pack(_get_chunk_id(chunk), bucket_ids, records)

    def repeated(self, bucket: pa.Table) -> pa.Table:
        """Send each window's global owner to the chunks where it occurs in a later document."""
        chunk_ids, records = self.claiming.unpack(bucket)
        merged, inverse = merge_ownership_records(records)
        has_duplicate = records["contested"] | (
            records["owner"] > merged["owner"][inverse]
        )
        return self.ruling.pack(
            get_receiver_id(bucket),
            chunk_ids[has_duplicate],
            merged[inverse[has_duplicate]],
        )

    def cut(self, chunk: pa.Table, duplicate_windows: pa.Table) -> pa.Table:
        """Remove the windows owned by an earlier document."""
        words, doc_ids, words_remaining = _extract_chunk_words(chunk)
        _, records = self.ruling.unpack(duplicate_windows)
        record_idx = index_in(words.window_hashes(self.window), records["key"].copy())
        starts = np.flatnonzero((record_idx >= 0) & (words_remaining >= self.window))
        starts = starts[records["owner"][record_idx[starts]] < doc_ids[starts]]
        is_removed = range_coverage_mask(starts, starts + self.window, len(words))
        deduplicated_texts = pa.array(
            words.cut_from(words.texts, is_removed), chunk["text"].type
        )
        return pa.table(
            {
                "key": chunk["key"],
                "row": chunk["row"],
                "text": pc.coalesce(deduplicated_texts, chunk["text"]),
                "n_words": words.counts,
                "n_removed": words.count(is_removed),
                "removed": words.spans(is_removed),
            }
        )

    def _block_keys(self, words: Words) -> np.ndarray:
        return words.window_hashes(self.block) % (self.buckets << _KEY_BITS)


def _extract_chunk_words(chunk: pa.Table) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return a chunk's words, their `doc_id`s and the words remaining at each (0 for a null id)."""
    words = Words(Texts(chunk["text"].to_pylist()))
    doc_ids = chunk["doc_id"]
    has_id = np.repeat(doc_ids.is_valid().to_numpy(), words.counts)
    return (
        words,
        np.repeat(doc_ids.fill_null(0).to_numpy(), words.counts),
        words.room * has_id,
    )


def _get_chunk_id(chunk: pa.Table) -> int:
    return chunk["chunk"][0].as_py()
