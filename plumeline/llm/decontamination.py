"""Remove benchmark passages from training documents using a suffix automaton."""

from __future__ import annotations

import functools
import math
import pickle
import uuid
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from plumeline.llm.arrays import range_coverage_mask, index_in, concat_ranges
from plumeline.llm.columns import null_to_empty, unique_column_name, with_text_fields
from plumeline.llm.parcels import dealt_by
from plumeline.llm.suffix_automaton import SuffixAutomaton
from plumeline.llm.window_sieve import (
    BLOOM_SEGMENT_SCHEMA,
    WindowBloomFilter,
    unite_slabs,
)
from plumeline.llm.words import SPANS_TYPE, Texts, Words
from plumeline.operators.joins import BROADCAST_BYTES
from plumeline.sources.files import SharedPath
from plumeline.workspace import scratch_folder, ship_package, materialize_parquet

# Word bytes after ASCII lowercasing: digits, letters and any non-ASCII byte.
_WORD_BYTE_CLASS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_MATCH_SCHEMA = f"n_words long, n_hit long, longest_match long, item_ids array<string>, hits {SPANS_TYPE}"


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for flagging benchmark overlap and rejecting documents.

    A match counts if it has at least `match_words` words or covers at least the fraction
    `item_coverage` of an item. A document is rejected if its fraction of matched words exceeds
    `document_coverage`.
    """

    match_words: int = 13
    item_coverage: float = 1.0
    document_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.match_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "a match needs at least one word, and at most a whole item"
            )

    def window(self, item_length: int) -> int:
        """Return the minimum match length, in words, for an item of `item_length` words."""
        return min(self.match_words, math.ceil(self.item_coverage * item_length))


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = 2 * 2**20,
) -> DataFrame:
    """Remove spans of `text` whose overlap with `items` (`item_id`, `text`) meets `thresholds`.

    Matching ignores ASCII case, punctuation and whitespace. Adds `n_words`, `n_hit`, `hits` (the
    matched word spans), `longest_match`, `item_ids` (sorted strings) and `rejected`. Documents
    without matches keep their text, even if null, and `doc_id` is not read. Items without words
    never match, duplicate items count once, and matches on items with a null id are removed but
    not listed in `item_ids`.

    With a single shard, documents are read once and not shuffled. If the items exceed
    `shard_bytes` in total, they are split into shards of about that size so each automaton fits
    in memory. Sharding costs one extra read regardless of the shard count: a Bloom filter over
    all items selects candidate texts, the additional shards search only those, and their matches
    are joined back to the documents. The filter and shard automata are built on the executors.
    The automata are stored in the shared folder, which must be accessible to PyArrow.
    """
    spark = docs.sparkSession
    items = items.select(
        col("item_id").cast("string"), col("text").cast("binary")
    ).distinct()
    item_bytes = zeroifnull(octet_length("item_id")) + zeroifnull(octet_length("text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)

    if num_shards == 1:
        scanned = _scan(
            docs, spark.sparkContext.broadcast(_ItemIndex(items.toArrow(), thresholds))
        )
    else:
        ship_package(spark)
        shard_id = pmod(xxhash64("item_id", "text"), lit(num_shards)).cast("int")
        shards = dealt_by(
            materialize_parquet(items.withColumn("shard", shard_id)),
            "shard",
            num_shards,
        )
        final_index, *other_indexes = _build_shard_indexes(spark, shards, thresholds)
        if other_indexes:
            candidates = materialize_parquet(
                _find_candidate_texts(
                    docs, _build_bloom_filter(shards, total_bytes, thresholds)
                )
            )
            matches = [
                materialize_parquet(_find_shard_matches(candidates, index))
                for index in other_indexes
            ]
            scanned = _scan_final_shard(
                docs, final_index, functools.reduce(DataFrame.union, matches)
            )
        else:
            scanned = _scan(docs, final_index)
    exceeds_coverage = col("n_hit") > thresholds.document_coverage * col("n_words")
    return scanned.withColumn("rejected", exceeds_coverage)


def _build_shard_indexes(
    spark: SparkSession, shards: GroupedData, thresholds: ContaminationThresholds
) -> list[_StoredIndex]:
    """Build an index for each non-empty shard. Each task attempt writes to a unique file."""
    folder = SharedPath(spark, scratch_folder(spark, "indexes"))
    folder.make_folder()
    uri = folder.uri()

    def build_index(items: pa.Table) -> pa.Table:
        stored_index = _StoredIndex(f"{uri}/{uuid.uuid4().hex}")
        stored_index.write(_ItemIndex(items, thresholds))
        return pa.table({"uri": [stored_index.uri]})

    return [
        _StoredIndex(row.uri)
        for row in shards.applyInArrow(build_index, "uri string").collect()
    ]


def _build_bloom_filter(
    shards: GroupedData, total_bytes: int, thresholds: ContaminationThresholds
) -> WindowBloomFilter:
    def build_segments(items: pa.Table) -> pa.Table:
        bloom_filter = WindowBloomFilter(min(total_bytes, BROADCAST_BYTES))
        words = _normalised_words(Texts(items["text"].to_pylist()))
        bloom_filter.add(
            words,
            np.array([thresholds.window(count) for count in words.counts], np.int64),
        )
        return bloom_filter.slabs()

    segments = shards.applyInArrow(build_segments, BLOOM_SEGMENT_SCHEMA).groupBy(
        "start"
    )
    return WindowBloomFilter.from_slabs(
        segments.applyInArrow(unite_slabs, BLOOM_SEGMENT_SCHEMA).toArrow()
    )


def _scan(
    docs: DataFrame, index: Broadcast | _StoredIndex, known_hits: Column | None = None
) -> DataFrame:
    cleaned_col = unique_column_name(docs, "left_over")

    def scan_batch(texts: Texts, spans: pa.ListArray) -> dict:
        words = _normalised_words(texts)
        hit_mask, longest_matches, item_ids = index.value.search(words)
        offsets = words.bounds[spans.value_parent_indices().to_numpy()]
        starts, ends = (
            offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        hit_mask |= range_coverage_mask(starts, ends, len(words))
        return {
            "n_words": words.counts,
            "n_hit": words.count(hit_mask),
            "longest_match": longest_matches,
            "item_ids": item_ids,
            "hits": words.spans(hit_mask),
            cleaned_col: words.cut_from(texts, hit_mask),
        }

    known_hits = array().cast(SPANS_TYPE) if known_hits is None else known_hits
    scanned = with_text_fields(
        docs, f"{_MATCH_SCHEMA}, {cleaned_col} binary", scan_batch, known_hits
    )
    return scanned.withColumn(
        "text", coalesce(col(cleaned_col).cast("string"), "text")
    ).drop(cleaned_col)


def _normalised_words(texts: Texts) -> Words:
    return Words(texts.lowered(), _WORD_BYTE_CLASS)


def _text_digest() -> Column:
    return sha2(null_to_empty("text"), 256)


def _find_candidate_texts(
    docs: DataFrame, bloom_filter: WindowBloomFilter
) -> DataFrame:
    """Return every distinct `text` that matches any shard, plus a few false positives."""
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_filter(texts: Texts) -> dict:
        return {"passes": broadcast_filter.value.passes(_normalised_words(texts))}

    flagged = with_text_fields(docs.select("text"), "passes boolean", probe_filter)
    return flagged.filter("passes").select("text").distinct()


def _find_shard_matches(candidates: DataFrame, index: _StoredIndex) -> DataFrame:
    """Return one row per candidate text that has matches in this shard."""
    scanned = _scan(
        candidates.select("text", _text_digest().alias("digest")), index
    ).filter("n_hit > 0")
    return scanned.select("digest", "longest_match", "item_ids", "hits")


def _scan_final_shard(
    docs: DataFrame, index: _StoredIndex, prior_matches: DataFrame
) -> DataFrame:
    """Scan documents against the final shard and merge in matches from the other shards."""
    digest_col = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "earlier")
    merged_matches = struct(
        F.max("longest_match").alias("longest_match"),
        *(
            flatten(collect_list(column)).alias(column)
            for column in ("item_ids", "hits")
        ),
    )
    by_digest = prior_matches.groupBy(col("digest").alias(digest_col)).agg(
        merged_matches.alias(prior_col)
    )
    joined = docs.join(
        materialize_parquet(by_digest), _text_digest() == col(digest_col), "left"
    )
    prior = col(prior_col)
    all_ids = array_union("item_ids", coalesce(prior["item_ids"], array()))
    return (
        _scan(joined, index, coalesce(prior["hits"], array()))
        .withColumn("longest_match", greatest("longest_match", prior["longest_match"]))
        .withColumn("item_ids", sort_array(all_ids))
        .drop(digest_col, prior_col)
    )


@dataclass
class _StoredIndex:
    """Handle to an index in the shared folder, loaded lazily via `value` like a broadcast."""

    uri: str

    def write(self, index: _ItemIndex) -> None:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        with filesystem.open_output_stream(path, compression="zstd") as stream:
            stream.write(pickle.dumps(index))

    @functools.cached_property
    def value(self) -> _ItemIndex:
        filesystem, path = fs.FileSystem.from_uri(self.uri)
        with filesystem.open_input_stream(path, compression="zstd") as stream:
            return pickle.loads(stream.read())


class _ItemIndex:
    """Suffix automaton over benchmark items, with the match windows ending at each state."""

    def __init__(self, items: pa.Table, thresholds: ContaminationThresholds) -> None:
        words = _normalised_words(Texts(items["text"].to_pylist()))
        encoded = words.strings().dictionary_encode()
        tokens = encoded.indices.to_pylist()
        sequences = [
            tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._vocabulary = encoded.dictionary
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = thresholds.window(
            min(filter(None, map(len, sequences)), default=1)
        )

        windows_by_state: dict[int, dict[int, set]] = defaultdict(
            lambda: defaultdict(set)
        )
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            size = thresholds.window(len(sequence))
            for state in automaton.window_states(sequence, size):
                windows_by_state[state][size].add(item_id)
        self._windows: list[tuple[tuple[int, frozenset], ...]] = [()] * len(
            automaton.link
        )
        for state in sorted(
            range(1, len(automaton.link)), key=automaton.length.__getitem__
        ):
            state_windows = tuple(
                (size, frozenset(ids))
                for size, ids in windows_by_state.pop(state, {}).items()
            )
            self._windows[state] = self._windows[automaton.link[state]] + state_windows

    def search(self, words: Words) -> tuple[np.ndarray, list[int], list[list[str]]]:
        """Return a mask of matched words, plus each text's longest match length and item ids."""
        tokens = np.append(index_in(words.strings(), self._vocabulary), -1)
        positions = self._worth_streaming(words, tokens[:-1] >= 0)
        starts, ends = [], []
        longest_matches = [0] * len(words.texts)
        matched_ids: list[set[frozenset]] = [set() for _ in longest_matches]
        steps = self._automaton.stream(tokens[positions].tolist())
        for position, (state, match_length) in zip(positions.tolist(), steps):
            for size, item_ids in self._windows[state]:
                if size <= match_length:
                    starts.append(position + 1 - size)
                    ends.append(position + 1)
                    text_index = words.text[position]
                    longest_matches[text_index] = max(
                        longest_matches[text_index], match_length
                    )
                    matched_ids[text_index].add(item_ids)
        hit_mask = range_coverage_mask(
            np.array(starts, np.int64), np.array(ends, np.int64), len(words)
        )
        return (
            hit_mask,
            longest_matches,
            [sorted(set().union(*ids) - {None}) for ids in matched_ids],
        )

    def _worth_streaming(self, words: Words, in_vocabulary: np.ndarray) -> np.ndarray:
        """Return word positions of in-vocabulary runs long enough to match, each terminated by -1.

        Out-of-vocabulary words are skipped because they would only reset the automaton.
        """
        first, last = words.runs(in_vocabulary)
        sizes = last + 1 - first
        first = first[sizes >= self._shortest]
        sizes = sizes[sizes >= self._shortest] + 1
        positions = concat_ranges(first, sizes)
        positions[np.cumsum(sizes) - 1] = -1
        return positions
