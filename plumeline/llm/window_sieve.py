"""A Bloom filter over word n-grams that prefilters texts for searching, using fixed memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumeline.llm.arrays import random_from_seeds
from plumeline.llm.words import Words

BLOOM_SEGMENT_SCHEMA = "start long, bits binary, sizes array<long>"

_BITS_PER_WINDOW = 6
_SEGMENT_BYTES = 2**14


def unite_slabs(slabs: pa.Table) -> pa.Table:
    """Merge segments with bitwise OR. They must cover the same range of equally sized filters."""
    bits = np.uint8(0)
    for segment in slabs["bits"]:
        bits = bits | np.frombuffer(segment.as_buffer(), np.uint8)
    window_sizes = pc.unique(pc.list_flatten(slabs["sizes"])).to_pylist()
    return _build_segment_table(
        [slabs["start"][0].as_py()], [bits.tobytes()], window_sizes
    )


def _build_segment_table(
    starts: list[int], bits: list[bytes], window_sizes: list[int]
) -> pa.Table:
    sizes_column = pa.array(len(starts) * [window_sizes], pa.list_(pa.int64()))
    return pa.table({"start": starts, "bits": bits, "sizes": sizes_column})


class WindowBloomFilter:
    """A Bloom filter of word windows: no false negatives, but more false positives as it fills."""

    def __init__(self, size_bytes: int) -> None:
        self._bits = np.zeros(size_bytes, np.uint8)
        self._sizes: set[int] = set()

    @classmethod
    def from_slabs(cls, slabs: pa.Table) -> WindowBloomFilter:
        """Rebuild a filter from a table of segments with `BLOOM_SEGMENT_SCHEMA`."""
        bloom_filter = cls(0)
        segments = slabs.sort_by("start")["bits"]
        bloom_filter._bits = np.concatenate(
            [np.frombuffer(x.as_buffer(), np.uint8) for x in segments]
        )
        bloom_filter._sizes = set(
            pc.unique(pc.list_flatten(slabs["sizes"])).to_pylist()
        )
        return bloom_filter

    def slabs(self) -> pa.Table:
        """Split the filter into `BLOOM_SEGMENT_SCHEMA` rows, for merging filters in parallel."""
        starts = list(range(0, len(self._bits), _SEGMENT_BYTES))
        bits = [
            self._bits[start : start + _SEGMENT_BYTES].tobytes() for start in starts
        ]
        return _build_segment_table(starts, bits, sorted(self._sizes))

    def add(self, words: Words, window_sizes: np.ndarray) -> None:
        """Insert every window of each text. `window_sizes` gives the size in words per text."""
        size_per_word = np.repeat(window_sizes, words.counts)
        for size in np.unique(size_per_word).tolist():
            self._sizes.add(size)
            hashes = words.window_hashes(size)[
                (size_per_word == size) & (words.room >= size)
            ]
            for hash_index in range(_BITS_PER_WINDOW):
                np.bitwise_or.at(self._bits, *self._byte_and_bit(hashes, hash_index))

    def passes(self, words: Words) -> np.ndarray:
        """Return a boolean mask of the texts that may contain an inserted window."""
        is_candidate = np.zeros(len(words.texts), bool)
        for size in self._sizes:
            hashes = words.window_hashes(size)
            starts = np.flatnonzero(words.room >= size)
            for hash_index in range(_BITS_PER_WINDOW):
                byte_index, bit_mask = self._byte_and_bit(hashes[starts], hash_index)
                starts = starts[self._bits[byte_index] & bit_mask > 0]
            is_candidate[words.text[starts]] = True
        return is_candidate

    def _byte_and_bit(
        self, hashes: np.ndarray, hash_index: int
    ) -> tuple[np.ndarray, np.ndarray]:
        probes = random_from_seeds(hashes, hash_index)
        return ((probes >> 3) % len(self._bits)).astype(np.intp), (
            1 << (probes & 7)
        ).astype(np.uint8)
