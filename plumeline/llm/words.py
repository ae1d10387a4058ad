"""Vectorised tokenisation of UTF-8 text batches. Flat arrays avoid a Python object per word."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumeline.llm.arrays import (
    to_list_array,
    offsets,
    concat_ranges,
    random_from_seeds,
)

# Word characters: anything but ASCII whitespace. Spark and Python interpret this class identically.
NOT_SPACE = r"[^\x20\x09-\x0D]"
# Word spans as zero-based, half-open [start, end) ranges of word indices.
SPANS_TYPE = "array<struct<start:long,end:long>>"


def slice_by_bytes(texts: pa.Array, chunk_bytes: int = 2**20) -> Iterator[slice]:
    """Split a batch into slices of at most `chunk_bytes` plus one text, to bound working memory."""
    starts = offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[:-1]
    bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // chunk_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


class Texts:
    """Newline-terminated texts concatenated into one buffer. Null texts are treated as empty."""

    def __init__(self, texts: Sequence[bytes | None]) -> None:
        self.each = [text or b"" for text in texts]
        self.joined = b"\n".join([*self.each, b""])
        self.bounds = offsets([len(text) + 1 for text in self.each])

    def __len__(self) -> int:
        return len(self.each)

    def lowered(self) -> Texts:
        """Return a copy with ASCII letters lowercased. Byte offsets are preserved."""
        return Texts([text.lower() for text in self.each])

    def matches(self, byte_class: str) -> np.ndarray:
        """Return a boolean mask of the bytes that match a regex character class."""
        return np.frombuffer(
            self.joined.translate(_byte_class_table(byte_class)), np.bool_
        )

    def count(self, byte_class: str) -> np.ndarray:
        """Count the bytes in each text that match a character class."""
        return np.add.reduceat(
            self.matches(byte_class), self.bounds[:-1], dtype=np.int64
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading it in eight-byte blocks."""
        uint64_view = np.ndarray(
            len(self.joined), "<u8", self.joined + bytes(8), strides=(1,)
        )
        lengths = ends - starts
        block_counts = (lengths >> 3) + 1
        bounds = offsets(block_counts)
        block_index = concat_ranges(0, block_counts)
        blocks = uint64_view[np.repeat(starts, block_counts) + 8 * block_index]
        sentinel_bit = np.uint64(1) << (8 * (lengths & 7)).view(np.uint64)
        last = bounds[1:] - 1
        blocks[last] = blocks[last] & (sentinel_bit - 1) | sentinel_bit
        return np.add.reduceat(
            random_from_seeds(random_from_seeds(blocks) + block_index.view(np.uint64)),
            bounds[:-1],
        )


class Words:
    """Texts tokenised into maximal runs of a character class, indexed across the whole batch."""

    def __init__(self, texts: Texts, byte_class: str = NOT_SPACE) -> None:
        self.texts = texts
        self._inside = texts.matches(byte_class)
        edges = np.flatnonzero(np.diff(self._inside, prepend=False))
        self.starts = edges[::2].copy()
        self.ends = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @functools.cached_property
    def text(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @functools.cached_property
    def room(self) -> np.ndarray:
        """For each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @functools.cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        word_bytes = np.frombuffer(self.texts.joined, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def window_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """Hash the `size` words starting at each word to 64 bits, truncating at its text's end."""
        sums = np.zeros(len(self), np.uint64)
        factors = (
            random_from_seeds(np.arange(min(size, len(self)), dtype=np.uint64), seed)
            | 1
        )
        for shift, factor in enumerate(factors):
            stop = len(self) - shift
            terms = self.hashes[shift:] * factor
            np.add(sums[:stop], terms, out=sums[:stop], where=self.room[:stop] > shift)
        return random_from_seeds(sums)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given a boolean mask or word indices."""
        return np.bincount(self.text[selection], minlength=len(self.texts))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last index of each maximal run of selected words within a text."""
        continues = mask & np.roll(mask, -1) & (self.room > 1)
        return np.flatnonzero(mask & ~np.roll(continues, 1)), np.flatnonzero(
            mask & ~continues
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of selected words as `SPANS_TYPE`."""
        first, last = self.runs(mask)
        text_start = self.bounds[self.text[first]]
        runs = pa.StructArray.from_arrays(
            [first - text_start, last + 1 - text_start], ["start", "end"]
        )
        return to_list_array(runs, np.searchsorted(first, self.bounds))

    def cut_from(self, texts: Texts, mask: np.ndarray) -> list[bytes | None]:
        """Remove runs of selected words from `texts`, returning None for texts without any.

        The delimiters around each run are preserved, so the remaining words never merge.
        """
        first, last = self.runs(mask)
        bounds = np.searchsorted(first, self.bounds)
        cleaned: list[bytes | None] = [None] * len(texts)
        for text_index in np.flatnonzero(np.diff(bounds)):
            run_slice = slice(bounds[text_index], bounds[text_index + 1])
            starts = [texts.bounds[text_index], *self.ends[last[run_slice]]]
            ends = [*self.starts[first[run_slice]], texts.bounds[text_index + 1] - 1]
            cleaned[text_index] = b"".join(
                texts.joined[start:end] for start, end in zip(starts, ends)
            )
        return cleaned


@functools.cache
def _byte_class_table(byte_class: str) -> bytes:
    pattern = re.compile(byte_class.encode())
    return bytes(bool(pattern.fullmatch(bytes([value]))) for value in range(256))
