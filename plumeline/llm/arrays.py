"""NumPy steps on ragged arrays and 64-bit hashes, which the text operators run inside tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def random_from_seeds(seeds: np.ndarray, draw: int = 0) -> np.ndarray:
    """Random number `draw` of the stream that each unsigned 64-bit seed starts."""
    bits = seeds + np.uint64((draw + 1) * _INCREMENT % 2**64)
    bits ^= bits >> 30
    bits *= np.uint64(_FIRST)
    bits ^= bits >> 27
    bits *= np.uint64(_SECOND)
    bits ^= bits >> 31
    return bits


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of the ranges with these starts and sizes, one range after another."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` positions lie in at least one of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def index_in(values: np.ndarray | pa.Array, known: np.ndarray | pa.Array) -> np.ndarray:
    """Each value's position in `known`, or -1."""
    return pc.index_in(values, value_set=pa.array(known)).fill_null(-1).to_numpy()


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The lists into which `bounds` cut `values`."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
