"""Compute shingle sets and their SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from __future__ import annotations

import numpy as np

from plumeline.llm.arrays import offsets, random_from_seeds
from plumeline.llm.words import Texts, Words

_UNSET = np.iinfo(np.uint64).max


def shingle_sets(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct word shingles, and the offsets of the sets.

    ASCII is lowercased. A text under `shingle_size` words has one shingle, or none if it has no words.
    """
    words = Words(texts.lowered())
    is_shingle = words.room >= np.repeat(
        np.minimum(words.counts, shingle_size), words.counts
    )
    hashes = words.window_hashes(shingle_size)[is_shingle]
    text_idx = words.text[is_shingle]
    set_offsets = offsets(words.count(is_shingle)).tolist()
    for start, end in zip(set_offsets, set_offsets[1:]):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_idx[1:] != text_idx[:-1]
    )
    return hashes[is_first_occurrence], offsets(
        np.bincount(text_idx[is_first_occurrence], minlength=len(texts))
    )


def compute_signatures(
    elements: np.ndarray, set_offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return `num_slots` values per set. A slot's collision probability is the Jaccard similarity.

    Each element seeds its own permutation of the slots, and gives the slot at rank j the value j plus
    a random fraction. Each slot keeps its minimum. An element with a low value in one slot has higher
    values in the others, so more elements contribute than in MinHash and the variance is lower.

    Permutations are generated one rank at a time, and a set stops early once all its slots are filled,
    as later ranks only give larger values. A large set thus costs one draw per element, not per slot.
    """
    signatures = np.full((len(set_offsets) - 1, num_slots), _UNSET)
    set_idx = np.repeat(np.arange(len(signatures)), np.diff(set_offsets))
    permutations = np.tile(
        np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1)), len(elements)
    )
    perm_offsets = np.arange(len(elements)) * num_slots
    is_active_set = np.diff(set_offsets) > 0
    for rank in range(num_slots):
        if not len(elements):
            break
        random_bits = random_from_seeds(elements, rank)
        swap_idx = (
            perm_offsets
            + rank
            + ((random_bits >> 40) * (num_slots - rank) >> 24).view(np.int64)
        )
        slot = permutations[swap_idx]
        permutations[swap_idx] = permutations[perm_offsets + rank]
        np.minimum.at(
            signatures.ravel(),
            set_idx * num_slots + slot,
            random_bits & (2**40 - 1) | rank << 40,
        )
        is_active_set[is_active_set] = signatures[is_active_set].max(axis=1) == _UNSET
        is_active_element = is_active_set[set_idx]
        elements = elements[is_active_element]
        set_idx = set_idx[is_active_element]
        perm_offsets = perm_offsets[is_active_element]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands, and hash each band with its index."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    rows_per_band = signatures.shape[1] // num_bands
    for row in range(rows_per_band):
        keys = random_from_seeds(keys) ^ signatures[:, row::rows_per_band]
    return random_from_seeds(keys).view(np.int64)
