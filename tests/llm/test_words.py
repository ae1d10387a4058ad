"""Property-based tests comparing the array kernels with plain Python on short texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.parcels import (
    OWNERSHIP_DTYPE,
    build_ownership_records,
    merge_ownership_records,
    pack,
    unpack,
)
from plumeline.llm.words import Texts, Words, slice_by_bytes
from tests.llm.corpora import words_of

PIECES = st.sampled_from(["a", "b", "é", "abcdefgh", "\x00", " ", " ", "\n", "\t"])
BATCHES = st.lists(
    st.none() | st.lists(PIECES, max_size=25).map("".join), min_size=1, max_size=5
)


def make_words(batch) -> Words:
    return Words(Texts([text and text.encode() for text in batch]))


@settings(deadline=None)
@given(BATCHES)
def test_tokenization_matches_regex(batch):
    words = make_words(batch)
    assert words.counts.tolist() == [len(words_of(text)) for text in batch]
    assert words.strings().to_pylist() == [
        w.encode() for text in batch for w in words_of(text)
    ]


@settings(deadline=None)
@given(BATCHES, st.integers(1, 4))
def test_window_hashes_match_iff_windows_are_equal(batch, size):
    windows = [
        tuple(w[n : n + size]) for w in map(words_of, batch) for n in range(len(w))
    ]
    hashes = make_words(batch).window_hashes(size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@settings(deadline=None)
@given(BATCHES)
def test_removes_only_masked_words(batch):
    words = make_words(batch)
    mask = np.array(
        [word.startswith(b"a") for word in words.strings().to_pylist()], bool
    )
    filtered_texts = words.cut_from(words.texts, mask)
    spans = words.spans(mask).to_pylist()
    for text, filtered_text, text_spans in zip(
        batch, filtered_texts, spans, strict=True
    ):
        removed_indices = [
            i for span in text_spans for i in range(span["start"], span["end"])
        ]
        assert removed_indices == [
            i for i, word in enumerate(words_of(text)) if word[0] == "a"
        ]
        remaining_words = words_of(
            text if filtered_text is None else filtered_text.decode()
        )
        assert remaining_words == [word for word in words_of(text) if word[0] != "a"]


def test_slice_by_bytes_covers_batch_with_bounded_slices():
    texts = pa.array([b"x" * 9, None, b"x" * 50, b"x" * 3, b"x" * 3, b"x"])
    assert list(slice_by_bytes(texts, 20)) == [slice(0, 3), slice(3, 6)]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(-3, 3))))
def test_ownership_records_round_trip_and_merge(pairs):
    keys = np.array([key for key, _ in pairs], np.uint64)
    records = build_ownership_records(
        keys, np.array([owner for _, owner in pairs], np.int64)
    )
    chunks, buckets, unpacked = unpack(pack(7, keys % 3, records), OWNERSHIP_DTYPE)
    assert Counter(unpacked.tolist()) == Counter(records.tolist())
    assert (chunks == 7).all() and (buckets == unpacked["key"] % 3).all()
    owners_by_key = {
        key: {owner for pair_key, owner in pairs if pair_key == key}
        for key, _ in sorted(pairs)
    }
    expected = [
        (key, min(owners), len(owners) > 1) for key, owners in owners_by_key.items()
    ]
    assert merge_ownership_records(unpacked)[0].tolist() == expected
