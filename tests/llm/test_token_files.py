"""Test that token files round-trip the exact output of the reference tokenizer."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeline.llm import tokenizing
from plumeline.llm.token_files import TokenFile, read_documents, write_token_files
from plumeline.llm.tokenizing import Encoder, Encoding
from plumeline.llm.words import Texts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = WORD_BPE_PATH.with_name("byte_bpe_50k.json")
EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "'s",
    "ΟΔΟΣ",
    "İ",
    '"',
    "<|endoftext|>",
]


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_cached_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 2000)
    encoder = Encoder(Encoding.from_file(WORD_BPE_PATH, 1, by_word=True))
    tokenizer = Tokenizer.from_file(str(WORD_BPE_PATH))
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3), max_size=12
    ).map("".join)

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def check_batch(batch):
        ids, sizes = encoder.encode(Texts([text.encode() for text in batch]))
        expected = [reference_token_ids(tokenizer, text) for text in batch]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected

    check_batch()


def test_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="spacing"):
        Encoding.from_file(BYTE_BPE_PATH, 1, by_word=True)


@pytest.mark.parametrize(
    "path", [WORD_BPE_PATH, BYTE_BPE_PATH], ids=lambda path: path.stem
)
def test_round_trip_preserves_documents_and_order(
    spark, as_on_a_cluster, tmp_path, path
):
    texts = [
        *(prose(n, n) for n in range(60)),
        *EDGE_CASE_TEXTS,
        'a " b',
        prose(1, 50_000),
    ]
    rows = [
        *zip(range(40, -99, -1), texts),
        (7, "twice"),
        (7, "twice"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "start", "shard")
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        docs, output_dir, Encoding.from_file(path, 1, path == WORD_BPE_PATH), 16, 64
    )
    assert manifest.count() > 1
    # Simulate a partial file left by a failed task attempt.
    Path(output_dir, "tokens-000000-lost.arrow").write_bytes(b"ARROW1")

    result = sorted(
        read_documents(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in result] == [
        *sorted(row[0] for row in rows[:-1]),
        None,
    ]
    assert [row.start for row in result] == np.cumsum(
        [0, *(x.n_tokens for x in result[:-1])]
    ).tolist()
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        (n, np.array(reference_token_ids(tokenizer, text), "<u4").tobytes())
        for n, text in rows
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in result) == Counter(expected)


def test_random_access_reads_are_zero_copy(spark, tmp_path):
    text = prose(1, 100)
    encoding = Encoding.from_file(WORD_BPE_PATH, 1, by_word=True)
    docs = documents(spark, [(1, text)])
    manifest_row = write_token_files(docs, str(tmp_path), encoding, 32, 3).first()
    token_file = TokenFile(str(tmp_path / manifest_row.file))
    expected = reference_token_ids(Tokenizer.from_file(str(WORD_BPE_PATH)), text)
    allocated_before = pa.total_allocated_bytes()
    sequences = [token_file[index] for index in reversed(range(len(token_file)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(token_file) == manifest_row.n_sequences > 6
    assert all(
        len(ids) == len(mask) == 32 and not ids.flags.owndata for ids, mask in sequences
    )
    assert [n for ids, mask in sequences for n in ids[mask.to_pylist()]] == expected
    with pytest.raises(IndexError):
        token_file[len(token_file)]
