"""Batch text encoding using a Hugging Face `tokenizers` tokenizer file."""

from __future__ import annotations

import functools
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plumeline.llm.arrays import index_in, to_list_array, offsets
from plumeline.llm.words import Texts, Words

# Size limit of an encoder's cache of words and token ids. Above it, the newer half is evicted.
MEMO_BYTES = 48 * 2**20
_WORDS_PER_CALL = 512
_SPACING_PROBE = " One  word,\ttwo\r\nlines\x0b's \x0c 12 ́é. "


@dataclass(frozen=True)
class Encoding:
    """A serialized tokenizer, its end-of-document token id and a dtype wide enough for all ids."""

    definition: str = field(repr=False)
    end_id: int
    by_word: bool
    id_type: np.dtype

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> Encoding:
        """Load a tokenizer from a local file. Executors do not need access to the file.

        Set `by_word` for a tokenizer that splits on whitespace and discards it. The token ids are
        unchanged, but they are cached per word to avoid re-encoding.
        """
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load(definition)
        if by_word:
            per_word_ids = [
                n for word in _SPACING_PROBE.split() for n in _ids(tokenizer, word)
            ]
            if per_word_ids != _ids(tokenizer, _SPACING_PROBE):
                raise ValueError(
                    f"{path} does not encode words independently of their spacing"
                )
        max_id = max(end_id, *tokenizer.get_vocab().values())
        return cls(
            definition, end_id, by_word, np.dtype("<u2" if max_id < 2**16 else "<u4")
        )


class Encoder:
    """Encodes texts without truncation. Invalid UTF-8 is decoded as the replacement character."""

    def __init__(self, encoding: Encoding) -> None:
        self._encoding = encoding
        self._tokenizer = _load(encoding.definition)
        self._list_type = pa.list_(pa.from_numpy_dtype(encoding.id_type))
        self._words, self._word_ids = pa.array([], pa.large_binary()), pa.array(
            [], self._list_type
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and per-text counts."""
        if self._encoding.by_word:
            words = Words(texts)
            id_lists = self._of_words(words.strings())
            bounds = id_lists.offsets.to_numpy()[words.bounds]
        else:
            ids = (
                _ids(self._tokenizer, text.decode(errors="replace"))
                for text in texts.each
            )
            id_lists = pa.array(ids, self._list_type, size=len(texts))
            bounds = id_lists.offsets.to_numpy()
        terminated_ids = np.insert(
            id_lists.flatten().to_numpy(), bounds[1:], self._encoding.end_id
        )
        return terminated_ids, np.diff(bounds).astype(np.int64) + 1

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._word_ids.nbytes > MEMO_BYTES and len(
            self._words
        ):
            # Frequent words tend to be cached early, so keep the older half.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        dict_encoded = words.dictionary_encode()
        # Hashing the batch's words and scanning the cache is cheaper than the reverse.
        batch_indices = index_in(self._words, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(dict_encoded.dictionary.take(cache_misses))
        return self._word_ids.take(cache_indices).take(dict_encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self._word_ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            chunk = words[start : start + _WORDS_PER_CALL].to_pylist()
            chunk = [word.decode(errors="replace") for word in chunk]
            encoded = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            counts = np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(chunk)
            )
            id_arrays.append(
                to_list_array(
                    np.array(encoded.ids, self._encoding.id_type), offsets(counts)
                )
            )
        self._words = pa.concat_arrays([self._words, words])
        self._word_ids = pa.concat_arrays(id_arrays)


@functools.lru_cache(maxsize=1)
def encoder_for(encoding: Encoding, job: str) -> Encoder:
    """Return a cached encoder, so tasks of one `job` on a Python worker share its word cache."""
    return Encoder(encoding)


def _load(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids
