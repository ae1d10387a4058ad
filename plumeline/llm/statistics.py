"""Surface-level text statistics (counts and ratios) for any language with space-delimited words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from plumeline.llm.arrays import range_coverage_mask, random_from_seeds
from plumeline.llm.columns import with_text_fields
from plumeline.llm.words import Texts, Words

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation and question marks",
    "n_plain_words": "words of letters, with at most one punctuation mark behind them",
    "n_short_words": "plain words of at most three bytes, as most function words are",
    "n_stops": "words that end with a full stop",
    "n_distinct_words": "different words",
    "n_commonest_word": "occurrences of the commonest word",
    "n_echoes": "words that equal the next one",
    "n_repeat_words": "words in windows of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
}
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "plain_share": ("n_plain_words", "n_words"),
    "short_share": ("n_short_words", "n_words"),
    "stop_share": ("n_stops", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "commonest_share": ("n_commonest_word", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}

_REPEAT_WINDOW = 3


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNTS` and `RATIOS` columns for each full text. All are 0 if it has no words."""
    docs_with_counts = with_text_fields(
        docs, ", ".join(f"{name} long" for name in COUNTS), _compute_counts
    )
    return docs_with_counts.withColumns(
        {
            name: col(numerator) / greatest(denominator, lit(1))
            for name, (numerator, denominator) in RATIOS.items()
        }
    )


def _compute_counts(texts: Texts) -> dict[str, np.ndarray]:
    words = Words(texts)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(r"[^\x20\x09-\x0D\x80-\xBF]"),
        "n_symbols": texts.count(r"[#*$%&|<>]"),
        "n_capitals": texts.count("[A-Z]"),
        "n_digits": texts.count("[0-9]"),
        "n_exclamations": texts.count("[!?]"),
        **_word_shape_counts(words),
        **_repetition_counts(words),
        **_line_counts(words),
    }


def _word_shape_counts(words: Words) -> dict[str, np.ndarray]:
    texts = words.texts
    sizes = words.ends - words.starts
    last_byte_idx = words.ends - 1
    is_non_letter = texts.matches(r"[^\x20\x09-\x0DA-Za-z\x80-\xFF]")
    non_letter_counts = np.add.reduceat(is_non_letter, words.starts, dtype=np.int32)
    is_plain = (non_letter_counts == texts.matches("[.,;:!?]")[last_byte_idx]) & (
        non_letter_counts < sizes
    )
    return {
        "n_plain_words": words.count(is_plain),
        "n_short_words": words.count(is_plain & (sizes <= 3)),
        "n_stops": words.count(texts.matches("[.]")[last_byte_idx]),
    }


def _repetition_counts(words: Words) -> dict[str, np.ndarray]:
    occurrences, unique_idx = _count_occurrences(words.hashes, words.text)
    max_occurrences = np.zeros(len(words.texts), np.int64)
    np.maximum.at(max_occurrences, words.text, occurrences)
    starts = np.flatnonzero(words.room >= _REPEAT_WINDOW)
    window_hashes = words.window_hashes(_REPEAT_WINDOW)[starts]
    starts = starts[_count_occurrences(window_hashes, words.text[starts])[0] > 1]
    return {
        "n_distinct_words": words.count(unique_idx),
        "n_commonest_word": max_occurrences,
        "n_echoes": words.count(
            (words.hashes == np.roll(words.hashes, -1)) & (words.room > 1)
        ),
        "n_repeat_words": words.count(
            range_coverage_mask(starts, starts + _REPEAT_WINDOW, len(words))
        ),
    }


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    ends = np.flatnonzero(words.texts.matches(r"\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    first_word = np.searchsorted(words.starts, starts)
    has_word = first_word < np.searchsorted(words.starts, ends)
    first_word = first_word[has_word]
    hashes = words.texts.hashes(starts[has_word], ends[has_word])
    _, unique_idx = _count_occurrences(hashes, words.text[first_word])
    line_counts = words.count(first_word)
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts - words.count(first_word[unique_idx]),
    }


def _count_occurrences(
    hashes: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's frequency within its text, and one index per distinct (text, hash) pair."""
    keys = hashes + random_from_seeds(text_idx.view(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    unique_idx = np.empty(len(counts), np.int64)
    unique_idx[inverse] = np.arange(len(keys))
    return counts[inverse], unique_idx
