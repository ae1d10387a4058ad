r"""Column expressions for a chat template that prevents delimiter injection.

A turn consists of `### role:`, a newline, the text, `</turn>` and a newline. Roles and text are
escaped by doubling backslashes and inserting one after each marker's first character: `<\/turn>`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from plumeline.llm.columns import null_to_empty

OPENING, SEPARATOR, CLOSING = "### ", ":\n", "</turn>"
TURN_END = f"{CLOSING}\n"


def turn_header(role: Column | str) -> Column:
    """Build the header that precedes a turn's text. A null role is treated as empty."""
    return concat(lit(OPENING), escape_markers(role, SEPARATOR), lit(SEPARATOR))


def escape_markers(text: Column | str, *extra_markers: str) -> Column:
    """Escape backslashes and template markers in `text`. Null text is treated as empty."""
    markers = (OPENING, CLOSING, *extra_markers)
    patterns = (
        f"{re.escape(marker[0])}(?={re.escape(marker[1:])})" for marker in markers
    )
    return regexp_replace(null_to_empty(text), "|".join([r"\\", *patterns]), r"$0\\")


def unescape_markers(text: Column) -> Column:
    """Reverse the escaping applied by `escape_markers`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(conversation: Column | str) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs, one per turn."""
    raw_turns = array_remove(split(conversation, re.escape(TURN_END)), "")
    split_turns = transform(
        raw_turns, lambda turn: split(turn, re.escape(SEPARATOR), 2)
    )

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(OPENING) + 1))
        return struct(
            unescape_markers(role).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return transform(split_turns, parse_turn)


def extract_masked_texts(utf8: Column, spans: Column | str) -> Column:
    """Extract and unescape the text in each byte span of a formatted UTF-8 binary conversation."""

    def extract_span(span: Column) -> Column:
        span_bytes = substr(utf8, span["start"] + 1, span["end"] - span["start"])
        return unescape_markers(span_bytes.cast("string"))

    return transform(spans, extract_span)
