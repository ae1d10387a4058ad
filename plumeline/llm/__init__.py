"""Text preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

A *document* is a row with a bigint `doc_id` and a string `text`. Unless documented otherwise,
operators treat null text as empty, return one output row per input row, and pass other columns
through. An output column replaces any input column with the same name.
"""
