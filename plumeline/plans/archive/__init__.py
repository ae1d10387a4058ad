"""Measurement archive jobs: validation, compaction, upserts, exports and summaries."""
