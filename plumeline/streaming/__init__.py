"""Structured Streaming jobs over topics.

Each job takes a topic, a sink and `StreamSettings`, and returns the started query. No job drops
late messages, and results do not depend on micro-batch boundaries.
"""
