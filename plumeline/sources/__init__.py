"""Data sources and sinks: the paginated feed, topics and stored tables."""
