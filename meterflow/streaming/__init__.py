"""Structured Streaming versions of the load, cleaning and aggregation jobs."""
