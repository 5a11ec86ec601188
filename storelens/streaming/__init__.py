"""Structured Streaming versions of the incremental export jobs."""
