"""Structured Streaming versions of the feed maintenance jobs."""
