"""Structured Streaming versions of the feed and lookup jobs."""
