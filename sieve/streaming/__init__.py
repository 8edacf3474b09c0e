"""Structured Streaming over the comment feed: sources, replay, idempotent snapshot tables."""
