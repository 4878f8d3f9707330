"""Structured Streaming versions of landing, deduplication, alerts and running counts."""
