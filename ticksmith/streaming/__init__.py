"""Incremental ingest and reports on Structured Streaming."""
