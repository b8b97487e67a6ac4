"""Structured Streaming ingest: file stream, replay-safe sinks, running totals."""
