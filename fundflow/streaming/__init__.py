"""Structured Streaming ingest of files as they arrive."""
