"""Incremental ingest of landing areas with Structured Streaming."""
