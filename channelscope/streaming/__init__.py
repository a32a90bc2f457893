"""Checkpointed incremental ingest of newly landed files with Structured Streaming."""
