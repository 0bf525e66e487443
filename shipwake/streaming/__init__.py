"""Incremental (Structured Streaming) versions of the ingest and status jobs."""
