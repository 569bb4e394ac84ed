"""Structured Streaming versions of the ingest, counting and assembly jobs."""
