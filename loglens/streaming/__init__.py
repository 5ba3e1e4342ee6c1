"""Structured Streaming and incremental versions of the report jobs."""
