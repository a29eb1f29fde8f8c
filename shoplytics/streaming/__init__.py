"""Structured Streaming versions of the ingest and the maintained reports."""
