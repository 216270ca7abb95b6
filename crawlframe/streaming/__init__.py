"""Structured Streaming versions of the extraction and snapshot jobs."""
