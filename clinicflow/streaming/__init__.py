"""Incremental refresh of published results from landed data, with Structured Streaming."""
