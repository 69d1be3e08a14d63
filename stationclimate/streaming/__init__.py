"""Continuous ingest of station files with Structured Streaming."""
