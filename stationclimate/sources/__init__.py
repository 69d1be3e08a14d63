"""Readers and writers: Parquet tables, raw station files, clean CSV exports."""
