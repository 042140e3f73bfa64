"""Readers and writers: parquet tables, JSON lines, log text, summary files and file listings."""
