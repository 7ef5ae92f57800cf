"""Readers and writers: CSV exports, JSON-lines flight files, Parquet tables
and message topics."""
