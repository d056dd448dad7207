"""Readers and writers: Parquet tables, uploaded CSV lines, message topics, model folders."""
