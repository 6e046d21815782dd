"""Readers and writers: Parquet tables, the CSV export and the message topic."""
