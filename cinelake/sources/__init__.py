"""Readers and writers: Parquet tables, topics, CSV exports and JSON dumps."""
