"""Readers and writers: Parquet, delimited text, JSON, raw files, SQL databases and the catalog."""
