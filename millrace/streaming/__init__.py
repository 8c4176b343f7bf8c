"""Incremental processing: streaming file ingestion and incremental loads between tables."""
