"""Heart-rate tracker pipelines over batches of JSON readings and patient reference data."""
