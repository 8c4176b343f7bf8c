"""Ingestion of landing zone text files: flights, orders, product catalogs and flow logs."""
