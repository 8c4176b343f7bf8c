"""Retail pipelines for CSV customer exports and JSON orders."""
