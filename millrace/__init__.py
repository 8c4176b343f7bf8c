"""Millrace turns raw files and feeds into clean, queryable tables with stock Apache Spark."""

__version__ = "0.1.0"
