"""Versioned Parquet tables with atomic writes and time travel.

Every write is a regular Spark job that follows the write-audit-publish pattern: it writes to a new
directory, validates the observed metrics, and then appends a row to a history table that tracks the
current partition directories. Files are immutable, so a failed job leaves the table unchanged.
"""

from millrace.tables.history import Definition, Version
from millrace.tables.table import Table

__all__ = ["Definition", "Table", "Version"]
