"""Errors that jobs are expected to catch and report."""

from __future__ import annotations

from collections.abc import Mapping


class MillraceError(Exception):
    """Base class for all Millrace exceptions."""


class SchemaMismatch(MillraceError):
    """The input columns or types do not match the target schema."""


class RuleViolation(MillraceError):
    """Rows violated a blocking data quality rule, so nothing was committed."""

    def __init__(self, failures: Mapping[str, int], rows_checked: int):
        self.failures = dict(failures)
        self.rows_checked = rows_checked
        summary = ", ".join(
            f"{name} ({count} of {rows_checked} rows)"
            for name, count in failures.items()
        )
        super().__init__(f"rule broken: {summary}")


class TableExists(MillraceError):
    """The table cannot be created because it already exists."""


class UnknownVersion(MillraceError):
    """The requested table version was never written, or has expired."""


class ConcurrentWrite(MillraceError):
    """Another writer committed a version first; the write can be retried."""


class NotAppendOnly(MillraceError):
    """Rows were updated or deleted in a table used as an incremental source."""
