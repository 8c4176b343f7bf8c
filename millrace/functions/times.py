"""Convert epoch values and ISO 8601 strings to timestamps and UTC dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.text import ISO_DATE, matches

# Timestamps are stored as 64-bit microsecond counts, which overflow slightly above this many seconds.
MAX_EPOCH_SECONDS = 9.0e12

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ZONE = r"Z|[+-][0-9]{2}(?::?[0-9]{2})?"
_HOURS_MINUTES = r"[0-9]{2}:[0-9]{2}"
_SECONDS = r":[0-9]{2}(?:\.[0-9]+)?"


def utc_timestamp_ntz(epoch_micros: Column | str) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ`` holding the UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", epoch_micros, F.expr(_EPOCH))


def utc_day(epoch_micros: Column | str) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return utc_timestamp_ntz(epoch_micros).cast("date")


def utc_day_sql(epoch_micros: str) -> str:
    """Build the SQL equivalent of :func:`utc_day`, for rules that are stored with a table."""
    return f"CAST(timestampadd(MICROSECOND, {epoch_micros}, {_EPOCH}) AS date)"


def utc_day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return utc_day(F.unix_micros(timestamp))


def utc_time_text(epoch_micros: Column | str) -> Column:
    """Format epoch microseconds as a UTC time of day, such as ``17:05:09``.

    Avoids ``date_format``, which converts through the session time zone and shifts times that fall in a DST gap.
    """
    return F.substring(
        F.substring_index(utc_timestamp_ntz(epoch_micros).cast("string"), " ", -1), 1, 8
    )


def whole_second(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp floored to the second, or null if out of range."""
    return F.when(
        F.abs(epoch_seconds) < MAX_EPOCH_SECONDS,
        F.timestamp_seconds(F.floor(epoch_seconds)),
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp; null if invalid. Missing parts default to midnight, zero seconds and UTC."""
    pattern = rf"({ISO_DATE})(?:[T ]({_HOURS_MINUTES})({_SECONDS})?({_ZONE})?)?"

    def get_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(text, pattern, group), F.lit("")), F.lit(default)
        )

    normalized = F.concat(
        get_group(1, ""),
        F.lit("T"),
        get_group(2, "00:00"),
        get_group(3, ":00"),
        get_group(4, "Z"),
    )
    is_complete = matches(text, rf"{ISO_DATE}T{_HOURS_MINUTES}{_SECONDS}(?:{_ZONE})")
    return (
        F.when(is_complete, text)
        .when(matches(text, pattern), normalized)
        .try_cast("timestamp_ltz")
    )
