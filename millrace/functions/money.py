"""Column expressions for dollar amounts stored as integer cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_INTEGER = "decimal(38,0)"


def to_cents(dollars: Column) -> Column:
    """Multiply by 100 in double precision and truncate toward zero; null if the result does not fit a bigint."""
    cents = dollars * 100
    return F.when(cents < float(2**63), cents.try_cast("bigint"))


def sum_cents(cents: Column | str) -> Column:
    """Sum an array's non-null elements, returning 0 if there are none and null on bigint overflow."""
    total = F.aggregate(
        cents, F.lit(0).cast(_WIDE_INTEGER), lambda acc, x: acc + F.zeroifnull(x)
    )
    return total.try_cast("bigint")
