"""Column expressions for arrays and spans within a row. All are subquadratic in the row length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_POWERS_OF_TWO = f"array({', '.join(str(1 << power) for power in range(31))})"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.coalesce(combine(F.get(acc, i - stride), value), value),
        )

    def scan(arr: Column) -> Column:
        return F.aggregate(
            F.filter(F.expr(_POWERS_OF_TWO), lambda stride: stride < F.size(arr)),
            arr,
            scan_step,
        )

    return bind(values, scan)


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements of a :func:`bind`-bound array, in about log2(width) passes.

    ``combine`` takes a window, the adjacent window to its right (null past the end) and the right window's width.
    """

    def merge_windows(left: Column, right: Column, right_width: int) -> Column:
        shifted = F.slice(right, width - right_width + 1, F.size(right))
        return F.zip_with(left, shifted, lambda x, y: combine(x, y, right_width))

    if width == 1:
        return values
    if width % 2:
        return merge_windows(sliding_reduce(values, width - 1, combine), values, 1)
    return bind(
        sliding_reduce(values, width // 2, combine),
        lambda halves: merge_windows(halves, halves, width // 2),
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``end`` of the gaps before, between and after sorted, non-overlapping spans."""

    def get_gap(i: Column) -> Column:
        start = F.get(spans, i - 1)["end"]
        end = F.get(spans, i)["start"]
        return F.struct(
            F.coalesce(start, F.lit(0)).alias("start"),
            F.coalesce(end, length).alias("end"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(spans)), get_gap)


def byte_slice(data: Column, start: Column, end: Column) -> Column:
    """Return bytes ``[start, end)`` as a string. Unlike slicing by code point, this avoids scanning the prefix."""
    return F.substring(data, start + 1, end - start).cast("string")


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted, non-overlapping UTF-8 byte spans."""

    def extract_gaps(data: Column) -> Column:
        return F.transform(
            gaps(spans, F.length(data)),
            lambda gap: byte_slice(data, gap["start"], gap["end"]),
        )

    return bind(text.cast("binary"), extract_gaps)
