"""Z-order clustering, which lets a filter on any of the clustering columns skip most files."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.names import quote_identifiers, quoted

MAX_RANK_BITS = 12
SAMPLES_PER_RANK = 32


def partition_by_z_order(
    scan: DataFrame,
    columns: Sequence[str],
    num_partitions: int,
    row_count: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Repartition a file scan of ``row_count`` rows into similarly sized partitions with narrow ranges in ``columns``.

    Z-values are computed from quantile ranks rather than raw values, so they are robust to skew and outliers.
    Rows are Z-ordered separately for each value of the ``within`` columns.
    """
    bits = min(
        math.ceil(math.log2(num_partitions) / len(columns)) + 3,
        MAX_RANK_BITS,
        62 // len(columns),
    )
    boundaries = _quantile_boundaries(scan, columns, bits, row_count)
    ranks = {
        f"_rank_{index}": _rank(name, boundaries[name], bits)
        for index, name in enumerate(columns)
    }
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({rank}, {bit})), {bit * len(ranks) + index})"
        for bit in range(bits)
        for index, rank in enumerate(ranks)
    )
    # A file scan has the same row order on retry, so the row ID is a safe tiebreaker for spreading identical rows.
    with_z_value = scan.withColumns(ranks).selectExpr(
        *quote_identifiers(scan.columns),
        f"{interleaved} AS _curve",
        "hash(monotonically_increasing_id()) AS _tie",
    )
    sort_keys = [*quote_identifiers(within), "_curve"]
    return (
        with_z_value.repartitionByRange(num_partitions, *sort_keys, "_tie")
        .sortWithinPartitions(*sort_keys)
        .drop("_curve", "_tie")
    )


def _quantile_boundaries(
    scan: DataFrame, columns: Sequence[str], bits: int, row_count: int
) -> dict[str, Column]:
    """Return a constant array of quantiles for each column, estimated from a sample of bounded size."""
    num_ranks = 1 << bits
    sample = scan.select(quote_identifiers(columns)).sample(
        min(1.0, num_ranks * SAMPLES_PER_RANK / max(row_count, 1)), seed=0
    )
    sorted_values = sample.selectExpr(
        [f"sort_array(collect_list({c})) AS {c}" for c in quote_identifiers(columns)]
    )
    quantiles = sorted_values.selectExpr(
        [
            f"to_json(transform(sequence(1, {num_ranks - 1}), _i -> get({c}, int(_i / {num_ranks} * size({c})))))"
            for c in quote_identifiers(columns)
        ]
    ).first()
    return {
        name: F.from_json(F.lit(quantiles_json), ArrayType(scan.schema[name].dataType))
        for name, quantiles_json in zip(columns, quantiles, strict=True)
    }


def _rank(column: str, boundaries: Column, bits: int) -> Column:
    """Count the boundaries less than or equal to the value using binary search. Nulls get rank 0."""
    value = F.col(quoted(column))
    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(bits))]),
        F.lit(0),
        lambda rank, step: F.when(
            F.get(boundaries, rank + step - 1) <= value, rank + step
        ).otherwise(rank),
    )
