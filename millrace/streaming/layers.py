"""Exactly-once incremental loads between tables.

Each write to a target records the last processed source version, so a run reads only the files appended
since then and is a no-op if there are none. Joins and merges run for every increment, so lookup tables
and new rows are broadcast through the driver only when they are very small.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from millrace.operators.changes import Insert, additive_update
from millrace.operators.quality import Rule
from millrace.operators.sizing import limit_broadcast_threshold
from millrace.sources.catalog import create_database
from millrace.tables import Table, Version

Transform = Callable[[DataFrame], DataFrame]


def register_layers(
    tables: Mapping[str, Table], database: str | None, storage_root: str
) -> None:
    """Register a job's tables in ``database``, if given. Each table becomes visible after its first write."""
    for name, table in tables.items() if database else ():
        table.register(
            f"{create_database(table.spark, database, f'{storage_root}/database')}.{name}"
        )


def append_incremental(
    source: Table, target: Table, transform: Transform, rules: Sequence[Rule] = ()
) -> Version:
    """Transform new ``source`` rows and append them to ``target``, applying quality rules and recording their counts."""
    processed_version, latest_version = _get_pending_version_range(source, target)
    if processed_version == latest_version:
        return target.version()
    with limit_broadcast_threshold(target.spark):
        incremental_df = transform(source.read_added(processed_version, latest_version))
        target.create(incremental_df.schema, if_not_exists=True)
        return target.append(
            incremental_df, rules=rules, progress={source.location: latest_version}
        )


def join_incremental(
    left: Table,
    right: Table,
    target: Table,
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    rules: Sequence[Rule] = (),
) -> Version:
    """Maintain ``target`` as the inner join of two append-only tables, regardless of which side arrives first.

    A stream-stream join without a watermark would keep both inputs in state indefinitely. This uses the
    tables in place of a state store, and rereads processed left rows only when new right rows have arrived.
    """
    (left_processed, left_latest), (right_processed, right_latest) = (
        _get_pending_version_range(left, target),
        _get_pending_version_range(right, target),
    )
    if (left_processed, right_processed) == (left_latest, right_latest):
        return target.version()
    with limit_broadcast_threshold(target.spark):
        joined_df = join_fn(
            left.read_added(left_processed, left_latest), right.read(right_latest)
        )
        if left_processed >= 0 and right_processed < right_latest:
            joined_df = joined_df.union(
                join_fn(
                    left.read(left_processed),
                    right.read_added(right_processed, right_latest),
                )
            )
        target.create(joined_df.schema, if_not_exists=True)
        return target.append(
            joined_df,
            rules=rules,
            progress={left.location: left_latest, right.location: right_latest},
        )


def append_distinct_incremental(
    source: Table, target: Table, transform: Transform
) -> Version:
    """Transform and deduplicate new rows, then insert those missing from an existing table. Matching is null-safe."""
    processed_version, latest_version = _get_pending_version_range(source, target)
    if processed_version == latest_version:
        return target.version()
    with limit_broadcast_threshold(target.spark):
        distinct_df = transform(
            source.read_added(processed_version, latest_version)
        ).distinct()
        return target.merge(
            distinct_df,
            distinct_df.columns,
            [Insert()],
            null_safe=True,
            progress={source.location: latest_version},
        )


def aggregate_incremental(
    source: Table, target: Table, keys: Sequence[str], aggregate_fn: Transform
) -> Version:
    """Aggregate new rows and add the results to an existing table of running totals. Key matching is null-safe.

    ``aggregate_fn`` must return one row of sums and counts per key. There is no watermark, so late-arriving
    rows are always included. Only partitions containing affected groups are rewritten.
    """
    processed_version, latest_version = _get_pending_version_range(source, target)
    if processed_version == latest_version:
        return target.version()
    with limit_broadcast_threshold(target.spark):
        aggregated_df = aggregate_fn(
            source.read_added(processed_version, latest_version)
        )
        update_clause = additive_update(
            [name for name in aggregated_df.columns if name not in keys]
        )
        return target.merge(
            aggregated_df,
            keys,
            [update_clause, Insert()],
            null_safe=True,
            progress={source.location: latest_version},
        )


def _get_pending_version_range(source: Table, target: Table) -> tuple[int, int]:
    """Return the last source version processed by the target (-1 if none) and the latest source version."""
    return (
        target.latest().progress.get(source.location, -1),
        source.version().version_no,
    )
