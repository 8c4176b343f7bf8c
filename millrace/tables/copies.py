"""Incrementally synced deep copies, and shallow clones that share the source table's data files."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import TableExists
from millrace.functions.names import quote_identifiers
from millrace.sources.ledger import Ledger
from millrace.tables import parts
from millrace.tables.audit import WriteResult
from millrace.tables.history import NO_TABLE, Version
from millrace.tables.table import Table

_LAST_DEEP_COPY_KEY = "last deep copy"


def deep_copy(source: Table, copy: Table) -> Version:
    """Sync the source's rows into data files owned by ``copy``, copying only the changed partitions.

    Files are immutable, so comparing both tables' paths with those at the last sync detects every
    change without scanning any data. If nothing changed, no version is committed.
    """
    source_head = source.version()
    base = copy.latest()
    stale_partitions = set(parts.group_by_partition(source_head.paths + base.paths))
    last_sync = (
        copy.version(base.progress[_LAST_DEEP_COPY_KEY])
        if _LAST_DEEP_COPY_KEY in base.progress
        else NO_TABLE
    )
    if (
        last_sync.parameters.get("source") == source.location
        and base.definition == source_head.definition
    ):
        stale_partitions = _find_changed_partitions(
            source.version(int(last_sync.parameters["version"])), source_head
        ) | _find_changed_partitions(last_sync, base)
        if not stale_partitions:
            return base

    paths_to_copy = [
        path
        for path in source_head.paths
        if parts.get_partition_folder(path) in stale_partitions
    ]
    result = copy.stage(
        source_head.definition,
        parts.read_paths(source.spark, source_head.definition, paths_to_copy),
    )
    return copy.publish(
        base,
        "DEEP COPY",
        replace(
            result,
            rows_deleted=base.row_count + result.rows_inserted - source_head.row_count,
        ),
        keep=[
            path
            for path in base.paths
            if parts.get_partition_folder(path) not in stale_partitions
        ],
        definition=source_head.definition,
        parameters={"source": source.location, "version": str(source_head.version_no)},
        progress={_LAST_DEEP_COPY_KEY: base.version_no + 1},
    )


def build_sync_report(copy: Table, before: Version, after: Version) -> DataFrame:
    """Report each partition's sync outcome (unchanged, recopied or removed) and its row count in both versions."""
    old, new = set(before.paths), set(after.paths)
    scans = [
        parts.read_paths(
            copy.spark,
            after.definition,
            sorted(paths),
            F.lit(in_old).alias("_was"),
            F.lit(in_new).alias("_is"),
        )
        for paths, in_old, in_new in (
            (old & new, True, True),
            (old - new, True, False),
            (new - old, False, True),
        )
    ]
    outcome = "CASE WHEN NOT any(_is) THEN 'removed' WHEN every(_was AND _is) THEN 'unchanged' ELSE 'recopied' END"
    agg_exprs = (
        f"{outcome} AS outcome",
        "count_if(_was) AS rows_before",
        "count_if(_is) AS rows_after",
    )
    df = parts.with_partition_column(reduce(DataFrame.union, scans), after.definition)
    return df.groupBy(quote_identifiers(after.definition.partitions)).agg(
        *map(F.expr, agg_exprs)
    )


def shallow_clone(source: Table, clone: Table) -> Version:
    """Create a table that references the source's current files. Later writes to either do not affect the other."""
    if clone.exists():
        raise TableExists(clone.location)
    head = source.version()
    for location in parts.group_by_owner(head.paths):
        _get_clone_ledger(source.spark, location).add(location=clone.location)
    parameters = {"source": source.location, "version": str(head.version_no)}
    result = WriteResult(head.paths, rows_inserted=head.row_count)
    return clone.publish(
        NO_TABLE,
        "SHALLOW CLONE",
        result,
        definition=head.definition,
        parameters=parameters,
    )


def list_shallow_clones(table: Table) -> list[Table]:
    """Return the shallow clones created from this table's files, including clones of clones."""
    return [
        Table(table.spark, clone.location)
        for clone in _get_clone_ledger(table.spark, table.location).rows().collect()
    ]


def _get_clone_ledger(spark: SparkSession, location: str) -> Ledger:
    return Ledger(spark, f"{location}/clones", "location string")


def _find_changed_partitions(before: Version, after: Version) -> set[str]:
    return set(parts.group_by_partition(set(before.paths) ^ set(after.paths)))
