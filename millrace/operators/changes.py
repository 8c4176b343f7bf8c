"""UPDATE, DELETE and MERGE as DataFrame transformations.

Each returns the target's columns plus ``ACTION``, which records the change applied to the row. Deleted
rows stay in the output, so that a single pass can both count the changes and write the remaining rows.
Conditions and values are SQL expressions, and a null condition is treated as false.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millrace.errors import SchemaMismatch
from millrace.functions.names import all_not_null_sql, quoted
from millrace.operators.joins import (
    anti_join,
    balanced_join,
    comparable_keys,
    plain_join,
    salted_join,
)
from millrace.operators.schemas import type_sql
from millrace.operators.sizing import fits_broadcast, heavy_keys

ACTION = "_action"
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
AMBIGUOUS_MERGE = "several source rows match one target row"


@dataclass(frozen=True)
class Update:
    """Update a matched row. If ``values`` is omitted, set every column shared with the source."""

    when: str = "true"
    values: Mapping[str, str] | None = None


@dataclass(frozen=True)
class Delete:
    """Delete a matched row."""

    when: str = "true"


@dataclass(frozen=True)
class Insert:
    """Insert an unmatched source row. If ``values`` is omitted, set every column shared with the source."""

    when: str = "true"
    values: Mapping[str, str] | None = None


Clause = Update | Delete | Insert
_ACTIONS = {Update: UPDATED, Delete: DELETED, Insert: INSERTED}
_KEEP, _IGNORE = -1, -2


def update_rows(df: DataFrame, where: str, values: Mapping[str, str]) -> DataFrame:
    """Update the rows that match a condition. All expressions are evaluated against the original row."""
    _require_columns(values, df.columns)
    columns = [
        _case_when_sql(
            [(where, values[field.name])] if field.name in values else [],
            quoted(field.name),
            field,
        )
        for field in df.schema
    ]
    return df.selectExpr(*columns, f"IF({where}, '{UPDATED}', '{KEPT}') AS {ACTION}")


def delete_rows(df: DataFrame, where: str) -> DataFrame:
    """Mark the rows that match a condition as deleted."""
    return df.selectExpr("*", f"IF({where}, '{DELETED}', '{KEPT}') AS {ACTION}")


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clauses: Sequence[Clause],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Merge a source into a target. Expressions refer to the target row as ``t`` and the source row as ``s``.

    The first clause whose condition is true applies, and a source row that satisfies none is ignored.
    Null keys never match unless ``null_safe`` is set. Duplicate target rows are all changed, but
    the job fails if multiple source rows match the same target row.

    A large source is joined to the target with skewed keys salted, in a single full outer join if there are
    insert clauses. A small source is broadcast to avoid shuffling the target. Either way, the target is
    scanned once in full and once more for its keys.
    """
    inserts = [clause for clause in clauses if isinstance(clause, Insert)]
    packed_target = _pack_rows(target, keys, "t")
    packed_source = _pack_rows(source, keys, "s")
    join_keys = packed_target.columns[:-1]
    if inserts and not fits_broadcast(packed_source):
        return _apply_clauses(
            _outer_join_with_match_counts(
                packed_target, packed_source, join_keys, null_safe
            ),
            target.schema,
            source.columns,
            clauses,
        )

    source_by_key = _collapse_source_by_key(packed_source, join_keys)
    if fits_broadcast(packed_source):
        joined = plain_join(
            packed_target, F.broadcast(source_by_key), join_keys, "left", null_safe
        )
    else:
        joined = balanced_join(
            packed_target,
            source_by_key,
            join_keys,
            "left",
            null_safe=null_safe,
            right_unique=True,
        )
    existing = _apply_clauses(
        joined,
        target.schema,
        source.columns,
        [c for c in clauses if not isinstance(c, Insert)],
    )
    return (
        existing.union(
            get_rows_to_insert(target, source, keys, inserts, null_safe=null_safe)
        )
        if inserts
        else existing
    )


def get_rows_to_insert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    inserts: Sequence[Insert],
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Return only the rows that a merge would insert. The source is not deduplicated."""
    unmatched = anti_join(
        filter_insertable(source, inserts), target, keys, null_safe=null_safe
    ).selectExpr(
        f"CAST(NULL AS {type_sql(target.schema)}) AS t",
        "struct(*) AS s",
        "0 AS _matches",
    )
    return _apply_clauses(unmatched, target.schema, source.columns, inserts)


def filter_insertable(source: DataFrame, inserts: Sequence[Insert]) -> DataFrame:
    """Return the source rows that satisfy the condition of at least one insert clause."""
    return source.alias("s").where(
        " OR ".join(f"({clause.when})" for clause in inserts) or "false"
    )


def additive_update(columns: Sequence[str]) -> Update:
    """Build an update clause that adds source values to target values. Like ``sum``, it ignores nulls."""
    return Update(
        values={
            name: "coalesce(t.{0} + s.{0}, t.{0}, s.{0})".format(quoted(name))
            for name in columns
        }
    )


def get_rows_after_change(changes: DataFrame) -> DataFrame:
    """Return the resulting table, without the deleted rows or the ``ACTION`` column."""
    return changes.where(f"{ACTION} != '{DELETED}'").drop(ACTION)


def _pack_rows(df: DataFrame, keys: Sequence[str], alias: str) -> DataFrame:
    """Select the join keys and the whole row as a struct, which is null after a join only if there was no match."""
    return df.selectExpr(
        *[f"{quoted(key)} AS _key_{index}" for index, key in enumerate(keys)],
        f"struct(*) AS {alias}",
    )


def _collapse_source_by_key(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    return source.groupBy(*keys).agg(
        F.expr("any_value(s) AS s"), F.expr("count(*) AS _matches")
    )


def _outer_join_with_match_counts(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool
) -> DataFrame:
    """Full outer join the target and source, adding the number of source rows per key.

    Keys skewed in the target are salted, and their source rows are replicated for each salt. Keys skewed
    in the source are only valid if they are new, so their rows bypass the join, and one representative row
    is joined to fail the merge if the key already exists. Unmatched replicas and representatives are dropped.
    """
    # Hashing skips nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_columns = [*comparable_keys(target, source, keys), *map(F.isnull, keys)]
    target_skew = heavy_keys(target, hash_columns)
    source_skew = heavy_keys(source, hash_columns)
    is_replicated = target_skew.is_heavy if target_skew else F.lit(False)
    can_match = F.expr("true" if null_safe else all_not_null_sql(keys))
    bypasses_join = (source_skew.is_heavy if source_skew else F.lit(False)) | (
        is_replicated & ~can_match
    )

    with_counts = source.where(~bypasses_join).withColumn(
        "_matches", F.count("*").over(Window.partitionBy(*keys))
    )
    join_source = with_counts.union(
        _collapse_source_by_key(source.where(bypasses_join), keys)
    ).withColumn("_spare", is_replicated | bypasses_join)
    joined = salted_join(
        target, join_source, keys, "full", null_safe, target_skew
    ).where("t IS NOT NULL OR NOT _spare")
    return joined.unionByName(
        source.where(bypasses_join).select("s"), allowMissingColumns=True
    )


def _apply_clauses(
    joined: DataFrame,
    schema: StructType,
    source_columns: list[str],
    clauses: Sequence[Clause],
) -> DataFrame:
    """Apply the first matching clause to each pair of ``t`` and ``s``, either of which may be null."""

    def build_conditions_sql(*clause_types: type) -> str:
        return " ".join(
            f"WHEN {c.when} THEN {index}"
            for index, c in enumerate(clauses)
            if isinstance(c, clause_types)
        )

    clause_index_sql = f"""CASE WHEN t IS NULL THEN CASE {build_conditions_sql(Insert)} WHEN true THEN {_IGNORE} END
                      WHEN s IS NULL THEN {_KEEP}
                      WHEN _matches > 1 THEN raise_error('{AMBIGUOUS_MERGE}')
                      {build_conditions_sql(Update, Delete)} ELSE {_KEEP} END"""
    with_clause = joined.selectExpr("t", "s", f"{clause_index_sql} AS _clause").where(
        f"t IS NOT NULL OR _clause != {_IGNORE}"
    )

    branches = {name: [] for name in schema.names}
    for index, clause in enumerate(clauses):
        if not isinstance(clause, Delete):
            for name, value in _assignments(clause, schema, source_columns).items():
                branches[name].append((f"_clause = {index}", value))
    columns = [
        _case_when_sql(branches[field.name], f"t.{quoted(field.name)}", field)
        for field in schema
    ]
    actions = " ".join(
        f"WHEN {index} THEN '{_ACTIONS[type(clause)]}'"
        for index, clause in enumerate(clauses)
    )
    return with_clause.selectExpr(
        *columns, f"CASE _clause {actions} WHEN {_KEEP} THEN '{KEPT}' END AS {ACTION}"
    )


def _assignments(
    clause: Update | Insert, schema: StructType, source_columns: Sequence[str]
) -> Mapping[str, str]:
    if clause.values is None:
        return {
            name: f"s.{quoted(name)}" for name in schema.names if name in source_columns
        }
    _require_columns(clause.values, schema.names)
    return clause.values


def _require_columns(values: Mapping[str, str], columns: Sequence[str]) -> None:
    if unknown := [name for name in values if name not in columns]:
        raise SchemaMismatch(f"cannot assign to unknown columns: {', '.join(unknown)}")


def _case_when_sql(
    branches: Sequence[tuple[str, str]], otherwise: str, field: StructField
) -> str:
    """Build the CASE WHEN expression for a column, casting each branch's value to the column's type."""
    cases = " ".join(
        f"WHEN {when} THEN CAST({value} AS {type_sql(field.dataType)})"
        for when, value in branches
    )
    value = f"CASE {cases} ELSE {otherwise} END" if branches else otherwise
    return f"{value} AS {quoted(field.name)}"
