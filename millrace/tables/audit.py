"""Stage rows in a new directory, validating them and collecting write metrics in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import RuleViolation, SchemaMismatch
from millrace.functions.names import quote_identifiers, quoted
from millrace.operators.changes import ACTION, DELETED, INSERTED, UPDATED
from millrace.operators.quality import OnViolation, Rule, passes
from millrace.operators.schemas import require_schema, type_sql
from millrace.sources.folder import Folder
from millrace.tables.history import HIDDEN_PARTITION, Definition
from millrace.tables.parts import (
    FILE_COLUMN,
    WRITE_PREFIX,
    rebalance_by_layout,
    with_partition_column,
)

# Optional input column that data quality rules can reference. It is not written to the table.
EVIDENCE = "_evidence"
_STORED = "_stored"
RESERVED_NAMES = (
    ACTION,
    EVIDENCE,
    _STORED,
    FILE_COLUMN,
    HIDDEN_PARTITION,
    "table_write",
)


@dataclass(frozen=True)
class WriteResult:
    """The paths added by a write, along with its row-level metrics."""

    paths: tuple[str, ...] = ()
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_deleted: int = 0
    rows_dropped: int = 0
    rule_failures: Mapping[str, int] = field(default_factory=dict)


def write_audited(
    folder: Folder,
    definition: Definition,
    df: DataFrame,
    rules: Sequence[Rule] = (),
    *,
    arranged: bool = False,
) -> WriteResult:
    """Write rows to an unpublished directory, raising if validation against the definition or rules fails.

    Rows without an ``ACTION`` column count as inserts. The table's layout is applied unless ``arranged`` is
    set. Metrics are collected in the write stage itself, so retried tasks are not double-counted.
    """
    skip_filter = ACTION not in df.columns and all(
        rule.on_violation is not OnViolation.DROP for rule in rules
    )
    output_columns = [*definition.schema.names, *definition.hidden]
    if ACTION not in df.columns:
        df = df.withColumn(ACTION, F.lit(INSERTED))
    df, constraint_rules = _conform_to_definition(df, definition)
    rules = [*rules, *constraint_rules]
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError(f"rule names must differ: {[rule.name for rule in rules]}")
    df = with_partition_column(df, definition)
    if not arranged:
        df = rebalance_by_layout(df, definition)

    not_deleted = f"{ACTION} != '{DELETED}'"
    metric_conditions = {
        "checked": not_deleted,
        "stored": _STORED,
        "inserted": f"{_STORED} AND {ACTION} = '{INSERTED}'",
        "updated": f"{ACTION} = '{UPDATED}'",
        "deleted": f"{ACTION} = '{DELETED}'",
        **{
            f"rule_{index}": f"{not_deleted} AND {rule.broken}"
            for index, rule in enumerate(rules)
        },
    }
    observation = Observation()
    df = df.selectExpr("*", f"{not_deleted} AND {passes(rules)} AS {_STORED}")
    df = df.observe(
        observation,
        *[
            F.expr(f"count_if({expr}) AS {name}")
            for name, expr in metric_conditions.items()
        ],
    )
    # Skip the filter for plain appends: optimizing any filter takes time quadratic in the number of columns.
    writer = (
        (df if skip_filter else df.where(_STORED))
        .selectExpr(quote_identifiers(output_columns))
        .write
    )
    path = folder.reserve(f"{WRITE_PREFIX}w")
    try:
        writer.parquet(path, partitionBy=definition.partitions)
        metrics = observation.get
        failures = {
            rule.name: metrics[f"rule_{index}"] for index, rule in enumerate(rules)
        }
        fatal_rule_names = {
            rule.name for rule in rules if rule.on_violation is OnViolation.FAIL
        }
        if fatal_failures := {
            name: count
            for name, count in failures.items()
            if count and name in fatal_rule_names
        }:
            raise RuleViolation(fatal_failures, metrics["checked"])
    except Exception:
        folder.discard(path)
        raise

    if not metrics["stored"]:
        folder.discard(path)
        paths = ()
    else:
        paths = (
            tuple(folder.find(f"{path}/*=*")) if definition.partition_by else (path,)
        )
    rows_dropped = metrics["checked"] - metrics["stored"]
    return WriteResult(
        paths,
        metrics["inserted"],
        metrics["updated"],
        metrics["deleted"],
        rows_dropped,
        failures,
    )


def _conform_to_definition(
    df: DataFrame, definition: Definition
) -> tuple[DataFrame, list[Rule]]:
    """Validate the schema and compute missing generated columns.

    Also return rules that enforce the table's constraints and check any generated columns the caller supplied.
    """
    schema = definition.schema
    if reserved := [name for name in schema.names if name.lower() in RESERVED_NAMES]:
        raise SchemaMismatch(f"reserved column names: {', '.join(reserved)}")
    missing_generated = [
        name for name in definition.generated if name not in df.columns
    ]
    expected_schema = StructType(
        [column for column in schema if column.name not in missing_generated]
    )
    actual_schema = StructType(
        [column for column in df.schema if column.name not in (ACTION, EVIDENCE)]
    )
    require_schema(actual_schema, expected_schema, ordered=False)

    conditions = dict(definition.constraints)
    for name, expression in definition.generated.items():
        cast_expr = f"CAST({expression} AS {type_sql(schema[name].dataType)})"
        if name in missing_generated:
            df = df.withColumn(name, F.expr(cast_expr))
        else:
            conditions[f"{name} is generated"] = f"{quoted(name)} <=> {cast_expr}"
    return df, [
        Rule(name, condition, OnViolation.FAIL)
        for name, condition in conditions.items()
    ]
