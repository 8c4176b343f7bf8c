"""Row-level data quality rules and key uniqueness checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import RuleViolation
from millrace.functions.names import all_not_null_sql, quote_identifiers, sql_text
from millrace.sources.datasets import create_inline_table


class OnViolation(Enum):
    """The action to take when a row violates a rule. The violation is always counted."""

    KEEP = "keep"
    DROP = "drop"
    FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should satisfy. Both false and null count as violations."""

    name: str
    condition: str
    on_violation: OnViolation = OnViolation.KEEP

    @property
    def broken(self) -> str:
        """A SQL predicate that is true for rows that violate the rule. Never evaluates to null."""
        return f"(({self.condition}) IS NOT TRUE)"


def passes(rules: Sequence[Rule]) -> str:
    """Build a SQL predicate matching the rows that satisfy every ``DROP`` rule."""
    return (
        " AND ".join(
            f"NOT {rule.broken}"
            for rule in rules
            if rule.on_violation is OnViolation.DROP
        )
        or "true"
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply rules to a batch or stream, dropping invalid rows or failing the job with the violated rule's name."""
    fail_clauses = " ".join(
        f"WHEN {rule.broken} THEN raise_error({sql_text(f'rule broken: {rule.name}')})"
        for rule in rules
        if rule.on_violation is OnViolation.FAIL
    )
    return df.where(
        f"CASE {fail_clauses} ELSE {passes(rules)} END"
        if fail_clauses
        else passes(rules)
    )


def with_failed_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a failed_rules column listing the names of the rules each row violates, in alphabetical order."""
    names = ", ".join(
        f"IF({rule.broken}, {sql_text(rule.name)}, NULL)"
        for rule in sorted(rules, key=lambda r: r.name)
    )
    return df.selectExpr("*", f"array_compact(array({names})) AS failed_rules")


def refused(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate at least one rule, with a failed_rules column."""
    return with_failed_rules(
        df.where(" OR ".join(rule.broken for rule in rules)), rules
    )


def require_rules(df: DataFrame, rules: Sequence[Rule]) -> None:
    """Evaluate all rules in a single pass and raise ``RuleViolation`` with the violation counts if any fail."""
    rows_checked, *counts = df.selectExpr(
        "count(*)", *[f"count_if({rule.broken})" for rule in rules]
    ).first()
    if failure_counts := {
        rule.name: count for rule, count in zip(rules, counts, strict=True) if count
    }:
        raise RuleViolation(failure_counts, rows_checked)


def rule_report(
    spark: SparkSession, failure_counts: Mapping[str, int], rows_checked: int
) -> DataFrame:
    """Report the counts collected during a write as one row per rule: rule_name, passed_rows and failed_rows."""
    rows = [
        (name, rows_checked - failed_rows, failed_rows)
        for name, failed_rows in failure_counts.items()
    ]
    return create_inline_table(
        spark, rows, "rule_name string, passed_rows bigint, failed_rows bigint"
    )


def uniqueness_check(df: DataFrame, keys: Sequence[str], check_name: str) -> DataFrame:
    """Check that non-null keys are unique and return a single summary row. An empty input passes."""
    key_counts = (
        df.where(all_not_null_sql(keys))
        .groupBy(quote_identifiers(keys))
        .agg(F.count("*").alias("_rows"))
    )
    return key_counts.selectExpr(
        f"{sql_text(check_name)} AS check_name",
        "count(*) AS keys_checked",
        "count_if(_rows > 1) AS violating_keys",
        "coalesce(max(_rows), 0) AS max_rows",
        "count_if(_rows > 1) = 0 AS passed",
    )
