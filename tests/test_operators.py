"""Tests for flattening, reshaping, profiling, data quality rules and schema validation."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import RuleViolation, SchemaMismatch
from millrace.operators.nested import expand_struct, flatten
from millrace.operators.profiling import (
    distinct_profile,
    estimated_distinct_profile,
    null_profile,
    preview,
    composite_key_sql,
)
from millrace.operators.quality import (
    OnViolation,
    Rule,
    enforce_rules,
    refused,
    require_rules,
    uniqueness_check,
)
from millrace.operators.reshape import (
    group_by_unordered_pair,
    count_values_across_columns,
    max_per_key,
    pivot_count,
)
from millrace.operators.schemas import require_schema, schema_report
from tests.support import to_sorted_rows, create_df, get_physical_plan, rows


def test_flattens_nested_structs_and_arrays(spark):
    schema = "`a.b` struct<c:struct<d:int>,grid:array<array<int>>>, people array<struct<tags:array<string>>>, m map<int,int>"
    nested_df = create_df(
        spark,
        [(((1,), [[2, 3], []]), [(["x", "y"],)], [(0, 0)]), (None, [], None)],
        schema,
    )
    flat_df = flatten(nested_df)
    assert flat_df.columns == ["a.b_c_d", "a.b_grid", "people_tags", "m"]
    assert rows(flat_df.drop("m")) == to_sorted_rows(
        [*((1, n, tag) for n in (2, 3, None) for tag in "xy"), (None, None, None)]
    )
    assert flatten(nested_df, keep_lists=["a.b_grid"]).count() == 3


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(SchemaMismatch, match="a_b"):
        flatten(create_df(spark, [], "a struct<b:int>, A_b int"))


def test_expand_struct_evaluates_expression_once(spark):
    lines_df = spark.range(3).selectExpr("concat(id, ',', id) AS line")
    parsed_df = expand_struct(lines_df, F.from_csv("line", "a int, b int")).where(
        "a > 0 AND b > 1"
    )
    assert get_physical_plan(parsed_df).count("from_csv") == 1
    assert rows(parsed_df) == [(2, 2)]


def test_max_per_key_aggregates_columns_independently(spark):
    input_df = create_df(
        spark,
        [(1, "b", None), (1, "a", 5), (None, None, None)],
        "k int, text string, n int",
    )
    assert rows(max_per_key(input_df, ["k"])) == to_sorted_rows(
        [(1, "b", 5), (None, None, None)]
    )


def test_pivot_shuffles_once_and_leaves_empty_cells_null(spark):
    clicks_df = create_df(
        spark, [(1, "it's"), (1, "it's"), (1, "b"), (2, "B")], "user int, page string"
    )
    counts_df = pivot_count(clicks_df, ["user"], "page", ["it's", "b"])
    assert get_physical_plan(counts_df).count("Exchange") == 1
    assert rows(counts_df) == [(1, 2, 1), (2, None, None)]


def test_values_are_counted_across_columns(spark):
    winners_df = create_df(spark, [(2, 1, 1), (3, 1, None)], "a int, b int, c int")
    assert rows(
        count_values_across_columns(winners_df, ["a", "b", "c"], "player", "wins")
    ) == [(1, 3), (2, 1), (3, 1)]


def test_pair_grouping_ignores_order(spark):
    calls_df = create_df(
        spark,
        [(1, 2, 5), (2, 1, 6), (3, None, 7)],
        "caller int, callee int, seconds int",
    )
    assert rows(
        group_by_unordered_pair(calls_df, "caller", "callee", ("a", "b")).sum("seconds")
    ) == [(1, 2, 11), (3, 3, 7)]


def test_profiles_count_nulls_and_distinct_values(spark):
    input_df = create_df(
        spark, [(1, ""), (1, ""), (1, None), (None, None)], "a int, `b c` string"
    )
    assert rows(null_profile(input_df)) == [("a", 4, 3, 1, 1), ("b c", 4, 2, 2, 1)]
    profile_exprs = {
        "a": "a",
        "all": composite_key_sql(input_df.columns),
        "with a": composite_key_sql(input_df.columns, required=["a"]),
    }
    assert rows(distinct_profile(input_df, profile_exprs)) == [
        ("a", 3, 1),
        ("all", 4, 3),
        ("with a", 3, 2),
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    columns = (
        "id",
        "IF(id < 9, '', NULL) AS blank",
        "int(NULL) AS unset",
        "array(id) AS list",
    )
    input_df = spark.range(200_000).selectExpr(*columns)
    baseline_profile = {
        row[0]: row[1:] for row in rows(estimated_distinct_profile(input_df))
    }
    estimates_with_duplicates = {
        row[0]: row[2]
        for row in rows(
            estimated_distinct_profile(input_df.union(input_df).repartition(7))
        )
    }
    assert baseline_profile == {
        "id": (200_000, pytest.approx(200_000, rel=0.03)),
        "blank": (9, 1),
        "unset": (0, 0),
    }
    assert estimates_with_duplicates == {
        name: estimate for name, (_, estimate) in baseline_profile.items()
    }


def test_preview_includes_total_row_count(spark):
    assert [row.total_rows for row in preview(spark.range(1000), 3).collect()] == [
        1000
    ] * 3


def test_dropped_rows_are_reported_as_rejected(spark):
    input_df = create_df(spark, [(1,), (2,), (-1,), (None,)], "v int")
    rules = [
        Rule("positive", "v > 0", OnViolation.DROP),
        Rule("odd", "v % 2 != 0", OnViolation.DROP),
    ]
    assert rows(enforce_rules(input_df, [*rules, Rule("only counted", "false")])) == [
        (1,)
    ]
    assert rows(refused(input_df, rules)) == to_sorted_rows(
        [(2, ["odd"]), (-1, ["positive"]), (None, ["odd", "positive"])]
    )


def test_fail_rule_raises_even_when_all_columns_are_pruned(spark):
    with pytest.raises(PySparkException, match="rule broken: small"):
        enforce_rules(
            spark.range(9), [Rule("small", "id < 8", OnViolation.FAIL)]
        ).count()


def test_require_rules_reports_violation_counts(spark):
    with pytest.raises(RuleViolation) as exc_info:
        require_rules(
            spark.range(9), [Rule("small", "id < 7"), Rule("present", "id IS NOT NULL")]
        )
    assert (exc_info.value.failures, exc_info.value.rows_checked) == ({"small": 2}, 9)


def test_uniqueness_ignores_null_keys(spark):
    keys_df = create_df(spark, [(1,), (1,), (2,), (None,), (None,), (None,)], "k int")
    assert rows(uniqueness_check(keys_df, ["k"], "check")) == [
        ("check", 2, 1, 2, False)
    ]
    assert rows(uniqueness_check(keys_df.limit(0), ["k"], "check")) == [
        ("check", 0, 0, 0, True)
    ]


@pytest.mark.usefixtures("spark")
def test_schema_validation_ignores_nullability():
    actual = StructType.fromDDL("a int NOT NULL, b struct<c:int NOT NULL>")
    require_schema(actual, "a int, b struct<c:int>")
    require_schema(actual, "b struct<c:int>, a int", ordered=False)
    for mismatched_ddl in (
        "b struct<c:int>, a int",
        "a bigint, b struct<c:int>",
        "a int",
        "a int, b struct<d:int>",
    ):
        with pytest.raises(SchemaMismatch):
            require_schema(actual, mismatched_ddl)


def test_schema_report_covers_all_columns_of_longer_schema(spark):
    report_df = schema_report(
        create_df(spark, [(1, 2)], "a int, b int"), "a bigint, c int, d int"
    )
    assert rows(report_df) == [
        (1, "a", "a", True, False, 1),
        (2, "c", "b", False, True, 1),
        (3, "d", None, False, False, 1),
    ]
