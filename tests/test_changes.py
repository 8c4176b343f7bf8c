"""Test the update, delete and merge DataFrame transformations."""

import pytest
from pyspark.errors import PySparkException

from millrace.errors import SchemaMismatch
from millrace.operators.changes import (
    AMBIGUOUS_MERGE,
    Delete,
    Insert,
    Update,
    additive_update,
    delete_rows,
    merge_rows,
    get_rows_after_change,
    update_rows,
)
from millrace.operators.sizing import SKEWED_KEY_MIN_ROWS_CONF
from millrace.session import session_settings
from tests.support import to_sorted_rows, create_df, get_physical_plan, rows

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JOIN_STRATEGY_CONFS = {
    "BroadcastHashJoin": {},
    "FullOuter": NO_BROADCAST_CONF,
    "_left_piece": NO_BROADCAST_CONF | {SKEWED_KEY_MIN_ROWS_CONF: "1"},
}


@pytest.fixture(params=JOIN_STRATEGY_CONFS)
def strategy(request, spark):
    with session_settings(spark, JOIN_STRATEGY_CONFS[request.param]):
        yield request.param


def test_update_expressions_use_original_values(spark):
    df = create_df(spark, [(1, 2), (5, 3), (None, 4)], "a int, b int")
    updated_df = update_rows(df, "a < b", {"a": "b", "b": "a + 0.9"})
    assert rows(updated_df) == to_sorted_rows(
        [(2, 1, "updated"), (5, 3, "kept"), (None, 4, "kept")]
    )
    with pytest.raises(SchemaMismatch):
        update_rows(df, "true", {"c": "1"})


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = create_df(spark, [(1,), (7,), (7,), (None,)], "v int")
    assert rows(get_rows_after_change(delete_rows(df, "v > 6"))) == to_sorted_rows(
        [(1,), (None,)]
    )


def test_merge_applies_first_matching_clause(spark, strategy):
    target_df = create_df(
        spark,
        [(1, "a"), (1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")],
        "t int, s string",
    )
    changes = [
        (1, "new", "update"),
        (2, None, "delete"),
        (3, "x", None),
        (5, "g", "insert"),
        (5, "g", "insert"),
    ]
    changes += [(6, "h", "update"), (7, "i", "stub"), (None, "j", "insert")]
    source_df = create_df(spark, changes, "t int, s string, kind string")
    clauses = [
        Update("s.kind = 'update' AND t.s = 'a'"),
        Delete("s.kind != 'insert'"),
        Insert("s.kind = 'insert'"),
        Insert("s.kind = 'stub'", {"t": "-s.t"}),
    ]
    merged_df = merge_rows(target_df, source_df, ["t"], clauses)
    assert rows(merged_df) == to_sorted_rows(
        [
            *[(1, "new", "updated"), (5, "g", "inserted")] * 2,
            (1, "b", "deleted"),
            (2, "c", "deleted"),
            (3, "d", "kept"),
            (4, "e", "kept"),
            (None, "f", "kept"),
            (-7, None, "inserted"),
            (None, "j", "inserted"),
        ]
    )
    assert strategy in get_physical_plan(merged_df)


def test_additive_upsert_sums_amounts_on_null_safe_keys(spark, strategy):
    schema = "name string, color string, grams float"
    stock_df = create_df(spark, [("bean", None, 1.0), ("bean", "red", 2.0)], schema)
    deliveries_df = create_df(
        spark, [("bean", None, 10.0), (None, "red", 20.0)], schema
    )
    merged_df = merge_rows(
        stock_df,
        deliveries_df,
        ["name", "color"],
        [additive_update(["grams"]), Insert()],
        null_safe=True,
    )
    assert rows(get_rows_after_change(merged_df)) == to_sorted_rows(
        [("bean", None, 11.0), ("bean", "red", 2.0), (None, "red", 20.0)]
    )


def test_merge_rejects_multiple_source_rows_per_target_row(spark, strategy):
    target_df = create_df(spark, [(1, 0)], "k int, v int")
    source_df = create_df(spark, [(1, 1), (1, 2)], "k int, v int")
    with pytest.raises(PySparkException, match=AMBIGUOUS_MERGE):
        merge_rows(target_df, source_df, ["k"], [Update(), Insert()]).collect()


@pytest.mark.parametrize("null_safe", [False, True])
def test_merge_handles_skewed_keys_in_source_and_target(spark, strategy, null_safe):
    schema = "a int, b int, v string"
    target_df = create_df(
        spark, [(1, 1, "old")] * 20 + [(None, 2, "old")] * 20 + [(3, 3, "old")], schema
    )
    new_rows = [(4, 4, "new")] * 20 + [(2, None, "new")]
    source_df = create_df(spark, [(1, 1, "new"), (None, 2, "new"), *new_rows], schema)
    null_key_rows = (
        [(None, 2, "new")] * 20
        if null_safe
        else [(None, 2, "old")] * 20 + [(None, 2, "new")]
    )
    merged_df = merge_rows(
        target_df, source_df, ["a", "b"], [Update(), Insert()], null_safe=null_safe
    )
    assert rows(get_rows_after_change(merged_df)) == to_sorted_rows(
        [(1, 1, "new")] * 20 + [(3, 3, "old"), *null_key_rows, *new_rows]
    )
