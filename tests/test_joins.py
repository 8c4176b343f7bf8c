"""Skew-safe joins and set operations match brute-force results and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.joins import (
    anti_join,
    balanced_join,
    cross_join_axis,
    semi_join,
)
from millrace.operators.sets import intersect_distinct, except_distinct
from millrace.operators.sizing import (
    computed_once,
    estimate_size_bytes,
    fits_broadcast,
    heavy_keys,
    ensure_min_parallelism,
)
from millrace.session import session_settings
from millrace.sources.folder import Folder, plain_path
from tests.support import (
    to_sorted_rows,
    create_df,
    logged_events,
    get_physical_plan,
    rows,
    read_task_metrics,
)


def generate_skewed_rows(seed: int, num_rows: int, heavy) -> list[tuple]:
    """Generate (key, value) rows with null keys and duplicates, skewed toward the key `heavy`."""
    rng = random.Random(seed)
    return [
        (rng.choice([heavy, heavy, None, *rng.sample(range(20), 3)]), rng.randrange(5))
        for _ in range(num_rows)
    ]


def brute_force_join(left, right, how, null_safe):
    def keys_match(key, other_key):
        return key == other_key and (null_safe or key is not None)

    result = [
        (key, a, b)
        for key, a in left
        for other_key, b in right
        if keys_match(key, other_key)
    ]
    if how in ("left", "full"):
        result += [
            (key, a, None)
            for key, a in left
            if not any(keys_match(key, other_key) for other_key, _ in right)
        ]
    if how in ("right", "full"):
        result += [
            (key, None, b)
            for key, b in right
            if not any(keys_match(key, other_key) for other_key, _ in left)
        ]
    return to_sorted_rows(result)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize(
    ("how", "right_heavy"),
    [("inner", 1), ("left", 1), ("left", 2), ("right", 99), ("full", 2)],
)
def test_balanced_join_matches_brute_force(
    spark, either_scale, how, right_heavy, null_safe
):
    left = generate_skewed_rows(1, 90, heavy=1)
    right = generate_skewed_rows(2, 40, heavy=right_heavy)
    joined_df = balanced_join(
        create_df(spark, left, "k int, a int"),
        create_df(spark, right, "k bigint, b int"),
        ["k"],
        how,
        null_safe=null_safe,
    )
    assert rows(joined_df.select("k", "a", "b")) == brute_force_join(
        left, right, how, null_safe
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "2000", "10MB"])
def test_semi_and_anti_joins_split_matched_and_unmatched_rows(
    spark, large_scale, broadcast_limit
):
    left = generate_skewed_rows(3, 60, heavy=1)
    right = [(key % 9 or None, 0) for key in range(2000)]
    join_inputs = create_df(spark, left, "k int, a int"), create_df(
        spark, right, "k int, b int"
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert rows(semi_join(*join_inputs, ["k"])) == to_sorted_rows(
            row for row in left if row[0] in range(1, 9)
        )
        assert rows(anti_join(*join_inputs, ["k"])) == to_sorted_rows(
            row for row in left if row[0] not in range(1, 9)
        )


@pytest.mark.parametrize("value", ["id", "0"], ids=["different rows", "exact copies"])
def test_hot_key_is_distributed_across_partitions(spark, large_scale, value):
    facts_df = spark.range(30_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 7, id) AS k", f"{value} AS a"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = balanced_join(
            facts_df,
            spark.range(30_000).selectExpr("id AS k", "id AS b"),
            ["k"],
            "left",
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 30_000 / 6
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_small_side_is_broadcast_without_shuffle(spark):
    plan = get_physical_plan(
        balanced_join(spark.range(10**9).toDF("k"), spark.range(10).toDF("k"), ["k"])
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_detects_hot_keys_by_sampling(spark):
    keys_df = spark.range(300_000).selectExpr("IF(id % 3 = 0, NULL, id) AS k", "id")
    assert keys_df.where(heavy_keys(keys_df, ["k"]).is_heavy).count() == 100_000
    assert heavy_keys(keys_df, ["id"]) is None
    assert heavy_keys(keys_df.limit(0), ["k"]) is None


def test_non_skewed_keys_are_not_collected_to_driver(spark, tmp_path):
    def measure_result_bytes(num_keys: int) -> int:
        with logged_events(spark, tmp_path / str(num_keys)) as events:
            assert (
                heavy_keys(
                    spark.range(num_keys).selectExpr("id", "1 AS n"), ["id"], "n"
                )
                is None
            )
        return sum(task["Result Size"] for task in read_task_metrics(events))

    shuffle_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert measure_result_bytes(200_000) < 1.1 * measure_result_bytes(4_000)


def test_hot_key_threshold_accounts_for_non_skewed_keys(spark):
    key_counts_df = spark.range(1000).selectExpr(
        "id", "CASE id WHEN 0 THEN 500000 WHEN 1 THEN 100000 ELSE 1000 END AS n"
    )
    hot_keys = heavy_keys(key_counts_df, ["id"], "n")
    assert rows(key_counts_df.where(hot_keys.is_heavy)) == [(0, 500_000)]
    assert hot_keys.pieces == 6


def test_cross_join_emits_each_pair_once_and_broadcasts_only_small_axis(
    spark, either_scale
):
    axis_df = spark.range(11).toDF("item")
    grid_df = cross_join_axis(spark.range(5).toDF("day"), axis_df)
    assert rows(grid_df) == to_sorted_rows(
        (day, item) for day in range(5) for item in range(11)
    )
    assert ("Broadcast" in get_physical_plan(grid_df)) == fits_broadcast(axis_df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "1000"])
def test_set_operations_compare_nested_values_and_nulls(spark, broadcast_limit):
    schema = "s struct<x:int>, items array<int>"
    shared = [(None, None), ((1,), [1, 2])]
    left_only = [((None,), None), (None, []), ((1,), [2, 1])]
    left_df = create_df(spark, (shared + left_only) * 2, schema)
    right_df = create_df(spark, [*shared, ((9,), [])] * 200, schema)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert rows(intersect_distinct(left_df, right_df)) == to_sorted_rows(shared)
        assert rows(except_distinct(left_df, right_df)) == to_sorted_rows(left_only)


def test_nondeterministic_input_is_materialized_and_cleaned_up_on_exit(spark):
    with computed_once(spark.range(5).selectExpr("uuid() AS id")) as materialized_df:
        files = [
            Folder(spark, plain_path(file)) for file in materialized_df.inputFiles()
        ]
        assert files
        assert all(file.has() for file in files)
    assert not any(file.has() for file in files)


def test_only_medium_sized_inputs_are_repartitioned(spark):
    small_df, medium_df, large_df = (
        spark.range(size, numPartitions=1) for size in (10, 500_000, 10**9)
    )
    assert estimate_size_bytes(large_df) == 8 * 10**9
    assert ensure_min_parallelism(small_df) is small_df
    assert ensure_min_parallelism(large_df) is large_df
    assert (
        ensure_min_parallelism(medium_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 4
    )
