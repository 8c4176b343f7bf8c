"""Tests that ordered operators match single-partition window results without using such a window."""

import random
from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import sequences
from millrace.operators.sequences import (
    Neighbour,
    swap_by_parity,
    collapse_streaks,
    with_neighbours,
    with_row_number,
    with_running_total,
    zip_rows,
)
from tests.support import to_sorted_rows, create_df, get_physical_plan, rows


@pytest.fixture
def mixed(spark):
    """Skewed data with two hot keys (one null) and several small groups, including tied and null values."""
    rng = random.Random(7)
    groups = ["heavy"] * 8 + [None] * 6 + list("abcdef")
    values = [
        (n, rng.choice(groups), rng.choice([None, *range(12)])) for n in range(300)
    ]
    return create_df(spark, values, "n int, g string, v int")


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_row_number_matches_window_function(mixed, either_scale, groups):
    order = [F.desc("v"), "n"]
    expected = mixed.withColumn(
        "p", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    assert rows(with_row_number(mixed, order, "p", groups)) == rows(expected)


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_neighbours_match_lag_and_lead(mixed, either_scale, groups, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 4)
    window = Window.partitionBy(*groups).orderBy("v", "n")
    expected = mixed.select(
        "*", F.lag("v").over(window), F.lead("v", 9, -1).over(window)
    )
    neighbours = {"before": Neighbour("v", -1), "after": Neighbour("v", 9, default=-1)}
    assert rows(with_neighbours(mixed, ["v", "n"], neighbours, groups)) == rows(
        expected
    )


def test_row_number_spreads_duplicate_rows_across_partitions(spark, large_scale):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr(
        "'same' AS g", "1 AS v"
    )
    numbered_df = with_row_number(duplicates_df, ["v"], "p", groups=["g"])
    assert rows(numbered_df.select("p")) == to_sorted_rows((p,) for p in range(1, 8001))
    partition_files = with_row_number(duplicates_df, ["v"], "p").inputFiles()
    assert len(partition_files) == 4
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_tied_rows_share_running_total(mixed, either_scale):
    amounts_df = mixed.selectExpr(
        "v", "IF(v IS NULL OR v IN (4, 5, 6, 7), NULL, n) AS amount"
    )
    expected = amounts_df.withColumn("total", F.sum("amount").over(Window.orderBy("v")))
    result = with_running_total(amounts_df, "amount", ["v"], "total")
    assert rows(result) == rows(expected)
    assert "SinglePartition" not in get_physical_plan(result)


def test_decimal_running_totals_are_exact(spark, large_scale):
    amounts_df = spark.range(1, 41).selectExpr("id", "0.01 AS amount")
    totals_df = with_running_total(amounts_df, "amount", ["id"], "total").select(
        "id", "total"
    )
    assert rows(totals_df) == to_sorted_rows(
        (n, Decimal(n).scaleb(-2)) for n in range(1, 41)
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    runs=st.lists(
        st.tuples(st.sampled_from(["won", "lost", None]), st.integers(1, 25)),
        max_size=6,
    )
)
def test_collapse_streaks_matches_python_reference(spark, large_scale, runs):
    sequence = list(enumerate(status for status, length in runs for _ in range(length)))
    grouped = [
        (status, [time for time, _ in run])
        for status, run in groupby(sequence, lambda row: row[1])
    ]
    expected = [
        (streak_no, status, t[0], t[-1], len(t))
        for streak_no, (status, t) in enumerate(grouped, start=1)
    ]
    assert rows(
        collapse_streaks(
            create_df(spark, sequence[::-1], "t int, status string"),
            "status",
            "t",
            ["t"],
        )
    ) == to_sorted_rows(expected)


def test_values_are_swapped_by_parity(spark, large_scale):
    seats_df = create_df(spark, enumerate("abcde", start=1), "id int, name string")
    swapped_df = swap_by_parity(seats_df, "id", "name", 3, "new").select("id", "new")
    assert rows(swapped_df) == to_sorted_rows(enumerate("dbcae", start=1))


def test_zip_rows_truncates_to_shorter_input(spark, large_scale):
    marks_df = create_df(spark, [(90,), (70,), (80,)], "mark int")
    names_df = create_df(spark, [("b",), ("a",)], "name string")
    assert rows(zip_rows(marks_df, ["mark"], names_df, ["name"], "n")) == [
        (1, 70, "a"),
        (2, 80, "b"),
    ]
