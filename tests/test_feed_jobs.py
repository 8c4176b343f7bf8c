"""Tests for the jobs that merge feeds into the student and stock tables."""

from pathlib import Path

import pytest

from millrace.errors import TableExists
from millrace.plans.dashboards.stock import upsert_deliveries, initialize_stock
from millrace.plans.students.expected_sql import CURRENT_STUDENTS
from millrace.plans.students.feed import apply_change_feed, run_lifecycle
from millrace.sources.datasets import load
from millrace.tables import Table
from tests.support import assert_matches_sql, create_df, rows


def test_resumed_change_feed_applies_each_batch_once(spark, awkward_dir, table):
    changes_df = load(spark, awkward_dir, "student_changes")
    for feed_df in (changes_df.where("batch_no < 5"), changes_df, changes_df):
        apply_change_feed(feed_df, Table(spark, table.location))
    assert (
        table.version().version_no == changes_df.select("batch_no").distinct().count()
    )
    assert_matches_sql(table.read(), CURRENT_STUDENTS, awkward_dir)


def test_lifecycle_commits_five_versions(spark, awkward_dir, table):
    changes_df = load(spark, awkward_dir, "student_changes")
    run_lifecycle(changes_df, table)
    operations = ["CREATE TABLE", "APPEND", "UPDATE", "DELETE", "MERGE"]
    assert rows(table.history().select("version_no", "operation")) == list(
        enumerate(operations)
    )
    with pytest.raises(TableExists):
        run_lifecycle(changes_df, table)


def test_upsert_increments_stock_and_inserts_only_accepted_deliveries(spark, table):
    schema = "l_partkey int, l_suppkey int, quantity double"
    initialize_stock(create_df(spark, [(1, 1, 1.0), (1, 2, 2.0)], schema), table)
    deliveries = [(1, 1, 10.0, False), (2, 1, 20.0, True), (2, 2, 30.0, False)]
    merge_result = upsert_deliveries(
        create_df(spark, deliveries, f"{schema}, accepted boolean"), table
    )
    assert rows(table.read()) == [
        (1, 1, 11.0, "updated"),
        (1, 2, 2.0, "kept"),
        (2, 1, 20.0, "inserted"),
    ]
    assert (
        merge_result.rows_updated,
        merge_result.rows_inserted,
        merge_result.rows_deleted,
    ) == (1, 1, 0)
