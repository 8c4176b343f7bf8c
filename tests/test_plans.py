"""Query plan tests for column pruning, predicate pushdown, scan and shuffle counts, and broadcast size checks."""

import re

import pytest

from millrace.operators.changes import Insert, Update
from millrace.plans.dashboards import ordered, pings
from millrace.plans.landing import csv_checks, flights
from millrace.plans.retail import access
from millrace.plans.shop import clicks, messages, orders, users
from millrace.plans.trackers import quality, readings
from tests.support import counted_scans, get_physical_plan


def describe_file_scans(df) -> str:
    """Return the read schema and pushed filters of every file scan in the plan."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return "\n".join(
        re.findall(r"^(?:ReadSchema|PushedFilters): .*", plan, re.MULTILINE)
    )


@pytest.mark.parametrize(
    ("report", "unread"),
    [
        (clicks.clickpaths, "item_name"),
        (clicks.user_cart_history, "coupon"),
        (clicks.sql_function_labels, "state"),
        (orders.item_day_grid, "price_in_usd"),
        (orders.king_item_revenues, "quantity"),
        (readings.daily_patient_avg_batch, "file_name"),
    ],
)
def test_unused_columns_are_pruned(spark, data_dir, report, unread):
    scan_details = describe_file_scans(report(spark, data_dir))
    assert "ReadSchema" in scan_details
    assert unread not in scan_details


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (access.restricted_customer_view, "EqualTo(state,NY)"),
        (access.customers_for_state, "EqualTo(state,CA)"),
        (flights.route_pair_totals, "EqualTo(folder,flights)"),
    ],
)
def test_filters_are_pushed_down(spark, data_dir, report, pushed):
    assert pushed in describe_file_scans(report(spark, data_dir))


@pytest.mark.parametrize(
    ("report", "shuffles"),
    [
        (messages.click_events_parse, 0),
        (orders.king_item_revenues, 0),
        (messages.events_except, 1),
        (clicks.user_event_pivot, 1),
        (clicks.user_cart_history, 1),
        (pings.ping_window_average, 1),
    ],
)
def test_plan_has_expected_shuffle_count(
    spark, awkward_dir, large_scale, report, shuffles
):
    assert get_physical_plan(report(spark, awkward_dir)).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "report",
    [
        clicks.clickpaths,
        clicks.number_events_per_user,
        flights.csv_drop_row_range,
        ordered.exchange_positions,
        ordered.running_total,
        orders.item_day_grid,
        users.users_full_outer,
    ],
)
def test_large_inputs_avoid_broadcast_and_single_partition_exchange(
    spark, awkward_dir, large_scale, report
):
    assert not re.findall(
        "Broadcast|SinglePartition", get_physical_plan(report(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("report", "data_set", "passes"),
    [
        (clicks.clickpaths, "web_events", 1),
        (clicks.clickpaths, "shop_orders", 2),
        (quality.quarantine_readings, "recording_lines", 1),
        (csv_checks.csv_infer_types, "landing_lines", 2 * len(csv_checks.CSV_FOLDERS)),
        (flights.route_pair_totals, "landing_lines", 2),
    ],
)
def test_inputs_have_expected_scan_count(
    spark, data_dir, large_scale, tmp_path, report, data_set, passes
):
    with counted_scans(spark, tmp_path / "log") as scan_counts:
        report(spark, data_dir).write.format("noop").mode("append").save()
    assert (
        sum(count for location, count in scan_counts.items() if data_set in location)
        == passes
    )


def test_merge_scans_target_twice_even_with_hot_key(
    spark, table, either_scale, tmp_path
):
    table.replace(
        spark.range(300).selectExpr("IF(id % 3 = 0, 0, id) AS id", "'old' AS v")
    )
    with counted_scans(spark, tmp_path / "log") as scan_counts:
        merge_result = table.merge(
            spark.range(0, 900, 300).selectExpr("id", "'new' AS v"),
            ["id"],
            [Update(), Insert()],
        )
    assert (merge_result.rows_updated, merge_result.rows_inserted) == (100, 2)
    assert (
        sum(
            count
            for location, count in scan_counts.items()
            if "table_write" in location
        )
        == 2
    )
