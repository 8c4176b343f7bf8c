"""Compare every report that has a SQL equivalent against DuckDB on typical, edge-case and empty data."""

import pytest

from millrace.plans.dashboards import ordered, pings
from millrace.plans.dashboards import expected_sql as dashboards_sql
from millrace.plans.landing import csv_checks, flights
from millrace.plans.landing import expected_sql as landing_sql
from millrace.plans.retail import access
from millrace.plans.retail import expected_sql as retail_sql
from millrace.plans.retail import orders as retail_orders
from millrace.plans.shop import (
    clicks,
    event_tables,
    messages,
    order_tables,
    orders,
    sales_files,
)
from millrace.plans.shop import expected_sql as shop_sql
from millrace.plans.shop import user_feed, users
from millrace.plans.students import feed, versions
from millrace.plans.students import expected_sql as students_sql
from millrace.plans.trackers import drift, live, quality, readings
from millrace.plans.trackers import expected_sql as trackers_sql
from tests.support import assert_matches_sql, get_physical_plan

EXPECTED_SQL = {
    readings.daily_patient_avg_batch: trackers_sql.DAILY_PATIENT_AVERAGES,
    live.readings_live_join: trackers_sql.READINGS_WITH_PATIENTS,
    drift.infer_ingest_schema: trackers_sql.FIELD_TYPES,
    quality.text_corrupt_lines: trackers_sql.CORRUPT_LINES,
    quality.expect_or_fail_gate: trackers_sql.VALIDATED_BATCHES,
    quality.quarantine_readings: trackers_sql.QUARANTINED_READINGS,
    quality.reconcile_layers: trackers_sql.LAYER_RECONCILIATION,
    retail_orders.expectation_report: retail_sql.ORDER_RULE_COUNTS,
    access.restricted_customer_view: retail_sql.NEW_YORK_CUSTOMERS,
    access.customers_for_state: retail_sql.UNITS_BY_STATE_FILTER,
    messages.click_events_parse: shop_sql.PARSED_EVENTS,
    messages.message_json_paths: shop_sql.MESSAGE_PATHS,
    messages.first_finalize_message: shop_sql.FIRST_PURCHASE_MESSAGE,
    messages.events_union_distinct: shop_sql.ALL_DISTINCT_EVENTS,
    messages.events_intersect: shop_sql.REPLAYED_EVENTS,
    messages.events_except: shop_sql.UNSEEN_EVENTS,
    clicks.user_event_pivot: shop_sql.USER_EVENT_COUNTS,
    clicks.clickpaths: shop_sql.CLICKPATHS,
    clicks.user_cart_history: shop_sql.CART_HISTORIES,
    clicks.number_events_per_user: shop_sql.NUMBERED_EVENTS,
    clicks.sql_function_labels: shop_sql.LABELLED_EVENTS,
    event_tables.merge_insert_only_events: shop_sql.EVENTS_AFTER_MERGE,
    event_tables.delete_rows_where: shop_sql.EVENTS_WITHOUT_KIOSKS,
    orders.order_transactions: shop_sql.ORDER_QUANTITIES,
    orders.king_item_revenues: shop_sql.KING_ITEM_REVENUES,
    orders.order_product_flags: shop_sql.PRODUCT_FLAGS,
    orders.unpivot_count: shop_sql.LEADING_PRODUCT_COUNTS,
    orders.item_day_grid: shop_sql.UNITS_PER_PRODUCT_AND_DAY,
    orders.orders_union_by_name: shop_sql.UNIONED_ORDERS,
    order_tables.orders_schema_evolution: shop_sql.UNIONED_ORDERS,
    order_tables.purchase_dates_load: shop_sql.DATED_PURCHASES,
    order_tables.add_check_constraints: shop_sql.CONSTRAINT_VIOLATIONS,
    order_tables.update_rows_where: shop_sql.CORRECTED_ORDERS,
    sales_files.overwrite_day_partitions: shop_sql.DAYS_AFTER_RELOAD,
    user_feed.profile_nulls: shop_sql.FEED_NULL_COUNTS,
    user_feed.profile_distinct: shop_sql.FEED_DISTINCT_COUNTS,
    user_feed.distinct_user_rows: shop_sql.DISTINCT_FEED_ROWS,
    user_feed.user_key_checks: shop_sql.USER_KEY_CHECKS,
    user_feed.clean_users: shop_sql.CLEAN_USERS,
    users.merge_fill_missing_email: shop_sql.USERS_AFTER_MERGE,
    users.users_pii_partitioned: shop_sql.USERS_BY_FIRST_TOUCH,
    users.users_database_roundtrip: shop_sql.EXPORTED_USERS,
    users.users_union_all: shop_sql.UNIONED_USER_TOTALS,
    users.users_full_outer: shop_sql.USERS_JOINED_WITH_FEED,
    users.users_with_without_orders: shop_sql.USERS_WITH_ORDER_FLAG,
    feed.student_table_lifecycle: students_sql.STUDENTS_AFTER_LIFECYCLE,
    feed.merge_change_feed: students_sql.CURRENT_STUDENTS,
    versions.table_at_version: students_sql.STUDENTS_AT_THIRD_VERSION,
    versions.table_at_time: students_sql.STUDENTS_AT_MID_TERM,
    versions.table_history_metrics: students_sql.VERSION_HISTORY,
    versions.expire_old_versions: students_sql.VERSION_RETENTION,
    flights.flight_delay_summary: landing_sql.FLIGHT_SUMMARY,
    flights.late_route_report: landing_sql.LATE_ROUTE_SHARES,
    flights.route_pair_totals: landing_sql.ROUTE_TOTALS,
    flights.csv_skip_rows: landing_sql.FLIGHTS_AFTER_SKIPPED_ROWS,
    flights.csv_drop_row_range: landing_sql.FLIGHTS_WITHOUT_ROW_RANGE,
    csv_checks.csv_strict_load: landing_sql.STRICT_LOAD_REPORT,
    csv_checks.csv_infer_types: landing_sql.CSV_COLUMN_TYPES,
    pings.ping_counts_alert: dashboards_sql.PING_COUNTS,
    pings.ping_window_average: dashboards_sql.PING_PERIOD_AVERAGES,
    pings.ping_user_summary: dashboards_sql.PING_SUMMARIES,
    pings.status_streaks: dashboards_sql.STATUS_STREAKS,
    ordered.lag_lead_by_group: dashboards_sql.NEIGHBOURING_BALANCES,
    ordered.running_total: dashboards_sql.RUNNING_REVENUE,
    ordered.exchange_positions: dashboards_sql.SWAPPED_NAMES,
    ordered.zip_by_position: dashboards_sql.PARTS_ZIPPED_WITH_CUSTOMERS,
}
UNSCALABLE_OPERATORS = ("EvalPython", "ExistingRDD")
CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("report", EXPECTED_SQL, ids=lambda report: report.__name__)
def test_report_matches_sql(spark, any_dir, report):
    result_df = report(spark, any_dir)
    assert_matches_sql(result_df, EXPECTED_SQL[report], any_dir)
    forbidden_operators = (
        UNSCALABLE_OPERATORS
        if report is orders.item_day_grid
        else UNSCALABLE_OPERATORS + CROSS_JOIN_OPERATORS
    )
    assert not [
        operator
        for operator in forbidden_operators
        if operator in get_physical_plan(result_df)
    ]
