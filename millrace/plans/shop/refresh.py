"""Nightly shop refresh: rebuild the three tables from historical data, then apply the latest feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.shop.event_tables import merge_email_events, overwrite_events
from millrace.plans.shop.messages import new_events
from millrace.plans.shop.sales_files import convert_sales_to_orders, stream_sales
from millrace.plans.shop.users import merge_user_feed, overwrite_users
from millrace.sources.datasets import create_inline_table, load
from millrace.streaming.sinks import append_to_table
from millrace.tables import Table, Version


def refresh_shop(
    spark: SparkSession, data_dir: str, sales_dir: str, storage_dir: str
) -> DataFrame:
    """Refresh the orders, users and events tables under ``storage_dir``, and report row changes from the feeds.

    Every run rebuilds from historical data, so rerunning after an interruption produces the same tables.
    """
    orders_table, users_table, events_table = (
        Table(spark, f"{storage_dir}/{name}") for name in ("orders", "users", "events")
    )

    orders_baseline = orders_table.replace(load(spark, data_dir, "shop_orders"))
    # Use a separate checkpoint per rebuild: the overwrite discards streamed rows, so their files must be reloaded.
    checkpoint = f"{storage_dir}/progress/orders_{orders_baseline.version_no}"
    append_to_table(
        convert_sales_to_orders(stream_sales(spark, sales_dir)),
        orders_table,
        checkpoint,
    )

    users_baseline = overwrite_users(load(spark, data_dir, "shop_users"), users_table)
    merge_user_feed(load(spark, data_dir, "users_dirty"), users_table)

    events_baseline = overwrite_events(
        load(spark, data_dir, "web_events"), events_table
    )
    merge_email_events(new_events(spark, data_dir), events_table)

    report = [
        ("orders", *_count_changes_since(orders_baseline, orders_table)),
        ("users", *_count_changes_since(users_baseline, users_table)),
        ("events", *_count_changes_since(events_baseline, events_table)),
    ]
    schema = "table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint, rows_after bigint"
    return create_inline_table(spark, report, schema)


def _count_changes_since(baseline: Version, table: Table) -> tuple[int, int, int, int]:
    latest = table.version()
    new_versions = [
        table.version(version_no)
        for version_no in range(baseline.version_no + 1, latest.version_no + 1)
    ]
    return (
        baseline.row_count,
        sum(v.rows_inserted for v in new_versions),
        sum(v.rows_updated for v in new_versions),
        latest.row_count,
    )
