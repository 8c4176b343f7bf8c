"""Order table management: updates, constraints, partitioning and catalog operations."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import RuleViolation
from millrace.functions.names import quote_qualified_name
from millrace.functions.times import utc_day_sql
from millrace.operators.changes import Insert
from millrace.plans.shop.orders import load_order_sources, with_order_date
from millrace.session import make_scratch_path, make_unique_name
from millrace.sources.catalog import create_database, describe_table, list_tables
from millrace.sources.datasets import create_inline_table, load
from millrace.sources.folder import Folder
from millrace.tables import Table, Version
from millrace.tables.history import DAY_OF_MICROS
from millrace.tables.layout import compute_file_stats

log = logging.getLogger(__name__)

DATED_PURCHASE_SCHEMA = (
    "id string, transaction_timestamp string, price double, purchase_date date"
)
VALID_PURCHASE_DATE = "purchase_date > DATE'2020-01-01'"
ORDER_CONSTRAINTS = {
    "valid_date": f"{utc_day_sql('transaction_timestamp')} > DATE'2020-01-01'",
    "id_present": "order_id IS NOT NULL",
    "email_present": "email IS NOT NULL",
}


def create_orders_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch table of historical orders, partitioned by day."""
    table = Table.scratch(spark, "orders")
    orders = load(spark, data_dir, "shop_orders")
    table.replace(
        orders, partition_by="transaction_timestamp", partition_transform=DAY_OF_MICROS
    )
    return table


def overwrite_orders(orders: DataFrame, table: Table) -> Table:
    """Overwrite the table with the given orders, partitioned by order_date."""
    table.replace(with_order_date(orders), partition_by="order_date")
    return table


def add_satisfied_constraints(
    table: Table, constraints: Mapping[str, str]
) -> dict[str, int]:
    """Add the constraints that all existing rows satisfy, and return the violation count for every constraint."""
    try:
        table.add_constraints(constraints)
    except RuleViolation as exc:
        log.warning("not added to %s: %s", table.location, exc)
        if satisfied := {
            name: sql for name, sql in constraints.items() if name not in exc.failures
        }:
            table.add_constraints(satisfied)
        return dict.fromkeys(constraints, 0) | exc.failures
    return dict.fromkeys(constraints, 0)


def add_check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to add each order constraint, and report its violation count and whether it was added."""
    orders_table = create_orders_table(spark, data_dir)
    violations = add_satisfied_constraints(orders_table, ORDER_CONSTRAINTS)
    rows = [
        (name, count, name in orders_table.version().definition.constraints)
        for name, count in violations.items()
    ]
    return create_inline_table(
        spark, rows, "rule_name string, violating_rows bigint, added boolean"
    )


def merge_purchases(purchases: DataFrame, target_table: Table) -> Version:
    """Run an insert-only merge on id into a table with a generated purchase_date column."""
    generated_columns = {
        "purchase_date": utc_day_sql("CAST(transaction_timestamp AS bigint)")
    }
    target_table.create(
        DATED_PURCHASE_SCHEMA, generated=generated_columns, if_not_exists=True
    )
    return target_table.merge(purchases, ["id"], [Insert()])


def purchase_dates_load(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Load orders as purchases with a generated date and a valid_date flag. The load is idempotent."""
    source_table = Table.scratch(spark, "purchases")
    target_table = Table.scratch(spark, "purchase_dates")
    source_table.replace(
        load(spark, data_dir, "shop_orders").selectExpr(
            "string(order_id) AS id",
            "string(transaction_timestamp) AS transaction_timestamp",
            "purchase_revenue_in_usd AS price",
        )
    )
    for _ in range(loads):
        merge_purchases(source_table.read(), target_table)
    add_satisfied_constraints(target_table, {"valid_date": VALID_PURCHASE_DATE})
    return target_table.read().selectExpr(
        "*", f"({VALID_PURCHASE_DATE}) IS TRUE AS valid_date"
    )


def update_rows_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add one dollar to the revenue of orders whose email starts with ``t``, and return all orders."""
    orders_table = create_orders_table(spark, data_dir)
    orders_table.update(
        "email LIKE 't%'", {"purchase_revenue_in_usd": "purchase_revenue_in_usd + 1"}
    )
    return orders_table.read().select("order_id", "email", "purchase_revenue_in_usd")


def orders_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append retail orders to a table of shop orders, evolving the schema without rewriting existing data."""
    shop_orders, retail_orders = load_order_sources(spark, data_dir)
    orders_table = Table.scratch(spark, "all_orders")
    orders_table.replace(shop_orders)
    orders_table.append(retail_orders, evolve=True)
    return orders_table.read()


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, file and byte counts per daily order partition, to detect small files and skew."""
    return compute_file_stats(
        overwrite_orders(
            load(spark, data_dir, "shop_orders"), Table.scratch(spark, "orders")
        )
    )


def compare_managed_and_external(df: DataFrame, location: str) -> DataFrame:
    """Save ``df`` as a managed and an external table, drop both, and report what remains of each.

    Uses only new directories under ``location`` and a temporary database that is dropped afterwards.
    """
    spark = df.sparkSession
    database = make_unique_name("trial")
    create_database(spark, database, f"{location}/{database}")
    options_by_table = {
        "managed": {},
        "external": {"path": f"{location}/{database}_external"},
    }
    for name, options in options_by_table.items():
        df.write.saveAsTable(
            quote_qualified_name(f"{database}.{name}"), "parquet", **options
        )

    report = []
    for name in list_tables(spark, database):
        qualified_name = f"{database}.{name}"
        description = describe_table(spark, qualified_name)
        rows_stored = spark.table(quote_qualified_name(qualified_name)).count()
        spark.sql(f"DROP TABLE {quote_qualified_name(qualified_name)}")
        remaining_paths = (
            [description.location] if Folder(spark, description.location).has() else []
        )
        rows_left = spark.read.schema(df.schema).parquet(*remaining_paths).count()
        listed_after_drop = name in list_tables(spark, database)
        report.append(
            (
                description.kind,
                list(description.columns),
                rows_stored,
                listed_after_drop,
                rows_left,
            )
        )
    spark.sql(f"DROP DATABASE {quote_qualified_name(database)}")
    schema = "table_type string, column_names array<string>, rows_stored bigint, listed_after_drop boolean, rows_left bigint"
    return create_inline_table(spark, report, schema)


def managed_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalog metadata and DROP TABLE behavior for managed and external order tables."""
    return compare_managed_and_external(
        load(spark, data_dir, "shop_orders"), make_scratch_path(spark, "table_kinds")
    )
