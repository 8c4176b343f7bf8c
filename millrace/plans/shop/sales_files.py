"""Ingest the pipe-delimited order files that the checkout system exports several times a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.names import quote_qualified_name
from millrace.operators.schemas import schema_report
from millrace.plans.landing.zone import CSV_FOLDERS, load_folder_lines
from millrace.plans.shop.order_tables import overwrite_orders
from millrace.plans.shop.orders import with_order_date
from millrace.session import stored
from millrace.sources.catalog import (
    create_view,
    describe_table,
    publish,
    refresh_and_read,
    register_external_table,
)
from millrace.sources.datasets import load
from millrace.sources.delimited import (
    cast_decimals_sql,
    cast_decimals,
    with_decimals_as_text,
)
from millrace.sources.files import with_lineage
from millrace.sources.lines import data_lines, parse_lines
from millrace.streaming.ingest import stream_files
from millrace.streaming.sinks import append_to_table
from millrace.tables import Table, Version, parts

SALE_SCHEMA = (
    "order_id bigint, email string, transactions_timestamp bigint, total_item_quantity int, "
    "purchase_revenue_in_usd double, unique_items int, items string"
)
ITEMS_SCHEMA = (
    "array<struct<coupon:string,item_id:string,item_name:string,"
    "item_revenue_in_usd:double,price_in_usd:double,quantity:bigint>>"
)
SALES_CSV = CSV_FOLDERS["sales_csv"]


def convert_sales_to_orders(sales: DataFrame) -> DataFrame:
    """Rename and cast sales columns to the order history schema, parsing items from single-quoted JSON."""
    return sales.selectExpr(
        "order_id",
        "email",
        "transactions_timestamp AS transaction_timestamp",
        "bigint(total_item_quantity) AS total_item_quantity",
        "purchase_revenue_in_usd",
        "bigint(unique_items) AS unique_items",
        f"from_json(items, '{ITEMS_SCHEMA}') AS items",
    )


def table_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the order history schema differs from the schema contract for order files."""
    return schema_report(load(spark, data_dir, "shop_orders"), SALE_SCHEMA)


def register_sales(spark: SparkSession, view_name: str, source_dir: str) -> DataFrame:
    """Register a directory of order files as an external table with its schema, header and delimiter.

    The table, ``<view_name>_written``, reads revenue as a string. The view ``view_name`` casts it to a number.
    """
    schema_ddl = with_decimals_as_text(SALE_SCHEMA).toDDL()
    options = SALES_CSV.read_options
    register_external_table(
        spark,
        _as_written(view_name),
        source_dir,
        "csv",
        schema_ddl,
        options,
        recursive=True,
    )
    create_view(
        spark,
        view_name,
        f"SELECT {cast_decimals_sql(SALE_SCHEMA)} FROM {quote_qualified_name(_as_written(view_name))}",
    )
    return spark.table(quote_qualified_name(view_name))


def _as_written(view_name: str) -> str:
    return f"{view_name}_written"


def load_sales(source_dir: str, sales_table: Table) -> Version:
    """Publish a directory of order files as the sales_files view and overwrite the table with its typed rows."""
    return sales_table.replace(
        publish(
            SALES_CSV.read(sales_table.spark, source_dir, SALE_SCHEMA), "sales_files"
        )
    )


def append_sales_files(sales: DataFrame, view_name: str) -> DataFrame:
    """Append rows as new files in the external table's location and return the refreshed view."""
    spark = sales.sparkSession
    SALES_CSV.append(sales, describe_table(spark, _as_written(view_name)).location)
    return read_current_sales(spark, view_name)


def read_current_sales(spark: SparkSession, view_name: str) -> DataFrame:
    """Refresh the external table to pick up new files and return its typed view."""
    refresh_and_read(spark, _as_written(view_name))
    return spark.table(quote_qualified_name(view_name))


def append_and_compare(sales: DataFrame, view_name: str) -> DataFrame:
    """Append to a registered table, and report each order's row counts before and after and its resulting revenue."""
    before = stored(
        read_current_sales(sales.sparkSession, view_name)
        .groupBy("order_id")
        .agg(F.count("*").alias("earlier"))
    )
    after = append_sales_files(sales, view_name).selectExpr(
        "order_id", "1 AS later", "purchase_revenue_in_usd"
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.expr("coalesce(sum(earlier), 0) AS rows_before"),
            F.expr("count(later) AS rows_after"),
            F.expr("sum(purchase_revenue_in_usd) AS revenue_after"),
        )
    )


def stream_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the order files under ``source_dir`` as a streaming DataFrame."""
    return cast_decimals(
        stream_files(
            spark,
            source_dir,
            "csv",
            with_decimals_as_text(SALE_SCHEMA),
            SALES_CSV.read_options,
        ),
        SALE_SCHEMA,
    )


def load_new_sales(
    source_dir: str, sales_table: Table, checkpoint: str
) -> StreamingQuery:
    """Incrementally append rows from unprocessed files, recording each row's source file."""
    return append_to_table(
        with_lineage(stream_sales(sales_table.spark, source_dir)),
        sales_table,
        checkpoint,
    )


def summarize_loaded_files(sales: DataFrame) -> DataFrame:
    """Return the row count and revenue per source file for rows ingested by :func:`load_new_sales`."""
    per_file = sales.groupBy(F.col("source_file").alias("file_name"))
    return per_file.agg(
        F.count("*").alias("rows_loaded"),
        F.sum("purchase_revenue_in_usd").alias("revenue"),
    )


def overwrite_daily_partitions(sales: DataFrame, orders_table: Table) -> DataFrame:
    """Overwrite the date partitions present in ``sales``, and report each date's row count, revenue and replaced flag."""
    old_version = orders_table.version()
    new_version = orders_table.overwrite_partitions(
        with_order_date(convert_sales_to_orders(sales)).select(
            old_version.definition.schema.names
        )
    )

    def summarize_partitions(replaced: bool) -> DataFrame:
        paths = [
            path
            for path in new_version.paths
            if (path not in old_version.paths) == replaced
        ]
        per_date = parts.read_paths(
            orders_table.spark, new_version.definition, paths
        ).groupBy("order_date")
        totals = per_date.agg(
            F.count("*").alias("order_rows"),
            F.sum("purchase_revenue_in_usd").alias("revenue"),
        )
        return totals.withColumn("replaced", F.lit(replaced))

    return summarize_partitions(replaced=False).union(
        summarize_partitions(replaced=True)
    )


def overwrite_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the date partitions covered by the landed order files and return daily totals for the order history."""
    orders_table = overwrite_orders(
        load(spark, data_dir, "shop_orders").drop("items"),
        Table.scratch(spark, "orders"),
    )
    return overwrite_daily_partitions(
        parse_lines(
            data_lines(load_folder_lines(spark, data_dir, "sales_csv")),
            SALES_CSV,
            SALE_SCHEMA,
        ),
        orders_table,
    )
