"""Build daily sales per city from raw order and customer files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial, reduce
from urllib.parse import quote_plus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import to_number
from millrace.functions.times import utc_day_of, whole_second
from millrace.operators.drift import RESCUED_DATA
from millrace.operators.quality import OnViolation, Rule, rule_report
from millrace.sources.datasets import load
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import with_lineage
from millrace.streaming.ingest import EXPORT_CSV, ingest_files, stream_files
from millrace.streaming.layers import (
    aggregate_incremental,
    register_layers,
    append_incremental,
)
from millrace.streaming.sinks import append_to_table
from millrace.tables import Table

RAW_ORDER_SCHEMA = (
    "order_number bigint, customer_id string, customer_name string, "
    "number_of_line_items string, order_datetime string, "
    f"ordered_products array<struct<curr:string,id:string,price:bigint,qty:bigint>>, {RESCUED_DATA} string"
)
CUSTOMER_KEY = ("customer_id", "customer_name")
CUSTOMER_DETAIL_COLUMNS = (
    "state",
    "city",
    "lon",
    "lat",
    "units_purchased",
    "loyalty_segment",
)
SALES_KEY = ("city", "order_date", *CUSTOMER_KEY, "curr")
DAILY_SALES_SCHEMA = (
    "city string, order_date date, customer_id string, customer_name string, curr string, "
    "sales bigint, quantity bigint, product_count bigint"
)
CITIES = ("Los Angeles", "Chicago")

VALID_ORDER_NUMBER = Rule(
    "valid_order_number", "order_number IS NOT NULL", OnViolation.DROP
)
ORDER_EXPECTATIONS = (
    Rule(VALID_ORDER_NUMBER.name, VALID_ORDER_NUMBER.condition),
    Rule("valid_order_time", r"order_datetime RLIKE r'\A[0-9]+\z'"),
    Rule("has_products", "array_size(ordered_products) > 0"),
)


def enrich_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Parse order timestamps, derive order_date, and left join all matching customer rows on ID and name.

    Orders with a null order_number never match, so join fan-out cannot inflate the dropped row count.
    Both join inputs are plain scans, which lets adaptive query execution handle skewed customer keys.
    """
    parsed_orders = orders.withColumn(
        "order_datetime", whole_second(to_number(F.col("order_datetime")))
    ).select(
        "order_number",
        *CUSTOMER_KEY,
        "number_of_line_items",
        "order_datetime",
        utc_day_of("order_datetime").alias("order_date"),
        "ordered_products",
    )
    customer_details = customers.selectExpr(
        "customer_id AS known_id",
        "customer_name AS known_name",
        *CUSTOMER_DETAIL_COLUMNS,
    )
    join_condition = f"customer_id = known_id AND customer_name = known_name AND {VALID_ORDER_NUMBER.condition}"
    return parsed_orders.join(customer_details, F.expr(join_condition), "left").drop(
        "known_id", "known_name"
    )


def daily_sales(orders: DataFrame, city: str) -> DataFrame:
    """Aggregate a city's line items by day, customer and currency. ``sales`` sums unit prices, ignoring quantity."""
    city_orders = orders.where(F.col("city") == city)
    line_items = city_orders.select(
        "city", "order_date", *CUSTOMER_KEY, F.inline("ordered_products")
    )
    return line_items.groupBy(*SALES_KEY).agg(
        F.sum("price").alias("sales"),
        F.sum("qty").alias("quantity"),
        F.count("id").alias("product_count"),
    )


class OrderPipeline:
    """Medallion pipeline for orders under one storage location. Safe to interrupt at any point and rerun."""

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        cities: Sequence[str] = CITIES,
        database: str | None = None,
        csv: CsvFormat = EXPORT_CSV,
    ):
        self.spark = spark
        self.csv = csv
        self.storage = storage
        self.raw_orders, self.customers, self.silver = (
            Table(spark, f"{storage}/{name}")
            for name in ("raw_orders", "customers", "orders")
        )
        self.gold = {
            city: Table(spark, f"{storage}/sales_in_{quote_plus(city)}")
            for city in cities
        }
        tables = {
            "raw_orders": self.raw_orders,
            "customers": self.customers,
            "orders": self.silver,
        }
        tables |= {
            re.sub("[^a-z0-9]", "_", f"sales in {city.lower()}"): table
            for city, table in self.gold.items()
        }
        register_layers(tables, database, storage)

    def refresh(self, orders_dir: str, customers_dir: str) -> None:
        """Refresh all layers in order. Orders are enriched with the customer data available at processing time."""
        self.refresh_silver(orders_dir, customers_dir)
        for city, table in self.gold.items():
            table.create(
                DAILY_SALES_SCHEMA,
                if_not_exists=True,
                cluster_by="order_date",
                comment=f"Daily sales in {city}",
            )
            aggregate_incremental(
                self.silver, table, SALES_KEY, partial(daily_sales, city=city)
            )

    def refresh_silver(self, orders_dir: str, customers_dir: str) -> None:
        """Ingest both folders and append the new, enriched orders to silver.

        Orders with a null order_number are dropped and counted in silver's version history.
        """
        ingest_files(
            customers_dir,
            "csv",
            self.customers,
            f"{self.storage}/progress/customers",
            csv=self.csv,
        )
        orders = stream_files(
            self.spark,
            orders_dir,
            "json",
            RAW_ORDER_SCHEMA,
            {"columnNameOfCorruptRecord": RESCUED_DATA},
        )
        append_to_table(
            with_lineage(orders), self.raw_orders, f"{self.storage}/progress/orders"
        )
        enrich = partial(enrich_orders, customers=self.customers.read())
        append_incremental(self.raw_orders, self.silver, enrich, [VALID_ORDER_NUMBER])

    def city_sales(self) -> DataFrame:
        """Return the union of all per-city gold tables."""
        return reduce(DataFrame.union, [table.read() for table in self.gold.values()])


def load_with_expectations(orders: DataFrame, target: Table) -> DataFrame:
    """Append all orders, including invalid ones, and report the per-rule counts recorded with the commit."""
    target.create(orders.schema, if_not_exists=True)
    version = target.append(orders, rules=ORDER_EXPECTATIONS)
    return rule_report(target.spark, version.rule_failures, version.rows_inserted)


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pass and fail counts for the order number, timestamp and product expectations."""
    return load_with_expectations(
        load(spark, data_dir, "retail_orders"), Table.scratch(spark, "retail_orders")
    )
