"""Transformations and aggregations over order line items."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.money import sum_cents, to_cents
from millrace.functions.times import utc_day
from millrace.operators.joins import cross_join_axis
from millrace.operators.nested import select_element_fields
from millrace.operators.reshape import count_values_across_columns, pivot_sum
from millrace.sources.catalog import publish
from millrace.sources.datasets import load
from millrace.tables import Table

log = logging.getLogger(__name__)

# The shop's product ids, in report column order.
PRODUCT_IDS = (
    "P_FOAM_K M_STAN_Q P_FOAM_S M_PREM_Q M_STAN_F M_STAN_T M_PREM_K M_PREM_F M_STAN_K M_PREM_T P_DOWN_S P_DOWN_K"
).split()
PRODUCT_COLUMNS = {item_id.lower(): item_id for item_id in PRODUCT_IDS}
ORDER_SUMMARY_COLUMNS = (
    "transaction_timestamp",
    "total_item_quantity",
    "purchase_revenue_in_usd",
    "unique_items",
)


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add order_date, the UTC date of the transaction."""
    return orders.withColumn("order_date", utc_day("transaction_timestamp"))


def ordered_items(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Explode orders into line items and join the product name and price, dropping unmatched items."""
    items = orders.selectExpr("* EXCEPT (items)", "inline(items)")
    return items.join(products, "item_id")


def pivot_order_quantities(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pivot the quantities of known products into one row per order, with null for products not ordered."""
    items = ordered_items(
        orders.withColumn(
            "items", select_element_fields("items", "item_id", "quantity")
        ),
        products,
    )
    return pivot_sum(
        items,
        ["order_id", "email", *ORDER_SUMMARY_COLUMNS],
        "item_id",
        PRODUCT_COLUMNS,
        "quantity",
    )


def write_transactions(
    orders: DataFrame, products: DataFrame, transactions_table: Table
) -> None:
    """Publish the ordered_items view and overwrite the transactions table with product quantities per order."""
    publish(ordered_items(orders, products), "ordered_items")
    transactions_table.replace(pivot_order_quantities(orders, products))


def order_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that contain a known product, with a quantity column per product."""
    transactions_table = Table.scratch(spark, "transactions")
    write_transactions(
        load(spark, data_dir, "shop_orders"),
        load(spark, data_dir, "item_lookup"),
        transactions_table,
    )
    return transactions_table.read()


def king_item_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-item and total king-size revenue, in cents, for each order with king-size items."""
    king_items = F.filter(
        select_element_fields("items", "item_id", "item_revenue_in_usd"),
        lambda item: item["item_id"].endswith("K"),
    )
    orders = (
        load(spark, data_dir, "shop_orders")
        .withColumn("kings", king_items)
        .where("array_size(kings) > 0")
    )
    revenues = orders.select(
        "order_id",
        F.col("kings.item_id").alias("king_item_ids"),
        F.transform("kings.item_revenue_in_usd", to_cents).alias("item_revenues"),
    )
    return revenues.withColumn("total_cents", sum_cents("item_revenues"))


def write_product_flags(orders: DataFrame, flags_table: Table) -> dict[str, int]:
    """Write mattress and pillow flags for each order (null if unknown), and return the order count per flag."""
    flags_table.replace(
        orders.selectExpr(
            "order_id",
            "items",
            "exists(items, item -> endswith(item.item_name, 'Mattress')) AS mattress",
            "exists(items, item -> endswith(item.item_name, 'Pillow')) AS pillow",
        )
    )
    return (
        flags_table.read()
        .selectExpr("count_if(mattress) AS mattress", "count_if(pillow) AS pillow")
        .first()
        .asDict()
    )


def order_product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each order contains a mattress and whether it contains a pillow."""
    flags_table = Table.scratch(spark, "product_flags")
    flag_counts = write_product_flags(load(spark, data_dir, "shop_orders"), flags_table)
    log.info("orders per flag: %s", flag_counts)
    return flags_table.read().drop("items")


def count_products(wide_df: DataFrame, products: DataFrame) -> DataFrame:
    """Count occurrences of each known product id across all columns of ``wide_df``, and add the product name."""
    product_counts = count_values_across_columns(
        wide_df, wide_df.columns, "item_id", "appearances"
    )
    return products.join(product_counts, "item_id").select(
        "item_id", "name", "appearances"
    )


def unpivot_count(spark: SparkSession, data_dir: str, places: int = 4) -> DataFrame:
    """Count how often each product appears in the first ``places`` line items of an order."""
    columns = [
        f"get(items.item_id, {index}) AS place_{index + 1}" for index in range(places)
    ]
    wide_df = load(spark, data_dir, "shop_orders").selectExpr(columns)
    return count_products(wide_df, load(spark, data_dir, "item_lookup"))


def item_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold for every product on every date with orders, filling missing combinations with 0."""
    orders = with_order_date(load(spark, data_dir, "shop_orders")).where(
        "transaction_timestamp IS NOT NULL"
    )
    items = orders.select(
        "order_date", F.inline(select_element_fields("items", "item_id", "quantity"))
    )
    units_sold = items.groupBy("item_id", "order_date").agg(
        F.sum("quantity").alias("units")
    )
    item_date_grid = cross_join_axis(
        orders.select("order_date").distinct(),
        load(spark, data_dir, "item_lookup").select("item_id"),
    )
    return item_date_grid.join(units_sold, ["item_id", "order_date"], "left").fillna(
        {"units": 0}
    )


def orders_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union shop and retail orders by column name, filling missing columns with null."""
    shop_orders, retail_orders = load_order_sources(spark, data_dir)
    return shop_orders.unionByName(retail_orders, allowMissingColumns=True)


def load_order_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the shop and retail orders. Their only common column is order_id."""
    return (
        load(spark, data_dir, "shop_orders").select(
            "order_id", "email", "purchase_revenue_in_usd"
        ),
        load(spark, data_dir, "retail_orders").selectExpr(
            "customer_id", "customer_name", "order_number AS order_id"
        ),
    )
