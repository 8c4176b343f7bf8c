"""User behavior analytics on clickstream events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql_functions import SqlFunction
from millrace.operators.joins import balanced_join
from millrace.operators.profiling import estimated_distinct_profile, preview
from millrace.operators.reshape import pivot_count
from millrace.operators.schemas import require_schema
from millrace.operators.sequences import with_row_number
from millrace.operators.sizing import KeyDistribution
from millrace.plans.shop.orders import (
    ORDER_SUMMARY_COLUMNS,
    PRODUCT_COLUMNS,
    pivot_order_quantities,
)
from millrace.sources.catalog import publish, create_scratch_database
from millrace.sources.datasets import load

# The shop's pages and checkout steps, in report column order.
EVENT_NAMES = (
    "cart pillows login main careers guest faq down warranty finalize register shipping_info checkout "
    "mattresses add_item press email_coupon cc_info foam reviews original delivery premium"
).split()

CLICKPATH_SCHEMA = ", ".join(
    [
        "user_id string",
        *(
            f"{name} bigint"
            for name in (
                *EVENT_NAMES,
                "order_id",
                "transaction_timestamp",
                "total_item_quantity",
            )
        ),
        "purchase_revenue_in_usd double",
        *(f"{name} bigint" for name in ("unique_items", *PRODUCT_COLUMNS)),
    ]
)

LOUD_UDF = SqlFunction(
    "loud",
    "text STRING",
    "STRING",
    "concat(collate(upper(collate(text, 'UNICODE')), 'UTF8_BINARY'), '!!!')",
    "The text in upper case, whatever the locale, with three exclamation marks.",
)
EVENT_LABEL_UDF = SqlFunction(
    "event_label",
    "name STRING",
    "STRING",
    """CASE WHEN name = 'finalize' THEN 'purchase'
            WHEN name = 'add_item' THEN 'basket'
            WHEN name != 'main' THEN 'page ' || name
            ELSE 'home ' || name END""",
    "What reports call an event.",
)


def publish_event_counts(events: DataFrame) -> DataFrame:
    """Pivot events into per-user counts for each of ``EVENT_NAMES`` and publish the user_event_counts view."""
    return publish(
        pivot_count(events, ["user_id"], "event_name", EVENT_NAMES), "user_event_counts"
    )


def user_event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's events per page and checkout step, with null where there are none."""
    return publish_event_counts(load(spark, data_dir, "web_events"))


def join_clickpaths(
    event_counts: DataFrame, users: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join per-user event counts to orders on email and publish the clickpaths view."""
    # The user_id join is one-to-one, so only the join on email can be skewed.
    # Detect its hot keys from the source tables to avoid computing either pivot twice.
    users_with_email = users.select("user_id", "email").where("email IS NOT NULL")
    orders_with_email = orders.where("email IS NOT NULL")
    user_counts = event_counts.join(users_with_email, "user_id")
    order_quantities = pivot_order_quantities(orders_with_email, products)
    key_distributions = {
        "left_keys": KeyDistribution(orders_with_email),
        "right_keys": KeyDistribution(users_with_email),
    }
    joined = balanced_join(
        order_quantities, user_counts, ["email"], **key_distributions
    )
    joined = joined.select(
        "user_id", *EVENT_NAMES, "order_id", *ORDER_SUMMARY_COLUMNS, *PRODUCT_COLUMNS
    )
    require_schema(joined.schema, CLICKPATH_SCHEMA)
    return publish(joined, "clickpaths")


def clickpaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and order, with the user's event counts and the quantity ordered of each product."""
    users, orders, products = (
        load(spark, data_dir, name)
        for name in ("shop_users", "shop_orders", "item_lookup")
    )
    return join_clickpaths(user_event_pivot(spark, data_dir), users, orders, products)


def user_cart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct event names and cart item IDs into sorted arrays.

    Partial aggregation deduplicates values before the shuffle, so the sets stay small even for high-volume users.
    """
    cart_items = load(spark, data_dir, "web_events").select(
        "user_id",
        "event_name",
        F.posexplode_outer("items.item_id").alias("place", "item_id"),
    )
    user_sets = cart_items.groupBy("user_id").agg(
        F.expr("collect_set(event_name) AS names"),
        F.expr("collect_set(item_id) AS ids"),
        F.expr("any(place IS NOT NULL AND item_id IS NULL) AS held_unnamed"),
    )
    return user_sets.selectExpr(
        "user_id",
        "sort_array(names) AS event_history",
        "sort_array(IF(held_unnamed, array_append(ids, NULL), ids)) AS cart_history",
    )


def number_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 1-based row numbers to each user's events in timestamp order, handling skew on user_id."""
    events = load(spark, data_dir, "web_events").select(
        "user_id", "event_timestamp", "event_name"
    )
    numbered_events = with_row_number(
        events, ["event_timestamp", "event_name"], "event_no", groups=["user_id"]
    )
    return numbered_events.select(
        "user_id", "event_no", "event_timestamp", "event_name"
    )


def label_events(events: DataFrame, database: str) -> DataFrame:
    """Register the loud and event_label SQL UDFs in a database and apply them to every event."""
    loud_udf_name, label_udf_name = (
        udf.register(events.sparkSession, database)
        for udf in (LOUD_UDF, EVENT_LABEL_UDF)
    )
    return events.selectExpr(
        "user_id",
        "event_timestamp",
        "event_name",
        f"{loud_udf_name}(geo.city) AS loud_city",
        f"{label_udf_name}(event_name) AS event_label",
    )


def sql_function_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event with a readable label and its city in uppercase followed by ``!!!``."""
    return label_events(
        load(spark, data_dir, "web_events"), create_scratch_database(spark, "shop")
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary events with the total row count."""
    return preview(
        load(spark, data_dir, "web_events").select(
            "user_id", "event_timestamp", "event_name"
        )
    )


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of each scalar column in web_events."""
    return estimated_distinct_profile(load(spark, data_dir, "web_events"))
