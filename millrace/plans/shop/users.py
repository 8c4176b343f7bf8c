"""Upsert the shop's users, compare them with other tables, and export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import quote_qualified_name
from millrace.functions.sql_functions import random_boolean
from millrace.functions.times import utc_day
from millrace.operators.changes import Insert, Update
from millrace.operators.joins import balanced_join
from millrace.operators.reshape import max_per_key
from millrace.session import make_unique_name
from millrace.sources.catalog import publish, create_scratch_database
from millrace.sources.datasets import load
from millrace.sources.files import with_lineage
from millrace.sources.jdbc import DatabaseTable
from millrace.tables import Table, Version
from millrace.tables.history import ID_BUCKET

JDBC_URL_CONF = "spark.millrace.jdbc.url"
EXPORTED_COLUMNS = ("user_id", "user_first_touch_timestamp", "email")


def overwrite_users(historical_users: DataFrame, users_table: Table) -> Version:
    """Overwrite the users table with historical data. The outcome column tracks how later merges change each row."""
    users = historical_users.withColumn("outcome", F.lit("kept"))
    return users_table.replace(
        users, partition_by="user_id", partition_transform=ID_BUCKET
    )


def merge_user_feed(feed: DataFrame, users_table: Table) -> Version:
    """Upsert the feed: insert new users and fill in missing emails. Existing emails are never overwritten."""
    deduplicated_feed = max_per_key(
        feed.where("user_id IS NOT NULL"), ["user_id"]
    ).withColumn("outcome", F.lit("inserted"))
    update_clause = Update(
        "t.email IS NULL AND s.email IS NOT NULL",
        {"email": "s.email", "updated": "s.updated", "outcome": "'updated'"},
    )
    return users_table.merge(deduplicated_feed, ["user_id"], [update_clause, Insert()])


def merge_fill_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the existing users and return each user marked as kept, updated or inserted."""
    users_table = Table.scratch(spark, "users")
    overwrite_users(load(spark, data_dir, "shop_users"), users_table)
    merge_user_feed(load(spark, data_dir, "users_dirty"), users_table)
    return users_table.read()


def publish_personal_data(
    historical_users: DataFrame, table: Table, table_name: str
) -> DataFrame:
    """Overwrite the table with users and their file lineage, partitioned by first-touch date, and register it."""
    users = with_lineage(historical_users).withColumn(
        "first_touch_date", utc_day("user_first_touch_timestamp")
    )
    table.replace(users, partition_by="first_touch_date", comment="Holds personal data")
    table.register(table_name)
    return table.spark.table(quote_qualified_name(table_name))


def users_pii_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user history, read back from a table that is marked as personal data and split by first-touch day."""
    table_name = f"{create_scratch_database(spark, 'shop')}.users_pii"
    published_users = publish_personal_data(
        load(spark, data_dir, "shop_users"),
        Table.scratch(spark, "users_pii"),
        table_name,
    )
    return published_users.select(*EXPORTED_COLUMNS, "first_touch_date")


def export_users(users: DataFrame, target: DatabaseTable) -> DataFrame:
    """Overwrite a JDBC table with the users and expose it as the exported_users view, without copying it."""
    target.overwrite(users.select(*EXPORTED_COLUMNS))
    partition_bounds = target.even_borders(users, "user_first_touch_timestamp")
    return publish(
        target.read(users.sparkSession, "user_first_touch_timestamp", partition_bounds),
        "exported_users",
    )


def users_database_roundtrip(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "users",
    exports: int = 2,
) -> DataFrame:
    """Export the users over JDBC ``exports`` times, overwriting the table each time, and read it back.

    The JDBC URL comes from ``url`` or the ``spark.millrace.jdbc.url`` setting. If neither is set, a
    local-mode session falls back to an embedded database that other processes cannot access.
    """
    url = url or spark.conf.get(JDBC_URL_CONF, None)
    if not url:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {JDBC_URL_CONF} to a database that every executor can reach"
            )
        url = f"jdbc:derby:memory:{make_unique_name('shop')};create=true"
    target = DatabaseTable(url, table)
    export_results = [
        export_users(load(spark, data_dir, "shop_users"), target)
        for _ in range(exports)
    ]
    return export_results[-1]


def users_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the union of existing users and the feed as the all_user_rows view, and aggregate it per user."""
    all_user_rows = publish(
        load(spark, data_dir, "shop_users").union(load(spark, data_dir, "users_dirty")),
        "all_user_rows",
    )
    return all_user_rows.groupBy("user_id").agg(
        F.count("*").alias("total_rows"),
        F.count("email").alias("email_rows"),
        F.max("updated").alias("last_updated"),
    )


def users_full_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join existing users and the feed. The side column marks each row as both, known_only or feed_only."""
    existing_users = load(spark, data_dir, "shop_users").selectExpr(
        "user_id", "email AS known_email", "true AS is_known"
    )
    feed = load(spark, data_dir, "users_dirty").selectExpr(
        "user_id", "email AS feed_email", "true AS in_feed"
    )
    return balanced_join(
        feed, existing_users, ["user_id"], "full", right_unique=True
    ).selectExpr(
        "user_id",
        "CASE WHEN is_known AND in_feed THEN 'both' WHEN is_known THEN 'known_only' ELSE 'feed_only' END AS side",
        "known_email",
        "feed_email",
    )


def users_with_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per existing user, flagging whether any order matches their email."""
    users = load(spark, data_dir, "shop_users").select("user_id", "email")
    buyers = (
        load(spark, data_dir, "shop_orders")
        .select("email")
        .distinct()
        .withColumn("has_order", F.lit(True))
    )
    return balanced_join(users, buyers, ["email"], "left", right_unique=True).fillna(
        {"has_order": False}
    )


def random_row_sample(
    spark: SparkSession, data_dir: str, probability: float = 0.75
) -> DataFrame:
    """Return a Bernoulli sample of the users, using a registered SQL function that other queries can reuse."""
    sample_function_name = random_boolean("is_drawn", probability).register(
        spark, create_scratch_database(spark, "shop")
    )
    return (
        load(spark, data_dir, "shop_users")
        .select("user_id", "email")
        .where(f"{sample_function_name}()")
    )
