"""Restricted views and parameterized queries that expose a subset of the customer table."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import quote_qualified_name, sql_text
from millrace.sources.catalog import (
    create_view,
    ensure_table,
    register_external_table,
    create_scratch_database,
)
from millrace.sources.datasets import get_dataset_path, load

SHAREABLE_COLUMNS = (
    "customer_id",
    "state",
    "city",
    "units_purchased",
    "loyalty_segment",
)


def publish_state_view(
    spark: SparkSession, view_name: str, customers: str, state: str
) -> DataFrame:
    """Publish a view of one state's customers without names, tax IDs or addresses. It does not enforce permissions."""
    columns = ", ".join(SHAREABLE_COLUMNS)
    query = f"SELECT {columns} FROM {quote_qualified_name(customers)} WHERE state = {sql_text(_validate_state(state))}"
    return spark.table(quote_qualified_name(create_view(spark, view_name, query)))


def restricted_customer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return New York State customers through a permanent view backed by the customer files."""
    database = create_scratch_database(spark, "retail")
    table_name = f"{database}.customers"
    schema = load(spark, data_dir, "retail_customers").schema.toDDL()
    register_external_table(
        spark,
        table_name,
        get_dataset_path(data_dir, "retail_customers"),
        "parquet",
        schema,
    )
    return publish_state_view(spark, f"{database}.ny_customers", table_name, "NY")


def get_customers_by_state(
    spark: SparkSession,
    table_name: str,
    seed_fn: Callable[[], DataFrame],
    state: str | None = None,
) -> DataFrame:
    """Return customers, optionally filtered by state, creating the table from ``seed_fn()`` if it does not exist.

    The table name and state are bound as query parameters to prevent SQL injection.
    """
    query_params = {
        "table": quote_qualified_name(table_name),
        "state": None if state is None else _validate_state(state),
    }
    ensure_table(spark, table_name, seed_fn)
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE :state IS NULL OR state = :state",
        args=query_params,
    )


def customers_for_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units purchased per customer for all states and for California only, tagged by state_filter."""
    table_name = f"{create_scratch_database(spark, 'retail')}.customers"

    def get_units_purchased(state: str | None) -> DataFrame:
        customers = get_customers_by_state(
            spark, table_name, lambda: load(spark, data_dir, "retail_customers"), state
        )
        return customers.select(
            F.lit(state).cast("string").alias("state_filter"),
            "customer_id",
            "units_purchased",
        )

    return get_units_purchased(None).union(get_units_purchased("CA"))


def _validate_state(state: str) -> str:
    if not re.fullmatch("[A-Z]{2}", state):
        raise ValueError(f"a state is two upper-case letters, not {state!r}")
    return state
