"""Reports that depend on row order across large tables or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.sequences import (
    Neighbour,
    swap_by_parity,
    with_neighbours,
    with_running_total,
    zip_rows,
)
from millrace.sources.datasets import load


def lag_lead_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each balance with its 1-row lag and 3-row lead (default 0), ordered by balance per market segment."""
    balances = load(spark, data_dir, "customer").select(
        "c_custkey", "c_mktsegment", "c_acctbal"
    )
    neighbours = {
        "lag_acctbal": Neighbour("c_acctbal", -1),
        "lead_acctbal": Neighbour("c_acctbal", 3, default=0.0),
    }
    return with_neighbours(
        balances, ["c_acctbal", "c_custkey"], neighbours, groups=["c_mktsegment"]
    )


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with the cumulative revenue up to and including its order date."""
    orders = load(spark, data_dir, "orders").select(
        "o_orderkey", "o_orderdate", "o_totalprice"
    )
    return with_running_total(orders, "o_totalprice", ["o_orderdate"], "running_total")


def exchange_positions(
    spark: SparkSession, data_dir: str, distance: int = 3
) -> DataFrame:
    """Swap customer names in key order, using a lead of ``distance`` rows for odd keys and a lag for even keys."""
    customers = load(spark, data_dir, "customer").select("c_custkey", "c_name")
    return swap_by_parity(customers, "c_custkey", "c_name", distance, "exchanged_name")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join parts to customers on row number, with each table ordered by its key."""
    parts = load(spark, data_dir, "part").select("p_partkey", "p_size")
    customers = load(spark, data_dir, "customer").select("c_custkey", "c_name")
    return zip_rows(parts, ["p_partkey"], customers, ["c_custkey"], "row_no")
