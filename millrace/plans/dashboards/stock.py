"""Stock levels per part and supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.changes import Insert, Update
from millrace.tables import Table, Version
from millrace.tables.history import ID_BUCKET

STOCK_KEY = ("l_partkey", "l_suppkey")


def initialize_stock(quantities: DataFrame, stock: Table) -> Version:
    """Initialize the stock table with one quantity per key. The outcome column tracks each row's upsert result."""
    initial_df = quantities.selectExpr(*STOCK_KEY, "quantity", "'kept' AS outcome")
    return stock.replace(
        initial_df, partition_by="l_partkey", partition_transform=ID_BUCKET
    )


def upsert_deliveries(deliveries: DataFrame, stock: Table) -> Version:
    """Upsert deliveries: increment the quantity of existing keys, and insert new keys only if ``accepted``."""
    update_clause = Update(
        values={"quantity": "t.quantity + s.quantity", "outcome": "'updated'"}
    )
    return stock.merge(
        deliveries.selectExpr("*", "'inserted' AS outcome"),
        STOCK_KEY,
        [update_clause, Insert("s.accepted")],
    )
