"""Incremental customer counts per state from incoming CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.names import sql_text
from millrace.functions.text import DECIMAL
from millrace.operators.drift import RESCUED_DATA
from millrace.operators.quality import OnViolation, Rule, require_rules
from millrace.operators.schemas import require_schema, text_schema
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import LINEAGE_SCHEMA
from millrace.streaming.ingest import EXPORT_CSV, ingest_files, stream_files
from millrace.streaming.layers import (
    aggregate_incremental,
    register_layers,
    append_incremental,
)
from millrace.streaming.sinks import overwrite_totals
from millrace.tables import Table

# Columns of the retailer's customer export, in header order.
CUSTOMER_COLUMNS = (
    "customer_id tax_id tax_code customer_name state city postcode street number unit region district "
    "lon lat ship_to_address valid_from valid_to units_purchased loyalty_segment"
).split()
CUSTOMER_LAYER_SCHEMA = ", ".join(
    [*(f"{name} string" for name in (*CUSTOMER_COLUMNS, RESCUED_DATA)), LINEAGE_SCHEMA]
)
STATE_COUNTS_SCHEMA = "state string, customer_count bigint"

_NUMBER_PATTERN_SQL = sql_text(rf"\A *{DECIMAL} *\z")
VALID_POSTCODE = Rule(
    "valid_postcode",
    f"postcode RLIKE {_NUMBER_PATTERN_SQL} AND try_cast(postcode AS double) > 0",
    OnViolation.DROP,
)


def count_by_state(customers: DataFrame) -> DataFrame:
    """Count rows with a non-null customer_id per state."""
    return customers.groupBy("state").agg(
        F.count("customer_id").alias("customer_count")
    )


def stream_state_counts(
    source: str,
    target: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
    csv: CsvFormat = EXPORT_CSV,
) -> StreamingQuery:
    """Stream per-state counts from CSV files directly into ``target``, taking column names from the header."""
    columns = csv.header(target.spark, source) or CUSTOMER_COLUMNS
    options = {**csv.read_options, "enforceSchema": "false"}
    customers = stream_files(target.spark, source, "csv", text_schema(columns), options)
    return overwrite_totals(
        count_by_state(customers), target, checkpoint, interval=trigger_interval
    )


class CustomerPipeline:
    """Medallion pipeline: raw strings in bronze, rows with a valid postcode in silver, per-state counts in gold."""

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        database: str | None = None,
        csv: CsvFormat = EXPORT_CSV,
    ):
        self.storage = storage
        self.csv = csv
        self.bronze = Table(spark, f"{storage}/bronze")
        self.silver = Table(spark, f"{storage}/silver")
        self.gold = Table(spark, f"{storage}/gold")
        tables = {
            "customers_bronze": self.bronze,
            "customers_silver": self.silver,
            "customers_by_state": self.gold,
        }
        register_layers(tables, database, storage)

    def refresh(self, source: str) -> None:
        """Process new files through all layers, validating each layer before building the next."""
        self.gold.create(STATE_COUNTS_SCHEMA, if_not_exists=True)
        require_schema(self.gold.version().definition.schema, STATE_COUNTS_SCHEMA)
        ingest_files(
            source, "csv", self.bronze, f"{self.storage}/progress", csv=self.csv
        )
        if not self.bronze.exists():
            return
        require_schema(self.bronze.version().definition.schema, CUSTOMER_LAYER_SCHEMA)

        silver_version = append_incremental(
            self.bronze, self.silver, lambda df: df, [VALID_POSTCODE]
        )
        require_schema(silver_version.definition.schema, CUSTOMER_LAYER_SCHEMA)
        last_aggregated_version = self.gold.version().progress.get(
            self.silver.location, -1
        )
        require_rules(
            self.silver.read_added(last_aggregated_version, silver_version.version_no),
            [VALID_POSTCODE],
        )

        aggregate_incremental(self.silver, self.gold, ["state"], count_by_state)
