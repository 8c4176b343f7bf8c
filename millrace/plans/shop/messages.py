"""Load and parse raw clickstream messages: binary broker records with a JSON event payload."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import MillraceError
from millrace.functions.json import (
    extract_paths,
    parse_object,
    infer_schema_from_example,
)
from millrace.functions.text import utf8_lossy, utf8_text
from millrace.operators.nested import expand_struct
from millrace.operators.schemas import require_schema
from millrace.operators.sets import intersect_distinct, except_distinct
from millrace.operators.sizing import ensure_min_parallelism
from millrace.sources.catalog import publish, register_external_table
from millrace.sources.datasets import load
from millrace.tables import Table, Version

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_timestamp bigint, topic string, msg_key binary, msg_value binary"

# Fully populated synthetic event for schema inference. Real messages omit null fields, so they may give a partial schema.
EXAMPLE_EVENT = {
    "user_id": "visitor",
    "event_timestamp": 3,
    "event_name": "finalize",
    "event_previous_timestamp": 2,
    "user_first_touch_timestamp": 1,
    "device": "phone",
    "traffic_source": "search",
    "geo": {"city": "Exampleton", "state": "EX"},
    "ecommerce": {
        "purchase_revenue_in_usd": 9.5,
        "total_item_quantity": 1,
        "unique_items": 1,
    },
    "items": [
        {
            "coupon": "FIVE",
            "item_id": "PILLOW",
            "item_name": "Pillow",
            "item_revenue_in_usd": 9.5,
            "price_in_usd": 10.0,
            "quantity": 1,
        }
    ],
}


def load_raw_messages(source_dir: str, source_name: str, raw_table: Table) -> Version:
    """Register JSON files of broker records as ``source_name`` and copy the records unchanged into a new table."""
    records = register_external_table(
        raw_table.spark,
        source_name,
        source_dir,
        "json",
        MESSAGE_SCHEMA,
        {"mode": "FAILFAST"},
        recursive=True,
    )
    raw_table.create(MESSAGE_SCHEMA)
    version = raw_table.append(records)
    written_df = (
        raw_table.spark.read.parquet(*version.paths)
        if version.paths
        else raw_table.read()
    )
    require_schema(written_df.schema, MESSAGE_SCHEMA)
    if (written_count := written_df.count()) != version.rows_inserted:
        raise MillraceError(
            f"read {version.rows_inserted} records, but {raw_table.location} holds {written_count}"
        )
    return version


def compute_message_digests(messages: DataFrame) -> DataFrame:
    """Return each record's hex-encoded key, payload size and payload SHA-256 for reconciliation with the broker."""
    return messages.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "lower(hex(msg_key)) AS key_hex",
        "bigint(octet_length(msg_value)) AS value_bytes",
        "sha2(msg_value, 256) AS value_sha256",
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse each message into the historical clickstream schema. Malformed messages produce all-null rows."""
    inferred_schema = infer_schema_from_example(
        messages.sparkSession, json.dumps(EXAMPLE_EVENT)
    )
    schema = StructType([inferred_schema[name] for name in EXAMPLE_EVENT])
    return expand_struct(messages, parse_object(utf8_text(F.col("msg_value")), schema))


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the click messages and parse them into events."""
    return parse_events(_load_messages(spark, data_dir))


def click_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the click messages into typed, nested events and publish them as the parsed_events view."""
    return publish(new_events(spark, data_dir), "parsed_events")


def message_json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and extract its device and city by JSON path, without a schema."""
    extracted_fields = extract_paths(
        utf8_text(F.col("msg_value")), {"device": "device", "city": "geo.city"}
    )
    key_text = utf8_lossy(F.col("msg_key")).alias("key_text")
    return expand_struct(
        _load_messages(spark, data_dir),
        extracted_fields,
        "msg_partition",
        "msg_offset",
        key_text,
    )


def first_finalize_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first purchase message by key. Purchases have the most fields, so they suit schema inference best."""
    value_text = utf8_text(F.col("msg_value"))
    messages = expand_struct(
        _load_messages(spark, data_dir),
        extract_paths(value_text, {"event": "event_name"}),
        "*",
    )
    first_purchase = (
        messages.where("event = 'finalize'")
        .orderBy("msg_key", "msg_partition", "msg_offset", "topic")
        .limit(1)
    )
    return first_purchase.select(
        "msg_partition",
        "msg_offset",
        utf8_lossy(F.col("msg_key")).alias("key_text"),
        value_text.alias("value_text"),
    )


def events_union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated union of historical and incoming events."""
    return _select_event_summary(
        load(spark, data_dir, "web_events")
        .unionByName(new_events(spark, data_dir))
        .distinct()
    )


def events_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incoming events that already exist in the event history."""
    return _select_event_summary(
        intersect_distinct(
            new_events(spark, data_dir), load(spark, data_dir, "web_events")
        )
    )


def events_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct incoming events that are missing from the event history."""
    return _select_event_summary(
        except_distinct(
            new_events(spark, data_dir), load(spark, data_dir, "web_events")
        )
    )


def _load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(load(spark, data_dir, "click_messages"))


def _select_event_summary(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "user_id",
        "event_timestamp",
        "event_name",
        "device",
        "traffic_source",
        "array_size(items) AS item_count",
    )
