"""Tests for the retail jobs, run in incremental batches. Customers and orders are synthetic test data."""

from datetime import date

import pytest

from millrace.errors import SchemaMismatch
from millrace.plans.retail.access import get_customers_by_state, publish_state_view
from millrace.plans.retail.customers import CustomerPipeline, stream_state_counts
from millrace.plans.retail.orders import OrderPipeline
from millrace.session import make_unique_name
from millrace.sources.catalog import (
    ensure_table,
    register_external_table,
    create_scratch_database,
)
from millrace.sources.datasets import load
from millrace.streaming.ingest import SPLITTABLE_CSV
from tests.samples import CUSTOMER_HEADER, customer, order
from tests.support import to_sorted_rows, write_landing_file, rows


def test_both_customer_jobs_count_each_row_once(spark, tmp_path, table):
    batches = [
        [
            customer(customer_id="1", state="CA", postcode="04821"),
            customer(state="NY", postcode="1.0"),
        ],
        [
            customer(customer_id="1", state="CA", postcode="N/A"),
            customer(customer_id="2", postcode=" 7 "),
        ],
        [],
    ]
    for batch_no, lines in enumerate(batches):
        input_dir = write_landing_file(
            tmp_path / "in", f"{batch_no}.csv", CUSTOMER_HEADER, *lines
        )
        stream_state_counts(input_dir, table, str(tmp_path / "progress"))
        pipeline = CustomerPipeline(spark, str(tmp_path / "layers"))
        pipeline.refresh(input_dir)
    assert rows(table.read()) == to_sorted_rows([("CA", 2), ("NY", 0), (None, 1)])
    assert rows(pipeline.gold.read()) == to_sorted_rows(
        [("CA", 1), ("NY", 0), (None, 1)]
    )
    assert rows(pipeline.silver.read().select("source_file")) == [
        ("0.csv",),
        ("0.csv",),
        ("1.csv",),
    ]


def test_schema_mismatch_stops_pipeline_at_bronze(spark, tmp_path):
    pipeline = CustomerPipeline(spark, str(tmp_path / "layers"))
    with pytest.raises(SchemaMismatch, match="tax_id"):
        pipeline.refresh(
            write_landing_file(
                tmp_path / "in", "a.csv", "customer_id,state,postcode", "1,CA,1"
            )
        )
    assert not pipeline.silver.exists()


def test_orders_are_enriched_with_city_and_loaded_once(spark, tmp_path):
    customer_line = customer(customer_id="1", customer_name="Ann", city="Chicago")
    customers_dir = write_landing_file(
        tmp_path / "customers", "a.csv", CUSTOMER_HEADER, customer_line
    )
    batches = [
        [order(1, "Ann", 5, 6), order(None, "Ann", 9)],
        [order(2, "Ann", 7), order(3, "ann", 1)],
    ]
    for batch_no, lines in enumerate(batches):
        pipeline = OrderPipeline(spark, str(tmp_path / "layers"))
        pipeline.refresh(
            write_landing_file(tmp_path / "orders", f"{batch_no}.json", *lines),
            customers_dir,
        )
    assert rows(pipeline.silver.read().select("order_number", "city")) == [
        (1, "Chicago"),
        (2, "Chicago"),
        (3, None),
    ]
    assert pipeline.silver.version(1).rule_failures == {"valid_order_number": 1}
    assert rows(pipeline.city_sales()) == [
        ("Chicago", date(1970, 1, 1), "1", "Ann", "USD", 18, 6, 3)
    ]
    assert pipeline.gold["Los Angeles"].read().isEmpty()


def test_null_order_number_counts_as_one_violation(spark, tmp_path):
    customer_line = customer(customer_id="1", customer_name="Ann", city="Los Angeles")
    database = make_unique_name("retail")
    pipeline = OrderPipeline(
        spark, str(tmp_path / "layers"), database=database, csv=SPLITTABLE_CSV
    )
    orders_dir = write_landing_file(
        tmp_path / "orders", "a.json", order(1, "Ann", 5), order(None, "Ann", 9)
    )
    pipeline.refresh(
        orders_dir,
        write_landing_file(
            tmp_path / "customers",
            "a.csv",
            CUSTOMER_HEADER,
            customer_line,
            customer_line,
        ),
    )
    silver_version = pipeline.silver.version()
    assert (silver_version.rule_failures, silver_version.rows_dropped) == (
        {"valid_order_number": 1},
        1,
    )
    table_names = ("raw_orders", "customers", "orders", "sales_in_los_angeles")
    assert [spark.table(f"{database}.{name}").count() for name in table_names] == [
        2,
        2,
        2,
        1,
    ]


def test_state_view_supports_table_partitioned_by_state(spark, awkward_dir, tmp_path):
    database = create_scratch_database(spark, "test")
    customers_df = load(spark, awkward_dir, "retail_customers")
    for state_filter in ("state = 'CA'", "state = 'NY'"):
        customers_df.where(state_filter).write.parquet(
            str(tmp_path / "customers"), "append", "state"
        )
        register_external_table(
            spark,
            f"{database}.customers",
            str(tmp_path / "customers"),
            "parquet",
            customers_df.schema.toDDL(),
        )
    view_df = publish_state_view(spark, f"{database}.ny", f"{database}.customers", "NY")
    assert (
        rows(view_df)
        == rows(customers_df.where("state = 'NY'").select(view_df.columns))
        != []
    )


def test_state_view_reflects_inserts_into_base_table(spark, awkward_dir):
    database = create_scratch_database(spark, "test")
    customers_df = load(spark, awkward_dir, "retail_customers")
    ensure_table(spark, f"{database}.customers", lambda: customers_df)
    initial_count = publish_state_view(
        spark, f"{database}.ny", f"{database}.customers", "NY"
    ).count()
    customers_df.write.insertInto(f"{database}.customers")
    assert spark.newSession().table(f"{database}.ny").count() == 2 * initial_count > 0


@pytest.mark.parametrize("state", ["ca", "CAL", "", "CA\n", "' OR 1=1 --"])
def test_rejects_invalid_state_codes(spark, state):
    with pytest.raises(ValueError, match="two upper-case letters"):
        get_customers_by_state(spark, "never_created", pytest.fail, state)
