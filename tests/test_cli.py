"""Test that each CLI command dispatches to its job. All input rows are synthetic."""

import pytest

from millrace.cli import main, discover_reports
from millrace.plans.shop.expected_sql import FEED_NULL_COUNTS
from millrace.plans.trackers.drift import save_field_stats
from millrace.plans.trackers.layers import TrackerLayers
from millrace.session import make_unique_name
from millrace.tables import Table
from tests.awkward_data import SALES_HEADER
from tests.samples import CUSTOMER_HEADER, customer, order, make_reading
from tests.support import assert_matches_sql, create_df, write_landing_file, rows


@pytest.fixture
def run(spark):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args], spark) == status

    return run_command


def test_report_command_writes_full_result(spark, run, awkward_dir, tmp_path):
    run("report", "profile_nulls", awkward_dir, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), FEED_NULL_COUNTS, awkward_dir
    )
    assert all(report.__doc__ for report in discover_reports().values())


def test_table_commands(spark, run, tmp_path, capsys):
    bronze_path = tmp_path / "bronze"
    copy_path = tmp_path / "copy"
    run("history", bronze_path, status=1)
    for number in (1, 2):
        write_landing_file(tmp_path / "in", f"{number}.json", f'{{"n": {number}}}')
    run(
        "ingest",
        tmp_path / "in",
        bronze_path,
        tmp_path / "progress",
        "--hints",
        "n int",
        "--max-files",
        1,
    )
    run("optimize", bronze_path)
    run("optimize", bronze_path, "--cluster-by", "n")
    run("copy", bronze_path, copy_path)
    run("restore", bronze_path, 0)
    run("history", bronze_path)
    assert "RESTORE" in capsys.readouterr().out
    run("expire", bronze_path, "--hours", 0, "--allow-short", "--apply")
    assert len(capsys.readouterr().out.splitlines()) == 4
    assert rows(Table(spark, str(copy_path)).read().select("n")) == [(1,), (2,)]


def test_ingest_uses_saved_or_inferred_types(spark, run, table, tmp_path):
    save_field_stats(
        create_df(spark, [(1, '{"n": 0.5}')], "batch_no int, line string"), table
    )
    source_dir = write_landing_file(tmp_path / "in", "1.json", '{"n": 2}')
    for options, dtype in (
        (["--saved-fields", table.location], "double"),
        (["--infer-types"], "bigint"),
    ):
        run(
            "ingest",
            source_dir,
            tmp_path / dtype,
            tmp_path / f"{dtype}_progress",
            *options,
        )
        assert Table(spark, str(tmp_path / dtype)).read().select("n").dtypes == [
            ("n", dtype)
        ]


def test_tracker_commands(spark, run, tmp_path):
    readings_dir = write_landing_file(
        tmp_path / "in" / "readings",
        "1.json",
        make_reading(1, 5, 60),
        make_reading(1, 6, -70),
    )
    patients_dir = write_landing_file(
        tmp_path / "in" / "patients", "1.csv", "mrn,name", "1,Ann"
    )
    storage_dir = tmp_path / "storage"
    run("trackers", readings_dir, patients_dir, storage_dir)
    run("trackers-repair", patients_dir, storage_dir)
    assert TrackerLayers(spark, str(storage_dir)).counts_agree()
    run("trackers-reset", storage_dir)
    run(
        "trackers-two-feeds",
        tmp_path / "in",
        storage_dir,
        database := make_unique_name("trackers"),
    )
    assert spark.table(f"{database}.recordings_enriched").count() == 1
    run(
        "trackers-sql",
        readings_dir,
        patients_dir,
        storage_dir / "sql",
        database,
        "--no-multiline",
    )
    assert spark.table(f"{database}.gold").count() == 1
    run("trackers-live", readings_dir, storage_dir)
    assert rows(Table(spark, f"{storage_dir}/devices/counts").read()) == [(1, 2)]


def test_retail_shop_and_student_commands(spark, run, awkward_dir, tmp_path):
    customer_line = customer(
        customer_id="1", customer_name="Ann", city="Reno", postcode="1"
    )
    customers_dir = write_landing_file(
        tmp_path / "customers", "a.csv", CUSTOMER_HEADER, customer_line
    )
    orders_dir = write_landing_file(tmp_path / "orders", "a.json", order(1, "Ann", 5))
    run("retail-customers", customers_dir, tmp_path / "states")
    run(
        "retail-orders",
        orders_dir,
        customers_dir,
        tmp_path / "sales",
        "--cities",
        "Reno",
    )
    run(
        "shop",
        awkward_dir,
        write_landing_file(tmp_path / "checkout", "a.csv", SALES_HEADER),
        tmp_path / "shop",
    )
    run("students", f"{awkward_dir}/student_changes.parquet", tmp_path / "students")
    run(
        "active-users",
        tmp_path / "messages",
        f"{awkward_dir}/web_events.parquet",
        tmp_path / "activity",
    )
    for location in (
        "states/gold",
        "sales/sales_in_Reno",
        "shop/orders",
        "students",
        "activity/active_users",
    ):
        assert Table(spark, str(tmp_path / location)).version().row_count > 0
