"""Tests for landing zone jobs. All documents and log lines, including malformed ones, are synthetic test data."""

import json
from datetime import date, datetime

import pytest

from millrace.errors import RuleViolation
from millrace.plans.landing.catalogs import (
    flatten_catalogs,
    extract_product_fields,
    split_into_json_lines,
)
from millrace.plans.landing.csv_checks import load_csv_strict
from millrace.plans.landing.flights import (
    late_route_report,
    publish_flight_views,
    read_flights_skipping_rows,
    list_views_per_session,
)
from millrace.plans.landing.flow_log import report_logged_output_rows
from millrace.sources.catalog import list_tables, create_scratch_database
from millrace.sources.delimited import CsvFormat
from millrace.sources.lines import read_lines
from tests.awkward_data import FLIGHT_HEADER
from tests.support import to_sorted_rows, create_df, write_landing_file, rows

FLIGHT_LINES = [
    "2020-01-01,121,1001,ATL,DEN",
    "2020-01-02,120,1000,ABQ,LAX",
    "never,late,far,abq,LAX",
]


@pytest.fixture
def catalogs(tmp_path) -> str:
    product = {
        "id": 1,
        "brand": 7,
        "description": "two\nlines",
        "tags": ["a", "b"],
        "images": ["x", "y"],
    }
    write_landing_file(
        tmp_path / "in",
        "full.json",
        json.dumps({"feed": {"page": 1}, "products": [product]}, indent=2),
    )
    write_landing_file(tmp_path / "in", "none.json", '{"products": []}')
    return (
        write_landing_file(tmp_path / "in", "cut.json", '{"products": [{"id": 2}')
        + "/*.json"
    )


def test_splits_documents_into_records(spark, catalogs, tmp_path):
    records_df = split_into_json_lines(spark, catalogs, str(tmp_path / "out")).select(
        "file_name", "description", "tags"
    )
    assert rows(records_df) == [
        ("full.json", "two\nlines", ["a", "b"]),
        ("none.json", None, None),
    ]


def test_extracts_selected_fields_as_strings(spark, catalogs):
    assert rows(extract_product_fields(spark, catalogs, ["brand", "title"])) == [
        ("7", None)
    ]


def test_flatten_explodes_arrays_into_all_combinations(spark, catalogs):
    flat_df = flatten_catalogs(spark, catalogs).select(
        "feed_page", "products_tags", "products_images"
    )
    assert rows(flat_df) == to_sorted_rows(
        [*((1, tag, image) for tag in "ab" for image in "xy"), (None, None, None)]
    )


def test_flight_views_filter_rows_and_only_one_is_permanent(spark, tmp_path):
    database = create_scratch_database(spark, "test")
    views_df = publish_flight_views(
        spark,
        write_landing_file(tmp_path, "a.csv", FLIGHT_HEADER, *FLIGHT_LINES),
        database,
    )
    expected = [
        ("abq_lax", 120),
        ("atl_den_late", 121),
        ("delay_gt_120", 121),
        ("distance_gt_1000", 121),
    ]
    assert rows(views_df.select("view_name", "delay")) == expected
    assert list_tables(spark, database) == ["abq_lax", "flights"]


def test_skips_leading_rows_when_reading_files(spark, tmp_path):
    flights_df = read_flights_skipping_rows(
        spark,
        write_landing_file(tmp_path, "a.csv", FLIGHT_HEADER, "", *FLIGHT_LINES),
        2,
    )
    assert rows(flights_df) == [("a.csv", 3, None, None, None, "abq", "LAX")]


def test_strict_csv_load_is_atomic(spark, tmp_path, table):
    input_dir = write_landing_file(tmp_path / "in", "a.csv", "x,X,y", '1,"2,3",', "")
    load_csv_strict(read_lines(spark, input_dir), CsvFormat(), table)
    write_landing_file(tmp_path / "in", "b.csv", "x,X,y", "4,5,6", "7,8")
    with pytest.raises(RuleViolation, match="1 of 3 rows"):
        load_csv_strict(read_lines(spark, input_dir), CsvFormat(), table)
    assert (table.read().columns, rows(table.read())) == (
        ["x_1", "X_2", "y"],
        [("1", "2,3", None)],
    )


def test_only_events_with_metrics_are_reported(spark, tmp_path):
    details = json.dumps({"flow_progress": {"metrics": {"num_output_rows": 2**40}}})
    event = {
        "timestamp": "2020-07-01T02:00:00+02:00",
        "origin": {"flow_name": "gold"},
        "details": details,
    }
    with_metrics = json.dumps(event)
    without_metrics = json.dumps(event | {"details": "{}"})
    log_dir = write_landing_file(
        tmp_path, "log.json", with_metrics, with_metrics[:-1], without_metrics
    )
    report_df = report_logged_output_rows(
        spark, log_dir, create_scratch_database(spark, "test")
    )
    assert rows(report_df) == [("gold", datetime(2020, 7, 1), 2**40)]
    assert spark.table("flow_metrics").count() == 1


def test_date_range_is_inclusive(spark, tmp_path):
    lines = [
        FLIGHT_HEADER,
        *(f"2020-01-0{day},{120 + day},1,A{day},B" for day in range(1, 6)),
        ",999,1,A,B",
    ]
    landing_rows = [
        ("a.csv", line_no, "flights", line) for line_no, line in enumerate(lines)
    ]
    schema = "file_name string, line_no bigint, folder string, line string"
    create_df(spark, landing_rows, schema).write.parquet(
        str(tmp_path / "landing_lines.parquet")
    )
    report_df = late_route_report(
        spark, str(tmp_path), date(2020, 1, 2), date(2020, 1, 4)
    )
    assert rows(report_df.select("origin")) == [("A2",), ("A3",), ("A4",)]


def test_new_session_sees_all_views_except_local_temp_view(spark, tmp_path):
    database = create_scratch_database(spark, "test")
    views_df = list_views_per_session(
        spark,
        write_landing_file(tmp_path, "a.csv", FLIGHT_HEADER, *FLIGHT_LINES),
        database,
    )
    shared_entries = [
        ("flights", "current", False, 3),
        ("route_flights", "current", False, 1),
    ]
    shared_entries += [("long_flights", "global_temp", True, 1)]
    expected = [
        (session, *entry, database) for session in (1, 2) for entry in shared_entries
    ]
    assert rows(views_df) == to_sorted_rows(
        [*expected, (1, "late_flights", None, True, 1, database)]
    )
    assert spark.catalog.currentDatabase() == "default"
