"""Test ingestion with schema inference, using synthetic valid and invalid records."""

import json

from millrace.streaming.ingest import ingest_json, get_source_schema
from millrace.streaming.typed import profile_columns, ingest_typed
from millrace.tables import Table
from tests.support import to_sorted_rows, write_landing_file, rows


def write_and_ingest(table, tmp_path, file_name, *lines):
    reopened_table = Table(table.spark, table.location)
    ingest_typed(
        write_landing_file(tmp_path / "in", file_name, *lines),
        file_name.rpartition(".")[2],
        reopened_table,
        str(tmp_path / "progress"),
    )


def test_infers_types_from_first_values_and_rescues_later_mismatches(table, tmp_path):
    write_and_ingest(
        table,
        tmp_path,
        "1.json",
        '{"n": 1, "x": 1, "late": null}',
        '{"n": 2, "x": 2.5, "N": "3"}',
        "{cut",
    )
    write_and_ingest(
        table,
        tmp_path,
        "2.json",
        '{"n": "3", "x": 1e999, "late": true}',
        '{"n": 4.0, "x": -7, "N": 1.50}',
    )
    assert rows(profile_columns(table)) == to_sorted_rows(
        [
            ("n", "bigint", 2, 2, 1.0, 2.0),
            ("x", "double", 3, 1, -7.0, 2.5),
            ("N", "string", 2, 0, None, None),
            ("late", "boolean", 1, 0, None, None),
        ]
    )
    rescued_df = table.read().where("_rescued_data IS NOT NULL").select("_rescued_data")
    assert rows(rescued_df) == to_sorted_rows(
        [("{cut",), ('{"n": "3","x": 1e999}',), ('{"n": 4.0}',)]
    )


def test_infers_nested_types_in_arrays_and_objects(table, tmp_path):
    first_record = {
        "id": 1,
        "items": [{"qty": 1, "a b": 0.5, "gone": None}],
        "tags": [],
        "extra": {},
        "mixed": [1, "a"],
    }
    write_and_ingest(table, tmp_path, "1.json", json.dumps(first_record))
    assert get_source_schema(table).simpleString() == (
        "struct<extra:map<string,string>,id:bigint,items:array<struct<a b:double,gone:string,qty:bigint>>,"
        "mixed:array<string>,tags:array<string>>"
    )
    write_and_ingest(
        table,
        tmp_path,
        "2.json",
        '{"id": 2, "items": [{"qty": 2, "new": 1}], "tags": "none", "extra": {"k": 1}}',
    )
    assert rows(
        table.read().selectExpr("id", "items.qty", "extra['k']", "_rescued_fields")
    ) == [
        (1, [1], None, []),
        (2, [2], "1", ["items", "tags"]),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(table, tmp_path):
    write_and_ingest(
        table, tmp_path, "a 100%.csv", "id,code,a.b,unset", "1, 7,true,", '2,8,"",'
    )
    write_landing_file(tmp_path / "in", "b.csv", "unset,id", "0.5,12d")
    write_and_ingest(table, tmp_path, "c.csv", "id", "3")
    assert rows(profile_columns(table)) == to_sorted_rows(
        [
            ("id", "bigint", 3, 1, 1.0, 3.0),
            ("code", "string", 2, 0, None, None),
            ("a.b", "boolean", 1, 0, None, None),
            ("unset", "double", 1, 0, 0.5, 0.5),
        ]
    )
    assert rows(
        table.read().where("id IS NULL").select("source_file", "_rescued_data")
    ) == [("b.csv", '{"id":"12d"}')]


def test_record_with_over_ten_thousand_fields_does_not_block_ingestion(table, tmp_path):
    wide_record = json.dumps({f"f{i}": i for i in range(10_001)})
    for file_name, line in (("1.json", wide_record), ("2.json", '{"f0": "good"}')):
        ingest_json(
            write_landing_file(tmp_path / "in", file_name, line),
            table,
            str(tmp_path / "progress"),
        )
    assert rows(table.read().select("f0", "f10000", "_rescued_data")) == [
        ("0", "10000", None),
        ("good", None, None),
    ]
