"""Tests for readers, writers and the catalog. All malformed files are synthetic."""

import hashlib
from datetime import date
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from millrace.operators.sizing import computed_once, measured
from millrace.plans.landing.zone import build_file_inventory
from millrace.scratch import ScratchSpace
from millrace.session import make_scratch_path, get_scratch_root, session_settings
from millrace.sources.catalog import (
    ViewScope,
    create_view,
    describe_table,
    ensure_table,
    list_databases,
    list_tables,
    register_external_table,
    create_scratch_database,
)
from millrace.sources.datasets import create_inline_table
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import (
    read_documents,
    read_json_lines,
    with_lineage,
    write_json_lines,
)
from millrace.sources.folder import Folder, plain_path
from millrace.sources.ledger import Ledger
from millrace.sources.lines import drop_row_range, read_lines, skip_rows
from tests.support import to_sorted_rows, create_df, write_landing_file, rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#hash",
    "\\N",
    "ü😀",
]


def test_free_text_round_trips_through_csv_and_json(spark, tmp_path):
    text_df = create_df(
        spark,
        [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS],
        "a string, b string",
    )
    csv = CsvFormat(keep_empty=True, multiline=True)
    csv.append(text_df, str(tmp_path / "csv"))
    write_json_lines(text_df, str(tmp_path / "json"))
    assert csv.header(spark, str(tmp_path / "csv")) == ["a", "b"]
    assert rows(csv.read(spark, str(tmp_path / "csv"), text_df.schema)) == rows(text_df)
    assert rows(read_json_lines(spark, str(tmp_path / "json"))) == rows(text_df)


def test_malformed_field_is_null_by_default_and_raises_in_strict_mode(spark, tmp_path):
    lines = ['1|"a|""b"""', "x|c|surplus", "3"]
    input_dir = write_landing_file(tmp_path, "a.csv", "n|t", *lines, "")
    csv = CsvFormat("|")
    schema = "n int, t string"
    expected = to_sorted_rows([(1, 'a|"b"'), (None, "c"), (3, None)])
    assert rows(csv.read(spark, input_dir, schema)) == expected
    lines_df = create_df(spark, [(line,) for line in lines], "line string")
    assert (
        rows(lines_df.select(csv.parse("line", schema).alias("row")).select("row.*"))
        == expected
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv.read(spark, input_dir, schema, strict=True).collect()


def test_csv_split_handles_variable_field_counts(spark):
    cases = {"": [""], ",": ["", ""], '"a,b",c': ["a,b", "c"], '"""",""': ['"', ""]}
    cases |= {'a"b,c"': ['a"b', 'c"'], '"a,b': ['"a,b']}
    lines_df = create_df(spark, [(line,) for line in cases], "line string")
    assert rows(lines_df.select("line", CsvFormat().split("line"))) == to_sorted_rows(
        cases.items()
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path, either_scale):
    write_landing_file(tmp_path, "b +.csv", "header", "same", "", "same")
    input_dir = write_landing_file(
        tmp_path, "a.csv", "header", *map(str, range(1, 3000))
    )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = create_df(
            spark,
            rows(read_lines(spark, input_dir)),
            "file_name string, line_no bigint, line string",
        )
    expected = [("a.csv", n, str(n)) for n in range(2, 3000)] + [("b +.csv", 2, "same")]
    assert rows(
        skip_rows(lines_df, 1).select("file_name", "row_no", "line")
    ) == to_sorted_rows(expected)
    assert rows(drop_row_range(lines_df, 2, 3000).select("row_no", "line")) == [
        (1, "1"),
        (3001, "same"),
    ]


def test_lineage_and_inventory_report_source_file_names(spark, tmp_path):
    write_landing_file(tmp_path, "plain 100%+.txt", "a")
    spark.range(2, numPartitions=2).selectExpr("string(id)").write.text(
        str(tmp_path / "export")
    )
    file_names = [(file.name,) for file in tmp_path.rglob("[!._]*.txt")]
    assert len(file_names) == 3
    lineage_df = with_lineage(spark.read.text(str(tmp_path), recursiveFileLookup=True))
    assert rows(lineage_df.select("source_file")) == to_sorted_rows(file_names)
    assert rows(
        build_file_inventory(spark, str(tmp_path)).select("file_name")
    ) == to_sorted_rows(file_names)


def test_lines_are_numbered_per_file_regardless_of_file_name(spark, tmp_path):
    file_names = [f"part-0000{n}-{'0' * 36}-c000.csv" for n in (0, 1)] + [
        "one/flights.csv",
        "two/flights.csv",
    ]
    for name in file_names:
        input_dir = write_landing_file(
            tmp_path / "in 100%", name, "header", *map(str, range(1, 13))
        )
    remaining_df = skip_rows(read_lines(spark, input_dir), 10).select(
        "file_name", "line"
    )
    assert rows(remaining_df) == to_sorted_rows(
        (name, line) for name in file_names for line in ("11", "12")
    )


def test_csv_parses_only_decimal_notation_as_numeric(spark, tmp_path):
    lines = ["a,12d", "b,5f", "c,0x1p3", "d,1.5e1"]
    schema = "name string, amount double"
    input_dir = write_landing_file(tmp_path, "a.csv", "name,amount", *lines)
    expected = [("a", None), ("b", None), ("c", None), ("d", 15.0)]
    assert rows(CsvFormat().read(spark, input_dir, schema)) == expected
    lines_df = create_df(spark, [(line,) for line in lines], "line string")
    assert (
        rows(
            lines_df.select(CsvFormat().parse("line", schema).alias("row")).select(
                "row.*"
            )
        )
        == expected
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="amount is no number"):
        CsvFormat().read(spark, input_dir, schema, strict=True).collect()


def test_read_documents_loads_valid_multiline_json_matching_glob(spark, tmp_path):
    write_landing_file(tmp_path, "good.json", "{", '"n": 1', "}")
    write_landing_file(tmp_path, "cut.json", "{", '"n": 2,')
    write_landing_file(tmp_path, "other.txt", '{"n": 3}')
    assert rows(
        read_documents(spark, f"{tmp_path}/*.json", StructType.fromDDL("n int"))
    ) == [("good.json", 1)]


def test_file_inventory_includes_size_and_checksum(spark, tmp_path):
    input_dir = write_landing_file(tmp_path, "inner/ü.txt", "ü", "")
    assert rows(build_file_inventory(spark, input_dir)) == [
        ("ü.txt", 4, hashlib.sha256("ü\n\n".encode()).hexdigest())
    ]


def test_inline_table_preserves_types(spark):
    values = [(1, ["a"], date(2020, 1, 1), True), (None, None, None, None)]
    assert (
        rows(
            create_inline_table(
                spark, values, "n int, list array<string>, day date, flag boolean"
            )
        )
        == values
    )


def test_view_visibility_matches_scope(spark):
    database = create_scratch_database(spark, "test")
    permanent_view = create_view(spark, f"{database}.lasting", "SELECT 1 AS n")
    temp_view = create_view(spark, "own_view", "SELECT 1 AS n", ViewScope.SESSION)
    global_view = create_view(
        spark, "shared_view", "SELECT 1 AS n", ViewScope.APPLICATION
    )
    assert [
        spark.catalog.tableExists(name)
        for name in (permanent_view, temp_view, global_view)
    ] == [True, True, True]
    assert [
        spark.newSession().catalog.tableExists(name)
        for name in (permanent_view, temp_view, global_view)
    ] == [True, False, True]
    assert list_tables(spark, database) == ["lasting"]
    assert list_databases(spark, f"{database[:-1]}*") == [database]


def test_reregistering_external_table_picks_up_new_files(spark, tmp_path):
    name = f"{create_scratch_database(spark, 'test')}.lines"
    input_dir = write_landing_file(tmp_path, "a.json", '{"n": 1}')
    assert rows(register_external_table(spark, name, input_dir, "json", "n int")) == [
        (1,)
    ]
    write_landing_file(tmp_path, "b.json", '{"n": 2}')
    assert rows(register_external_table(spark, name, input_dir, "json", "n int")) == [
        (1,),
        (2,),
    ]
    assert (describe_table(spark, name).kind, describe_table(spark, name).columns) == (
        "EXTERNAL",
        {"n": "int"},
    )
    with pytest.raises(ValueError, match="another folder"):
        register_external_table(
            spark, name, str(tmp_path / "elsewhere"), "json", "n int"
        )


def test_ensure_table_seeds_only_once(spark):
    name = f"{create_scratch_database(spark, 'test')}.seeded"
    ensure_table(spark, name, lambda: spark.range(3))
    assert ensure_table(spark, name, pytest.fail).count() == 3


def test_folder_discards_only_paths_it_reserved(spark, tmp_path):
    folder = Folder(spark, write_landing_file(tmp_path, "precious.txt", "keep"))
    reserved = folder.reserve("work")
    spark.range(1).write.parquet(reserved)
    assert not any(
        folder.discard(path)
        for path in (
            "precious.txt",
            folder.path,
            f"{reserved}/../precious.txt",
            f"{reserved}x",
        )
    )
    assert not Folder(spark, folder.path).discard(reserved)
    assert folder.discard(reserved)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_ledger_reads_entries_written_by_other_instances(spark, tmp_path):
    ledger, other_ledger = (
        Ledger(spark, str(tmp_path / "runs"), "label string") for _ in range(2)
    )
    assert (ledger.last(), ledger.rows().count()) == (None, 0)
    ledger.add(label="ü")
    other_ledger.add(label=None)
    assert (len(ledger), ledger.last(), rows(ledger.rows())) == (
        2,
        {"entry_no": 1, "label": None},
        [(0, "ü"), (1, None)],
    )


def test_scratch_space_deletes_intermediates_on_exit_and_keeps_results(spark):
    with ScratchSpace(spark) as scratch:
        intermediate_df = scratch.store(spark.range(3).repartition(2))
        file = plain_path(intermediate_df.inputFiles()[0])
        result = scratch.result(intermediate_df)
    assert (Folder(spark, file).has(), result.count()) == (False, 3)


def test_scratch_paths_are_unique_and_under_shared_root(spark):
    shared_root = spark.conf.get("spark.checkpoint.dir", None) or get_scratch_root(
        spark
    )
    assert make_scratch_path(spark, "a").startswith(shared_root)
    assert make_scratch_path(spark, "a") != make_scratch_path(spark, "a")


def test_scratch_root_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="every executor"):
        get_scratch_root(cluster_session)
    for operation in (measured, lambda df: computed_once(df).__enter__()):
        with pytest.raises(ValueError, match="every executor"):
            operation(SimpleNamespace(sparkSession=cluster_session))
