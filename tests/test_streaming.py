"""Tests for ingestion and incremental layers across stops and restarts. All malformed records are synthetic."""

import os
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace.operators.drift import RESCUED_DATA
from millrace.operators.quality import OnViolation, Rule
from millrace.session import RECOMMENDED_SETTINGS, session_settings
from millrace.streaming.ingest import ingest_files, get_source_schema, stream_files
from millrace.streaming.joins import join_streams
from millrace.streaming.layers import (
    aggregate_incremental,
    append_incremental,
    join_incremental,
)
from millrace.streaming.sinks import (
    append_to_folder,
    append_to_table,
    overwrite_totals,
    write_each_batch_once,
)
from millrace.streaming.windows import append_closed_windows, aggregate_tumbling_windows
from millrace.tables import Table
from tests.support import to_sorted_rows, create_df, write_landing_file, rows


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def progress(tmp_path):
    return str(tmp_path / "progress")


def test_json_files_are_ingested_once_with_schema_evolution(
    spark, source, table, progress
):
    ingest_files(str(source), "json", table, progress, hints="n int")
    write_landing_file(source, "a.json", '{"n": 1}', "", '{"n": "x"}')
    ingest_files(str(source), "json", table, progress)
    original_files = set(table.read().inputFiles())
    write_landing_file(
        source,
        "b.json",
        '{"n": 2, "new field": 0.10, "source_file": "clash"}',
        "cut off",
    )
    for _ in range(2):
        ingest_files(str(source), "json", Table(spark, table.location), progress)

    assert get_source_schema(table).names == ["n", "new field"]
    assert original_files < set(table.read().inputFiles())
    assert rows(
        table.read().select("source_file", "n", "new field", RESCUED_DATA)
    ) == to_sorted_rows(
        [
            ("a.json", 1, None, None),
            ("a.json", None, None, '{"n": "x"}'),
            ("b.json", 2, "0.10", '{"source_file": "clash"}'),
            ("b.json", None, None, "cut off"),
        ]
    )
    assert table.read().where("receipt_time IS NULL").isEmpty()


def test_ingest_respects_max_files_and_loads_backdated_files(source, table, progress):
    for name in "abc":
        write_landing_file(source, f"{name}.json", "{}")
    ingest_files(str(source), "json", table, progress, max_files=2)
    write_landing_file(source, "late.json", "{}")
    os.utime(source / "late.json", (1e9, 1e9))
    ingest_files(str(source), "json", table, progress, max_files=2)
    assert [row.rows_inserted for row in table.history().collect()] == [1, 1, 2, 0]


def test_csv_columns_are_inferred_from_header(source, table, progress):
    assert ingest_files(str(source), "csv", table, progress) is None
    write_landing_file(source, "a.csv", "n,text", '1,""', "x,b", "3,c,surplus")
    ingest_files(str(source), "csv", table, progress, hints="n int")
    expected = to_sorted_rows(
        [(1, "", None), (None, "b", "x,b"), (3, "c", "3,c,surplus")]
    )
    assert rows(table.read().select("n", "text", RESCUED_DATA)) == expected
    write_landing_file(source, "b.csv", "text,n", "d,4")
    with pytest.raises(StreamingQueryException):
        ingest_files(str(source), "csv", table, progress)
    assert table.read().count() == 3


@pytest.mark.parametrize("stops_after_write", [False, True])
def test_interrupted_batch_is_written_exactly_once(
    spark, source, table, progress, stops_after_write
):
    lines_df = stream_files(
        spark, write_landing_file(source, "a.txt", "a", "b"), "text", "line string"
    )
    table.create(lines_df.schema)

    def fail_during_batch(batch_df, batch_progress):
        if stops_after_write:
            table.append(batch_df, progress=batch_progress)
        raise InterruptedError

    with pytest.raises(StreamingQueryException):
        write_each_batch_once(lines_df, table, fail_during_batch, progress)
    write_landing_file(source, "b.txt", "c")
    append_to_table(lines_df, Table(spark, table.location), progress)
    assert rows(table.read()) == [("a",), ("b",), ("c",)]


def test_second_stream_to_same_table_is_not_treated_as_replay(spark, tmp_path, table):
    for name in "ab":
        lines_df = stream_files(
            spark,
            write_landing_file(tmp_path / name, "file.txt", name),
            "text",
            "line string",
        )
        append_to_table(lines_df, table, str(tmp_path / f"progress_{name}"))
    assert rows(table.read()) == [("a",), ("b",)]


def test_aggregation_resumes_from_checkpoint_after_trigger_change(
    spark, source, table, progress
):
    totals_df = (
        stream_files(
            spark, write_landing_file(source, "1.txt", "a", "b"), "text", "line string"
        )
        .groupBy("line")
        .count()
    )
    with session_settings(
        spark, {k: v for k, v in RECOMMENDED_SETTINGS.items() if "streaming" in k}
    ):
        query = overwrite_totals(
            totals_df, table, progress, interval="100 milliseconds"
        )
        query.processAllAvailable()
        query.stop()
        write_landing_file(source, "2.txt", "a")
        overwrite_totals(totals_df, table, progress)
    assert rows(table.read()) == [("a", 2), ("b", 1)]


def test_windows_are_emitted_once_and_late_rows_are_dropped(
    spark, source, tmp_path, progress
):
    batches = [(-5, 1, 2), (3, 25, 30), (4, 19, 21), (45,)]
    for batch_no, seconds in enumerate(batches):
        write_landing_file(source, f"{batch_no}.txt", *map(str, seconds))
        os.utime(source / f"{batch_no}.txt", (1e9 + batch_no,) * 2)
    events_df = stream_files(
        spark, str(source), "text", "line string", max_files=1
    ).selectExpr("timestamp(int(line)) AS t")
    totals_df = aggregate_tumbling_windows(
        events_df, "t", [], [F.count("*").alias("n")], seconds=10, lateness="10 seconds"
    )
    query = append_closed_windows(totals_df, str(tmp_path / "periods"), progress)
    expected = [
        (datetime(1970, 1, 1, 0, 0, end), count)
        for end, count in ((0, 1), (10, 3), (30, 2))
    ]
    assert rows(spark.read.parquet(str(tmp_path / "periods"))) == to_sorted_rows(
        expected
    )
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_stream_join_matches_regardless_of_arrival_order(
    spark, tmp_path, progress, large_scale
):
    left, right = (
        stream_files(spark, str(tmp_path / side), "csv", f"k int, {side} string")
        for side in "ab"
    )
    for batch_no, (a_lines, b_lines) in enumerate(
        [(["1,x", "1,y"], ["2,p"]), (["2,z"], ["1,q"])]
    ):
        write_landing_file(tmp_path / "a", f"{batch_no}.csv", *a_lines)
        write_landing_file(tmp_path / "b", f"{batch_no}.csv", *b_lines)
        hot_keys_df = create_df(spark, [(batch_no + 1,)] * 9, "k int")
        append_to_folder(
            join_streams(left, right, ["k"], hot_keys_df, progress),
            str(tmp_path / "pairs"),
            progress,
        )
    assert rows(spark.read.parquet(str(tmp_path / "pairs"))) == [
        (1, "x", "q"),
        (1, "y", "q"),
        (2, "z", "p"),
    ]


def test_incremental_layers_process_only_new_rows(spark, tmp_path, either_scale):
    bronze, silver, totals = (Table(spark, str(tmp_path / name)) for name in "abc")
    bronze.create("k int, v int")
    totals.create("k int, v bigint")
    for batch in ([(1, 1), (None, 2), (1, -9)], [(1, 10), (None, 20), (2, 30)], None):
        if batch:
            bronze.append(create_df(spark, batch, "k int, v int"))
        append_incremental(
            bronze, silver, lambda df: df, [Rule("positive", "v > 0", OnViolation.DROP)]
        )
        aggregate_incremental(
            silver, totals, ["k"], lambda df: df.groupBy("k").agg(F.sum("v").alias("v"))
        )
    assert rows(totals.read()) == to_sorted_rows([(1, 11), (None, 22), (2, 30)])
    assert [table.version().version_no for table in (silver, totals)] == [2, 2]


def test_incremental_join_emits_each_pair_once(spark, tmp_path):
    left, right, target = (Table(spark, str(tmp_path / name)) for name in "abc")
    left.create("k int, a int")
    right.create("k int, b int")
    for step, sides in enumerate([[left], [right], [left, right], [], [right]]):
        for side in sides:
            side.append(create_df(spark, [(1, step)], side.read().schema.toDDL()))
        join_incremental(left, right, target, lambda a, b: a.join(b, "k"))
    assert rows(target.read()) == [(1, a, b) for a in (0, 2) for b in (1, 2, 4)]
