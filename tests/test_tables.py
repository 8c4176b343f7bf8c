"""Tests for versioned tables: writes, data quality rules, history, file layout, copies and retention."""

from datetime import UTC, date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException

from millrace.errors import (
    ConcurrentWrite,
    NotAppendOnly,
    RuleViolation,
    SchemaMismatch,
    TableExists,
    UnknownVersion,
)
from millrace.operators.changes import Delete, Insert, Update
from millrace.operators.quality import OnViolation, Rule
from millrace.sources.catalog import describe_table, create_scratch_database
from millrace.sources.folder import plain_path
from millrace.tables import Table
from millrace.tables.copies import deep_copy, build_sync_report
from millrace.tables.layout import (
    cluster,
    compact,
    compute_file_ranges,
    compute_file_stats,
)
from tests.support import to_sorted_rows, create_df, get_physical_plan, rows

DAYS = [date(2020, 1, 1), date(2020, 1, 2), date(2020, 1, 3), None]
FUTURE_TIMESTAMP = datetime.now(UTC) + timedelta(days=30)


def files(table: Table, version_no: int | None = None) -> set[Path]:
    return {
        Path(plain_path(uri).removeprefix("file:"))
        for uri in table.read(version_no).inputFiles()
    }


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.location.removeprefix("file:"), "data").rglob("*.parquet"))


def counts(version) -> tuple[int, int, int, int]:
    return (
        version.rows_inserted,
        version.rows_updated,
        version.rows_deleted,
        version.row_count,
    )


@pytest.fixture
def numbers(spark, table) -> Table:
    """Unpartitioned table with IDs 0 to 39 in four files."""
    table.replace(spark.range(40, numPartitions=4).selectExpr("id", "'old' AS v"))
    return table


@pytest.fixture
def tens(spark, table) -> Table:
    """Table with IDs 0 to 39 in four partitions of ten rows each."""
    table.replace(
        spark.range(40).selectExpr("id", "'old' AS v"),
        partition_by="id",
        partition_transform="{0} DIV 10",
    )
    return table


@pytest.fixture
def daily(spark, table) -> Table:
    """Table with two rows in each of four date partitions, including a null partition."""
    daily_df = create_df(spark, [(DAYS[n % 4], n) for n in range(8)], "day date, n int")
    table.replace(daily_df, partition_by="day", comment="It's")
    return table


def test_create_fails_on_existing_table_without_if_not_exists(table):
    with pytest.raises(UnknownVersion):
        table.read()
    table.create("id int")
    with pytest.raises(TableExists):
        table.create("id int")
    assert table.create("other string", if_not_exists=True).version_no == 0
    assert (table.read().dtypes, table.read().count()) == ([("id", "int")], 0)


def test_unsafe_locations_and_partition_columns_are_rejected(spark, table):
    with pytest.raises(ValueError, match="name pattern"):
        Table(spark, f"{table.location}[1]")
    with pytest.raises(SchemaMismatch, match="date or an integer"):
        table.create("name string", partition_by="name")


def test_every_write_creates_readable_version(spark, table, either_scale):
    schema = "id int, v double"
    table.create(schema)
    table.append(create_df(spark, [(1, 1.0), (2, 5.5), (3, None), (4, 4.0)], schema))
    table.update("id <= 2", {"v": "v + 1"})
    table.delete("v > 6")
    source_df = create_df(spark, [(1, 9.0), (3, None), (5, 5.0)], schema)
    table.merge(source_df, ["id"], [Delete("s.v IS NULL"), Update(), Insert()])
    table.delete()
    table.restore(4)

    reopened = Table(spark, table.location)
    assert rows(reopened.read(2)) == to_sorted_rows(
        [(1, 2.0), (2, 6.5), (3, None), (4, 4.0)]
    )
    assert rows(reopened.read(5)) == []
    assert rows(reopened.read()) == [(1, 9.0), (4, 4.0), (5, 5.0)]
    history_df = reopened.history().select(
        "operation", "rows_inserted", "rows_updated", "rows_deleted", "row_count"
    )
    assert [tuple(row) for row in history_df.collect()] == [
        ("RESTORE", 3, 0, 0, 3),
        ("DELETE", 0, 0, 3, 0),
        ("MERGE", 1, 1, 1, 3),
        ("DELETE", 0, 0, 1, 3),
        ("UPDATE", 0, 2, 0, 4),
        ("APPEND", 4, 0, 0, 4),
        ("CREATE TABLE", 0, 0, 0, 0),
    ]
    for unknown_version in (-1, 7):
        with pytest.raises(UnknownVersion):
            reopened.read(unknown_version)


def test_version_is_resolved_by_timestamp(spark, table):
    table.create("id bigint", at=datetime(2020, 1, 1))
    for commit_time in (
        datetime(2020, 3, 8, 2, 30),
        datetime(2020, 2, 1),
        datetime(2020, 4, 1),
    ):
        table.merge(spark.range(1), ["id"], [Insert()], at=commit_time)
    assert table.version_at(datetime(2019, 1, 1)) is None
    assert table.version_at(datetime(2020, 3, 8, 2, 29)) == 0
    assert (
        table.version_at(
            datetime(2020, 3, 8, 3, 30, tzinfo=timezone(timedelta(hours=1)))
        )
        == 2
    )


def test_changes_rewrite_only_affected_partitions(spark, tens, either_scale):
    original_files = files(tens)
    tens.update("id = 3", {"v": "'new'"})
    assert len(original_files & files(tens)) == 3
    tens.delete("id BETWEEN 10 AND 19")
    assert len(original_files & files(tens)) == 2
    source_df = create_df(
        spark, [(25, "new"), (99, "new"), (None, "new")], "id int, v string"
    )
    merge_version = tens.merge(source_df, ["id"], [Update(), Insert()])
    assert len(original_files & files(tens)) == 1
    assert counts(merge_version) == (2, 1, 0, 32)
    assert counts(
        tens.merge(source_df, ["id"], [Update(), Insert()], null_safe=True)
    ) == (0, 3, 0, 32)
    expected_ids = [n for n in [*range(40), 99, None] if n not in range(10, 20)]
    assert rows(tens.read()) == to_sorted_rows(
        (n, "new" if n in (3, 25, 99, None) else "old") for n in expected_ids
    )


def test_updating_partition_column_moves_row_to_new_partition(spark, tens):
    tens.update("id = 3", {"id": "53"})
    assert counts(tens.merge(spark.range(53, 54), ["id"], [Delete()])) == (0, 0, 1, 39)


def test_history_entry_does_not_grow_with_file_count(spark, table):
    table.replace(spark.range(60, numPartitions=60))
    assert len(files(table)) == 60
    assert [
        len(version.paths)
        for version in (table.delete("id = 7"), table.append(spark.range(9)))
    ] == [1, 2]
    assert len(table.delete("id = 59").paths) == 2


def test_noop_delete_and_insert_only_merge_do_not_rewrite_files(
    spark, numbers, either_scale
):
    original_files = files(numbers)
    assert counts(numbers.delete("id < 0")) == (0, 0, 0, 40)
    assert list_data_files(numbers) == original_files
    assert counts(numbers.merge(spark.range(39, 42), ["id"], [Insert()])) == (
        2,
        0,
        0,
        42,
    )
    assert original_files < files(numbers)
    assert counts(numbers.delete("true")) == (0, 0, 42, 0)


def test_failed_write_rolls_back_without_orphan_files(numbers):
    original_rows = rows(numbers.read())
    with pytest.raises((PySparkException, Py4JJavaError)):
        numbers.update("true", {"v": "IF(id = 39, raise_error('disk full'), 'new')"})
    assert (numbers.version().version_no, rows(numbers.read())) == (0, original_rows)
    assert list_data_files(numbers) == files(numbers)


def test_retried_tasks_write_and_count_each_row_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    table.create("id bigint")
    flaky_df = spark.range(50_000).mapInArrow(fail_first_attempt, "id bigint")
    version = table.append(
        flaky_df, rules=[Rule("even", "id % 2 = 0", OnViolation.DROP)]
    )
    assert (version.rows_inserted, version.rule_failures) == (25_000, {"even": 25_000})
    assert rows(table.read().selectExpr("count(*) AS n", "count(DISTINCT id)")) == [
        (25_000, 25_000)
    ]


def test_staged_rows_are_invisible_and_stale_commit_is_rejected(spark, numbers):
    base_version = numbers.version()
    staged = numbers.stage(base_version.definition, numbers.read())
    assert numbers.read().count() == 40
    Table(spark, numbers.location).delete("id = 0")
    with pytest.raises(ConcurrentWrite):
        numbers.publish(base_version, "APPEND", staged)
    assert numbers.read().count() == 39


def test_duplicate_batch_commit_is_rejected(spark, numbers):
    numbers.append(numbers.read(0), progress={"feed": 3})
    with pytest.raises(ConcurrentWrite):
        Table(spark, numbers.location).append(numbers.read(0), progress={"feed": 3})
    assert numbers.read().count() == 80


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "v", "1 AS extra"], ["int(id) AS id", "v"], ["id", "v AS w"]],
)
def test_append_and_overwrite_reject_schema_mismatch(numbers, columns):
    for write in (numbers.append, numbers.overwrite):
        with pytest.raises(SchemaMismatch):
            write(numbers.read().selectExpr(columns))
    assert numbers.version().version_no == 0
    assert numbers.replace(numbers.read().selectExpr(columns)).row_count == 40


def test_schema_evolution_adds_columns_without_rewriting_files(spark, numbers):
    original_files = files(numbers)
    numbers.append(
        create_df(spark, [(True, 40)], "flag boolean, id bigint"), evolve=True
    )
    assert original_files < files(numbers)
    assert rows(numbers.read().where("id > 38")) == [
        (39, "old", None),
        (40, None, True),
    ]
    assert numbers.read(0).columns == ["id", "v"]


def test_generated_columns_are_computed_and_validated(spark, table):
    table.create("n int, twice int", generated={"twice": "2 * n"})
    table.append(create_df(spark, [(1,)], "n int"))
    table.append(create_df(spark, [(2, 4)], "n int, twice int"))
    table.update("n = 2", {"n": "3"})
    table.merge(create_df(spark, [(5,)], "n int"), ["n"], [Insert()])
    invalid_df = create_df(spark, [(9, 9)], "n int, twice int")
    for write in (
        table.append,
        table.overwrite,
        lambda source_df: table.merge(source_df, ["n"], [Insert()]),
    ):
        with pytest.raises(RuleViolation, match="twice is generated"):
            write(invalid_df)
    assert rows(table.read()) == [(1, 2), (3, 6), (5, 10)]


def test_constraints_are_enforced_on_existing_rows_and_new_writes(spark, numbers):
    with pytest.raises(RuleViolation, match="positive"):
        numbers.add_constraints({"positive": "id > 0"})
    numbers.add_constraints({"filled": "v IS NOT NULL"})
    reopened = Table(spark, numbers.location)
    with pytest.raises(RuleViolation, match="filled"):
        reopened.update("id = 1", {"v": "NULL"})
    with pytest.raises(RuleViolation, match="filled"):
        reopened.append(spark.range(1), evolve=True)
    assert reopened.version().version_no == 1
    assert list_data_files(numbers) == files(numbers)


def test_rule_failure_counts_are_recorded_in_history(spark, table):
    table.create("id bigint")
    table.append(
        spark.range(10),
        rules=[Rule("small", "id < 7", OnViolation.DROP), Rule("even", "id % 2 = 0")],
    )
    entry = table.history().first()
    assert (entry.row_count, entry.rows_dropped, entry.rule_failures) == (
        7,
        3,
        {"small": 3, "even": 5},
    )


def test_overwrite_partitions_replaces_only_partitions_in_source(spark, daily):
    original_files = files(daily)
    source_df = create_df(spark, [(DAYS[0], 100), (None, 101)], "day date, n int")
    assert counts(daily.overwrite_partitions(source_df)) == (2, 0, 4, 6)
    daily.overwrite_partitions(source_df)
    assert {file.parent.name for file in original_files & files(daily)} == {
        "day=2020-01-02",
        "day=2020-01-03",
    }
    assert rows(daily.read().select("n")) == to_sorted_rows(
        (n,) for n in (1, 2, 5, 6, 100, 101)
    )
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(
        daily.read().where("day = DATE'2020-01-02'")
    )


def test_file_stats_count_only_current_data_files(daily):
    daily.delete("n = 0")
    sizes = {file.parent.name: file.stat().st_size for file in files(daily)}
    assert rows(compute_file_stats(daily).where("day = DATE'2020-01-01'")) == [
        (DAYS[0], 1, 1, sizes["day=2020-01-01"])
    ]


def test_compaction_merges_small_files_and_skips_large_files(spark, numbers):
    small_files = files(numbers)
    numbers.append(
        spark.range(5000, numPartitions=1).selectExpr(
            "id", "sha2(string(id), 256) AS v"
        )
    )
    large_files = files(numbers) - small_files
    original_rows = rows(numbers.read())
    assert counts(compact(numbers, target_bytes=100_000)) == (0, 0, 0, 5040)
    assert len(files(numbers)) == 2
    assert large_files < files(numbers)
    assert rows(numbers.read()) == original_rows
    assert compact(numbers, target_bytes=100_000).version_no == 2


def test_compaction_preserves_partitioning(daily):
    daily.append(daily.read().where("n < 2"))
    original_rows = rows(daily.read())
    compact(daily)
    assert (len(files(daily)), rows(daily.read())) == (4, original_rows)


def test_read_added_allows_compaction_but_rejects_deletes(spark, numbers):
    compact(numbers)
    numbers.append(create_df(spark, [(77, "new")], "id bigint, v string"))
    assert rows(numbers.read_added(0, 2)) == [(77, "new")]
    assert numbers.read_added(-1, 2).count() == 41
    numbers.delete("id = 1")
    with pytest.raises(NotAppendOnly):
        numbers.read_added(2, 3)


def test_clustering_skewed_data_yields_balanced_files_with_narrow_ranges(spark, table):
    skewed_df = spark.range(12_000).selectExpr(
        "IF(id % 3 = 0, '8', sha2(string(id), 256)) AS a",
        "IF(id % 3 = 0, NULL, id * id) AS b",
    )
    table.replace(skewed_df)
    cluster(table, ["a", "b"], min_files=32)
    assert rows(table.read()) == (values := rows(skewed_df))
    ranges = compute_file_ranges(table, ["a", "b"]).collect()
    assert len(ranges) == 32
    assert max(file.row_count for file in ranges) < 2 * 12_000 / 32
    assert (
        sum(f.min_a < a < f.max_a for f in ranges for a, _ in values)
        < 0.4 * 32 * 12_000
    )
    assert (
        sum(f.min_b < b < f.max_b for f in ranges for _, b in values if b and f.min_b)
        < 0.4 * 32 * 12_000
    )


def test_deep_copy_syncs_only_changed_partitions(spark, daily, tmp_path):
    replica = Table(spark, str(tmp_path / "copy"))
    first = deep_copy(daily, replica)
    assert files(replica) == list_data_files(replica)
    daily.delete("day = DATE'2020-01-01'")
    daily.update("n = 1", {"n": "-1"})
    replica.delete("n = 3")
    second = deep_copy(daily, replica)
    assert rows(build_sync_report(replica, first, second)) == to_sorted_rows(
        zip(
            DAYS,
            ["removed", "recopied", "unchanged", "recopied"],
            [2, 2, 2, 2],
            [0, 2, 2, 2],
            strict=True,
        )
    )
    assert (rows(replica.read()), second.row_count) == (rows(daily.read()), 6)
    assert (
        deep_copy(daily, Table(spark, replica.location)).version_no == second.version_no
    )


def test_registered_table_is_visible_across_sessions_and_reflects_writes(spark, daily):
    name = f"{create_scratch_database(spark, 'test')}.daily"
    daily.append(
        create_df(spark, [(DAYS[0], "x")], "day date, note string"), evolve=True
    )
    daily.register(name)
    assert rows(spark.newSession().table(name)) == rows(daily.read())
    assert describe_table(spark, name).comment == "It's"
    daily.delete()
    assert (spark.table(name).dtypes, spark.table(name).count()) == (
        daily.read().dtypes,
        0,
    )
    Table(spark, daily.location).restore(0)
    assert spark.table(name).count() == 8
