"""Fuzz-test JSON and CSV parsing against the Python standard library. All data is synthetic."""

import csv
import io
import json
import random

import pytest
from pyspark.sql.types import StructType

from millrace.functions.json import is_json_object, parse_object
from millrace.operators.drift import RESCUED_DATA, UNPARSABLE, conform_json_to_schema
from millrace.sources.delimited import CsvFormat
from tests.support import to_sorted_rows, create_df, rows

VALID_JSON_LINES = [
    '{"n":12,"x":-1.50e2,"t":"a\\"b\\\\","inner":{"t":"\\u00e9}"},"list":[{"q":1},null,{"q":2}]}',
    '{ "t" : true , "n" : "7", "other" : [ [1], {"n": 3} ] , "x" : null }',
]


def parse_json_object(line: str) -> dict | None:
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def damaged() -> list[str]:
    rng = random.Random(11)
    lines = set(VALID_JSON_LINES)
    while len(lines) < 20_000:
        line = rng.choice(VALID_JSON_LINES)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(line) + 1)
            end = start + rng.choice([0, 1, rng.randrange(len(line) + 1)])
            line = (
                line[:start]
                + rng.choice(["", "", *'{}[]",:\\ 0-e.x', "null"])
                + line[end:]
            )
        lines.add(line)
    return sorted(lines)


def test_json_object_detection_matches_stdlib(spark, damaged):
    schema = StructType.fromDDL(
        "n int, x double, inner struct<t:string>, list array<struct<q:bigint>>"
    )
    lines_df = create_df(spark, [(line,) for line in damaged], "line string")
    result_df = lines_df.select(
        "line", is_json_object("line"), parse_object("line", schema).isNotNull()
    )
    expected = {line: parse_json_object(line) is not None for line in damaged}
    assert 1000 < sum(expected.values()) < 19_000
    assert [
        line
        for line, *is_object_flags in rows(result_df)
        if is_object_flags != [expected[line]] * 2
    ] == []


def test_columns_and_rescued_data_reconstruct_original_object(spark, damaged):
    lines_df = create_df(
        spark, [(line, line) for line in damaged], "original string, line string"
    )
    conformed_df = conform_json_to_schema(
        lines_df, "line", StructType.fromDDL("t string, x string")
    )
    for line, text, number, rescued, unparsable in rows(
        conformed_df.select("original", "t", "x", RESCUED_DATA, UNPARSABLE)
    ):
        fields = parse_json_object(line)
        assert unparsable == (fields is None), line
        if unparsable:
            assert rescued == line
            continue
        for name, actual in (("t", text), ("x", number)):
            expected = fields.pop(name, None)
            assert (
                actual
                if actual is None or isinstance(expected, str)
                else json.loads(actual)
            ) == expected, line
        assert {
            k: v for k, v in json.loads(rescued or "{}").items() if k not in ("t", "x")
        } == fields, line


def test_csv_fields_round_trip(spark):
    rng, fields_by_line = random.Random(5), {}
    for _ in range(2000):
        fields = [
            "".join(rng.choices('a|" \\,', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 4))
        ]
        line = io.StringIO()
        csv.writer(line, delimiter="|", lineterminator="").writerow(fields)
        fields_by_line[line.getvalue()] = fields
    lines_df = create_df(spark, [(line,) for line in fields_by_line], "line string")
    assert rows(
        lines_df.select("line", CsvFormat("|").split("line"))
    ) == to_sorted_rows(fields_by_line.items())
