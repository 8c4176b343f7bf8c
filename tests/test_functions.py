"""Tests for column expressions. The malformed JSON and edge-case strings are synthetic test data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json import (
    extract_paths,
    is_json_object,
    parse_object,
    infer_schema_from_example,
    written_members,
)
from millrace.functions.money import sum_cents, to_cents
from millrace.functions.names import quoted, sql_text
from millrace.functions.sql_functions import SqlFunction, random_integer, random_boolean
from millrace.functions.text import email_domain, to_number, utf8_lossy, utf8_text
from millrace.functions.times import (
    iso_instant,
    utc_day,
    utc_day_sql,
    utc_time_text,
    whole_second,
)
from millrace.sources.catalog import create_scratch_database
from tests.awkward_data import DST_GAP_MICROS
from tests.support import to_sorted_rows, create_df, rows


def assert_function_outputs(spark, function, cases: dict, data_type: str = "string"):
    input_df = create_df(spark, [(value,) for value in cases], f"x {data_type}")
    assert rows(
        input_df.select("x", function(F.col("x")).alias("y"))
    ) == to_sorted_rows(cases.items())


def test_is_json_object_accepts_only_single_valid_object(spark):
    valid = [
        "{}",
        ' {"a": {"b": [1, "}"]}}\r',
        '{"a": 1, "a": 2}',
        '{"values": [], "closed": 0, "fault": "x"}',
    ]
    invalid = [
        None,
        "",
        "null",
        "5",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]",
    ]
    invalid += ["{'a': 1}"]
    invalid += [
        '{"a": tru}',
        '{"a": 1,}',
        '{"a": {"b": 1,}}',
        '{"a": "\\x"}',
        '{"a": 01}',
        '{}],"b":[{}',
        "{a: 1}",
    ]
    assert_function_outputs(
        spark,
        is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_parse_object_nulls_invalid_fields_and_malformed_records(spark):
    schema = StructType.fromDDL(
        "n int, x double, inner struct<t:string>, list array<struct<q:bigint>>"
    )
    cases = {
        '{"n": 1, "x": 2, "inner": {}, "list": [null, {"q": 3}], "other": 0}': (
            1,
            2.0,
            (None,),
            [None, (3,)],
        ),
        '{"n": "1", "x": "2.5", "list": [{"q": "many"}, {"q": "4"}]}': (
            1,
            2.5,
            None,
            [(None,), (4,)],
        ),
        '{"n": 3000000000, "x": "2d", "inner": 5, "list": []}': (None, None, None, []),
        '{"list": [5, {"q": 1}, [], "x"]}': (
            None,
            None,
            None,
            [None, (1,), None, None],
        ),
        '{"N": 1}': (None, None, None, None),
        '{"n": 1, "inner": {"t": "a",}}': None,
        '{"n": 1, "x": 2': None,
    }
    assert_function_outputs(spark, lambda text: parse_object(text, schema), cases)


def test_extracts_json_paths_without_schema(spark):
    cases = {
        '{"a": {"b": "\\u00fc", "c": 1}, "d": null}': ("ü", "1", None),
        '{"a": 1, "d": "x"}': (None, None, "x"),
    }
    assert_function_outputs(
        spark,
        lambda text: extract_paths(text, {"b": "a.b", "c": "a.c", "d": "d"}),
        cases,
    )
    with pytest.raises(ValueError, match="inside another"):
        extract_paths("x", {"outer": "a", "inner": "a.b"})


def test_json_members_preserve_raw_text(spark):
    members = ['"a" : 1.50', '"b\\"": "x,\\":y"', '"c":[1, {"d": "]"}]', '"e":-1E+3']
    assert_function_outputs(
        spark, written_members, {"{ " + " ,".join(members) + " }": members, "{}": []}
    )


def test_infers_schema_from_example(spark):
    schema = infer_schema_from_example(spark, '{"b": [1.5], "a": {"c": 1}}')
    assert schema.simpleString() == "struct<a:struct<c:bigint>,b:array<double>>"


def test_to_number_parses_only_finite_decimals(spark):
    invalid_cases = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "12d", "0x1p3", "1,5", "."]
    )
    assert_function_outputs(
        spark,
        to_number,
        {" 04821.0 ": 4821.0, "-.5": -0.5, "1e3": 1000.0} | invalid_cases,
    )


def test_strict_and_lossy_utf8_decoding(spark):
    assert_function_outputs(
        spark, utf8_text, {"é".encode(): "é", b"\xff": None}, "binary"
    )
    assert_function_outputs(
        spark, utf8_lossy, {b"a\xff": "a\N{REPLACEMENT CHARACTER}"}, "binary"
    )


def test_email_domain(spark):
    assert_function_outputs(
        spark, email_domain, {"a@b@c\nd": "b@c", "a@": "", "none": "", None: None}
    )


def test_dates_and_times_use_utc_regardless_of_session_time_zone(spark):
    date_cases = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        DST_GAP_MICROS: date(2020, 3, 8),
        None: None,
    }
    assert_function_outputs(spark, utc_day, date_cases, "bigint")
    assert_function_outputs(
        spark, lambda _: F.expr(utc_day_sql("x")), date_cases, "bigint"
    )
    assert_function_outputs(
        spark, utc_time_text, {DST_GAP_MICROS: "02:30:00", -1: "23:59:59"}, "bigint"
    )


def test_fractional_seconds_are_floored(spark):
    cases = {
        1.9: datetime(1970, 1, 1, 0, 0, 1),
        -0.5: datetime(1969, 12, 31, 23, 59, 59),
    }
    cases |= {1e300: None, float("nan"): None}
    assert_function_outputs(spark, whole_second, cases, "double")


def test_iso_timestamp_without_offset_defaults_to_utc(spark):
    noon_utc = [
        "2020-07-01T12:00:00Z",
        "2020-07-01T14:00:00.000+02:00",
        "2020-07-01 12:00",
        "2020-07-01T07:00-0500",
    ]
    cases = dict.fromkeys(noon_utc, datetime(2020, 7, 1, 12)) | {
        "2020-07-01": datetime(2020, 7, 1)
    }
    assert_function_outputs(
        spark,
        iso_instant,
        cases | dict.fromkeys(["now", "12:00", "2020", "2020-02-30T00:00:00Z"]),
    )


def test_cents_are_truncated_toward_zero(spark):
    assert_function_outputs(
        spark,
        to_cents,
        {19.99: 1998, -0.019: -1, 2**63 / 100: None, float("nan"): None, None: None},
        "double",
    )
    cents_df = create_df(
        spark, [([1, None, 2],), ([],), ([2**62] * 2,)], "cents array<bigint>"
    )
    assert rows(cents_df.select(sum_cents("cents"))) == to_sorted_rows(
        [(3,), (0,), (None,)]
    )


@pytest.mark.parametrize(
    "text",
    ["it's", "back\\slash\\", "${spark.app.name}", "two\nlines", "'; DROP TABLE x; --"],
)
def test_sql_string_literals_are_escaped(spark, text):
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_quotes_identifiers_with_special_characters(spark):
    assert spark.range(1).toDF("a.`b` c").select(quoted("a.`b` c")).columns == [
        "a.`b` c"
    ]


def test_sql_functions_persist_across_sessions_with_description(spark):
    function_name = SqlFunction(
        "twice", "x INT", "INT", "2 * x", "Doubles it."
    ).register(spark, create_scratch_database(spark, "test"))
    new_session = spark.newSession()
    assert new_session.sql(f"SELECT {function_name}(21)").first()[0] == 42
    assert "Doubles it." in str(
        new_session.sql(f"DESCRIBE FUNCTION EXTENDED {function_name}").collect()
    )


def test_random_functions_are_evaluated_per_row(spark):
    database = create_scratch_database(spark, "test")
    boolean_udf = random_boolean("drawn", 0.75).register(spark, database)
    integer_udf = random_integer("die", 6).register(spark, database)
    assert abs(spark.range(10_000).where(f"{boolean_udf}()").count() - 7500) < 300
    assert rows(spark.range(1000).selectExpr(f"{integer_udf}()").distinct()) == [
        (value,) for value in range(6)
    ]
