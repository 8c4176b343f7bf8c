"""JSON schema drift is handled without data loss. The malformed lines are synthetic test data."""

import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.drift import (
    field_names,
    conform_json_to_schema,
    new_column_names,
)
from millrace.operators.inference import infer_json_field_types, infer_text_column_types
from millrace.plans.trackers.drift import (
    rescue_malformed_readings,
    save_field_stats,
    load_saved_schema,
)
from millrace.plans.trackers.expected_sql import TYPED_READINGS
from millrace.plans.trackers.quality import find_corrupt_lines
from millrace.plans.trackers.readings import parse_readings
from tests.support import (
    assert_close,
    to_sorted_rows,
    create_df,
    rows,
    run_duckdb_query,
)


def create_lines_df(spark, *lines):
    return create_df(spark, list(enumerate(lines)), "batch_no int, line string")


def assert_conforms_to_schema(spark, schema, cases, **options):
    conformed_df = conform_json_to_schema(
        create_lines_df(spark, *cases), "line", StructType.fromDDL(schema), **options
    )
    assert rows(conformed_df) == to_sorted_rows(
        (batch_no, *row) for batch_no, row in enumerate(cases.values())
    )


def test_preserves_raw_values_and_rescues_nonconforming_data(spark):
    cases = {
        '{"text": 1.50, "n": "7"}': ("1.50", 7, None, [], False),
        '{"text" :\t1E3 , "n": null}': ("1E3", None, None, [], False),
        '{"text": "a\\u00fc:\\""}': ('aü:"', None, None, [], False),
        '{"n": "x", "z": null, "b": 2.0}': (
            None,
            None,
            '{"n": "x","z": null,"b": 2.0}',
            ["b", "n", "z"],
            False,
        ),
        '{"text": {"k": [1.0, "}"]}, "Text": 1}': (
            '{"k": [1.0, "}"]}',
            None,
            '{"Text": 1}',
            ["Text"],
            False,
        ),
        '{"n": 1, "n": 2}': (None, 2, '{"n": 1}', ["n"], False),
        "{}": (None, None, None, [], False),
        '{"n": 1': (None, None, '{"n": 1', [], True),
    }
    assert_conforms_to_schema(spark, "text string, n int", cases)


def test_fold_case_matches_fields_case_insensitively(spark):
    cases = {
        '{"A": 1, "a": null}': ("1", None, [], False),
        '{"A": 1, "a": 2}': ("2", '{"A": 1}', ["A"], False),
    }
    assert_conforms_to_schema(spark, "a string", cases, fold_case=True)


def test_conforms_object_to_wide_schema(spark):
    fields = {f"f{i}": i for i in range(600)}
    schema = ", ".join(f"{name} string" for name in fields)
    assert_conforms_to_schema(
        spark,
        schema,
        {json.dumps(fields): (*map(str, fields.values()), None, [], False)},
    )


def test_deeply_nested_value_does_not_affect_sibling_fields(spark):
    nested_json = '[{"ü,]": ' * 50 + "1.0" + "}, 2]" * 50
    line = f' {{"trace": {nested_json} ,"mrn":7,"heartrate":61.50}} '
    assert_conforms_to_schema(
        spark,
        "mrn bigint, heartrate string",
        {line: (7, "61.50", f'{{"trace": {nested_json}}}', ["trace"], False)},
    )
    assert_conforms_to_schema(
        spark,
        "mrn int, heartrate double",
        {line: (7, 61.5, f'{{"trace": {nested_json}}}', ["trace"], False)},
    )
    types_df = infer_json_field_types(
        create_lines_df(spark, line), "line", "batch_no"
    ).select("field_name", "inferred_type")
    assert rows(types_df) == [
        ("heartrate", "double"),
        ("mrn", "bigint"),
        ("trace", "string"),
    ]


@pytest.mark.parametrize(
    "line",
    [
        '{"mrn":1,"heartrate":60},{"mrn":2}],"x":[1',
        '{"mrn":1},null],"closed":true}',
        '{"mrn":1},{"mrn":2}]}',
        '{"mrn":1}],"values":[{"mrn":2}',
    ],
)
def test_object_with_trailing_json_is_treated_as_corrupt(spark, line):
    assert_conforms_to_schema(spark, "mrn int", {line: (None, line, [], True)})
    lines_df = create_df(
        spark, [("a.json", 1, line)], "file_name string, line_no bigint, line string"
    )
    assert rows(find_corrupt_lines(lines_df).select("problem")) == [("broken_object",)]
    assert rows(parse_readings(lines_df)) == [(None, None, None, None)]


def test_detects_new_fields_only_in_valid_objects(spark):
    lines_df = create_lines_df(
        spark,
        '{"b": 1, "B": 2, "KNOWN": 3, "Up": null}',
        '{"cut": 1',
        '{"trailed": 1} x',
        '{"known": 1}',
    )
    assert new_column_names(field_names(lines_df, "line", ["known"]), ["known"]) == [
        "Up",
        "b",
    ]
    assert new_column_names(
        field_names(lines_df, "line", ["known"], fold_case=True), ["known"]
    ) == ["b", "up"]


def test_infers_json_types_from_literal_syntax(spark):
    lines_df = create_lines_df(
        spark,
        '{"whole": 1, "real": 1, "huge": 9223372036854775808, "flag": true, "mixed": 1, "unset": null, '
        '"twice": "x", "twice": 1}',
        '{"whole": -9223372036854775808, "real": 1.0, "flag": null, "mixed": true, "quoted": "1", "power": 1e2}',
    )
    field_stats = {
        row[0]: row[1:]
        for row in rows(infer_json_field_types(lines_df, "line", "batch_no"))
    }
    assert field_stats == {
        "whole": (0, 2, "bigint"),
        "real": (0, 2, "double"),
        "huge": (0, 1, "double"),
        "flag": (0, 1, "boolean"),
        "mixed": (0, 2, "string"),
        "unset": (0, 0, "string"),
        "twice": (0, 1, "bigint"),
        "quoted": (1, 1, "string"),
        "power": (1, 1, "double"),
    }


def test_single_outlier_widens_inferred_column_type(spark):
    values = [
        (["1", "1", "1", "2020-01-01", "2020-01-01", "1", ""],),
        (["", "2147483648", "1e3", "", "2020-02-30", "NaN"],),
    ]
    types_df = infer_text_column_types(
        create_df(spark, values, "fields array<string>"), F.col("fields")
    )
    assert rows(types_df) == list(
        enumerate(["int", "bigint", "double", "date", "string", "string"], start=1)
    )


def test_loads_schema_from_saved_field_stats(spark, table):
    save_field_stats(create_lines_df(spark, '{"z": 1}', '{"a": 0.5}'), table)
    assert load_saved_schema(table).simpleString() == "struct<z:bigint,a:double>"


def test_rescued_readings_match_reference_implementation(spark, any_dir):
    expected = []
    for (
        *source_metadata,
        line,
        unparsable,
        device_id,
        mrn,
        time,
        heartrate,
    ) in run_duckdb_query(TYPED_READINGS, any_dir)[1]:
        values = {
            "device_id": device_id,
            "mrn": mrn,
            "time": time,
            "heartrate": heartrate,
        }
        fields = {} if unparsable else json.loads(line)
        rescued_fields = {
            k: v
            for k, v in fields.items()
            if k not in values or (v is not None and values[k] is None)
        }
        rescued_data = (
            line
            if unparsable
            else json.dumps(rescued_fields) if rescued_fields else None
        )
        expected.append(
            (
                *source_metadata,
                *values.values(),
                unparsable,
                sorted(rescued_fields),
                rescued_data,
            )
        )
    actual = [
        (
            *row,
            unparsable,
            names,
            json.dumps(json.loads(rescued_data)) if names else rescued_data,
        )
        for *row, unparsable, names, rescued_data in rows(
            rescue_malformed_readings(spark, any_dir)
        )
    ]
    assert_close(to_sorted_rows(actual), to_sorted_rows(expected))


@pytest.mark.parametrize("options", [{}, {"fold_case": True}, {"exact": True}])
def test_fast_path_matches_full_parser(spark, options):
    rng = random.Random(4)
    names = ['"n"', '"x"', '"text"', '"flag"', '"other"', '"more"', '"N"', '""']
    values = [
        "1",
        "-0",
        "7",
        "1.50",
        "01",
        "3000000000",
        "1e3",
        "true",
        "null",
        '""',
        '"a,}:"',
        '"7"',
        "-",
        "[1]",
    ]

    def generate_line():
        sampled_names = rng.choices(
            names, [4, 4, 4, 2, 2, 2, 1, 1], k=rng.randint(0, 3)
        )
        members = [
            name + rng.choice([":", " : "]) + rng.choice(values)
            for name in sampled_names
        ]
        return (
            "{"
            + rng.choice([",", ", ", ",", ""]).join(members)
            + rng.choice(["}"] * 6 + [",}", "}}", ""])
        )

    # A trailing tab bypasses the fast path and forces the line through the full parser.
    lines = [generate_line() for _ in range(3000)]
    schema = StructType.fromDDL("n int, x double, text string, flag boolean")
    fast_path_df, full_parser_df = (
        conform_json_to_schema(
            create_lines_df(spark, *(line + suffix for line in lines)),
            "line",
            schema,
            **options,
        )
        for suffix in ("", "\t")
    )
    assert rows(fast_path_df) == rows(
        full_parser_df.withColumn(
            "_rescued_data", F.btrim("_rescued_data", F.lit("\t"))
        )
    )
