"""Small edge-case and empty data sets that use the schemas of the shared test data.

All rows are synthetic, including the deliberately corrupted lines and messages.
"""

from __future__ import annotations

import json
import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

JUNE_FIRST_MICROS = 1_590_969_600_000_000
MICROS_PER_DAY = 86_400_000_000
# 02:30 on the day daylight saving time starts in New York, where that local time does not exist.
DST_GAP_MICROS = 1_583_634_600_123_456


def _march_datetime(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2020, 3, day, hour, minute)


def _make_item(item_id, quantity=1, revenue=19.99, name="Soft Pillow"):
    return (None, item_id, name, revenue, 20.0, quantity)


def _make_event(
    user_id, time, name, items=(), device="phone", source="email", geo=("Straße", "EX")
):
    return (
        user_id,
        time,
        name,
        None,
        JUNE_FIRST_MICROS,
        device,
        source,
        geo,
        (None, None, None),
        items,
    )


def _make_message(user_id, time, name, **fields):
    event = {
        "user_id": user_id,
        "event_timestamp": time,
        "event_name": name,
        "user_first_touch_timestamp": JUNE_FIRST_MICROS,
    }
    event |= {
        "device": "phone",
        "traffic_source": "email",
        "geo": {"city": "Straße", "state": "EX"},
    }
    return json.dumps(event | {"ecommerce": {}, "items": []} | fields).encode()


def _make_reading(device_id, mrn, time, heartrate, **extra):
    return json.dumps(
        {"device_id": device_id, "mrn": mrn, "time": time, "heartrate": heartrate}
        | extra
    )


def _make_customer(customer_id, name, state, city, postcode, address="1 Example Road"):
    address_fields = (
        state,
        city,
        postcode,
        None,
        "",
        " ",
        None,
        None,
        "-1.5",
        "2",
        address,
    )
    return (customer_id, None, "", name, *address_fields, "0", None, "3", "1")


def _make_line_rows(files: dict[tuple, list[str]]) -> list[tuple]:
    """Build (file_name, line_no, label, line) rows in reverse order, with non-consecutive line numbers."""
    rows = [
        (name, 3 * i - 4, label, line)
        for (name, label), lines in files.items()
        for i, line in enumerate(lines)
    ]
    return rows[::-1]


T = 1_580_000_040
RECORDING_FILES = {
    ("a b+c%20=d.json", -2): [
        _make_reading(1, 10, T + 0.9, 60.5),
        _make_reading(1, 10, T + 0.9, 60.5),
        _make_reading("1", "10", str(T + 1), "70"),
        _make_reading(1, 10, T, -61.0),
        _make_reading(1, 10, T + 5, -62.0),
        _make_reading(1, 10, T + 5.5, 0),
        _make_reading(2, 20, None, 80),
        _make_reading(2, 20, "unset", -80),
        _make_reading(2, 30, -200.5, 81),
        _make_reading(2, 30, 0, 82),
        '  {"heartrate": 72.50, "device_id": 3, "mrn": 99, "time": 1.58e9}  ',
        "",
        " \t ",
    ],
    ("_hidden.json", 0): ["", " "],
    ("second.json", 3): [
        _make_reading(4_000_000_000, 10, T + 200_000, 90, battery=7, Mode=None),
        _make_reading(
            1, 10, T + 200_000, 91, battery=None, nested={"a": [1, {"b": "}"}]}
        ),
        _make_reading(None, 10, T + 10, "NaN", flag=True, big=2**63),
        _make_reading(1, 10, 1e300, "n/a", **{"odd name.`x`": "é\n", "flag": False}),
        _make_reading(1.5, 10, True, [1, 2], ratio=1),
        _make_reading(1, 10, T + 20, "72d", ratio=0.5, quoted="5"),
        _make_reading(1, 10, T + 30, "", BATTERY=1),
    ],
    ("third.json", 10): [
        _make_reading(1, 10, T + 100, 65),
        _make_reading(1, 10, T + 113_600, 66),
        _make_reading(1, 10, T + 113_400, 67),
        _make_reading(1, 10, T + 400_000, 68),
        _make_reading(1, "unpaired", T, 60),
        _make_reading(1, 10, T, 60) + " trailing",
        _make_reading(1, 10, T, 60) + _make_reading(1, 10, T, 61),
        _make_reading(1, 10, T, 60)[:-1],
        f"[{_make_reading(1, 10, T, 60)}]",
        "{'mrn': 10, 'heartrate': 60}",
        "{}",
        "null",
        "5",
        "link lost",
    ],
    ("last.json", 11): [_make_reading(1, 20, T + 400_001, 69)],
}

SALES_HEADER = "order_id|email|transactions_timestamp|total_item_quantity|purchase_revenue_in_usd|unique_items|items"
FLIGHT_HEADER = "flight_date,delay,distance,origin,destination"
PRODUCT = {
    "id": 1,
    "title": "T",
    "brand": "",
    "price": 2,
    "description": 'two\n"lines" ü',
    "size": {"width": 3},
}


def _make_log_entry(details, timestamp="2020-07-01T10:00:00.123Z", origin=None):
    return json.dumps(
        {
            "timestamp": timestamp,
            "origin": origin or {"flow_name": " Flow"},
            "details": details,
        }
    )


def _make_metrics_json(value):
    return json.dumps({"flow_progress": {"metrics": value}})


LANDING_FILES = {
    ("sales 1.csv", "sales_csv"): [
        SALES_HEADER,
        f"1| padded@example.test |{JUNE_FIRST_MICROS}|1|2.5|1|[{{'item_id':'M_STAN_K'}}]",
        f"1| padded@example.test |{JUNE_FIRST_MICROS}|1|2.5|1|[{{'item_id':'M_STAN_K'}}]",
        f'2|"a|b"|{JUNE_FIRST_MICROS + 9 * MICROS_PER_DAY}|two|7|3000000000|"say ""hi"" | twice"|surplus',
        "",
        "   ",
        "3|short",
        "||||||",
        'x|""|-1|1.5|money|1|back\\slash "inside"',
        "#4|hash|0|1|1e3|1|x",
        SALES_HEADER,
    ],
    ("sales-header-only.csv", "sales_csv"): [SALES_HEADER],
    ("sales-copy.csv", "sales_csv"): ["other|header", "3|short"],
    ("z.csv", "flights"): [
        FLIGHT_HEADER,
        *(f"2020-01-{day:02d},{day * 10},1001,ATL,DEN" for day in range(1, 26)),
        "",
    ],
    ("É.csv", "flights"): [
        FLIGHT_HEADER,
        "2020-02-29,-5,3000000000,ABQ,LAX",
        ",,,,",
        "2020-01-01,9,9,LAX,",
    ],
    ("A.csv", "flights"): [
        FLIGHT_HEADER,
        "",
        *["2020-01-01,121,,LAX,BOS", "2020-01-01,,5,BOS,lax"] * 6,
    ],
    ("full.json", "catalog"): json.dumps(
        {
            "feed": {"source": "s", "page": "first"},
            "products": [
                PRODUCT | {"tags": ["a", "a", None], "images": ["x", "y"], "extra": 1},
                None,
                {"size": 5},
            ],
        },
        indent=1,
    ).splitlines(),
    ("none.json", "catalog"): ["", '{"products": []}', ""],
    ("bare", "catalog"): ["{", "}"],
    ("cut.json", "catalog"): ['{"feed": {"source": "s"},', '"products": [{"id": 1}'],
    ("list.json", "catalog"): ['[{"products": [{"id": 1}]}]'],
    ("log.json", "flow_log"): [
        _make_log_entry(_make_metrics_json({"num_output_rows": 5_000_000_000})),
        _make_log_entry(
            _make_metrics_json({"num_output_rows": "7"}), "2020-07-01T12:00:00+02:00"
        ),
        _make_log_entry(
            _make_metrics_json({"num_output_rows": "many"}),
            "2020-07-01T10:00:00",
            origin="nowhere",
        ),
        _make_log_entry(_make_metrics_json({}), "yesterday"),
        _make_log_entry(_make_metrics_json(3), None),
        _make_log_entry(_make_metrics_json(None)),
        _make_log_entry(_make_metrics_json({"num_output_rows": 1})[:-1]),
        _make_log_entry(_make_metrics_json({"num_output_rows": 1}))[:-1],
        _make_log_entry("worker stopped"),
        "",
    ],
}

KING_ITEMS = [_make_item("M_STAN_K", 2, name="King Mattress"), _make_item("P_FOAM_K")]
NEW_YEAR_MICROS = 1_577_836_800_000_000
ORDER = (1, "tom@example.test", JUNE_FIRST_MICROS, 3, 1500.0, 2, KING_ITEMS)

ROWS_BY_DATA_SET = {
    "recording_lines": _make_line_rows(RECORDING_FILES),
    "landing_lines": _make_line_rows(LANDING_FILES),
    "patients": [
        ("10", 'Ann "A", Lee'),
        ("10", 'Ann "A", Lee'),
        ("010", " padded\r\nname "),
        (" 20 ", None),
        ("20", ""),
        ("30", "Ирвел"),
        ("pending", "No Number"),
        (None, None),
    ],
    "web_events": [
        *[_make_event("u1", JUNE_FIRST_MICROS, "main")] * 4,
        _make_event(
            "u1",
            JUNE_FIRST_MICROS,
            None,
            [_make_item("P_FOAM_K"), None, _make_item(None)],
            device="kiosk",
        ),
        _make_event("u1", None, "finalize", None, device=None, geo=None),
        _make_event("u1", -1, "Main ", device="Kiosk", geo=(None, None)),
        _make_event(
            "u2",
            JUNE_FIRST_MICROS + MICROS_PER_DAY,
            "add_item",
            [_make_item("b"), _make_item("A"), _make_item("b")],
            device="",
        ),
        _make_event("u3", 5, "unlisted"),
        _make_event(None, JUNE_FIRST_MICROS, "cart"),
        (None,) * 10,
    ],
    "click_messages": [
        (offset, offset % 2, 1000 + offset, "clicks", key, value)
        for offset, key, value in [
            (0, b"u1", _make_message("u1", JUNE_FIRST_MICROS, "main")),
            *[
                (
                    1,
                    b"u9",
                    _make_message(
                        "u9",
                        7,
                        "finalize",
                        items=[None, {"quantity": "x", "item_id": "A"}],
                    ),
                )
            ]
            * 2,
            (
                2,
                b"\xc3\xa9",
                _make_message("u8", "soon", "finalize", geo="nowhere", surprise=[1]),
            ),
            (3, None, _make_message(None, JUNE_FIRST_MICROS, "cart")),
            (4, None, _make_message("u7", 7, "finalize")[:-1]),
            (5, None, _make_message("u7", 7, "finalize") + b" and more"),
            (6, b"", b""),
            (7, b"u1", None),
            (8, b"u1", b'{"device": "\xff"}'),
            (9, b"u1", b'[{"device": "phone"}]'),
            (
                10,
                b"u1",
                _make_message(
                    "u1", JUNE_FIRST_MICROS, "main", ecommerce=None, Device="other"
                ),
            ),
            (
                11,
                b"u1",
                _make_message(
                    "u1", 8, "main", traffic_source="Email", device="tab\tlet"
                ),
            ),
        ]
    ],
    "item_lookup": [
        ("M_STAN_K", "King", 900.0),
        ("P_FOAM_K", None, None),
        ("UNSOLD", "Pillow", 1.0),
        ("X", "x", 1.0),
    ],
    "shop_orders": [
        ORDER,
        ORDER,
        (2, None, None, None, None, None, None),
        (3, "", JUNE_FIRST_MICROS - 1, 0, math.nan, 0, []),
        (
            4,
            "Tom@example.test",
            -1,
            1,
            -5.0,
            1,
            [None, _make_item(None, name=None), _make_item("P_DOWN_K", revenue=1e300)],
        ),
        (
            5,
            "shared@example.test",
            NEW_YEAR_MICROS,
            1,
            1000.0,
            1,
            [_make_item("X"), *[_make_item("P_FOAM_K", None, None)] * 5],
        ),
        (
            6,
            "tim@x.test",
            JUNE_FIRST_MICROS + 2 * MICROS_PER_DAY,
            1,
            None,
            1,
            [_make_item("m_stan_k", name="Pillow "), _make_item("K", 1, -0.019)],
        ),
    ],
    "shop_users": [
        ("u1", JUNE_FIRST_MICROS, "tom@example.test", _march_datetime(1)),
        ("u2", None, "shared@example.test", None),
        ("u3", -1, "shared@example.test", _march_datetime(1)),
        ("u4", DST_GAP_MICROS, None, _march_datetime(1)),
        ("u5", JUNE_FIRST_MICROS, "", _march_datetime(1)),
        ("U5 ", JUNE_FIRST_MICROS, "ü" * 40_000, _march_datetime(1)),
        ("u6", JUNE_FIRST_MICROS, None, _march_datetime(1)),
    ],
    "users_dirty": [
        *[(None,) * 4] * 2,
        (None, 1, "nobody@example.test", _march_datetime(2)),
        *[("u4", DST_GAP_MICROS, "a@b@c.test\nnext line", None)] * 2,
        ("u4", DST_GAP_MICROS, None, None),
        ("u5", None, "no-at-sign", _march_datetime(3)),
        ("u5", -1, "no-at-sign", _march_datetime(8, 2, 30)),
        ("u6", 0, None, _march_datetime(3)),
        ("new", 5, "ends@", _march_datetime(2)),
        ("new", 5, "", _march_datetime(4)),
    ],
    "retail_customers": [
        *[
            _make_customer(
                "1", "Ann", "CA", "Los Angeles", "04821", 'two\nlines, "quoted"'
            )
        ]
        * 2,
        _make_customer("1", "Ann", "IL", "Chicago", " 4821.0 "),
        _make_customer("2", "", "NY", "Chicago", "0"),
        _make_customer(None, "Bo", "NY", None, "12D"),
        _make_customer(None, "Bo", "WY", None, "5"),
        _make_customer("3", "Cy ", "", "chicago", ".5"),
        _make_customer("4", "Di", None, "", "1"),
        _make_customer("5", "Ed", "ca", "Chicago", "NaN"),
        _make_customer("6", "Flo", " CA", "Chicago", "04821-0417"),
        (None,) * 19,
    ],
    "retail_orders": [
        *[
            (
                1,
                "1",
                "Ann",
                "2",
                "1580000000",
                [("USD", "p", 5, 2), None, (None, None, None, None)],
            )
        ]
        * 2,
        (None, "1", "Ann", "1", "1580000000", [("USD", "p", 5, 2)]),
        (2, "1", "Ann", None, "later", [("EUR", None, None, -1)]),
        (3, "2", "", "", "-1", [("USD", "p", 1, 1)]),
        (4, "3", "Cy", "0", "1580000000\n", []),
        (5, None, "Bo", "0", "", None),
        (6, "5", "Ed", "1", "1580000000.9", [None]),
        (None,) * 6,
    ],
    "student_changes": [
        *[(1, 1, "Tia", 5.5, "insert", 1, _march_datetime(1))] * 2,
        (2, 2, "tom", 5.5, "insert", 1, _march_datetime(1)),
        (3, 2, "Tom", 1.0, "insert", 1, _march_datetime(2)),
        (4, None, "Nobody", None, "insert", 1, _march_datetime(1)),
        (5, 3, None, math.nan, "insert", 1, _march_datetime(1)),
        (6, 4, "Absent", 1.0, "update", 1, _march_datetime(1)),
        (8, 1, None, None, "update", 4, _march_datetime(8, 2, 30)),
        (7, 1, None, None, "delete", 4, _march_datetime(1)),
        (9, 3, None, None, "delete", 4, _march_datetime(3)),
        (10, 5, "Loud", 2.0, "INSERT", 5, _march_datetime(4)),
        (11, 3, "Back", 3.0, "insert", 7, _march_datetime(15)),
        (12, 2, "Twice", 9.0, "insert", 7, _march_datetime(15)),
        (13, 2, "Both", 9.0, "update", 8, _march_datetime(22)),
        (14, 6, "Typeless", 1.0, None, 9, _march_datetime(22)),
        (15, 7, "Early", 1.0, "insert", -1, _march_datetime(1)),
    ],
    "events": [
        *[(1, _march_datetime(1), 1, "view", 1.0, None)] * 16,
        (1, _march_datetime(1), None, None, None, None),
        (2, _march_datetime(1, 0, 3), None, None, 2.0, None),
        (3, _march_datetime(1, 0, 3), 2, None, None, None),
        (4, None, 2, "click", math.nan, None),
        (5, datetime(1969, 12, 31, 23, 59), 3, "View", 4.0, None),
        (6, _march_datetime(8, 2, 30), 3, "view", 5.0, None),
    ],
    "customer": [
        (key, name, 0, balance, segment)
        for key, name, balance, segment in [
            (-3, "a", None, "A"),
            (-2, "b", math.nan, "A"),
            (0, None, 1.0, "A"),
            (1, "d", 1.0, "A"),
            (7, "e", None, "A"),
            (8, "f", -0.0, "A"),
            (9, "g", 0.0, "A"),
            (20, "h", 2.0, None),
            (21, None, 1.0, None),
            (23, "j", 5.0, "a"),
        ]
    ],
    "part": [
        (key, "p", "b", "t", size, 1.0) for key, size in [(50, None), (-1, 2), (7, 3)]
    ],
    "orders": [
        (key, 1, "O", price, day, "1")
        for key, (price, day) in enumerate(
            [
                (None, None),
                (None, _march_datetime(1)),
                (2.5, _march_datetime(2)),
                (1.0, _march_datetime(2)),
                (None, _march_datetime(3)),
            ]
        )
    ],
    "lineitem": [
        (1, part, supplier, 1, quantity, 1.0, 0.0, 0.0, flag, status, None)
        for part, supplier, quantity, flag, status in [
            *[(1, 1, 2.0, "A", "F")] * 2,
            (1, 1, 3.0, "R", "O"),
            (1, 2, None, "A", "F"),
            (1, 2, 3.0, "A", "O"),
            (2, 1, 1.0, None, "O"),
            (2, 2, 1.0, "R", "O"),
            (2, 2, 1.0, "A", "O"),
            (3, 3, 1.0, "R", "F"),
            (None, 1, 1.0, "A", "F"),
            (4, 4, 1.0, "A", "o"),
        ]
    ],
}


def write_data_sets(output_dir: Path, schema_dir: Path, *, empty: bool = False) -> str:
    """Write the edge-case (or empty) data sets as Parquet, using the schemas of the files in ``schema_dir``."""
    for name, rows in ROWS_BY_DATA_SET.items():
        schema = pq.read_schema(schema_dir / f"{name}.parquet").remove_metadata()
        records = (
            [] if empty else [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
