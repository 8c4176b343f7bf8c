"""Tests for WARC round trips and fixity audits of deliberately corrupted replicas."""

import gzip
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.fixity import TreeShape, audit, build_merkle_trees
from millrace.llm.warc import (
    ARCHIVES,
    build_archives,
    read_archives,
    read_records,
    split_records,
    write_archives,
)
from tests.llm.corpora import generate_text
from tests.support import to_sorted_rows, create_df, rows

PAGE_SCHEMA = "page_id long, url string, html string, text string, archive string"
NEW_YEAR = datetime(2020, 1, 1, tzinfo=UTC)


def record(number):
    block = f"{number:04d} WARC/1.1\r\n\r\n".encode()
    return (
        b"WARC/1.0\r\nWARC-Record-ID: %04d\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (number, len(block), block)
    )


RECORD_SIZE = len(record(0))
INTACT_ARCHIVE = b"".join(map(record, range(40)))


def test_pages_round_trip_through_warc_files(spark, tmp_path):
    pages = [
        (n, f"http://example.com/{n}", f"<p>é {generate_text(n, 60)}</p>")
        for n in range(30)
    ]
    pages += [
        pages[0],
        (None, None, None),
        (31, "http://example.com/a b\r\n", ""),
        (32, None, generate_text(1, 50_000)),
    ]
    archive_dir = tmp_path / "my archives 100%"
    write_archives(
        build_archives(
            create_df(spark, [(*page, "x", "x") for page in pages], PAGE_SCHEMA),
            NEW_YEAR,
            2000,
        ),
        str(archive_dir),
    )
    files = sorted(archive_dir.iterdir())
    assert len(files) > 4 and gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    archives_df = read_archives(spark, str(archive_dir))
    assert rows(archives_df.select("archive")) == [(file.name,) for file in files]
    actual_df = read_records(archives_df).selectExpr(
        "bigint(headers['warc-page-id'])", "headers['warc-target-uri']", "block"
    )
    expected = [
        (n, url and url.replace(" b\r\n", "%20b%0D%0A"), (html or "").encode())
        for n, url, html in pages
    ]
    assert rows(actual_df) == to_sorted_rows(expected)


@pytest.mark.parametrize("store", [bytes, gzip.compress])
@given(st.data())
def test_bit_flip_changes_root_digest_and_only_one_leaf(store, data):
    encoded_records = [store(record(n)) for n in range(6)]
    content = b"".join(encoded_records)
    corrupted = bytearray(content)
    corrupted[data.draw(st.integers(0, len(content) - 1))] ^= 1 << data.draw(
        st.integers(0, 7)
    )
    before, after = (
        list(TreeShape().nodes(bytes(archive))) for archive in (content, corrupted)
    )
    assert before[-1].digest != after[-1].digest
    assert sum(
        warc_record.length for warc_record in split_records(bytes(corrupted))
    ) == len(content)
    assert len({node for node in before if node.level == 0} - set(after)) == 1


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(range_bytes=200, fan_out=256)]
)
def test_audit_locates_each_corruption_type(spark, shape):
    primary = [
        (name, INTACT_ARCHIVE)
        for name in ("same", "same", "flipped", "cut", "gap", "grown")
    ] + [("lost", record(0))]
    replica = [
        ("same", INTACT_ARCHIVE),
        ("flipped", INTACT_ARCHIVE.replace(b"0017 W", b"0017 X")),
        ("cut", INTACT_ARCHIVE[: 38 * RECORD_SIZE + 5]),
        ("gap", INTACT_ARCHIVE.replace(record(37), b"")),
        ("grown", INTACT_ARCHIVE + record(40)),
        ("lost", None),
        (None, b"junk"),
    ]
    audit_df = audit(
        *(
            build_merkle_trees(create_df(spark, archives, ARCHIVES), shape)
            for archives in (primary, replica)
        ),
        shape,
    )
    assert rows(
        audit_df.select(
            "archive",
            "status",
            "offset",
            "replica_offset",
            "replica_length",
            "record_id",
        )
    ) == to_sorted_rows(
        [
            ("same", "intact", 0, 0, len(INTACT_ARCHIVE), None),
            (
                "flipped",
                "altered",
                17 * RECORD_SIZE,
                17 * RECORD_SIZE,
                RECORD_SIZE,
                "0017",
            ),
            ("cut", "altered", 38 * RECORD_SIZE, 38 * RECORD_SIZE, 5, "0038"),
            ("cut", "missing", 39 * RECORD_SIZE, None, None, "0039"),
            ("gap", "missing", 37 * RECORD_SIZE, None, None, "0037"),
            ("gap", "moved", 38 * RECORD_SIZE, 37 * RECORD_SIZE, RECORD_SIZE, "0038"),
            ("gap", "moved", 39 * RECORD_SIZE, 38 * RECORD_SIZE, RECORD_SIZE, "0039"),
            ("grown", "unexpected", None, 40 * RECORD_SIZE, RECORD_SIZE, "0040"),
            ("lost", "missing", 0, None, None, "0000"),
            ("", "unexpected", None, 0, 4, None),
        ]
    )


def test_audit_skips_matching_subtrees(spark):
    trees_df = build_merkle_trees(create_df(spark, [("a", INTACT_ARCHIVE)], ARCHIVES))
    assert rows(audit(trees_df, trees_df.where("level > 0")).select("status")) == [
        ("intact",)
    ]


def test_empty_input(spark, tmp_path):
    write_archives(
        build_archives(create_df(spark, [], PAGE_SCHEMA), NEW_YEAR), str(tmp_path)
    )
    trees_df = build_merkle_trees(read_archives(spark, str(tmp_path)))
    assert audit(trees_df, trees_df).isEmpty()
