"""Test the suffix index against a naive suffix sort, and deduplication against a brute-force window lookup."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.bwt import bounded_lcp, suffix_array
from millrace.llm.reports import repeated_passages
from millrace.llm.segments import split_segments
from millrace.llm.suffix_dedup import remove_repeated_passages
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, replace_random_words, generate_text
from tests.support import to_sorted_rows, rows


def reference_suffix_dedup(records, length):
    seen = set()
    for doc_id, text in sorted(records):
        data = (text or "").encode()
        windows, duplicate_mask = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ], bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + length] = b"\1" * length
        seen.update(windows)
        retained_bytes = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", duplicate_mask)
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], retained_bytes


@given(st.lists(st.sampled_from([1, 2, 257]), max_size=120), st.integers(1, 20))
def test_suffix_array_and_bounded_lcp_match_reference(text, limit):
    text = [*text, 0]
    suffix_order = sorted(range(len(text)), key=lambda offset: text[offset:])
    lcp_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_order, suffix_order[1:], strict=False)
    ]
    symbols = np.array(text, np.uint16)
    assert suffix_array(symbols).tolist() == suffix_order
    assert bounded_lcp(symbols[np.array(suffix_order) - 1], limit).tolist() == [
        0,
        *(min(n, limit) for n in lcp_lengths),
    ]


@given(st.lists(st.text("ab", max_size=90), min_size=1, max_size=5), st.integers(1, 50))
def test_segments_cover_each_window_once_with_consistent_anchors(texts, length):
    data = "".join(texts).encode()
    bounds = np.cumsum([0, *map(len, texts)])
    anchor_by_window, offsets = {}, []
    for anchor, start, end in zip(
        *split_segments(np.frombuffer(data, np.uint8), bounds, length), strict=True
    ):
        for offset in range(start, end - length + 1):
            assert (
                anchor_by_window.setdefault(data[offset : offset + length], anchor)
                == anchor
            )
            offsets.append(offset)
    assert offsets == [
        offset
        for low, high in zip(bounds, bounds[1:], strict=False)
        for offset in range(low, high - length + 1)
    ]


@pytest.mark.parametrize(("length", "crowd"), [(50, 1000), (50, 3), (9, 2)])
def test_deduplication_matches_reference(spark, large_scale, length, crowd):
    rng = random.Random(2)
    template = generate_text(1, 80)
    shared_line = "é" * 10 + generate_text(2, 7)
    texts = [replace_random_words(template, n, n % 3) for n in range(25)]
    texts += [
        f"{generate_text(100 + n, n % 7)}{shared_line}{generate_text(200 + n, n % 5)}"
        for n in range(25)
    ]
    texts += ["".join(rng.choices("ab", [9, 1], k=120)) for _ in range(20)]
    texts += [
        None,
        "",
        "x" * 49,
        "x" * 49,
        "x" * 50,
        "x" * 300,
        generate_text(3, 12) * 3,
        "\0" * 60,
        "\0" * 55,
    ]
    records = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    result_df = remove_repeated_passages(
        corpus(spark, records), length, shard_bytes=3000, crowd=crowd
    )
    assert rows(result_df) == to_sorted_rows(reference_suffix_dedup(records, length))


def test_detects_duplicates_across_chunk_boundaries(spark):
    long_text = generate_text(
        1, 290_000, "ka lo mi ne su ta ri vo pe du shi gra zu fe wy xo"
    )
    boundary_text = long_text[(2 << 20) - 30 : (2 << 20) + 20]
    result_df = remove_repeated_passages(
        corpus(spark, [(1, boundary_text), (2, long_text), (3, f"#{long_text[-50:]}#")])
    )
    assert rows(result_df.select("doc_id", "removed")) == [
        (1, []),
        (2, [((2 << 20) - 30, (2 << 20) + 20)]),
        (3, [(1, 51)]),
    ]


def test_handles_null_ids_duplicate_ids_and_empty_corpus(spark):
    text = generate_text(1, 20)
    result_df = remove_repeated_passages(
        corpus(spark, [(None, text), (1, text), (1, text), (2, text), (2, "old")])
    )
    assert rows(result_df.select("doc_id", "kept")) == [(1, text.encode()), (2, b"")]
    assert remove_repeated_passages(corpus(spark, [])).isEmpty()


def test_report_matches_reference(spark, data_dir):
    records = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert rows(repeated_passages(spark, data_dir)) == to_sorted_rows(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in reference_suffix_dedup(
            records, 50
        )
    )
