"""Tests for benchmark decontamination, checked against a dynamic-programming edit distance."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from millrace.llm.decontamination import (
    find_closest_passage,
    drop_contaminated,
    find_matches,
    flag_documents,
)
from millrace.llm.reports import benchmark_leaks
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, replace_random_words, generate_text
from tests.support import to_sorted_rows, create_df, rows

ITEM_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_token != text_token),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_closest_passage(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.25, 0.5])
def test_candidate_filter_has_no_false_negatives(spark, error_rate):
    rng = random.Random(1)
    records = [
        (n, " ".join(rng.choices(["a", "B,", "c.\n"], k=rng.randint(0, 60))))
        for n in range(60)
    ]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(3, 16)))) for n in range(25)]
    expected = []
    for item_id, item in items:
        for doc_id, text in records:
            distance, end = reference_edit_distance(
                item.split(), re.findall("[a-c]", text.lower())
            )
            if len(item.split()) >= 5 and distance <= int(
                len(item.split()) * error_rate
            ):
                expected.append((doc_id, item_id, distance, len(item.split()), end))
    matches_df = find_matches(
        corpus(spark, records),
        create_df(spark, items, ITEM_SCHEMA),
        error_rate,
        block_characters=200,
    )
    assert expected and rows(matches_df) == to_sorted_rows(expected)
    assert rows(
        find_matches(
            corpus(spark, records), create_df(spark, items, ITEM_SCHEMA), error_rate
        )
    ) == to_sorted_rows(expected)


def test_scans_corpus_once_for_large_benchmark(spark, large_scale):
    items_df = create_df(
        spark,
        [(n or None, generate_text(n, 20)) for n in (*range(6), 1)]
        + [(7, "?"), (8, None)],
        ITEM_SCHEMA,
    )
    records = [
        (1, generate_text(1, 20)),
        (1, generate_text(1, 20)),
        (None, replace_random_words(generate_text(0, 20), 1, 5)),
        (2, None),
        (3, generate_text(9, 50)),
    ]
    docs_df = corpus(spark, records)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    matches = rows(
        find_matches(
            docs_df.mapInArrow(count_scanned_rows, docs_df.schema),
            items_df,
            block_characters=100,
        )
    )
    assert len(matches) == 5 and matches == rows(find_matches(docs_df, items_df))
    assert rows_scanned.value == len(records)
    assert find_matches(docs_df, items_df, min_words=21, block_characters=100).isEmpty()


def test_handles_edge_case_rows(spark, either_scale):
    item = generate_text(1, 20)
    cjk_item = "天地玄黄宇宙洪荒日月盈昃"
    items_df = create_df(
        spark,
        [(1, item), (1, item), (2, None), (3, ""), (4, "?"), (None, cjk_item)],
        ITEM_SCHEMA,
    )
    contaminated = [
        (1, f"{generate_text(2, 200_000)} {item.upper()}"),
        (2, replace_random_words(item, 1, 5)),
        (None, f"前{cjk_item}后"),
    ]
    clean = [(3, replace_random_words(item, 1, 6)), (4, None), (5, ""), (5, "")]
    docs_df = corpus(spark, contaminated + clean)
    matches_df = find_matches(docs_df, items_df)
    assert rows(flag_documents(docs_df, matches_df)) == to_sorted_rows(
        [
            (1, True, [1], 0),
            (2, True, [1], 5),
            (None, True, [], 0),
            *((n, False, [], None) for n, _ in clean),
        ]
    )
    assert rows(drop_contaminated(docs_df, matches_df)) == rows(corpus(spark, clean))


def test_empty_tables(spark):
    assert find_matches(
        corpus(spark, []), create_df(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA)
    ).isEmpty()
    assert find_matches(
        corpus(spark, [(1, generate_text(1, 9))]), create_df(spark, [], ITEM_SCHEMA)
    ).isEmpty()


def test_report_flags_all_verbatim_leaks(spark, data_dir):
    items = load(spark, data_dir, "benchmark").collect()
    docs = load(spark, data_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_leaks(spark, data_dir).where("contaminated").collect()
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.2 * len(verbatim_ids)
    )
