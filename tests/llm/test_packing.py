"""Test sequence packing against the reference tokenizer and a naive best-fit decreasing implementation."""

import os
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.packing import (
    assign_slots,
    build_sequences,
    pack_documents,
    plan_best_fit,
)
from millrace.llm.reports import default_tokenizer, packed_pieces
from millrace.llm.tokens import Encoder
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, generate_text
from tests.support import create_df

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x85",
    "a",
    "é",
    "ß",
    "'s",
    "7",
    "!",
    ".",
    "語",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", " the"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def best_fit_remaining_capacities(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities[remaining_capacities.index(min(candidates))] -= length
        else:
            remaining_capacities.append(capacity - length)
    return sorted(remaining_capacities)


def get_remaining_capacities(slots, capacity):
    """Return the sorted remaining capacities, asserting that the (sequence, offset, length) slots leave no gaps."""
    used_by_sequence = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == used_by_sequence[sequence]
        used_by_sequence[sequence] += length
    assert list(used_by_sequence) == list(range(len(used_by_sequence)))
    return sorted(capacity - used for used in used_by_sequence.values())


def resident_bytes_after_each_task(tasks):
    tokenizer_json = Path(default_tokenizer()).read_text(encoding="utf-8")
    rss_bytes = []
    texts = pa.array([generate_text(1, 30_000)])
    for _ in range(tasks):
        Encoder(tokenizer_json).encode(texts)
        pa.default_memory_pool().release_unused()
        rss_bytes.append(
            int(Path("/proc/self/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
        )
    return rss_bytes


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_tokenizer_ids(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
            min_size=1,
            max_size=4,
        )
    )
    def assert_ids_match(texts):
        ids, bounds = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, bounds[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


def test_worker_does_not_leak_memory_across_tasks(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "false")
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        rss_bytes = executor.submit(resident_bytes_after_each_task, 25).result()
    assert rss_bytes[-1] - rss_bytes[5] < 25 << 20


def test_rare_words_are_evicted_from_cache_and_reencoded(tokenizer, monkeypatch):
    monkeypatch.setattr("millrace.llm.tokens._REMEMBERED_BYTES", 2000)
    encoder = Encoder(tokenizer.to_str())
    for text in (
        generate_text(1, 100),
        generate_text(2, 1000),
        "",
        generate_text(1, 100),
        "a" * 5000,
        generate_text(2, 1000),
    ):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert encoder._words.total_values_length <= 2000


@given(st.lists(st.integers(1, 24), max_size=80))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    slots = [
        (
            run.first_sequence + i // run.per_sequence,
            run.first_offset + i % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_best_fit(Counter(lengths), 24)
        for i in range(run.end_rank - run.first_rank)
    ]
    assert sorted(length for _, _, length in slots) == sorted(lengths)
    assert get_remaining_capacities(slots, 24) == best_fit_remaining_capacities(
        lengths, 24
    )


def test_plan_size_is_bounded_for_large_counts():
    assert (
        len(
            plan_best_fit({length: 10**12 // length for length in range(1, 2049)}, 2048)
        )
        < 2048 * 11
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, either_scale):
    records = [(n, generate_text(n, n % 9)) for n in range(30)]
    records += [
        (30, None),
        (31, ""),
        (None, "no id"),
        (5, generate_text(5, 5)),
        (32, generate_text(1, 4000)),
        (33, "a" + " a" * 30),
    ]
    packed_df = pack_documents(corpus(spark, records), default_tokenizer(), capacity=32)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in build_sequences(packed_df).collect()
    }
    expected = Counter()
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range((len(ids) - 1) % 32 + 1, len(ids) + 1, 32)):
            expected[
                doc_id, piece, max(end - 32, 0), tuple(ids[max(end - 32, 0) : end])
            ] += 1
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset : p.offset + p.length]),
        )
        for p in pieces
    )
    remaining_capacities = get_remaining_capacities(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 32
    )
    assert remaining_capacities == best_fit_remaining_capacities(
        [p.length for p in pieces], 32
    )


def test_partitions_are_sorted_by_descending_piece_length(spark, either_scale):
    pieces_df = create_df(
        spark,
        [(n, 0, n % 32 + 1) for n in range(200)],
        "doc_id long, piece int, length long",
    )
    sort_keys = (
        assign_slots(pieces_df, 32)
        .select(F.spark_partition_id(), -F.col("length"))
        .collect()
    )
    assert len(sort_keys) == 200 and sort_keys == sorted(sort_keys)


def test_report_covers_all_token_ids(spark, tokenizer, data_dir):
    docs = load(spark, data_dir, "documents").collect()
    ids = {
        doc.doc_id: [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0]
        for doc in docs
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    assert all(
        p.ids_crc32
        == zlib.crc32(np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4"))
        for p in pieces
    )
    remaining_capacities = get_remaining_capacities(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 2048
    )
    assert min(remaining_capacities) >= 0 and sum(remaining_capacities) < 2 * 2048


def test_handles_empty_corpus_and_rejects_oversized_pieces(spark):
    assert pack_documents(corpus(spark, []), default_tokenizer()).isEmpty()
    with pytest.raises(ValueError, match="length from 1 to 8"):
        assign_slots(
            create_df(spark, [(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
