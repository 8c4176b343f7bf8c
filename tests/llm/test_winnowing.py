"""Test winnowing fingerprints against a reference rolling hash and sliding-window scan in plain Python."""

import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm.winnowing import (
    CHARACTERS,
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import corpus, generate_text
from tests.support import to_sorted_rows, create_df, get_physical_plan, rows


def reference_winnow(tokens, ngram_size, window_size):
    token_hashes = [xxhash.xxh64_intdigest(token.encode(), 42) for token in tokens]
    token_hashes += [0] * (ngram_size - len(token_hashes) if token_hashes else 0)
    rolling_hash, hashes = 0, []
    for pos, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rolling_hash << 1
            ^ (token_hashes[pos - ngram_size] << ngram_size if pos >= ngram_size else 0)
            ^ token_hash
        ) % 2**64
        if pos >= ngram_size - 1:
            hashes.append(rolling_hash - 2**64 * (rolling_hash >> 63))
    starts = range(max(len(hashes) - window_size + 1, 1) if hashes else 0)
    min_positions = {
        min(
            range(pos, min(pos + window_size, len(hashes))),
            key=lambda i: (hashes[i], -i),
        )
        for pos in starts
    }
    return [(hashes[pos], pos) for pos in sorted(min_positions)]


@pytest.mark.parametrize(
    "winnowing",
    [Winnowing(), Winnowing(1, 1), Winnowing(7, 11), Winnowing(3, 4, CHARACTERS)],
)
def test_fingerprints_match_reference(spark, winnowing):
    records = [(n, generate_text(n, n)) for n in range(16)]
    records += [
        (None, "no id"),
        (20, None),
        (21, "tie " * 40),
        (22, "a b " * 30),
        (3, generate_text(3, 3)),
        (23, generate_text(9, 20_000)),
    ]
    tokenize = (
        str.split
        if winnowing.token_pattern != CHARACTERS
        else lambda text: list(text.replace(" ", ""))
    )
    expected = [
        (
            doc_id,
            reference_winnow(tokenize(text or ""), winnowing.gram, winnowing.window),
        )
        for doc_id, text in records
    ]
    assert rows(
        fingerprint_documents(corpus(spark, records), winnowing)
    ) == to_sorted_rows(expected)


def test_detects_shared_passages_at_guarantee_threshold(spark):
    winnowing = Winnowing()
    passages = {n: generate_text(n, winnowing.guarantee) for n in range(40)}
    records = [
        (n, f"{generate_text(100 + n, 7)} {text} {generate_text(200 + n, 9)}")
        for n, text in passages.items()
    ]
    records += [
        (-1 - n, f"{generate_text(300 + n, 20)}\n{text.upper().replace(' ', ', ')}")
        for n, text in passages.items()
    ]
    fingerprints = dict(
        fingerprint_documents(corpus(spark, records), winnowing).collect()
    )
    for n in passages:
        assert {(value, pos - 7) for value, pos in fingerprints[n]} & {
            (value, pos - 20) for value, pos in fingerprints[-1 - n]
        }


def test_fingerprint_similarity(spark):
    text = generate_text(1, 400)
    pairs = [
        (text, text),
        (None, ""),
        (text, None),
        (text, generate_text(2, 400)),
        (text, f"{text} {generate_text(3, 400)}"),
    ]
    left = Winnowing().fingerprint("one")
    right = Winnowing().fingerprint("other")
    result_df = create_df(spark, pairs, "one string, other string").select(
        fingerprint_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (1, True),
        (1, True),
        (0, False),
        (0, False),
        (pytest.approx(0.5, abs=0.06), False),
    ]


def test_handles_empty_corpus_and_avoids_python_udfs_and_shuffles(spark):
    assert fingerprint_documents(corpus(spark, [])).isEmpty()
    plan = get_physical_plan(
        fingerprint_documents(
            spark.range(3).select(
                F.col("id").alias("doc_id"), F.hex("id").alias("text")
            )
        )
    )
    assert "Python" not in plan and "Exchange" not in plan
