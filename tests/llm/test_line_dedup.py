"""Tests for line, paragraph and passage deduplication, checked against a sequential reference implementation."""

import re

from pyspark.sql import functions as F

from millrace.llm.line_dedup import (
    PARAGRAPHS,
    PASSAGE_WORDS,
    select_minimizers,
    remove_repeated_units,
)
from millrace.llm.reports import repeated_lines
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, generate_text
from tests.support import to_sorted_rows, rows

WORD_PATTERN = r"[^\W_]+"


def tokenize_words(text):
    return re.findall(WORD_PATTERN, text.lower())


def reference_line_dedup(records):
    first_seen = {}
    for doc_id, text in sorted(records):
        lines = list(re.finditer(r"[^\n]*\n|[^\n]+", text or ""))
        deduped_text = ""
        removed = []
        for line_no, line in enumerate(lines):
            normalized = " ".join(tokenize_words(line[0]))
            location = (doc_id, line.start())
            if (
                not normalized
                or first_seen.setdefault(normalized, location) == location
            ):
                deduped_text += line[0]
            else:
                removed.append((line_no, *line.span(), *first_seen[normalized]))
        yield doc_id, None if text is None else deduped_text, len(lines), len(
            removed
        ), removed


def test_edge_case_texts_match_reference(spark, either_scale):
    footer = generate_text(1, 8)
    records = [
        (n, f"😀 {generate_text(10 + n % 25, 6)}\r\n\n}}\n{footer}" + "\n" * (n % 3))
        for n in range(40)
    ]
    records += [
        (-1, None),
        (-2, ""),
        (-3, "\n\n"),
        (50, f" {footer.upper()}!\nrest"),
        (51, f"{generate_text(2, 9)}\n" * 20_000),
    ]
    assert rows(remove_repeated_units(corpus(spark, records))) == to_sorted_rows(
        reference_line_dedup(records)
    )


def test_deduplicates_short_lines_but_keeps_blank_lines(spark):
    records = [
        (1, "All rights reserved.\nles\n\n}\na"),
        (2, "LES\n\n}\nall rights reserved\nnew\nnew"),
        (3, "a"),
    ]
    actual_df = remove_repeated_units(corpus(spark, records)).select(
        "doc_id", "text", "n_removed"
    )
    assert rows(actual_df) == [(*records[0], 0), (2, "\n}\nnew\n", 3), (3, "", 1)]


def test_deduplicates_paragraphs_with_tied_and_null_ranks(spark):
    first_line = generate_text(1, 6)
    second_line = generate_text(2, 6)
    records = [
        (1, f"{first_line}\n{second_line}"),
        (2, f"{first_line} {second_line}\n\n\n{first_line}"),
        (3, f"{first_line}\r\n\r\nend"),
        (3, "old"),
        (None, first_line),
    ]
    actual_df = remove_repeated_units(
        corpus(spark, records), PARAGRAPHS, rank=F.when(F.col("doc_id") > 1, "best")
    )
    assert rows(actual_df.select("doc_id", "text")) == [(1, ""), records[1], (3, "end")]


def test_empty_corpus(spark):
    assert remove_repeated_units(corpus(spark, [])).isEmpty()


def test_line_deduplication_matches_reference(spark, data_dir):
    docs_df = load(spark, data_dir, "documents").select("doc_id", "text")
    assert rows(remove_repeated_units(docs_df, passage_words=None)) == to_sorted_rows(
        reference_line_dedup(docs_df.collect())
    )


def test_removes_duplicate_passage_within_line(spark, either_scale):
    passages = {n: generate_text(n, PASSAGE_WORDS + n) for n in range(30)}
    originals = [
        (n, f"{generate_text(100 + n, n)} {text} {generate_text(200 + n, 9)}")
        for n, text in passages.items()
    ]
    clean = [
        (
            50 + n,
            f"{generate_text(300 + n, 40)} {' '.join(passages[n].split()[:25])} {n}",
        )
        for n in passages
    ]
    prefixes, suffixes = (
        {n: f"İß😀 {generate_text(seed + n, 30 - n)} {n}" for n in passages}
        for seed in (400, 500)
    )
    duplicates = [
        (100 + n, f"{prefixes[n]} {text.upper().replace(' ', ', ')} {suffixes[n]}")
        for n, text in passages.items()
    ]
    deduped_texts = dict(
        remove_repeated_units(corpus(spark, originals + clean + duplicates))
        .select("doc_id", "text")
        .collect()
    )
    assert all(deduped_texts[doc_id] == text for doc_id, text in originals + clean)
    for n in passages:
        remainder_match = re.fullmatch(
            f"{prefixes[n]}(.*){suffixes[n]}", deduped_texts[100 + n]
        )
        assert len(tokenize_words(remainder_match[1])) <= min(
            PASSAGE_WORDS // 2 - 1 + n, PASSAGE_WORDS - 2
        )


def test_minimizer_offsets_are_correct_throughout_long_text():
    passage = generate_text(1, PASSAGE_WORDS)
    texts = ["", passage, "too short", f"İ {generate_text(2, 300_000)} {passage}"]
    text_indices, starts, ends, digests = select_minimizers(texts, PASSAGE_WORDS)
    ngrams = [
        texts[i][start:end]
        for i, start, end in zip(text_indices, starts, ends, strict=True)
    ]
    assert {len(ngram.split(" ")) for ngram in ngrams} == {PASSAGE_WORDS // 2 + 1}
    assert [
        ngram
        for ngram, digest in zip(ngrams, digests, strict=True)
        if digest == digests[0]
    ] == [ngrams[0]] * 2


def test_report_removes_all_duplicates_and_preserves_other_text(spark, data_dir):
    texts = dict(load(spark, data_dir, "documents").select("doc_id", "text").collect())
    results_by_id = {
        row.doc_id: row for row in repeated_lines(spark, data_dir).collect()
    }
    first_doc_by_hash = {}
    assert results_by_id.keys() == texts.keys() and any(
        unit.unit is None for row in results_by_id.values() for unit in row.removed
    )
    for doc_id, _, n_units, _, expected_removed in reference_line_dedup(texts.items()):
        row, text = results_by_id[doc_id], texts[doc_id]
        assert (row.n_units, row.n_removed) == (n_units, len(row.removed))
        assert [
            tuple(unit) for unit in row.removed if unit.unit is not None
        ] == expected_removed
        removed_offsets = {
            i for unit in row.removed for i in range(unit.start, unit.end)
        }
        assert row.text == "".join(
            character for i, character in enumerate(text) if i not in removed_offsets
        )
        for unit in row.removed:
            removed_words = tokenize_words(text[unit.start : unit.end])
            assert (unit.kept_doc_id, unit.kept_start) < (doc_id, unit.start)
            assert (
                tokenize_words(texts[unit.kept_doc_id][unit.kept_start :])[
                    : len(removed_words)
                ]
                == removed_words
            )
        words = tokenize_words(text)
        word_offsets = [word.start() for word in re.finditer(WORD_PATTERN, text)]
        for i in range(len(words) - PASSAGE_WORDS + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[i : i + PASSAGE_WORDS])), doc_id
                )
                != doc_id
            ):
                assert word_offsets[i + PASSAGE_WORDS // 2] in removed_offsets
