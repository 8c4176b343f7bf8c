"""Test PII detection against reference regexes. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from millrace.llm.pii import redact_documents, scan_documents
from millrace.llm.reports import BASE_KINDS, personal_data
from millrace.sources.datasets import load
from tests.llm.corpora import corpus
from tests.support import to_sorted_rows, get_physical_plan, rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    (r"[0-9]([ -]?[0-9])+", luhn),
    (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(extract_digits(value)) <= 15),
]


def reference_pii_spans(text):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, is_valid) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [(BASE_KINDS[rule_index], start, end) for start, rule_index, end in matches]


def test_spans_match_reference_on_fuzzed_text(spark):
    fragments = [
        "a@b.cd",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        "1",
        "0255",
        "256",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "😀é",
        "\n",
    ]
    fragments += ["+1 (555) 010-0199", "version ", "x"]
    rng = random.Random(3)
    records = [(n, "".join(rng.choices(fragments, k=n % 14))) for n in range(1500)] + [
        (-1, None)
    ]
    spans_by_doc = {
        row.doc_id: row.spans
        for row in scan_documents(corpus(spark, records)).collect()
    }
    for doc_id, text in records:
        assert [
            (s.kind, s.start, s.end)
            for s in spans_by_doc[doc_id]
            if s.kind in BASE_KINDS
        ] == reference_pii_spans(text), text


def test_redaction_depends_on_checksums_and_context(spark):
    cases = [
        (
            "é card 4111-1111-1111-1111, not 4111-1111-1111-1112",
            "é card <CARD>, not 4111-1111-1111-1112",
        ),
        (
            "to GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432",
            "to <IBAN> or GB83WEST12345698765432",
        ),
        ("SSN: 123-45-6789", "SSN: <SSN>"),
        ("SSN: 666-45-6789", "SSN: 666-45-6789"),
        ("part 123-45-6789", "part 123-45-6789"),
        ("call (555) 010-0199", "call <LOCAL_PHONE>"),
        ("call about order 555-010-0199", "call about order 555-010-0199"),
        ("call +1 (555) 010-0199 😀", "call <PHONE> 😀"),
        ("password=made0up0for0tests", "password=<SECRET>"),
        ("commit made0up0for0tests", "commit made0up0for0tests"),
        ("a@1.2.3.4.example and 10.0.0.1", "<EMAIL> and <IP>"),
        ("", ""),
        (None, None),
    ]
    ids = [None, 1, 1, *range(2, len(cases) - 1)]
    input_df, expected_df = (
        corpus(spark, zip(ids, texts, strict=True))
        for texts in zip(*cases, strict=True)
    )
    assert rows(redact_documents(input_df)) == rows(expected_df)


def test_context_raises_or_lowers_score(spark):
    docs_df = corpus(
        spark, enumerate(["host 10.0.0.1", "at 10.0.0.1", "version 10.0.0.1"])
    )
    assert rows(scan_documents(docs_df).select("doc_id", "spans.score")) == [
        (0, [1.0]),
        (1, [0.7]),
        (2, [0.5]),
    ]


def test_scan_handles_long_tokens_and_many_matches(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "x@y" + ".z" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    result_df = scan_documents(corpus(spark, enumerate(texts))).selectExpr(
        "doc_id", "size(spans)", "array_max(spans.end)"
    )
    assert rows(result_df) == [
        (0, 0, None),
        (1, 0, None),
        (2, 1, 200_003),
        (3, 20_000, 179_999),
    ]


def test_handles_empty_corpus_and_avoids_python_udfs_and_shuffles(spark):
    assert redact_documents(corpus(spark, [])).isEmpty()
    plan = get_physical_plan(
        redact_documents(spark.range(3).select(F.hex("id").alias("text")))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_report_matches_reference(spark, data_dir):
    expected = []
    for doc in load(spark, data_dir, "documents").collect():
        spans = reference_pii_spans(doc.text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc.doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
                digest,
            )
        )
    assert rows(personal_data(spark, data_dir).drop("spans")) == to_sorted_rows(
        expected
    )
