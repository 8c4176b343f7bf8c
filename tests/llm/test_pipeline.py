"""Test the pipeline end to end on a synthetic corpus with one case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from millrace.llm.batches import chunks
from millrace.llm.reports import default_tokenizer
from tests.llm.corpora import replace_random_words, generate_text
from tests.support import create_df, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, class_id string"


def write_data_sets(spark, output_dir, records, benchmark_text):
    documents = [
        (doc_id, text, "xx" if doc_id != 1 else None, None, None, "extra", "extra")
        for doc_id, text in records
    ]
    create_df(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        str(output_dir / "documents.parquet")
    )
    create_df(spark, [(1, benchmark_text)], "item_id long, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_text(1, 200)
    long_text = generate_text(2, 3000)
    pii_prefix = generate_text(3, 30)
    benchmark_text = generate_text(4, 20)
    records = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text),
        (3, replace_random_words(clean_text, 1, 2)),
        (4, long_text),
        (5, f"{generate_text(5, 40)} {benchmark_text}"),
    ]
    records += [
        (6, f"{pii_prefix} someone@example.com"),
        (7, "123 456"),
        (8, None),
        (9, ""),
        (None, generate_text(6, 30)),
    ]
    pieces = (
        corpus_pipeline.run(
            spark, write_data_sets(spark, tmp_path, records, benchmark_text)
        )
        .orderBy("doc_id", "piece")
        .collect()
    )
    tokens_by_doc = {}
    for piece in pieces:
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == {1: clean_text, 4: long_text, 6: f"{pii_prefix} <EMAIL>"}


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [1, 1, 4, None]),
        ("near_duplicates", [1, 2, 4]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
        ("personal_data", [1, 1, 2, 3, 4, None]),
    ],
)
def test_cleaning_stages_handle_edge_case_rows(spark, tmp_path, stage, kept):
    texts = {
        1: generate_text(1, 30),
        2: None,
        3: "",
        4: generate_text(2, 50_000),
        None: generate_text(3, 30),
    }

    def create_docs_df(doc_ids):
        return create_df(
            spark,
            [
                (doc_id, texts[doc_id], None, None, None, "extra", None)
                for doc_id in doc_ids
            ],
            DOCUMENT_SCHEMA,
        )

    data_dir = write_data_sets(spark, tmp_path, [], generate_text(4, 20))
    docs_df = create_docs_df([1, *texts])
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert rows(result_df.drop("n_chars")) == rows(create_docs_df(kept).drop("n_chars"))


@pytest.mark.parametrize(
    ("stage", "module"),
    [
        ("language_id", "language"),
        ("near_duplicates", "shingles"),
        ("decontamination", "decontamination"),
        ("packing", "packing"),
    ],
)
def test_stages_limit_arrow_batch_size(spark, tmp_path, monkeypatch, stage, module):
    def chunk_with_size_check(batches, *args):
        for batch in batches:
            if batch.nbytes > 1.25 * (1 << 20):
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from chunks([batch], *args)

    chunk_with_size_check.__module__ = chunks.__module__
    monkeypatch.setattr(f"millrace.llm.{module}.chunks", chunk_with_size_check)
    docs_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 1000)}' AS text", "'xx' AS lang"
    )
    assert dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, write_data_sets(spark, tmp_path, [], generate_text(4, 20))
    ).count()
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_sets(spark, tmp_path, [], "an item")
    ).isEmpty()
