"""Reports that run each operator, with default parameters, on a directory's full ``documents`` dataset."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, language, packing, pii, toxicity
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.line_dedup import remove_repeated_units
from millrace.llm.suffix_dedup import remove_repeated_passages
from millrace.sources.datasets import load

BASE_KINDS = ("email", "ip", "card", "phone")


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE tokenizer. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, with a checksum of its token ids."""
    pieces = packing.split_into_pieces(
        load(spark, data_dir, "documents"), default_tokenizer()
    )
    return packing.assign_slots(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    docs = load(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, using a classifier chain over two labels: low quality, then toxicity."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 AS low_quality", "toxic"
    )
    scores = toxicity.score_documents(
        docs, toxicity.train_chain(docs, labels, ["low_quality", "toxic"])
    )
    is_toxic = F.col("toxic_probability") >= 0.5
    return scores.select(
        "doc_id",
        is_toxic.alias("toxic"),
        "toxic_probability",
        "low_quality_probability",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return (
        JaccardJoin()
        .classes(load(spark, data_dir, "documents"))
        .select("doc_id", "class_id", "n_links")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs = load(spark, data_dir, "documents")
    return decontamination.flag_documents(
        docs, decontamination.find_matches(docs, load(spark, data_dir, "benchmark"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's passages of 50+ bytes that duplicate an earlier document, and hash the remaining text."""
    return remove_repeated_passages(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the four base kinds, and the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    return pii.scan_documents(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus, returning each document's remaining text and removed spans."""
    return remove_repeated_units(load(spark, data_dir, "documents"))
