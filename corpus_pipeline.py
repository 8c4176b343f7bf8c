"""Five-stage pipeline from a raw corpus to packed training sequences, with Parquet datasets between stages.

Every stage processes full texts without truncation and returns no rows for empty input. All stages except the last
preserve their input columns, including any extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import decontamination, language, packing, pii
from millrace.llm.corpus import small_arrow_batches
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.reports import default_tokenizer
from millrace.operators.sizing import ensure_min_parallelism
from millrace.scratch import ScratchSpace
from millrace.sources.datasets import load


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop documents that match no known language.

    Null texts and texts without letters are dropped. Rows with a null lang are classified but excluded from
    training. If no row has a lang, every text containing a letter is kept.
    """
    with small_arrow_batches(spark):
        model = language.train_language_model(docs)
    return language.keep_known_languages(ensure_min_parallelism(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Rows with a null id are dropped. For duplicate ids, the row with the longest text is kept.
    """
    with small_arrow_batches(spark):
        return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    with small_arrow_batches(spark):
        matches = decontamination.find_matches(docs, load(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, matches)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew. Null stays null."""
    return pii.redact_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2048-token sequence.

    A null or empty text produces a single chunk containing only the EOS token id.
    """
    return packing.pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir``. Intermediate datasets are deleted afterwards."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch, small_arrow_batches(spark):
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return scratch.result(final_stage(spark, docs, sf_dir))
