"""Multi-label toxicity classification with a chain of linear classifiers (Read, Pfahringer, Holmes and Frank, 2011).

Each model's features are a text's words and word stems, plus the probabilities predicted by earlier models in
the chain. Training uses out-of-fold predictions for those probabilities, so later models weight them according
to how reliable they are on unseen text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from millrace.functions.names import quoted
from millrace.llm.batches import sizes_to_offsets, chunks, distinct, text_slices
from millrace.llm.corpus import select_texts
from millrace.llm.logistic import FEATURE_BITS, Examples, LinearModel, fit_logistic
from millrace.llm.words import SpanHasher, is_alphanumeric, iter_text_chunks

STEM_LENGTHS = (4, 6, 8)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for a classifier chain.

    ``max_rows`` caps the training sample of labelled documents, which is selected by id hash and fitted in a single
    process. Each model has weights for at most ``max_features`` words and stems, regularized by ``penalty``.
    """

    max_rows: int = 20_000
    folds: int = 3
    penalty: float = 0.5
    max_features: int = 2048

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("out-of-fold predictions need at least two folds")


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in the order in which they are applied."""

    categories: tuple[str, ...]
    models: tuple[LinearModel, ...]

    def predict(self, text: Column | str) -> Column:
        """Return a struct with ``<category>_probability`` for each category. Null text is scored as empty."""
        names = [f"{category}_probability" for category in self.categories]

        @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
        def category_probabilities(texts: pa.Array) -> pa.Array:
            batches = (
                extract_features(texts[rows].to_pylist()) for rows in text_slices(texts)
            )
            scores = np.vstack([self.probabilities(examples) for examples in batches])
            return pa.StructArray.from_arrays(
                [pa.array(column) for column in scores.T], names
            )

        return category_probabilities(text)

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return one row of category probabilities per example."""
        for model in self.models:
            examples = examples.with_input(model.probabilities(examples))
        return examples.inputs


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> ClassifierChain:
    """Train a chain on the documents in ``labels``, which has doc_id and a 0/1 or boolean column per category.

    A null label excludes the row for that category. If an id has conflicting labels, the positive one is used.
    A category with no positive examples always scores 0.
    """
    label_array = F.array(
        *(F.max(F.col(quoted(name)).cast("int")) for name in categories)
    )
    doc_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(label_array.alias("marks"))
    )
    doc_labels = doc_labels.where(F.exists("marks", lambda label: label.isNotNull()))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.max_rows)
    # Assign duplicate texts to the same fold to prevent label leakage.
    labelled = (
        select_texts(docs)
        .join(F.broadcast(sample), "doc_id")
        .withColumn("text_hash", F.xxhash64("text"))
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            examples = extract_features(chunk["text"].to_pylist())
            features = pa.ListArray.from_arrays(
                sizes_to_offsets(examples.sizes), examples.features
            )
            yield chunk.select(["doc_id", "marks", "text_hash"]).append_column(
                "features", features
            )

    rows = labelled.mapInArrow(
        featurize, "doc_id long, marks array<int>, text_hash long, features array<int>"
    )
    deduplicated = rows.groupBy("doc_id").agg(
        F.min_by(F.struct("marks", "text_hash", "features"), "text_hash").alias("row")
    )
    table = deduplicated.select("doc_id", "row.*").toArrow().sort_by("doc_id")
    features = table["features"].combine_chunks()
    examples = Examples(
        features.flatten().to_numpy(),
        features.value_lengths().to_numpy(),
        np.empty((len(table), 0)),
    )
    targets = np.array(table["marks"].to_pylist(), float).reshape(
        len(table), len(categories)
    )
    folds = table["text_hash"].to_numpy() % config.folds
    return ClassifierChain(
        tuple(categories), tuple(fit_chain(examples, targets, folds, config))
    )


def score_documents(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each row's full text, returning doc_id and one probability per category. Requires no shuffle."""
    return (
        select_texts(docs)
        .select("doc_id", chain.predict("text").alias("found"))
        .select("doc_id", "found.*")
    )


def fit_chain(
    examples: Examples, targets: np.ndarray, folds: np.ndarray, config: TrainingConfig
) -> Iterator[LinearModel]:
    """Fit a model per ``targets`` column (NaN is unlabelled), adding earlier out-of-fold predictions as features."""

    def fit(target: np.ndarray, train_mask: np.ndarray | bool = True) -> LinearModel:
        mask = ~np.isnan(target) & train_mask
        return fit_logistic(
            examples.where(mask), target[mask] > 0, config.penalty, config.max_features
        )

    *earlier_targets, last_target = targets.T
    for target in earlier_targets:
        yield fit(target)
        oof_predictions = np.zeros(len(folds))
        for fold in range(config.folds):
            oof_predictions[folds == fold] = fit(target, folds != fold).probabilities(
                examples.where(folds == fold)
            )
        examples = examples.with_input(oof_predictions)
    yield fit(last_target)


def extract_features(texts: Sequence[str | None]) -> Examples:
    """Return each text's distinct hashed words and word stems. Features are binary, so long texts don't dilute them."""
    row_feature_keys = []
    for chunk in iter_text_chunks(texts):
        starts, ends = chunk.words(is_alphanumeric)
        hasher = SpanHasher(chunk.codes)
        rows = chunk.rows_at(starts)
        for length in (*STEM_LENGTHS, len(chunk.codes)):
            hashes = hasher(starts, np.minimum(ends, starts + length))
            row_feature_keys.append(
                distinct(
                    rows << FEATURE_BITS
                    | (hashes >> (64 - FEATURE_BITS)).astype(np.int64)
                )
            )
    rows, features = np.divmod(
        distinct(np.concatenate(row_feature_keys)), 1 << FEATURE_BITS
    )
    return Examples(
        features.astype(np.int32),
        np.bincount(rows, minlength=len(texts)),
        np.empty((len(texts), 0)),
    )
