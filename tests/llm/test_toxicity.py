"""Test the classifier chain: holdout accuracy, dependencies between chained models and edge cases."""

import numpy as np

from millrace.llm.toxicity import (
    TrainingConfig,
    extract_features,
    fit_chain,
    score_documents,
    train_chain,
)
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, generate_text
from tests.support import create_df, rows

LABEL_SCHEMA = "doc_id long, insult int, threat int"


def compute_holdout_flag_rates(docs_df, labels_df):
    """Return the recall and false positive rate on the holdout set."""
    chain = train_chain(docs_df, labels_df.where("doc_id % 4 != 0"), ["toxic"])
    holdout_df = labels_df.where("doc_id % 4 = 0")
    predictions = (
        score_documents(docs_df.join(holdout_df, "doc_id"), chain)
        .join(holdout_df, "doc_id")
        .collect()
    )
    return [
        np.mean(
            [row.toxic_probability >= 0.5 for row in predictions if row.toxic == label]
        )
        for label in (1, 0)
    ]


def test_flags_documents_with_single_known_insult(spark):
    records = [
        (n, generate_text(n, 30 + n % 200) + f" {n % 7}grr" * (n % 5 == 0))
        for n in range(1000)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 5 == 0)) for n in range(1000)], "doc_id long, toxic int"
    )
    recall, false_positive_rate = compute_holdout_flag_rates(
        corpus(spark, records), labels_df
    )
    assert recall > 0.95 and false_positive_rate < 0.01


def test_holdout_accuracy(spark, larger_dir):
    # The recall threshold is lower because some toxic documents contain no insult, or only one that is rare in the training set.
    recall, false_positive_rate = compute_holdout_flag_rates(
        load(spark, larger_dir, "documents"), load(spark, larger_dir, "labels")
    )
    assert recall > 0.8 and false_positive_rate < 0.01


def test_downstream_model_uses_upstream_predictions():
    # The insults are synthetic. Few rows have the second label, so most insults never co-occur with it.
    is_insult = np.arange(600) % 2
    texts = [
        f"plain words {n % 80}grr" if is_insult[n] else "plain words"
        for n in range(600)
    ]
    targets = np.column_stack(
        [is_insult, np.where(np.arange(600) < 30, is_insult, np.nan)]
    )
    first_model, second_model = fit_chain(
        extract_features(texts), targets, np.arange(600) % 3, TrainingConfig()
    )
    features = extract_features(["plain 79grr", "plain"])
    assert second_model.probabilities(
        features.with_input(first_model.probabilities(features))
    ).round().tolist() == [1, 0]


def test_overfit_upstream_model_gets_low_weight():
    random_labels = np.random.default_rng(0).integers(0, 2, 300).astype(float)
    features = extract_features([f"{n}word" for n in range(300)])
    first_model, second_model = fit_chain(
        features,
        np.column_stack([random_labels, random_labels]),
        np.arange(300) % 3,
        TrainingConfig(penalty=0.05),
    )
    assert (first_model.probabilities(features).round() == random_labels).all()
    assert second_model.input_weights[0] < 0.5


def test_handles_edge_case_rows(spark):
    records = [(n, generate_text(n, 20) + " grr" * (n % 2)) for n in range(60)]
    labels = [(n, n % 2, None if n % 5 == 0 else 0) for n in range(60)] + [
        (1, 0, 0),
        (None, 1, 1),
        (999, 1, 1),
        (60, 0, 0),
    ]
    train_df = corpus(spark, [*records, records[0], (60, None), (None, "no id")])
    chain = train_chain(
        train_df,
        create_df(spark, labels, LABEL_SCHEMA),
        ["insult", "threat"],
        TrainingConfig(max_rows=50),
    )
    test_df = corpus(
        spark,
        [(1, "mild " * 300_000 + "GRR!"), (2, None), (3, ""), (3, ""), (None, "grr")],
    )
    result_df = score_documents(test_df, chain).selectExpr(
        "doc_id", "insult_probability > 0.5", "threat_probability"
    )
    assert rows(result_df) == [
        (1, True, 0.0),
        (2, False, 0.0),
        (3, False, 0.0),
        (3, False, 0.0),
        (None, True, 0.0),
    ]


def test_handles_empty_labels_and_corpus(spark):
    chain = train_chain(
        corpus(spark, []), create_df(spark, [], LABEL_SCHEMA), ["insult", "threat"]
    )
    assert rows(score_documents(corpus(spark, [(1, "words")]), chain)) == [
        (1, 0.0, 0.0)
    ]
    assert score_documents(corpus(spark, []), chain).isEmpty()
