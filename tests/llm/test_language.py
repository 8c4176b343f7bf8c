"""Tests for language identification: algebraic properties of profiles, held-out accuracy and edge cases."""

import base64
import random
import string

import numpy as np

from millrace.llm.language import (
    ProfileSpace,
    identify_languages,
    keep_known_languages,
    train_language_model,
)
from millrace.llm.reports import predicted_languages
from millrace.sources.datasets import load
from tests.llm.corpora import corpus, generate_text
from tests.support import to_sorted_rows, create_df, rows

LATIN = "ka lo mi ne su ta"
CYRILLIC = "жа бо ди ле му"
LABELLED_SCHEMA = "text string, lang string"


def profiles(*texts):
    return ProfileSpace().profiles(texts, np.arange(len(texts)))


def test_profiles_are_additive_and_order_sensitive():
    combined, first_word, second_word, reversed_word, unnormalized = profiles(
        "abc defg", "abc", "defg", "cba", "12 ABC!"
    )
    assert (combined == first_word + second_word).all() and (
        unnormalized == first_word
    ).all()
    assert set(first_word.tolist()) == {-3, -1, 1, 3}
    assert abs(first_word @ reversed_word / (first_word @ first_word)) < 0.1


def test_long_text_is_not_truncated():
    full_text, repeated_word, last_word = profiles(
        "abc " * 700_000 + "xyz", "abc", "xyz"
    )
    assert (full_text == 700_000 * repeated_word + last_word).all()


def test_held_out_accuracy(spark, data_dir):
    predictions = (
        predicted_languages(spark, data_dir)
        .join(load(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [
        row.lang == row.lang_pred for row in predictions if row.held_out
    ]
    assert (
        len(held_out_correct) > len(predictions) / 5
        and np.mean(held_out_correct) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_rows(spark):
    labelled = [
        (generate_text(1, 300, LATIN), "b"),
        (generate_text(1, 300, LATIN), "a"),
        (generate_text(2, 300, CYRILLIC), "c"),
    ]
    model = train_language_model(
        create_df(
            spark,
            [*labelled, (None, "d"), ("123", "e"), ("zzz", None)],
            LABELLED_SCHEMA,
        )
    )
    assert model.languages == ("a", "b", "c")
    known_records = [
        (1, generate_text(3, 20, LATIN)),
        (1, generate_text(3, 20, LATIN)),
        (None, generate_text(4, 20, CYRILLIC)),
    ]
    docs_df = corpus(spark, [*known_records, (2, None), (3, ""), (4, "12 + 3 = ?")])
    predictions_df = identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "score > 0"
    )
    assert rows(predictions_df) == [
        (1, "a", True),
        (1, "a", True),
        *((n, "und", False) for n in (2, 3, 4)),
        (None, "c", True),
    ]
    assert rows(keep_known_languages(docs_df, model)) == rows(
        corpus(spark, known_records)
    )
    assert keep_known_languages(
        corpus(spark, [(5, generate_text(5, 200, "γα δε θι λο"))]), model, 0.1
    ).isEmpty()


def test_drops_unknown_languages_and_noise_by_default(spark, larger_dir):
    docs_df = load(spark, larger_dir, "documents")
    rng = random.Random(1)
    model = train_language_model(docs_df)
    # The noise and unknown-language samples are synthetic.
    unknown_texts = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=2000)),
        base64.b64encode(rng.randbytes(150_000)).decode(),
        "Hyvää huomenta, tänään on kaunis päivä ja aurinko paistaa kirkkaasti järven yllä.",
        *(generate_text(seed, 30, "γα δε θι λο") for seed in range(10)),
    ]
    filtered_df = keep_known_languages(
        corpus(spark, enumerate([*unknown_texts, "Avec.", "Avec. " * 500])), model
    )
    assert rows(filtered_df.select("text")) == to_sorted_rows(
        [("Avec.",), ("Avec. " * 500,)]
    )
    assert keep_known_languages(docs_df, model).count() == docs_df.count()


def test_keeps_mixed_language_documents(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    assert (
        keep_known_languages(docs_df, train_language_model(docs_df)).count()
        == docs_df.count()
    )


def test_drops_language_missing_from_training_data(spark, data_dir):
    docs_df = load(spark, data_dir, "documents")
    model = train_language_model(docs_df.where("lang != 'es'"))
    unseen_df = docs_df.where("lang = 'es'")
    assert keep_known_languages(unseen_df, model).count() < 0.1 * unseen_df.count()


def test_empty_training_data(spark):
    model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    assert rows(identify_languages(corpus(spark, [(1, "words")]), model)) == [
        (1, "und", 0.0)
    ]
    assert identify_languages(corpus(spark, []), model).isEmpty()
    unlabelled_df = corpus(spark, [(1, "words"), (2, "12"), (3, None)])
    assert rows(keep_known_languages(unlabelled_df, model)) == rows(
        corpus(spark, [(1, "words")])
    )
