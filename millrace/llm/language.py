"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. An n-gram is encoded by binding (multiplying) its letter vectors,
each permuted by position, and a profile is the bundle (sum) of all n-gram vectors. A language's prototype is the
profile of all its training text. A document is assigned to the prototype with the highest cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import bind
from millrace.llm.batches import chunks, mix64, dictionary_encode, text_slices
from millrace.llm.corpus import select_texts
from millrace.llm.words import TextChunk, iter_text_chunks
from millrace.operators.sizing import ensure_min_parallelism

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_GRAMS_PER_BLOCK = 1024
_PARAGRAPH_VARIETY = 80
# Caps the score threshold: text mixing known languages has more n-gram variety than any one of them but scores lower.
_MIXED_SCORE = 0.4


@dataclass(frozen=True)
class ProfileSpace:
    """Hyperdimensional n-gram encoder. Vectors derive from code points, so any script works without a lookup table."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.gram < 3 or self.dimensions % 64 or self.dimensions < 64 * self.gram:
            raise ValueError(
                "grams need 3 or more places, and dimensions come in blocks of 64, one or more per place"
            )

    def profiles(
        self, texts: Sequence[str | None], group_ids: np.ndarray
    ) -> np.ndarray:
        """Return one integer profile per group id. Non-letter characters are treated as word separators."""
        return self.counted_profiles(texts, group_ids)[0]

    def counted_profiles(
        self, texts: Sequence[str | None], group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`profiles` and the n-gram count of each."""
        profiles = np.zeros((group_ids.max() + 1, self.dimensions), np.int64)
        sizes = np.zeros(len(profiles), np.int64)
        for chunk in iter_text_chunks(texts):
            rows, ngram_ids, ngrams = self._grams(chunk)
            sizes += np.bincount(group_ids[rows], minlength=len(sizes))
            block_ids, column = np.divmod(ngram_ids, _GRAMS_PER_BLOCK)
            cells = group_ids[rows] * _GRAMS_PER_BLOCK + column
            for block, start in enumerate(range(0, len(ngrams), _GRAMS_PER_BLOCK)):
                sign_bits = self._bound(ngrams[start : start + _GRAMS_PER_BLOCK])
                counts = np.bincount(
                    cells[block_ids == block],
                    minlength=len(profiles) * _GRAMS_PER_BLOCK,
                )
                counts = counts.reshape(len(profiles), -1)[:, : len(sign_bits)].astype(
                    np.float32
                )
                profiles += (
                    counts.sum(axis=1, keepdims=True) - 2 * (counts @ sign_bits)
                ).astype(np.int64)
        return profiles, sizes

    def varieties(self, profiles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each profile's variety: its effective number of distinct n-grams, unaffected by repeating the text."""
        return (
            self.dimensions
            * (sizes / np.maximum(np.linalg.norm(profiles, axis=1), 1)) ** 2
        )

    def _grams(self, chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's row index and id, and the code points of the distinct n-grams.

        N-grams with a separator anywhere but the first or last position are skipped.
        """
        is_letter = chunk.table(np.strings.isalpha)
        letters = (np.arange(len(is_letter), dtype=np.uint64) * is_letter)[chunk.codes]
        count = max(len(letters) - self.gram + 1, 0)
        shifted = [
            letters[position : position + count] for position in range(self.gram)
        ]
        starts = np.flatnonzero(
            np.logical_and.reduce([inner > 0 for inner in shifted[1:-1]])
        )
        keys = shifted[0]
        for next_letters in shifted[1:]:
            keys = keys * np.uint64(0x200003) + next_letters
        ngram_ids, distinct_keys = dictionary_encode(keys[starts])
        distinct_starts = np.empty(len(distinct_keys), np.int64)
        distinct_starts[ngram_ids] = starts
        return (
            chunk.rows_at(starts),
            ngram_ids,
            letters[distinct_starts[:, None] + np.arange(self.gram)],
        )

    def _bound(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the sign bits of each n-gram's vector (1 for negative). XOR on these bits multiplies the signs."""
        blocks = np.arange(self.dimensions // 64, dtype=np.uint64)
        bits = np.zeros((len(ngrams), len(blocks)), np.uint64)
        for position, letters in enumerate(ngrams.T):
            vectors = mix64(
                mix64(letters + np.uint64(self.seed << 21))[:, None] + blocks
            )
            bits ^= np.roll(vectors, position, axis=1)
        return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """One unit-length prototype per language, in alphabetical order, with the size and variety of its training text."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    sizes: np.ndarray
    varieties: np.ndarray

    @property
    def chance_score(self) -> float:
        """The standard deviation of the score of a text that shares no n-gram with a language."""
        return self.space.dimensions**-0.5

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, ``score`` (cosine similarity clipped to [0, 1]) and ``min_score``.

        ``min_score`` is the length-dependent threshold the score must exceed for the prediction to be accepted.
        Ties resolve to the first language. Null texts and texts without letters get ``und`` with score 0, as do
        all texts if the model has no languages.
        """

        @F.arrow_udf("lang_pred string, score double, min_score double")
        def nearest_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._nearest(texts[rows].to_pylist()) for rows in text_slices(texts)]
            )

        return nearest_language(text)

    def _nearest(self, texts: list[str | None]) -> pa.Array:
        profiles, sizes = self.space.counted_profiles(texts, np.arange(len(texts)))
        profiles = profiles.astype(np.float64)
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        # Column 0 is a sentinel for "und". It is below every cosine unless the text's profile is empty.
        cosines = np.hstack(
            [
                np.where(norms > 0, -2.0, 0.0),
                profiles @ self.prototypes.T / np.maximum(norms, 1),
            ]
        )
        nearest = cosines.argmax(axis=1)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(nearest)
        scores = pa.array(cosines.max(axis=1).clip(0, 1).round(9))
        varieties = self.space.varieties(profiles, sizes)
        expected = np.pad(self._usual_scores(varieties), ((0, 0), (1, 0)))[
            np.arange(len(texts)), nearest
        ]
        # Require half the expected score, minus noise. Short texts may contain only rare words, so require less.
        fraction = np.minimum(varieties / _PARAGRAPH_VARIETY, 1) / 2
        thresholds = np.clip(
            fraction * expected - self.chance_score, self.chance_score, _MIXED_SCORE
        )
        return pa.StructArray.from_arrays(
            [predictions, scores, pa.array(thresholds)],
            ["lang_pred", "score", "min_score"],
        )

    def _usual_scores(self, varieties: np.ndarray) -> np.ndarray:
        """Return the expected score of a sample of each language's training text, for each given variety.

        The squared cosine between a sample and its source is the fraction of the source's variety that it covers.
        A prototype is itself a sample, so one trained on little text, with few repeated n-grams, lowers all scores.
        """
        coverage = np.maximum(1 - self.varieties / self.sizes, 0)
        return np.sqrt(
            np.minimum(varieties[:, None] * coverage / self.varieties, 1) * coverage
        )


def train_language_model(
    labelled: DataFrame, space: ProfileSpace = ProfileSpace()
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``. Each task emits one partial sum per language."""

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for chunk in chunks(batches):
            group_ids, languages = dictionary_encode(chunk["lang"])
            profiles_with_counts = np.column_stack(
                space.counted_profiles(chunk["text"].to_pylist(), group_ids)
            )
            for lang, profile in zip(
                languages.to_pylist(), profiles_with_counts, strict=True
            ):
                totals[lang] = totals.get(lang, 0) + profile
        if totals:
            yield pa.record_batch(
                {"lang": list(totals), "profile": list(totals.values())}
            )

    train_docs = ensure_min_parallelism(
        labelled.where("lang IS NOT NULL").select(F.col("lang").cast("string"), "text")
    )
    partials = train_docs.mapInArrow(
        sum_profiles, "lang string, profile array<long>"
    ).select("lang", F.posexplode("profile"))
    sums = partials.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
    )
    rows = vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} different values, so it does not name languages"
        )
    vectors_by_lang = {lang: vector for lang, vector in rows if any(vector)}
    matrix = np.array(list(vectors_by_lang.values()), np.float64).reshape(
        -1, space.dimensions + 1
    )
    profiles, sizes = matrix[:, :-1], matrix[:, -1]
    prototypes = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    return LanguageModel(
        space,
        tuple(vectors_by_lang),
        prototypes,
        sizes,
        space.varieties(profiles, sizes),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred and score for every row, based only on its full text."""
    predictions = select_texts(docs).select(
        "doc_id", model.predict("text").alias("found")
    )
    return predictions.select("doc_id", "found.lang_pred", "found.score")


def keep_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Filter to rows that score above ``min_score``, which defaults to a length-dependent threshold.

    The default rises from chance level for a word or two to about half the score of labelled texts of that length.
    Null texts and texts without letters are always dropped. If the model has no languages, all other rows are
    kept so that an unlabelled corpus is not discarded.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))

    def exceeds_threshold(prediction: Column) -> Column:
        return prediction["score"] > (
            prediction["min_score"] if min_score is None else min_score
        )

    return docs.where(bind(model.predict("text"), exceeds_threshold))
