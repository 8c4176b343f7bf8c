"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = "row rank start end length lane spans score count digest node root found removed units ids piece kept".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du shi gra"
) -> str:
    """Generate seeded random text. Different seeds are very unlikely to share a passage."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{seed}y{i}"
    return " ".join(words)


def corpus(
    spark: SparkSession, records: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns whose names conflict with intermediate columns."""
    return create_df(spark, records, "doc_id long, text string").withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )
