"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in column expressions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import bind, sliding_reduce
from millrace.llm.corpus import text_or_empty, select_texts

WORDS = r"[\p{L}\p{N}]+"
CHARACTERS = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class Winnowing:
    """Keeps the least of every ``window`` consecutive hashes of ``gram`` tokens, with its position.

    Two texts that share :attr:`guarantee` consecutive tokens share a fingerprint within that passage, and
    passages of fewer than ``gram`` tokens never match. Case, and whatever lies between tokens, is ignored.
    """

    gram: int = 5
    window: int = 8
    token_pattern: str = WORDS

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= 32 or self.window < 1:
            raise ValueError(
                "a gram has 1 to 32 tokens, and a window at least one gram"
            )

    @property
    def guarantee(self) -> int:
        """The number of tokens from which a shared passage is sure to be found."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str) -> Column:
        """The chosen grams in text order, as structs of ``hash`` and token ``position`` from 0.

        A text shorter than a gram is one gram, and fewer grams than a window are one window.
        A null text, or one without tokens, has an empty fingerprint.
        """
        tokens = F.regexp_extract_all(
            F.lower(text_or_empty(text)), F.lit(self.token_pattern), 0
        )
        padded = bind(
            F.transform(tokens, lambda token: F.xxhash64(token)), self._padded_to_a_gram
        )
        return bind(bind(padded, self._gram_hashes), self._window_minima)

    def _padded_to_a_gram(self, tokens: Column) -> Column:
        zeros = F.array_repeat(F.lit(0).cast("long"), self.gram - F.size(tokens))
        return F.when(
            F.size(tokens).between(1, self.gram - 1), F.concat(tokens, zeros)
        ).otherwise(tokens)

    def _gram_hashes(self, tokens: Column) -> Column:
        """The rolling hash ``h' = h << 1 ^ leaving << gram ^ entering``, joined from runs as lambdas carry no state."""

        def roll_in(state: Column, entering: Column, count: int) -> Column:
            return F.shiftleft(state, count).bitwiseXOR(entering)

        return _trim_partial_windows(
            tokens, sliding_reduce(tokens, self.gram, roll_in), self.gram
        )

    def _window_minima(self, hashes: Column) -> Column:
        """A window chooses anew only if its last hash is its minimum, or if the earlier minimum has just left."""

        def lesser(one: Column, other: Column, _: int) -> Column:
            return F.when(other < one, other).otherwise(one)

        def choices(minima: Column) -> Column:
            def new_choice(least: Column, at: Column) -> Column:
                def entry(position: Column) -> Column:
                    return F.struct(
                        least.alias("hash"), position.cast("int").alias("position")
                    )

                last = at + (self.window - 1)
                from_right = F.array_position(
                    F.reverse(F.slice(hashes, at + 1, self.window)), least
                )
                rightmost = F.least(at + self.window, F.size(hashes)) - from_right
                has_left = ~least.eqNullSafe(F.get(minima, at - 1))
                return F.when(least == F.get(hashes, last), entry(last)).when(
                    has_left, entry(rightmost)
                )

            return F.filter(
                F.transform(minima, new_choice), lambda choice: choice.isNotNull()
            )

        return bind(
            _trim_partial_windows(
                hashes, sliding_reduce(hashes, self.window, lesser), self.window
            ),
            choices,
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """doc_id and fingerprint for every row, whatever its id. Nothing is shuffled."""
    return select_texts(docs).select(
        "doc_id", winnowing.fingerprint("text").alias("fingerprint")
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of the hashes of two fingerprints. Two empty ones are alike: 1."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    return F.coalesce(
        F.try_divide(shared, F.size(F.array_union(one["hash"], other["hash"]))),
        F.lit(1.0),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as comma-separated ``hash:position`` pairs, with hashes in hexadecimal."""
    pairs = F.transform(
        fingerprint,
        lambda entry: F.concat_ws(":", F.hex(entry["hash"]), entry["position"]),
    )
    return F.array_join(pairs, ",")


def _trim_partial_windows(values: Column, runs: Column, width: int) -> Column:
    """The ``runs`` of ``width`` that lie wholly within the values, or the first one if none does."""
    return F.slice(runs, 1, F.greatest(F.size(values) - (width - 1), F.lit(1)))
