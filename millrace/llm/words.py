"""Vectorized, case-insensitive word hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from millrace.llm.batches import CHUNK_BYTES, sizes_to_offsets, mix64, slice_by_size

CharacterPredicate = Callable[[np.ndarray], np.ndarray]

_BASE = 0x9E3779B97F4A7C15
_WORD_END = re.compile(r"\s")
# Kana and common Chinese characters are written without spaces, so each character is treated as a word.
_UNSPACED = slice(0x3040, 0xA000)


class SpanHasher:
    """Computes the polynomial hash of any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._sums[1:])
        self._inverses = _powers(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


@dataclass(frozen=True)
class TextChunk:
    """The case-folded code points of several texts, or part of a long text, each surrounded by spaces."""

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    def table(self, predicate: CharacterPredicate) -> np.ndarray:
        """Build a lookup table of predicate results for every code point up to the chunk's maximum."""
        return predicate(np.arange(self.codes.max() + 1, dtype=np.uint32).view("U1"))

    def words(self, is_word_char: CharacterPredicate) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word."""
        class_lookup = self.table(is_word_char).astype(np.int8)
        class_lookup[_UNSPACED] *= 2
        classes = class_lookup[self.codes]
        is_boundary = (classes[1:] != 1) | (classes[:-1] != 1)
        return (
            np.flatnonzero(is_boundary & (classes[1:] > 0)) + 1,
            np.flatnonzero(is_boundary & (classes[:-1] > 0)) + 1,
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each position. Positions must be in ascending order."""
        return np.repeat(
            self.rows,
            np.diff(np.searchsorted(positions, self.starts), append=len(positions)),
        )


def iter_text_chunks(
    texts: Sequence[str | None], normalize: Callable[[str], str] = str.casefold
) -> Iterator[TextChunk]:
    """Yield the texts in chunks of bounded size, splitting long texts at whitespace and treating nulls as empty."""
    parts = [
        (row, part)
        for row, text in enumerate(texts)
        for part in _split_long_text(normalize(text or ""))
    ]
    sizes = np.array([len(part) + 1 for _, part in parts], np.int64)
    for chunk_slice in slice_by_size(sizes, 2 * CHUNK_BYTES):
        rows, strings = zip(*parts[chunk_slice], strict=True)
        codes = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        yield TextChunk(
            codes, sizes_to_offsets(sizes[chunk_slice])[:-1], np.array(rows)
        )


def is_visible(characters: np.ndarray) -> np.ndarray:
    """Match non-whitespace characters, so that words keep their punctuation."""
    return ~np.strings.isspace(characters)


def is_alphanumeric(characters: np.ndarray) -> np.ndarray:
    """Match letters and digits, so that punctuation acts as a word separator."""
    return np.strings.isalnum(characters)


def hash_words(
    texts: Sequence[str | None], is_word_char: CharacterPredicate = is_alphanumeric
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and the offsets delimiting each text's words."""
    hashes = [np.empty(0, np.uint64)]
    counts = np.zeros(len(texts), np.int64)
    for chunk in iter_text_chunks(texts):
        starts, ends = chunk.words(is_word_char)
        hashes.append(SpanHasher(chunk.codes)(starts, ends))
        counts += np.bincount(chunk.rows_at(starts), minlength=len(texts))
    return np.concatenate(hashes), sizes_to_offsets(counts)


def locate_words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each lowercased word's hash and its start and end code point offsets in the concatenated texts."""
    results, chunk_offset = [], 0
    for chunk in iter_text_chunks(texts, _lower_preserving_length):
        starts, ends = chunk.words(is_alphanumeric)
        shift = chunk_offset - np.searchsorted(chunk.starts, starts)
        results.append(
            (SpanHasher(chunk.codes)(starts, ends), starts + shift, ends + shift)
        )
        chunk_offset += len(chunk.codes) - len(chunk.starts) - 1
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _lower_preserving_length(text: str) -> str:
    """Lowercase text without changing its length. Only the dotted capital I lowercases to two code points."""
    return text.replace("İ", "i").lower()


def _split_long_text(text: str) -> Iterator[str]:
    start = 0
    while boundary := _WORD_END.search(text, start + CHUNK_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()
