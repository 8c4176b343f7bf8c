"""Encode full texts as token ids with a pretrained tokenizer."""

from __future__ import annotations

import json
from collections.abc import Iterable
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from millrace.llm.batches import (
    binary_array,
    sizes_to_offsets,
    flat_bytes,
    dictionary_encode,
    slice_by_size,
)

ID_TYPE = np.dtype("<u4")
_REMEMBERED_BYTES = 4 << 20
_BYTES_PER_CALL = 4096
_TEXTS_PER_CALL = 256
_PUNCTUATION = ",.;:!?"


class Encoder:
    """Produces the same token ids as ``tokenizers``, without adding special tokens.

    A byte-level tokenizer never merges a word with the whitespace or punctuation after it. Each distinct word
    is therefore encoded once and then looked up, which is several times faster, and the most frequent words
    are cached between calls. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str):
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        if isinstance(self._tokenizer.model, BPE):
            # The built-in word cache is not freed with the model, so a worker would leak one cache per task.
            self._tokenizer.model._resize_cache(0)
        # A byte-level token has one character per input byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets that delimit each text."""
        data, bounds = flat_bytes(texts)
        split_points = _word_bounds(data, bounds) if self._by_word else bounds
        parts = binary_array(data, split_points)
        ids, part_bounds = flat_bytes(
            self._looked_up(parts) if self._by_word else self._one_by_one(parts)
        )
        return (
            ids.view(ID_TYPE),
            part_bounds[np.searchsorted(split_points, bounds)] // ID_TYPE.itemsize,
        )

    def _looked_up(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding and caching any misses.

        The hash table is built from the input words and probed with the cached words, as the cache is much larger.
        """
        codes, unique_words = dictionary_encode(words)
        matches = pc.index_in(self._words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        cache_indices = cache_indices[codes]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._of_new_words(new_words)])
        self._uses = np.pad(self._uses, (0, len(misses)))
        np.add.at(self._uses, cache_indices, 1)
        ids = self._ids.take(cache_indices)
        if self._words.total_values_length > _REMEMBERED_BYTES:
            self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words down to 75% of capacity, so the next few calls avoid another sort."""
        order = np.argsort(-self._uses)
        retained = order[
            np.cumsum(pc.binary_length(self._words).to_numpy()[order])
            <= _REMEMBERED_BYTES * 3 // 4
        ]
        self._words, self._ids, self._uses = (
            self._words.take(retained),
            self._ids.take(retained),
            self._uses[retained],
        )

    def _of_new_words(self, words: pa.Array) -> pa.Array:
        """Encode uncached words. Those with a leading space and no trailing space tokenize the same when concatenated."""
        can_concat = pc.match_substring_regex(
            words.cast(pa.string()), r"^ .*[\pL\pN\pP]$"
        )
        concat_words = words.filter(can_concat)
        other_words = words.filter(pc.invert(can_concat))
        data, bounds = flat_bytes(concat_words)
        ids: list[int] = []
        for rows in slice_by_size(np.diff(bounds), _BYTES_PER_CALL):
            ids += self._encoded(
                [data[bounds[rows.start] : bounds[rows.stop]].tobytes()]
            )[0]
        id_bounds = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds)
            * ID_TYPE.itemsize
        )
        concat_ids = binary_array(np.array(ids, ID_TYPE).view(np.uint8), id_bounds)
        all_ids = pa.concat_arrays([concat_ids, self._one_by_one(other_words)])
        return all_ids.take(
            pc.sort_indices(pc.array_sort_indices(can_concat, "descending"))
        )

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        encoded = (
            ids
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for ids in self._encoded(batch)
        )
        return pa.array(
            [np.array(ids, ID_TYPE).tobytes() for ids in encoded], pa.binary()
        )

    def _encoded(self, texts: Iterable[bytes]) -> list[list[int]]:
        strings = [text.decode() for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            definition.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            model.get(option)
            for option in (
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "unk_token",
            )
        )
        and all(_is_never_split(token) for token in definition["added_tokens"])
    )


def _is_never_split(token: dict) -> bool:
    is_atomic = token["content"].isascii() and set(token["content"]).isdisjoint(
        f" \n{_PUNCTUATION}"
    )
    return is_atomic and not any(
        token[option] for option in ("lstrip", "rstrip", "single_word")
    )


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into words.

    Splits between an ASCII letter and punctuation, and before a space or line feed when the previous character
    is known not to be whitespace (visible ASCII, or U+00C0 to U+07FF).
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bounds] = True
    whitespace = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_byte = data[whitespace - 1]
    lead_byte = data[whitespace - 2]
    is_boundary[
        whitespace[
            (prev_byte > 0x20) & (prev_byte < 0x7F)
            | (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
        ]
    ] = True
    punctuation = (
        np.flatnonzero(
            np.logical_or.reduce([data[1:] == ord(char) for char in _PUNCTUATION])
        )
        + 1
    )
    prev_lower = data[punctuation - 1] | 0x20
    is_boundary[punctuation[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    return np.flatnonzero(is_boundary)
