"""Word n-gram shingling, MinHash signatures and Jaccard similarity."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    sizes_to_offsets,
    chunks,
    distinct,
    mix64,
    dictionary_encode,
    concat_ranges,
    text_slices,
)
from millrace.llm.corpus import select_texts
from millrace.llm.words import SpanHasher, hash_words, is_visible

SAMPLES = 128
SAMPLE_BYTES = 4
_SHINGLES_PER_STEP = 512
_COLUMNS_PER_STEP = 4096


def shingle_sets(texts: Sequence[str], ngram_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct word n-gram hashes. A text under ``ngram_size`` words is a single shingle."""
    hashes, bounds = hash_words(texts, is_visible)
    counts = np.maximum(np.diff(bounds) - ngram_size + 1, 1)
    starts = concat_ranges(bounds[:-1], counts)
    shingles = SpanHasher(hashes)(
        starts, np.minimum(starts + ngram_size, np.repeat(bounds[1:], counts))
    )
    return [
        distinct(text_shingles)
        for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1])
    ]


def compute_minhash_signatures(docs: DataFrame, ngram_size: int) -> DataFrame:
    """Compute each document's shingle set ``digest``, shingle count (``shingles``) and ``SAMPLES`` MinHash values.

    The probability that two sets match on a MinHash value equals their Jaccard similarity. ``samples`` stores four
    bytes per value, ``sketch`` one byte per value, and ``bits`` one bit for each of the first 64 values.
    """
    multipliers = mix64(np.arange(SAMPLES)) | np.uint64(1)

    def minhash(shingles: np.ndarray) -> np.ndarray:
        starts = range(0, len(shingles), _SHINGLES_PER_STEP)
        return np.min(
            [
                (multipliers[:, None] * shingles[i : i + _SHINGLES_PER_STEP]).min(
                    axis=1
                )
                for i in starts
            ],
            axis=0,
        )

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = shingle_sets(chunk["text"].to_pylist(), ngram_size)
            signatures = mix64(
                np.array([minhash(shingles) for shingles in sets])
            ).astype("<u4")
            sketches = signatures.astype(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "shingles": [len(shingles) for shingles in sets],
                    "samples": [row.tobytes() for row in signatures],
                    "sketch": [row.tobytes() for row in sketches],
                    "bits": np.packbits(sketches[:, :64] & 1, axis=1)
                    .view(np.int64)
                    .ravel(),
                }
            )

    schema = "doc_id long, digest binary, shingles long, samples binary, sketch binary, bits long"
    return select_texts(docs).mapInArrow(compute_signatures, schema)


def similarity(text: Column | str, reference: Column | str, ngram_size: int) -> Column:
    """Return the exact Jaccard similarity to a reference text shared by many rows, or 0 if the reference is null."""

    @F.arrow_udf("double")
    def jaccard_similarity(texts: pa.Array, references: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        indices = np.flatnonzero(references.is_valid())
        for rows in text_slices(texts.take(indices)):
            codes, unique_refs = dictionary_encode(references.take(indices[rows]))
            sets, ref_sets = (
                shingle_sets(side.to_pylist(), ngram_size)
                for side in (texts.take(indices[rows]), unique_refs)
            )
            for index, shingles, code in zip(indices[rows], sets, codes, strict=True):
                num_common = len(
                    np.intersect1d(shingles, ref_sets[code], assume_unique=True)
                )
                scores[index] = num_common / (
                    len(shingles) + len(ref_sets[code]) - num_common
                )
        return pa.array(scores)

    return jaccard_similarity(text, reference)


def jaccard_matrix(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarities between the sets indexed by ``left`` and by ``right``."""
    sizes = np.array([len(shingles) for shingles in sets])
    codes, _ = dictionary_encode(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared[codes]]
    blocks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]], _COLUMNS_PER_STEP
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for block in range(blocks.max(initial=-1) + 1):
        in_block = blocks == block
        membership = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        membership[rows[in_block], columns[in_block]] = 1
        intersection_sizes += membership[left] @ membership[right].T
    return intersection_sizes / (sizes[left, None] + sizes[right] - intersection_sizes)
