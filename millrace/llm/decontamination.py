"""Detect benchmark contamination in a corpus using approximate string matching.

An item with a budget of k edits is split into k + 1 pieces. Any passage within k edits of it contains at least
one piece unchanged, so Myers' bit-parallel edit distance (1999) is only computed around exact piece matches.
Edits are counted in words; case, punctuation and whitespace are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import sizes_to_offsets, chunks, concat_ranges
from millrace.llm.corpus import select_texts, exclude_ids
from millrace.llm.words import SpanHasher, hash_words
from millrace.operators.joins import balanced_join
from millrace.operators.sizing import ensure_min_parallelism
from millrace.scratch import ScratchSpace
from millrace.session import stored

ERROR_RATE = 0.25
MIN_WORDS = 5
BLOCK_CHARACTERS = 4 << 20
_FILTER_BITS = 22
_JOIN_FILTER_BITS = 26
_LONGS = pa.list_(pa.int64())
_ITEMS = pa.schema(
    {
        "item_id": pa.int64(),
        "words": _LONGS,
        "pieces": _LONGS,
        "offsets": _LONGS,
        "lengths": _LONGS,
    }
)
_SPANS = pa.schema({"row": pa.int64(), "piece": pa.int64(), "place": pa.int64()})
_MATCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "distance": pa.int32(),
        "item_words": pa.int32(),
        "end_word": pa.int64(),
    }
)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Find documents with a passage within ``floor(error_rate * words)`` edits of a benchmark item (item_id, text).

    Returns doc_id, item_id, the minimum ``distance``, ``item_words``, and ``end_word``, the exclusive end of the
    first passage at that distance. Null and empty texts never match. Items shorter than ``min_words`` words are
    skipped because they occur in ordinary prose by chance. Duplicate rows are each reported, and null ids stay null.

    Items are split and hashed on the executors. A benchmark of up to ``block_characters`` is then broadcast, which
    avoids shuffling the corpus. For a larger one, the pieces are joined with the documents' span hashes, so neither
    memory use nor the number of scans grows with the benchmark.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    benchmark = benchmark.where(F.length("text") > 0).select(
        F.col("item_id").cast("long"), "text"
    )
    items = _split_benchmark_items(
        ensure_min_parallelism(benchmark), error_rate, min_words
    )
    if (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) <= block_characters:
        return stored(_search(docs, PieceIndex(items.toArrow())))
    return _search_by_join(docs, items)


def flag_documents(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return doc_id, contaminated, sorted item_ids and minimum distance per row. Rows sharing an id share a result."""
    doc_matches = matches.groupBy(F.col("doc_id").alias("matched_id")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    flagged = docs.select("doc_id").join(
        stored(doc_matches), F.expr("doc_id <=> matched_id"), "left"
    )
    return flagged.selectExpr(
        "doc_id",
        "distance IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "distance",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` appears in ``matches``, using null-safe equality."""
    return exclude_ids(docs, stored(matches.select("doc_id").distinct()))


class PieceIndex:
    """An inverted index over a block of benchmark items, keyed by piece hash."""

    def __init__(self, items: pa.Table):
        self._ids = items["item_id"].to_pylist()
        words = items["words"].combine_chunks()
        self._words = words.flatten().to_numpy()
        self._bounds = sizes_to_offsets(words.value_lengths().to_numpy())
        self._lengths = set(
            items["lengths"].combine_chunks().flatten().unique().to_pylist()
        )
        self._budgets = [len(pieces) - 1 for pieces in items["pieces"]]
        self._pieces: dict[int, list[tuple[int, int]]] = {}
        for item, (pieces, offsets) in enumerate(
            zip(items["pieces"], items["offsets"], strict=True)
        ):
            for piece, offset in zip(
                pieces.values.to_numpy().view(np.uint64).tolist(),
                offsets.as_py(),
                strict=True,
            ):
                self._pieces.setdefault(piece, []).append((item, offset))
        self._may_be_piece = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_piece[
            np.array(list(self._pieces), np.uint64) >> (64 - _FILTER_BITS)
        ] = True

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield (row, item id, distance, item length, end) for the best passage of each matching text and item."""
        words, bounds = hash_words(texts)
        for (row, item), starts in self._hits(words, bounds).items():
            pattern = self._words[self._bounds[item] : self._bounds[item + 1]].tolist()
            if best := _verify_match(
                pattern,
                self._budgets[item],
                words[bounds[row] : bounds[row + 1]],
                starts,
            ):
                yield row, self._ids[item], *best

    def _hits(
        self, words: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (row, item) to the candidate start positions implied by its exact piece matches."""
        hasher, hits = SpanHasher(words), defaultdict(set)
        for length in self._lengths:
            starts = np.arange(len(words) - length + 1)
            hashes = hasher(starts, starts + length)
            candidates = np.flatnonzero(
                self._may_be_piece[hashes >> (64 - _FILTER_BITS)]
            )
            rows = np.searchsorted(bounds, candidates, "right") - 1
            positions = candidates - bounds[rows]
            for piece, row, pos in zip(
                hashes[candidates].tolist(),
                rows.tolist(),
                positions.tolist(),
                strict=True,
            ):
                for item, offset in self._pieces.get(piece, ()):
                    hits[row, item].add(pos - offset)
        return hits


def find_closest_passage(
    pattern: Sequence[int], text: Iterable[int]
) -> tuple[int, int]:
    """Return the edit distance and end position of the first closest match of a non-empty pattern in a text.

    Each column of the distance matrix is encoded as two bit vectors, marking the rows where the vertical delta is
    positive and where it is negative.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    all_rows = (1 << len(pattern)) - 1
    last_row = 1 << (len(pattern) - 1)
    v_pos, v_neg, distance = all_rows, 0, len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        matches = symbol_masks.get(symbol, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row) - bool(h_neg & last_row)
        if distance < best[0]:
            best = (distance, end)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_rows
        v_neg = h_pos << 1 & diag_zero & all_rows
    return best


def _verify_match(
    pattern: list[int], max_edits: int, text: np.ndarray, starts: Iterable[int]
) -> tuple[int, int, int] | None:
    """Return (distance, item length, end) of the best passage near ``starts``, or None if it exceeds ``max_edits``."""
    size = len(pattern)
    best = (size, 0)
    for low, high in _merge_windows(
        (max(start - max_edits, 0), start + size + max_edits)
        for start in sorted(starts)
    ):
        distance, end = find_closest_passage(
            pattern, text[low:high].view(np.int64).tolist()
        )
        best = min(best, (distance, low + end))
    return (best[0], size, best[1]) if best[0] <= max_edits else None


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for low, high in windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged


def _split_benchmark_items(
    benchmark: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    """Return the id, word hashes, and piece hashes, offsets and lengths of each item of at least ``min_words``."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, bounds = hash_words(chunk["text"].to_pylist())
            sizes = np.diff(bounds)
            counts = (sizes * error_rate).astype(np.int64) + 1
            item_idx, piece_idx = np.repeat(
                np.arange(len(sizes)), counts
            ), concat_ranges(np.zeros_like(counts), counts)
            starts, ends = (
                (piece_idx + side) * sizes[item_idx] // counts[item_idx]
                for side in (0, 1)
            )
            hashes = SpanHasher(words)(
                bounds[item_idx] + starts, bounds[item_idx] + ends
            ).view(np.int64)
            pieces = (
                pa.ListArray.from_arrays(sizes_to_offsets(counts), values)
                for values in (hashes, starts, ends - starts)
            )
            columns = [
                chunk["item_id"],
                pa.ListArray.from_arrays(bounds, words.view(np.int64)),
                *pieces,
            ]
            yield pa.record_batch(columns, schema=_ITEMS).filter(sizes >= min_words)

    return benchmark.mapInArrow(split_items, from_arrow_schema(_ITEMS))


def _search(docs: DataFrame, index: PieceIndex) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            if matches := list(index.search(chunk["text"].to_pylist())):
                rows, *match_columns = map(list, zip(*matches, strict=True))
                yield pa.record_batch(
                    [chunk["doc_id"].take(rows), *match_columns], schema=_MATCHES
                )

    return select_texts(docs).mapInArrow(search_partition, from_arrow_schema(_MATCHES))


def _search_by_join(docs: DataFrame, items: DataFrame) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        # Ids may be null or duplicated, so add surrogate keys and materialize them to keep them stable across reads.
        items = scratch.store(items.withColumn("item", F.monotonically_increasing_id()))
        docs = scratch.store(
            select_texts(docs).withColumn("row", F.monotonically_increasing_id())
        )
        pieces = items.selectExpr(
            "item",
            "inline(arrays_zip(pieces, offsets, lengths)) AS (piece, offset, length)",
        )
        pieces = scratch.store(pieces)
        hits = balanced_join(
            scratch.store(_candidate_spans(docs, pieces)),
            pieces.drop("length"),
            ["piece"],
        )
        pairs = scratch.store(
            hits.groupBy("row", "item").agg(
                F.expr("collect_set(place - offset) AS starts")
            )
        )
        patterns = items.selectExpr(
            "item", "item_id", "words", "size(pieces) - 1 AS budget"
        )
        candidates = balanced_join(pairs, patterns, ["item"], right_unique=True)
        combined = docs.join(pairs.select("row").distinct(), "row").unionByName(
            candidates, allowMissingColumns=True
        )
        ordered = combined.repartition("row").sortWithinPartitions(
            "row", F.asc_nulls_first("item")
        )
        return scratch.result(
            ordered.mapInArrow(_verify_candidates, from_arrow_schema(_MATCHES))
        )


def _candidate_spans(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the word spans that may match a piece.

    A fixed-size bitset filters out most other spans before the join, with no false negatives.
    """
    lengths = [length for (length,) in pieces.select("length").distinct().collect()]
    slots = pieces.select(
        F.shiftrightunsigned("piece", 64 - _JOIN_FILTER_BITS).alias("slot")
    )
    cells = (
        slots.groupBy(F.expr("slot DIV 64"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(1 << (_JOIN_FILTER_BITS - 6), np.uint64)
    bitset[cells[0].to_numpy()] = cells[1].to_numpy().view(np.uint64)

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            words, bounds = hash_words(chunk["text"].to_pylist())
            hasher = SpanHasher(words)
            for length in lengths:
                starts = concat_ranges(
                    bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0)
                )
                hashes = hasher(starts, starts + length)
                slot = hashes >> (64 - _JOIN_FILTER_BITS)
                hits = np.flatnonzero(bitset[slot >> 6] >> (slot & 63) & 1)
                rows = np.searchsorted(bounds, starts[hits], "right") - 1
                columns = [
                    chunk["row"].take(rows),
                    hashes[hits].view(np.int64),
                    starts[hits] - bounds[rows],
                ]
                yield pa.record_batch(columns, schema=_SPANS)

    return docs.select("row", "text").mapInArrow(
        extract_spans, from_arrow_schema(_SPANS)
    )


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the candidate matches that are within their edit budget.

    Each document must appear once, ahead of its candidate items, so its text is not copied or rehashed per item.
    """
    for chunk in chunks(batches):
        matches = []
        for record in chunk.to_pylist():
            if record["item"] is None:
                doc_id, (words, _) = record["doc_id"], hash_words([record["text"]])
            elif best := _verify_match(
                record["words"], record["budget"], words, record["starts"]
            ):
                matches.append((doc_id, record["item_id"], *best))
        if matches:
            yield pa.record_batch(
                list(map(list, zip(*matches, strict=True))), schema=_MATCHES
            )
