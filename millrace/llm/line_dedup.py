"""Hash-based deduplication of lines or paragraphs across a corpus.

Line hashes miss a passage pasted into the middle of a line, so selected runs of words (shingles) also count as
units. These are content-defined minimizers, so every copy of a passage yields the same runs at any offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.arrays import bind, prefix_scan
from millrace.llm.batches import (
    binary_array,
    sizes_to_offsets,
    chunks,
    distinct,
    mix64,
    concat_ranges,
)
from millrace.llm.corpus import deduplicate_by_id, text_or_empty
from millrace.llm.words import SpanHasher, locate_words
from millrace.operators.joins import balanced_join
from millrace.operators.sizing import ensure_min_parallelism
from millrace.scratch import ScratchSpace

# Split patterns. They are zero-width, so units keep their line endings and concatenate to the original text.
LINES = r"(?<=\n)(?!\z)"
PARAGRAPHS = r"(?<=\n\r?\n)(?=[^\r\n])"
MIN_CHARS = 1
PASSAGE_WORDS = 50
_PASSAGES_PER_STEP = 1 << 13


def remove_repeated_units(
    docs: DataFrame,
    split_pattern: str = LINES,
    min_chars: int = MIN_CHARS,
    rank: Column | str = "doc_id",
    passage_words: int | None = PASSAGE_WORDS,
) -> DataFrame:
    """Deduplicate units, keeping the first occurrence ordered by ``rank``, then doc_id, then offset.

    Units are compared after lowercasing and collapsing each run of punctuation and whitespace to one space. Lines
    shorter than ``min_chars`` after normalisation are ignored: by default, only those that become empty.
    A duplicate passage of at least ``passage_words`` words is removed at any offset, though fewer than half that
    many words may remain at either end; see :func:`select_minimizers`. Pass None to remove only whole lines or
    paragraphs.

    Returns per document: doc_id, the remaining ``text``, n_units (its line or paragraph count), n_removed, and
    ``removed`` with each unit's index, ``start`` and ``end`` in code points of the original text, and the
    ``kept_doc_id`` and ``kept_start`` of its first occurrence. Word runs have a null index, may overlap, and are
    omitted when inside removed lines. A null text stays null and has no units, and null ranks sort last. For null
    and duplicate ids, see :func:`~millrace.llm.corpus.deduplicate_by_id`.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage has at least one word")
    docs = deduplicate_by_id(docs)
    rank = F.col(rank) if isinstance(rank, str) else rank
    ranked = ensure_min_parallelism(
        docs.select("doc_id", rank.alias("rank"), text_or_empty().alias("text"))
    )
    units = ranked.select(
        "doc_id", "rank", F.inline_outer(_hash_units(split_pattern, min_chars))
    )
    if passage_words:
        units = units.unionByName(
            _hash_runs(ranked, passage_words), allowMissingColumns=True
        )
    duplicates = _find_duplicate_units(units.where("digest IS NOT NULL"))
    joined = docs.select("doc_id", "text").join(duplicates, "doc_id", "left")
    joined = joined.withColumns(
        {
            "n_units": F.size(_split_units(split_pattern)),
            "removed": F.coalesce("removed", F.array()),
        }
    )
    deduplicated = joined.mapInArrow(_remove_units_from_batches, joined.schema)
    return deduplicated.select(
        "doc_id", "text", "n_units", F.size("removed").alias("n_removed"), "removed"
    )


def normalise_unit(unit: Column) -> Column:
    """Lowercase a unit, collapse punctuation, symbols and whitespace to single spaces, and trim it."""
    return F.trim(F.regexp_replace(F.lower(unit), r"[^\p{L}\p{M}\p{N}]+", " "))


def select_minimizers(
    texts: Sequence[str], passage_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the row index, start, end and 16-byte digest of each word run selected as a minimizer.

    Each window of ``passage_words`` words selects its lowest-hash run, where a run is just over half a window.
    Adjacent windows usually select the same run, giving about four overlapping runs per window length.
    """
    words, starts, ends = locate_words(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    word_offsets = np.searchsorted(starts, text_offsets)
    run_words = passage_words // 2 + 1
    hasher = SpanHasher(words)
    run_starts = np.arange(len(words) - run_words + 1)
    hashes = hasher(run_starts, run_starts + run_words)
    window_starts = concat_ranges(
        word_offsets[:-1], np.maximum(np.diff(word_offsets) - passage_words + 1, 0)
    )
    selected = _window_argmins(hashes, window_starts, passage_words - run_words + 1)

    rows = np.searchsorted(word_offsets, selected, "right") - 1
    hash_pairs = np.column_stack(
        [hashes[selected], SpanHasher(mix64(words))(selected, selected + run_words)]
    )
    digests = binary_array(
        hash_pairs.ravel().view(np.uint8), np.arange(len(selected) + 1) * 16
    )
    return (
        rows,
        starts[selected] - text_offsets[rows],
        ends[selected + run_words - 1] - text_offsets[rows],
        digests,
    )


def _window_argmins(
    values: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    if not len(window_starts):
        return window_starts
    windows = sliding_window_view(values, width)
    start_batches = np.array_split(
        window_starts, len(window_starts) // _PASSAGES_PER_STEP + 1
    )
    return distinct(
        np.concatenate(
            [starts + windows[starts].argmin(axis=1) for starts in start_batches]
        )
    )


def _split_units(split_pattern: str) -> Column:
    return F.array_remove(F.split(text_or_empty(), split_pattern), "")


def _hash_units(split_pattern: str, min_chars: int) -> Column:
    def compute_digest(content: Column) -> Column:
        return F.when(
            F.length(content) >= max(min_chars, 1),
            F.unhex(F.substring(F.sha2(content, 256), 1, 32)),
        )

    def build_unit_structs(units: Column) -> Column:
        return F.transform(
            prefix_scan(F.transform(units, lambda unit: F.length(unit))),
            lambda end, i: F.struct(
                i.alias("unit"),
                (end - F.length(F.get(units, i))).alias("start"),
                end.alias("end"),
                bind(normalise_unit(F.get(units, i)), compute_digest).alias("digest"),
            ),
        )

    return bind(_split_units(split_pattern), build_unit_structs)


def _hash_runs(ranked: DataFrame, passage_words: int) -> DataFrame:
    schema = (
        StructType([*ranked.drop("text").schema])
        .add("start", "integer")
        .add("end", "integer")
    )
    names = schema.add("digest", "binary").names

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows, starts, ends, digests = select_minimizers(
                chunk["text"].to_pylist(), passage_words
            )
            doc_columns = chunk.drop_columns("text").take(rows).columns
            yield pa.record_batch(
                [*doc_columns, starts.astype(np.int32), ends.astype(np.int32), digests],
                names,
            )

    return ranked.mapInArrow(hash_batches, schema)


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return each document's duplicate units in text order, excluding first occurrences and copies overlapping them."""
    with ScratchSpace(units.sparkSession) as scratch:
        units = scratch.store(units)
        earliest = F.min(F.struct(F.isnull("rank"), "rank", "doc_id", "start", "end"))
        repeated = (
            units.groupBy("digest")
            .agg(earliest.alias("kept"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        kept_cols = (
            F.col("kept")[name].alias(f"kept_{name}")
            for name in ("doc_id", "start", "end")
        )
        duplicates = balanced_join(
            units,
            scratch.store(repeated.select("digest", *kept_cols)),
            ["digest"],
            right_unique=True,
        )
        duplicates = duplicates.where("doc_id != kept_doc_id OR start >= kept_end")
        unit = F.struct(
            "start",
            F.struct("unit", "start", "end", "kept_doc_id", "kept_start").alias("unit"),
        )
        return scratch.result(
            duplicates.groupBy("doc_id").agg(
                F.sort_array(F.collect_list(unit))["unit"].alias("removed")
            )
        )


def _remove_units_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        remaining, removed = zip(
            *map(
                _remove_units, chunk["text"].to_pylist(), chunk["removed"].to_pylist()
            ),
            strict=True,
        )
        columns = dict(zip(chunk.schema.names, chunk.columns, strict=True))
        yield pa.record_batch(
            columns | {"text": list(remaining), "removed": list(removed)},
            schema=chunk.schema,
        )


def _remove_units(text: str | None, units: list[dict]) -> tuple[str | None, list[dict]]:
    """Remove ``units``, sorted by start offset, from a text.

    Returns the remaining text and the removed units, omitting word runs that lie entirely within removed lines.
    """
    if not units:
        return text, units
    line_mask = np.zeros(len(text), bool)
    for unit in units:
        if unit["unit"] is not None:
            line_mask[unit["start"] : unit["end"]] = True
    units = [
        unit
        for unit in units
        if unit["unit"] is not None or not line_mask[unit["start"] : unit["end"]].all()
    ]
    parts, cursor = [], 0
    for unit in units:
        parts.append(text[cursor : unit["start"]])
        cursor = max(cursor, unit["end"])
    return "".join([*parts, text[cursor:]]), units
