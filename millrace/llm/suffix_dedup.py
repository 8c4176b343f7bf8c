"""Exact substring deduplication with sharded suffix arrays: remove every passage found in an earlier document.

A corpus is too large to index in one task, so the text is split into anchored segments (:mod:`millrace.llm.segments`):

1. Shuffle only anchors and offsets. Text with a unique anchor cannot be a duplicate and needs no further work.
2. Partition the remaining segments by anchor and index each shard. Interval expansion on the Burrows-Wheeler
   transform groups the suffixes with a common prefix of ``min_bytes`` (:mod:`millrace.llm.bwt`).
3. Repartition the windows whose group includes an earlier document by doc_id, merge them into spans and remove them.

A hot anchor, one shared by many documents, would skew its shard. Its segments are deduplicated map-side before
the shuffle, and the rest are split into single windows that are partitioned independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import bind, text_outside_spans
from millrace.llm.batches import (
    run_start_mask,
    chunks,
    flat_bytes,
    min_per_group,
    mix64,
    dictionary_encode,
    concat_ranges,
    slice_by_size,
)
from millrace.llm.bwt import min_owner_per_window
from millrace.llm.corpus import deduplicate_by_id, text_or_empty, select_texts
from millrace.llm.segments import (
    extract_span_bytes,
    split_segments,
    pack_by_shard,
    rolling_hashes,
    unpack_entries,
)
from millrace.scratch import ScratchSpace
from millrace.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

MIN_BYTES = 50
# Maximum number of hot anchors to broadcast, most frequent first. The rest are indexed like regular anchors.
MAX_HOT_ANCHORS = 1_000_000
_STEP_BYTES = 1 << 20
_INDEX_BYTES = 1 << 16
_SPANS = "shard int, doc_id array<long>, start array<int>, end array<int>"
_ANCHORS = f"{_SPANS}, anchor array<long>, weight array<long>"
_SEGMENTS = (
    f"{_SPANS}, anchor array<long>, crowded array<boolean>, content array<binary>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = 4 << 20,
    crowd: int = 1000,
    waves: int = 2,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns one row per document: doc_id, n_bytes, ``removed`` (maximal spans, as ``start`` and exclusive ``end``) and
    the ``kept`` bytes. A removal may split a multi-byte character. Matches never cross document boundaries,
    repeats within a single document are kept, and null text is treated as empty. For null and duplicate ids, see
    :func:`~millrace.llm.corpus.deduplicate_by_id`.

    ``shard_bytes`` is the target amount of input text per shard. An anchor in more than ``crowd`` documents is hot
    and is split across shards. Segments overlap about fourfold, so they are shuffled in ``waves`` passes, each of
    which frees its disk space for the next. None of these three settings affects the result.
    """
    if min_bytes < 1 or waves < 1:
        raise ValueError("min_bytes and waves must be at least 1")
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    stages = _ShuffleStages(
        min_bytes,
        max(get_shuffle_partitions(spark), math.ceil(total_bytes / shard_bytes)),
        crowd,
    )

    with ScratchSpace(spark) as scratch:
        candidates = scratch.store(
            _apply_per_shard(
                select_texts(docs).mapInArrow(stages.send_anchors, _ANCHORS),
                stages.tally,
                _ANCHORS,
            )
        )
        hot_anchors = spark.sparkContext.broadcast(_find_hot_anchors(candidates, crowd))
        passages = scratch.store(
            _extract_passages(texts, _spans_per_document(candidates))
        )
        segments = passages.mapInArrow(
            lambda batches: stages.send_segments(batches, hot_anchors.value), _SEGMENTS
        )
        wave_dfs = (
            segments.where(F.col("shard") % waves == wave) for wave in range(waves)
        )
        renumbered = (
            wave_df.withColumn("shard", F.expr(f"int(shard DIV {waves})"))
            for wave_df in wave_dfs
        )
        duplicate_spans = [
            scratch.store(_apply_per_shard(wave_df, stages.search, _SPANS))
            for wave_df in renumbered
        ]
        removals = scratch.result(
            _spans_per_document(reduce(DataFrame.union, duplicate_spans))
        )

    joined = texts.join(removals, "doc_id", "left").withColumn(
        "removed", F.coalesce("spans", F.array())
    )
    kept_bytes = F.array_join(
        text_outside_spans(F.col("text"), F.col("removed")), ""
    ).cast("binary")
    return joined.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "removed",
        kept_bytes.alias("kept"),
    )


@dataclass(frozen=True)
class _ShuffleStages:
    """Map-side and reduce-side functions for the two shuffles by anchor."""

    window: int
    shards: int
    crowd: int

    def send_anchors(self, batches: Batches) -> Batches:
        """Partition segment offsets by anchor. Repeats within a batch are known to be shared and can go to any shard."""
        for entries, _, _ in self._segments(batches):
            codes, _ = dictionary_encode(entries["anchor"])
            doc_ids = entries["doc_id"].to_numpy()
            pair_codes, _ = dictionary_encode(
                np.cumsum(run_start_mask(doc_ids)) << 32 | codes
            )
            entries = _aggregate_anchor_weights(
                entries.append_column(
                    "weight",
                    pa.array(_is_first_occurrence(pair_codes).astype(np.int64)),
                )
            )
            yield self._to_anchors(entries, entries["weight"].to_numpy() == 0)

    def tally(self, batches: Batches) -> Batches:
        """Count anchors and partition segments with a shared anchor by doc_id. All but hot anchors are zeroed out."""
        pending = []
        for batch in batches:
            entries = _aggregate_anchor_weights(
                pa.concat_batches([*pending, unpack_entries(batch)])
            )
            pending = [entries.filter(pc.greater(entries["weight"], 0))]
            yield self._to_documents(
                self._anonymous(entries.filter(pc.equal(entries["weight"], 0)))
            )
        yield self._to_documents(
            self._anonymous(pending[0].filter(pc.greater(pending[0]["weight"], 1)))
        )

    def send_segments(self, batches: Batches, hot_anchors: np.ndarray) -> Batches:
        """Split passages into segments and assign each to a shard. Null content marks a known duplicate."""
        for entries, data, starts in self._segments(batches):
            anchors = entries["anchor"].to_numpy()
            sizes = pc.subtract(entries["end"], entries["start"]).to_numpy()
            is_hot = np.searchsorted(hot_anchors, anchors, "right") > np.searchsorted(
                hot_anchors, anchors
            )
            entries = _deduplicate_hot_segments(
                _with_content(
                    entries, is_hot, extract_span_bytes(data, starts, starts + sizes)
                )
            )
            needs_split = is_hot & _to_numpy_mask(entries["content"].is_valid())
            if needs_split.any():
                windows = self._single_windows(
                    entries.filter(needs_split),
                    data,
                    starts[needs_split],
                    sizes[needs_split],
                )
                entries = pa.concat_batches(
                    [entries.filter(~needs_split), _deduplicate_hot_segments(windows)]
                )
            yield self._to_anchors(
                entries, _to_numpy_mask(entries["content"].is_null())
            )

    def search(self, batches: Batches) -> Batches:
        """Index a shard, a few complete anchor groups at a time, and partition the duplicate windows by doc_id."""
        pending = []
        for batch in batches:
            entries = _deduplicate_hot_segments(
                pa.concat_batches([*pending, unpack_entries(batch)])
            )
            pending = [entries.filter(entries["content"].is_valid())]
            yield self._to_documents(
                entries.filter(entries["content"].is_null()).select(
                    ["doc_id", "start", "end"]
                )
            )
        if len(entries := pending[0].sort_by("anchor")):
            yield self._to_documents(pa.concat_batches(list(self._repeats(entries))))

    def _repeats(self, entries: pa.RecordBatch) -> Batches:
        """Yield spans found in an earlier document. Identical segments are indexed once, under their minimum doc_id."""
        codes, unique_segments = dictionary_encode(entries["content"])
        doc_ids = entries["doc_id"].to_numpy()
        starts = entries["start"].to_numpy()
        owners = min_per_group(codes, doc_ids, len(unique_segments))
        sizes = pc.binary_length(entries["content"]).to_numpy().astype(np.int64)
        anchor_bounds = np.append(
            np.flatnonzero(run_start_mask(entries["anchor"].to_numpy())), len(entries)
        )
        for anchors in slice_by_size(
            np.add.reduceat(sizes * _is_first_occurrence(codes), anchor_bounds[:-1]),
            _INDEX_BYTES,
        ):
            rows = np.arange(anchor_bounds[anchors.start], anchor_bounds[anchors.stop])
            code_range = slice(codes[rows[0]], codes[rows].max() + 1)
            data, bounds = flat_bytes(unique_segments[code_range])
            min_doc_ids = min_owner_per_window(
                data, bounds, owners[code_range], self.window
            )

            counts = sizes[rows] - self.window + 1
            rows = np.repeat(rows, counts)
            offsets = concat_ranges(np.zeros_like(counts), counts)
            is_duplicate = (
                min_doc_ids[bounds[codes[rows] - code_range.start] + offsets]
                < doc_ids[rows]
            )
            rows = rows[is_duplicate]
            offsets = offsets[is_duplicate]
            yield _merge_spans(
                doc_ids[rows],
                starts[rows] + offsets,
                starts[rows] + offsets + self.window,
                run_start_mask(rows),
            )

    def _segments(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each text block's segments, bytes and segment start offsets. Blocks overlap so no window is missed."""
        for chunk in chunks(batches, _STEP_BYTES):
            chunk_data, bounds = flat_bytes(chunk["text"])
            doc_starts = bounds[:-1] - (
                chunk["start"].to_numpy() if "start" in chunk.schema.names else 0
            )
            for offset in range(0, len(chunk_data), 2 * _STEP_BYTES):
                data = chunk_data[offset : offset + 2 * _STEP_BYTES + self.window - 1]
                anchors, starts, ends = split_segments(
                    data, (bounds - offset).clip(0, len(data)), self.window
                )
                rows = np.searchsorted(bounds, starts + offset, "right") - 1
                shift = offset - doc_starts[rows]
                spans = _build_span_batch(
                    chunk["doc_id"].to_numpy()[rows], starts + shift, ends + shift
                )
                yield spans.append_column("anchor", pa.array(anchors)), data, starts

    def _single_windows(
        self,
        entries: pa.RecordBatch,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> pa.RecordBatch:
        """Explode segments into one segment per window, using the hash of the whole window as its anchor."""
        counts = sizes - self.window + 1
        positions = concat_ranges(starts, counts)
        offsets = concat_ranges(entries["start"].to_numpy(), counts)
        windows = _build_span_batch(
            np.repeat(entries["doc_id"].to_numpy(), counts),
            offsets,
            offsets + self.window,
        )
        anchors = mix64(rolling_hashes(data, self.window)[positions]).view(np.int64)
        windows = windows.append_column("anchor", pa.array(anchors))
        return _with_content(
            windows,
            np.ones(len(positions), bool),
            extract_span_bytes(data, positions, positions + self.window),
        )

    def _anonymous(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        return _replace_column(
            entries,
            "anchor",
            pc.if_else(pc.greater(entries["weight"], self.crowd), entries["anchor"], 0),
        )

    def _to_anchors(
        self, entries: pa.RecordBatch, is_resolved: np.ndarray
    ) -> pa.RecordBatch:
        keys = np.where(
            is_resolved, entries["doc_id"].to_numpy(), entries["anchor"].to_numpy()
        )
        return pack_by_shard(entries, keys, self.shards)

    def _to_documents(self, entries: pa.RecordBatch) -> pa.RecordBatch:
        return pack_by_shard(entries, entries["doc_id"].to_numpy(), self.shards)


def _aggregate_anchor_weights(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Sum each anchor's weight (its approximate document count) into one entry. Shared anchors total at least 2.

    Weight 0 marks an entry that is known to be shared and is counted elsewhere.
    """
    weights = entries["weight"].to_numpy()
    codes, anchors = dictionary_encode(entries["anchor"])
    totals = np.maximum(
        np.bincount(codes, weights), np.minimum(np.bincount(codes), 2)
    ).astype(np.int64)
    weighted_rows = np.flatnonzero(weights)
    is_representative = min_per_group(
        codes[weighted_rows], weighted_rows, len(anchors)
    )[codes] == np.arange(len(entries))
    return _replace_column(
        entries, "weight", pa.array(totals[codes] * is_representative)
    )


def _deduplicate_hot_segments(entries: pa.RecordBatch) -> pa.RecordBatch:
    """Null out the content of each hot segment that also occurs in an earlier document in the batch."""
    hot_rows = np.flatnonzero(
        _to_numpy_mask(pc.and_(entries["crowded"], entries["content"].is_valid()))
    )
    codes, unique_segments = dictionary_encode(entries["content"].take(hot_rows))
    doc_ids = entries["doc_id"].to_numpy()[hot_rows]
    is_duplicate = np.zeros(len(entries), bool)
    is_duplicate[hot_rows] = (
        doc_ids > min_per_group(codes, doc_ids, len(unique_segments))[codes]
    )
    return _replace_column(
        entries, "content", pc.if_else(is_duplicate, None, entries["content"])
    )


def _with_content(
    entries: pa.RecordBatch, is_hot: np.ndarray, content: pa.Array
) -> pa.RecordBatch:
    return entries.append_column("crowded", pa.array(is_hot)).append_column(
        "content", content
    )


def _replace_column(
    entries: pa.RecordBatch, name: str, values: pa.Array
) -> pa.RecordBatch:
    return entries.set_column(entries.schema.get_field_index(name), name, values)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be assigned in order of appearance."""
    return run_start_mask(np.maximum.accumulate(codes))


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _merge_spans(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    is_group_start: np.ndarray,
) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each group. Each group must be sorted by start offset."""
    group_offsets = np.cumsum(is_group_start) << 32
    max_ends = np.maximum.accumulate(ends + group_offsets)
    is_start = is_group_start | (starts + group_offsets > np.roll(max_ends, 1))
    return _build_span_batch(
        doc_ids[is_start],
        starts[is_start],
        (max_ends - group_offsets)[np.roll(is_start, -1)],
    )


def _apply_per_shard(
    packed: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(batches)

    partitioned = packed.repartitionById(
        get_shuffle_partitions(packed.sparkSession), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(process_shard, schema)


def _spans_per_document(packed: DataFrame) -> DataFrame:
    def merge(batches: Batches) -> Batches:
        entries = pa.concat_batches([unpack_entries(batch) for batch in batches])
        doc_ids, starts, ends = (column.to_numpy() for column in entries.columns)
        order = np.argsort(
            dictionary_encode(doc_ids)[0].astype(np.int64) << 32 | starts
        )
        merged = _merge_spans(
            doc_ids[order], starts[order], ends[order], run_start_mask(doc_ids[order])
        )
        first_rows = np.flatnonzero(run_start_mask(merged["doc_id"].to_numpy()))
        spans = pa.ListArray.from_arrays(
            np.append(first_rows, len(merged)),
            merged.select(["start", "end"]).to_struct_array(),
        )
        yield pa.record_batch(
            {"doc_id": merged["doc_id"].take(first_rows), "spans": spans}
        )

    spans = packed.select("shard", "doc_id", "start", "end")
    return _apply_per_shard(
        spans, merge, "doc_id long, spans array<struct<start:int,end:int>>"
    )


def _find_hot_anchors(candidates: DataFrame, crowd: int) -> np.ndarray:
    anchor_weights = candidates.where(F.array_max("weight") > crowd).select(
        F.inline(F.arrays_zip("anchor", "weight"))
    )
    hot_anchors = (
        anchor_weights.where(F.col("weight") > crowd)
        .orderBy(F.desc("weight"))
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.select("anchor").toArrow()["anchor"].to_numpy())


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per span with doc_id, ``start`` and the span's bytes as ``text``."""

    def extract_passage(data: Column, span: Column) -> Column:
        content = F.substring(data, span["start"] + 1, span["end"] - span["start"])
        return F.struct(span["start"].alias("start"), content.alias("text"))

    passages = bind(
        F.col("text").cast("binary"),
        lambda data: F.transform("spans", lambda span: extract_passage(data, span)),
    )
    return texts.join(spans, "doc_id").select("doc_id", F.inline_outer(passages))
