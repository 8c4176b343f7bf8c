"""Split text into overlapping segments and partition them so that identical substrings land in the same shard.

The anchor of a text window is its minimizer: the minimum hash of the k-grams it contains. It depends only on the
window's content, so identical windows have the same anchor, and adjacent windows usually share one. A segment
is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from millrace.llm.batches import (
    binary_array,
    sizes_to_offsets,
    run_start_mask,
    mix64,
    concat_ranges,
)

_MAX_WINDOWS = 32
_WORD_BYTES = 8


def split_segments(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return segment anchors, starts and ends, covering each window of the texts delimited by ``bounds`` exactly once."""
    num_windows = len(data) - window + 1
    if num_windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    width = max(window // 2, 1)
    anchors = rolling_hashes(data, width)
    covered = width
    while covered < window:
        step = min(covered - width + 1, window - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    is_start = run_start_mask(anchors)
    is_start[bounds[bounds < num_windows]] = True
    starts = np.flatnonzero(is_start)
    text_ends = bounds[np.searchsorted(bounds, starts, "right")]
    stops = np.minimum(np.append(starts[1:], num_windows), text_ends - window + 1)
    num_splits = np.maximum(-((starts - stops) // _MAX_WINDOWS), 0)
    starts = (
        np.repeat(starts, num_splits)
        + concat_ranges(np.zeros_like(num_splits), num_splits) * _MAX_WINDOWS
    )
    stops = np.minimum(np.repeat(stops, num_splits), starts + _MAX_WINDOWS)
    return mix64(anchors[starts]).view(np.int64), starts, stops + window - 1


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes."""
    num_windows = max(len(data) - width + 1, 0)
    padded = np.append(data, np.zeros(_WORD_BYTES, np.uint8))
    words = np.ndarray(len(data), "<u8", padded, strides=1) << np.uint64(
        8 * max(_WORD_BYTES - width, 0)
    )
    words ^= words >> 32
    hashes = np.zeros(num_windows, np.uint64)
    for offset in [
        *range(0, width - _WORD_BYTES, _WORD_BYTES),
        max(width - _WORD_BYTES, 0),
    ]:
        hashes += words[offset : offset + num_windows]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def extract_span_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each span as a binary array. Intended for short spans."""
    sizes = ends - starts
    max_size = sizes.max(initial=1)
    rows = sliding_window_view(np.append(data, np.zeros(max_size, np.uint8)), max_size)[
        starts
    ]
    return binary_array(
        rows[np.arange(max_size) < sizes[:, None]], sizes_to_offsets(sizes)
    )


def pack_by_shard(
    entries: pa.RecordBatch, keys: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Pack entries into one row of array columns per ``shard``, to avoid the cost of shuffling many tiny rows."""
    shard_ids = (mix64(keys) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    arrays = (
        pa.ListArray.from_arrays(np.append(starts, len(order)), column)
        for column in entries.take(order).columns
    )
    return pa.record_batch(
        [shard_ids[order[starts]].astype(np.int32), *arrays],
        ["shard", *entries.schema.names],
    )


def unpack_entries(packed: pa.RecordBatch) -> pa.RecordBatch:
    """Flatten packed rows back to one row per entry, dropping the ``shard`` column."""
    names = packed.schema.names[1:]
    return pa.record_batch([packed[name].flatten() for name in names], names)
