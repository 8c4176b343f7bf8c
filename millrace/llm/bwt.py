"""Per-task text index: suffix array, Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

from millrace.llm.batches import run_start_mask, concat_ranges

_SYMBOL_BITS = 9
_PACKED_SYMBOLS = 7


def min_owner_per_window(
    data: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """For each byte position, return the minimum owner id among strings that contain the window starting there.

    The result is undefined at positions with fewer than ``window_size`` bytes remaining in the string.
    """
    # Map bytes to 2..257, reserving 1 as a separator so matches cannot span strings, and 0 as the final sentinel.
    symbols = np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)
    symbols[-1] = 0
    suffixes = suffix_array(symbols)
    group_starts = np.flatnonzero(
        bounded_lcp(symbols[suffixes - 1], window_size) < window_size
    )
    min_owner_ids = np.minimum.reduceat(
        np.repeat(owner_ids, np.diff(offsets) + 1)[suffixes], group_starts
    )
    owner_by_position = np.empty(len(symbols), np.int64)
    owner_by_position[suffixes] = np.repeat(
        min_owner_ids, np.diff(group_starts, append=len(symbols))
    )
    return owner_by_position[symbols > 1]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only tied suffixes. The input must end in a unique 0."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_PACKED_SYMBOLS, symbols.dtype))
    keys = np.zeros(size, np.int64)
    for offset in range(_PACKED_SYMBOLS):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    prefix_length = _PACKED_SYMBOLS
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_group_start = run_start_mask(keys[sort_indices])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute the LCP array directly from the BWT, with values capped at ``max_lcp``.

    Each level extends the intervals of all substrings of the current length backwards by every preceding symbol. An
    interval that ends at an unvisited position sets the LCP there to that length, and only those are extended further
    (Beller, Gog, Ohlebusch and Schnattinger, 2013). Entries unset after ``max_lcp`` levels are at least ``max_lcp``.
    """
    size = len(bwt)
    sort_indices = np.argsort(bwt, kind="stable")
    is_bucket_start = run_start_mask(bwt[sort_indices])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_indices] = np.arange(size)
    prev_occurrence[sort_indices] = np.where(
        is_bucket_start, -1, np.roll(sort_indices, 1)
    )
    next_occurrence[sort_indices] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(sort_indices, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(max_lcp):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # A symbol's first and last rows in an interval bound its extension. These are disjoint, so sorted bounds align.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, sizes))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, sizes))
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unvisited):
            break
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:-1]
