"""Candidate generation for the chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

All sets start on one path. Each path selects ``1 / threshold`` MinHash samples on average and buckets the sets
by their token at each one, so a similar pair is expected to share one path at every depth. Small buckets are
compared by brute force and the rest are split recursively: with a shuffle while they are too large for one
task, and locally within a task after that. Runs are repeated until a pair at the threshold is found with the
target probability.

A bucket is dense if its average pair already qualifies as a candidate. Splitting would not shrink it, so all
of its members are linked to a single representative.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import sizes_to_offsets, flat_bytes, slice_by_size
from millrace.llm.components import local_roots
from millrace.llm.shingles import SAMPLE_BYTES, SAMPLES
from millrace.operators.joins import balanced_join
from millrace.scratch import ScratchSpace

Links = tuple[np.ndarray, np.ndarray]

_PLANNED_DEPTH = 3
_MEMBERS_PER_STEP = 8192
# Mean pairwise similarity of a bucket: a bit scores 1 if all members agree on it and 0 if they are evenly split.
_MEAN_SIMILARITY = f"({' + '.join(f'pow(2 * sum(getbit(bits, {bit})) / count(*) - 1, 2)' for bit in range(64))}) / 64"


@dataclass(frozen=True)
class ChosenPath:
    """Search parameters for finding each pair with similarity >= ``threshold`` with probability >= ``recall``.

    A task handles buckets of up to ``task_size`` sets, and compares those of up to ``bucket_size`` by brute force.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 250
    task_size: int = 10_000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 1 < self.bucket_size <= self.task_size
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1), and bucket_size from 2 to task_size"
            )

    def agreement_chances(self) -> np.ndarray:
        """Return the probability that a pair at the threshold matches on exactly 0, 1, ... samples."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(SAMPLES, n) * p**n * q ** (SAMPLES - n)
                for n in range(SAMPLES + 1)
            ]
        )

    def min_agreement(self) -> int:
        """Return how many samples a candidate pair must match on. The cutoff uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self.agreement_chances()), (1 - self.recall) / 100, "right"
            )
        )

    def miss_chances(self, depth: int) -> np.ndarray:
        """Return the probability that one run of the given depth misses a pair matching on 0, 1, ... samples."""
        match_counts = np.arange(SAMPLES + 1)
        branches, p_extra_branch = divmod(1 / self.threshold, 1)
        p_found = (match_counts >= self.min_agreement()).astype(float)
        for _ in range(depth):
            p_branch_hit = p_found * match_counts / SAMPLES
            p_found = 1 - (1 - p_branch_hit) ** branches * (
                1 - p_extra_branch * p_branch_hit
            )
        return 1 - p_found

    def runs_needed(self, miss_probs: np.ndarray, depth: int) -> int:
        """Return the number of runs left. Shuffle and in-task splits each get half of the false-negative budget."""
        miss_budget = (1 - self.recall) / 2
        run_miss_probs = self.miss_chances(depth)
        if miss_probs[run_miss_probs == 1].sum() >= miss_budget:
            raise ValueError(
                f"{SAMPLES} samples cannot give this recall at so low a threshold"
            )
        return next(
            runs for runs in count() if miss_probs @ run_miss_probs**runs <= miss_budget
        )


def candidate_links(
    sets: DataFrame, search: ChosenPath, scratch: ScratchSpace
) -> DataFrame:
    """Return edges (node, other) connecting all candidate pairs in materialized sets (node, samples, sketch, bits)."""
    task_buckets, dense_edges = [], []
    miss_probs = search.agreement_chances()
    runs_done = 0
    depth = _PLANNED_DEPTH
    while runs := search.runs_needed(miss_probs, depth):
        frontier = sets.withColumn(
            "paths",
            F.sequence(F.lit(runs_done).cast("long"), F.lit(runs_done + runs - 1)),
        )
        depth = _split_until_fit(frontier, search, scratch, task_buckets, dense_edges)
        miss_probs = miss_probs * search.miss_chances(depth) ** runs
        runs_done = runs_done + runs
    return reduce(
        DataFrame.union,
        dense_edges,
        _search_buckets(reduce(DataFrame.union, task_buckets), sets, search),
    )


def _split_until_fit(
    frontier: DataFrame,
    search: ChosenPath,
    scratch: ScratchSpace,
    task_buckets: list[DataFrame],
    dense_edges: list[DataFrame],
) -> int:
    """Split buckets until each fits in a task or is dense, and return the depth reached.

    Results are appended to ``task_buckets`` and ``dense_edges`` in place.
    """
    for depth in count(1):
        members = _split_buckets(frontier, search.threshold)
        buckets = (
            members.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        )
        bucketed = scratch.store(
            balanced_join(members, scratch.store(buckets), ["path"], right_unique=True)
        )
        task_buckets.append(
            bucketed.where(F.col("size") <= search.task_size).select("node", "path")
        )
        oversized = bucketed.where(F.col("size") > search.task_size)
        if oversized.isEmpty():
            return depth
        is_dense = F.expr(_MEAN_SIMILARITY) >= search.min_agreement() / SAMPLES
        bucket_hubs = scratch.store(
            oversized.groupBy("path").agg(F.when(is_dense, F.min("node")).alias("hub"))
        )
        with_hubs = balanced_join(oversized, bucket_hubs, ["path"], right_unique=True)
        dense_edges.append(with_hubs.where("hub IS NOT NULL").select("node", "hub"))
        if bucket_hubs.where("hub IS NULL").isEmpty():
            return depth
        pending_paths = (
            with_hubs.where("hub IS NULL")
            .groupBy("node")
            .agg(F.collect_list("path").alias("paths"))
        )
        frontier = scratch.store(
            frontier.select("node", "samples", "bits").join(pending_paths, "node")
        )


def _split_buckets(frontier: DataFrame, threshold: float) -> DataFrame:
    branches = F.floor(1 / threshold + F.pmod(F.xxhash64("path"), 1 << 20) / (1 << 20))
    paths = frontier.select("node", "samples", "bits", F.explode("paths").alias("path"))
    paths = paths.withColumn("branch", F.explode(F.sequence(F.lit(1), branches)))
    branch_hash = F.xxhash64("path", "branch")
    token = F.substring(
        "samples", F.pmod(branch_hash, SAMPLES) * SAMPLE_BYTES + 1, SAMPLE_BYTES
    )
    return paths.select("node", "bits", F.xxhash64(branch_hash, token).alias("path"))


def _search_buckets(
    members: DataFrame, sets: DataFrame, search: ChosenPath
) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_STEP
            ):
                yield _link_buckets(batch[row_slice], search)

    with_sketches = members.join(sets.select("node", "sketch"), "node").repartition(
        "path"
    )
    buckets = with_sketches.groupBy("path").agg(
        F.collect_list(F.struct("node", "sketch")).alias("members")
    )
    return buckets.mapInArrow(link_partition, "node long, other long")


def _link_buckets(buckets: pa.RecordBatch, search: ChosenPath) -> pa.RecordBatch:
    members = buckets["members"].flatten()
    sizes = buckets["members"].value_lengths().to_numpy()
    nodes = members.field("node").to_numpy()
    sketches = flat_bytes(members.field("sketch"))[0].reshape(-1, SAMPLES)
    edges, large_buckets = _brute_force(sketches, np.arange(len(nodes)), sizes, search)
    paths = buckets["path"].to_numpy().view(np.uint64)[sizes > search.bucket_size]
    for indices, path in zip(large_buckets, paths, strict=True):
        edges.append(
            (
                indices,
                indices[
                    _search_in_task(
                        sketches[indices], search, np.random.default_rng(path)
                    )
                ],
            )
        )
    roots = local_roots(nodes, *map(np.concatenate, zip(*edges, strict=True)))
    return pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def _search_in_task(
    sketches: np.ndarray, search: ChosenPath, rng: np.random.Generator
) -> np.ndarray:
    """Search one bucket until the target recall is met, and return the smallest index in each sketch's component."""
    all_indices = roots = np.arange(len(sketches))
    miss_probs = search.agreement_chances()
    max_depth = 0
    while search.runs_needed(miss_probs, max_depth) and roots.any():
        edges = [(all_indices, roots)]
        stack = [(all_indices, 0)]
        max_depth = 0
        while stack:
            indices, depth = stack.pop()
            if (
                np.mean((2 * (sketches[indices] & 1).mean(axis=0) - 1) ** 2)
                >= search.min_agreement() / SAMPLES
            ):
                edges.append((indices, np.full_like(indices, indices[0])))
                continue
            max_depth = max(max_depth, depth + 1)
            for sample in rng.integers(
                SAMPLES, size=int(1 / search.threshold + rng.random())
            ):
                tokens = sketches[indices, sample]
                new_edges, oversized = _brute_force(
                    sketches, indices[tokens.argsort()], np.bincount(tokens), search
                )
                edges += new_edges
                stack += [(bucket, depth + 1) for bucket in oversized]
        roots = local_roots(all_indices, *map(np.concatenate, zip(*edges, strict=True)))
        miss_probs = miss_probs * search.miss_chances(max_depth)
    return roots


def _brute_force(
    sketches: np.ndarray, indices: np.ndarray, sizes: np.ndarray, search: ChosenPath
) -> tuple[list[Links], list[np.ndarray]]:
    """Return the edges between similar sketches in each small bucket, and the large buckets unchanged.

    Buckets are consecutive slices of ``indices`` with the given ``sizes``.
    """
    bounds = sizes_to_offsets(sizes)
    is_small = sizes <= search.bucket_size
    min_agreement = search.min_agreement()
    ends = np.repeat(bounds[1:], sizes)
    rows = np.flatnonzero(np.repeat(is_small, sizes))
    edges = []
    for offset in range(1, sizes[is_small].max(initial=0)):
        rows = rows[rows + offset < ends[rows]]
        left = indices[rows]
        right = indices[rows + offset]
        is_similar = (sketches[left] == sketches[right]).sum(
            axis=1, dtype=np.uint8
        ) >= min_agreement
        edges.append((left[is_similar], right[is_similar]))
    return edges, [
        indices[bounds[i] : bounds[i + 1]] for i in np.flatnonzero(~is_small)
    ]
