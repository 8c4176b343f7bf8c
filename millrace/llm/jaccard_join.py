"""A self-join of a corpus on the Jaccard similarity of word n-grams.

Documents with identical shingle sets are duplicates, and only the one with the smallest id is searched. The
chosen-path search groups candidates into neighbourhoods, within which the full sets are compared, so every edge
is exact. A large neighbourhood is split into blocks and compared one pair of blocks (a tile) at a time, skipping
pairs within its core of near-identical sets, which are known to match. Tasks emit a count and one edge per
document rather than every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import chunks
from millrace.llm.chosen_path import ChosenPath, candidate_links
from millrace.llm.components import connected_components, local_roots
from millrace.llm.corpus import deduplicate_by_id, text_or_empty, exclude_ids
from millrace.llm.shingles import (
    jaccard_matrix,
    compute_minhash_signatures,
    shingle_sets,
    similarity,
)
from millrace.operators.joins import balanced_join
from millrace.scratch import ScratchSpace

_TILE = ("root", "low", "high")
_ROUNDING = 1e-12


@dataclass(frozen=True)
class Tile:
    """The comparison result for a pair of blocks: its sets, their document counts, and edges as index pairs."""

    nodes: np.ndarray
    copies: np.ndarray
    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray

    def pairs(self) -> dict[str, np.ndarray]:
        """Return one row per edge."""
        src = self.nodes[self.left]
        dst = self.nodes[self.right]
        return {
            "doc_id": np.minimum(src, dst),
            "other_id": np.maximum(src, dst),
            "jaccard": self.jaccard,
        }

    def summary(self) -> dict[str, np.ndarray]:
        """Return one row per matched set, with its component root in this tile and its number of matching documents."""
        endpoints = np.concatenate([self.left, self.right])
        neighbours = np.concatenate([self.right, self.left])
        degrees = np.bincount(
            endpoints, self.copies[neighbours], len(self.nodes)
        ).astype(np.int64)
        roots = local_roots(self.nodes, self.left, self.right)
        return {
            "node": self.nodes[degrees > 0],
            "other": roots[degrees > 0],
            "links": degrees[degrees > 0],
        }


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``words``-grams have a Jaccard similarity of at least ``search.threshold``.

    Words are split on whitespace and compared case-insensitively. A shorter text forms a single n-gram, so null,
    empty and blank texts are duplicates of each other. For null and duplicate ids, see
    :func:`~millrace.llm.corpus.deduplicate_by_id`. A block has about ``block_sets`` sets or ``block_shingles`` n-grams.
    """

    words: int = 5
    search: ChosenPath = ChosenPath()
    block_sets: int = 512
    block_shingles: int = 500_000

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates, returning doc_id, class_id, n_links and copy_of for each document.

        ``n_links`` counts the other documents it is similar to, including duplicates. ``class_id`` is the smallest id
        in its connected component, and ``copy_of`` the smallest id with an identical set; either may be its own id.
        """
        docs = deduplicate_by_id(docs)
        with ScratchSpace(docs.sparkSession) as scratch:
            signatures, sets = self._distinct_sets(docs, scratch)
            members = self._with_cores(
                self._neighbourhoods(docs, sets, scratch), scratch
            )
            tile_edges = self._compare(
                members, scratch, Tile.summary, "node long, other long, links long"
            )
            edges = scratch.store(tile_edges.union(_core_links(members, scratch)))
            set_stats = (
                sets.select("digest", "node", "copies")
                .join(
                    edges.groupBy("node").agg(F.sum("links").alias("links")),
                    "node",
                    "left",
                )
                .join(connected_components(edges, scratch), "node", "left")
                .where("copies > 1 OR links > 0")
            )
            digests = signatures.select("doc_id", "digest")
            return scratch.result(
                balanced_join(
                    digests,
                    scratch.store(set_stats),
                    ["digest"],
                    "left",
                    right_unique=True,
                ).selectExpr(
                    "doc_id",
                    "coalesce(root, node, doc_id) AS class_id",
                    "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
                    "coalesce(node, doc_id) AS copy_of",
                )
            )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, other_id and ``jaccard`` for each pair of similar sets, with doc_id < other_id.

        Each distinct set is represented by its smallest document id.
        """
        docs = deduplicate_by_id(docs)
        with ScratchSpace(docs.sparkSession) as scratch:
            members = self._neighbourhoods(
                docs, self._distinct_sets(docs, scratch)[1], scratch
            )
            schema = "doc_id long, other_id long, jaccard double"
            return scratch.result(self._compare(members, scratch, Tile.pairs, schema))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping the document with the smallest id in each cluster unchanged."""
        docs = deduplicate_by_id(docs)
        duplicate_ids = self.classes(docs).where("doc_id != class_id").select("doc_id")
        return exclude_ids(docs, duplicate_ids)

    def _distinct_sets(
        self, docs: DataFrame, scratch: ScratchSpace
    ) -> tuple[DataFrame, DataFrame]:
        signatures = scratch.store(compute_minhash_signatures(docs, self.words))
        aggs = (
            F.first(name).alias(name)
            for name in ("shingles", "samples", "sketch", "bits")
        )
        sets = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), *aggs
        )
        return signatures, scratch.store(sets)

    def _neighbourhoods(
        self, docs: DataFrame, sets: DataFrame, scratch: ScratchSpace
    ) -> DataFrame:
        """Return node, copies, shingles, text and neighbourhood ``root`` for each set that has a candidate match."""
        components = connected_components(
            candidate_links(sets, self.search, scratch), scratch
        )
        members = components.union(
            components.selectExpr("root AS node", "root").distinct()
        )
        texts = docs.select(
            F.col("doc_id").cast("long").alias("node"), text_or_empty().alias("text")
        )
        members = members.join(sets.select("node", "copies", "shingles"), "node").join(
            texts, "node"
        )
        return scratch.store(members).withColumn("core", F.lit(False))

    def _with_cores(self, members: DataFrame, scratch: ScratchSpace) -> DataFrame:
        """In multi-block neighbourhoods, flag sets within half the maximum Jaccard distance of the root as ``core``."""
        pivot = F.max(F.when(F.col("node") == F.col("root"), F.col("text"))).alias(
            "pivot"
        )
        groups = members.groupBy("root").agg(
            self._blocks_for(F.lit(True)).alias("blocks"), pivot
        )
        pivots = scratch.store(groups.where("blocks > 1").drop("blocks"))
        if pivots.isEmpty():
            return members
        with_pivots = balanced_join(
            members, pivots, ["root"], "left", right_unique=True
        )
        is_core = (
            similarity("text", "pivot", self.words)
            > (1 + self.search.threshold) / 2 + _ROUNDING
        )
        return scratch.store(with_pivots.withColumn("core", is_core).drop("pivot"))

    def _blocks_for(self, condition: Column) -> Column:
        num_sets = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("shingles")))
        return F.least(
            F.ceil(
                F.greatest(
                    num_sets / self.block_sets, num_shingles / self.block_shingles
                )
            ),
            num_sets,
        )

    def _compare(
        self,
        members: DataFrame,
        scratch: ScratchSpace,
        to_columns: Callable[[Tile], dict],
        schema: str,
    ) -> DataFrame:
        """Replicate each set to the tiles of its block and compare the sets in each tile.

        Core blocks are numbered last and are not compared with each other.
        """
        ngram_size = self.words
        threshold = self.search.threshold

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for chunk in chunks(batches) for row in chunk.to_pylist())
            for _, tile_rows in groupby(rows, itemgetter(*_TILE)):
                yield pa.record_batch(
                    to_columns(_build_tile(list(tile_rows), ngram_size, threshold))
                )

        core = F.col("core")
        node_hash = F.xxhash64("node")
        sizes = members.groupBy("root").agg(
            self._blocks_for(~core).alias("rim"), self._blocks_for(core).alias("hub")
        )
        non_default = scratch.store(sizes.where("rim != 1 OR hub != 0"))
        sized = balanced_join(
            members, non_default, ["root"], "left", right_unique=True
        ).fillna({"rim": 1, "hub": 0})
        block = F.when(core, F.col("rim") + F.pmod(node_hash, "hub")).otherwise(
            F.pmod(node_hash, "rim")
        )
        with_blocks = sized.where("rim > 0").withColumn("block", block)
        tiled = with_blocks.selectExpr(
            "*", "explode(sequence(0, IF(core, rim, rim + hub) - 1)) AS met"
        ).selectExpr(
            "root",
            "least(block, met) AS low",
            "greatest(block, met) AS high",
            "block",
            "node",
            "copies",
            "text",
        )
        return (
            tiled.repartition(*_TILE)
            .sortWithinPartitions(*_TILE)
            .mapInArrow(compare_tiles, schema)
        )


def _core_links(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return summary rows for core sets, which match each other by the triangle inequality and need no comparison."""
    core = members.where("core").select("node", "root", "copies")
    totals = scratch.store(core.groupBy("root").agg(F.sum("copies").alias("total")))
    return balanced_join(core, totals, ["root"], right_unique=True).selectExpr(
        "node", "root", "total - copies"
    )


def _build_tile(members: list[dict], ngram_size: int, threshold: float) -> Tile:
    nodes, copies, blocks = (
        np.array([member[name] for member in members])
        for name in ("node", "copies", "block")
    )
    low, high = members[0]["low"], members[0]["high"]
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    jaccard = jaccard_matrix(
        shingle_sets([member["text"] for member in members], ngram_size), left, right
    )
    rows, columns = np.nonzero(
        (np.triu(jaccard, 1) if low == high else jaccard) >= threshold
    )
    return Tile(nodes, copies, left[rows], right[columns], jaccard[rows, columns])
