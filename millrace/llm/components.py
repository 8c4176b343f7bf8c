"""Connected components of an edge list with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import balanced_join
from millrace.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` in the edges (node, other) to its ``root``, the smallest node in its component.

    Each iteration attaches a node to the parent of its smallest neighbour and moves its other edges to the parents
    of their endpoints (Liu and Tarjan, 2019), so long chains converge in few iterations. To handle skew, neighbours
    are aggregated to their minimum rather than collected, and roots with many members are split in the joins.
    """
    oriented = edges.where("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = scratch.store(oriented.distinct())
    while True:
        parents = scratch.store(
            edges.groupBy("node").agg(
                F.min("other").alias("parent"), F.count("*").alias("links")
            )
        )
        grandparents = parents.selectExpr("node AS other", "parent AS others_parent")
        next_hops = balanced_join(
            edges, grandparents, ["other"], "left", right_unique=True
        )
        if (
            parents.where("links > 1").isEmpty()
            and next_hops.where("others_parent IS NOT NULL").isEmpty()
        ):
            return parents.selectExpr("node", "parent AS root")
        with_parents = balanced_join(
            edges, parents.drop("links"), ["node"], right_unique=True
        )
        rewired = balanced_join(
            with_parents, grandparents, ["other"], "left", right_unique=True
        ).selectExpr(
            "if(other = parent, node, parent) AS one",
            "coalesce(others_parent, other) AS two",
        )
        oriented = rewired.where("one != two").selectExpr(
            "greatest(one, two) AS node", "least(one, two) AS other"
        )
        edges = scratch.store(oriented.distinct())


def local_roots(nodes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given edges as pairs of indices into ``nodes``.

    Tasks reduce their edges to these roots before a shuffle, so a clique produces only one row per member.
    """
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    left = inverse[left]
    right = inverse[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return unique_nodes[roots[inverse]]
