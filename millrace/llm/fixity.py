"""Audit the fixity of two web archive replicas using Merkle trees.

The leaves of an archive's tree are the hashes of its raw records. Level 1 has one node for each byte range in
which a record starts, and each higher level groups ``fan_out`` ranges of the level below, up to the root.
Range boundaries are fixed, so the trees of two replicas have the same shape wherever their bytes match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.warc import iter_archives, split_records
from millrace.scratch import ScratchSpace

_LARGEST_ARCHIVE = 1 << 31
_NODES = pa.schema(
    {
        "archive": pa.string(),
        "level": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "record_id": pa.string(),
        "url": pa.string(),
    }
)


class Node(NamedTuple):
    """A tree node: a record at level 0, otherwise a byte range from ``offset``. ``length`` sums its records' sizes."""

    level: int
    offset: int
    length: int
    digest: bytes
    record_id: str | None = None
    url: str | None = None


@dataclass(frozen=True)
class TreeShape:
    """The range size and fan-out of a Merkle tree. Trees can be compared only if they have the same shape."""

    range_bytes: int = 1 << 16
    fan_out: int = 32

    def __post_init__(self) -> None:
        if self.range_bytes < 1 or self.fan_out < 2:
            raise ValueError(
                "a range needs at least one byte, and a node at least two branches"
            )

    @property
    def root_level(self) -> int:
        """The lowest level at which a single range covers the largest supported archive."""
        return next(
            level for level in count(1) if self.width(level) >= _LARGEST_ARCHIVE
        )

    def width(self, level: int) -> int:
        """Return the size in bytes of a range at the given level."""
        return self.range_bytes * self.fan_out ** (level - 1)

    def nodes(self, content: bytes) -> Iterator[Node]:
        """Yield an archive's nodes bottom-up. Corrupt segments also become leaves; empty content yields nothing."""
        layer = []
        for record in split_records(content):
            raw = content[record.offset : record.offset + record.length]
            headers = record.headers
            identifiers = headers.get("warc-record-id"), headers.get("warc-target-uri")
            layer.append(
                Node(
                    0,
                    record.offset,
                    record.length,
                    hashlib.sha256(b"\0" + raw).digest(),
                    *identifiers,
                )
            )
        yield from layer
        for level in range(1, self.root_level + 1):
            layer = list(self._parents(layer, level))
            yield from layer

    def _parents(self, layer: list[Node], level: int) -> Iterator[Node]:
        width = self.width(level)
        for range_idx, children in groupby(layer, lambda node: node.offset // width):
            hasher, length = hashlib.sha256(bytes([level])), 0
            for child in children:
                hasher.update(child.offset.to_bytes(8) + child.digest)
                length += child.length
            yield Node(level, range_idx * width, length, hasher.digest())


def build_merkle_trees(
    archives: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Return the Merkle tree nodes of every archive. Saved as a table, they can replace a replica in later audits."""

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in iter_archives(batches):
            if nodes := list(shape.nodes(content)):
                yield pa.record_batch(
                    [[name] * len(nodes), *map(list, zip(*nodes, strict=True))],
                    schema=_NODES,
                )

    named_archives = archives.select(
        F.coalesce("archive", F.lit("")).alias("archive"), "content"
    )
    return named_archives.mapInArrow(build_nodes, from_arrow_schema(_NODES))


def audit(
    primary: DataFrame, replica: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Compare the :func:`build_merkle_trees` output of two replicas, descending only into subtrees that differ.

    Returns archive, status, offset and length in the primary, replica_offset, replica_length, record_id and url.
    An archive with matching roots produces one ``intact`` row. Otherwise each mismatched record produces a row:
    ``moved`` if its bytes are at another offset, ``altered`` if its offset holds different bytes, else ``missing``
    from the replica or ``unexpected`` in it. Absent or empty archives have no records; duplicate trees count once.
    """
    combined = primary.withColumn("in_primary", F.lit(True)).unionByName(
        replica.withColumn("in_primary", F.lit(False))
    )
    with ScratchSpace(primary.sparkSession) as scratch:
        trees = scratch.store(combined, ["level"])
        nodes = trees.where(F.col("level") == shape.root_level)
        intact = _pair_nodes(nodes, "offset").where(_digests_match())
        for level in range(shape.root_level, 0, -1):
            differing = (
                _pair_nodes(nodes, "offset")
                .where(~_digests_match())
                .selectExpr("archive", "offset AS parent")
            )
            children = trees.where(F.col("level") == level - 1)
            children = children.withColumn(
                "parent", F.col("offset") - F.col("offset") % shape.width(level)
            )
            nodes = children.join(
                scratch.store(differing), ["archive", "parent"], "left_semi"
            )
        return scratch.result(
            _build_audit_report(intact, F.lit("intact")).union(
                _classify_mismatches(nodes)
            )
        )


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    differing = _pair_nodes(leaves, "offset").where(~_digests_match())
    unmatched = differing.select(
        "archive", F.inline(F.array_compact(F.array("ours", "theirs")))
    )
    occurrence = F.row_number().over(
        Window.partitionBy("archive", "digest", "in_primary").orderBy("offset")
    )
    unmatched = unmatched.repartition("archive", "digest").withColumn(
        "turn", occurrence
    )
    is_moved = F.count("*").over(Window.partitionBy("archive", "digest", "turn")) == 2
    pair_key = F.when(is_moved, F.concat_ws(":", F.hex("digest"), "turn")).otherwise(
        F.col("offset").cast("string")
    )
    status = (
        F.when(F.isnull("theirs"), "missing")
        .when(F.isnull("ours"), "unexpected")
        .when(_digests_match(), "moved")
    ).otherwise("altered")
    return _build_audit_report(
        _pair_nodes(unmatched.withColumn("pair", pair_key), "pair"), status
    )


def _pair_nodes(nodes: DataFrame, key: str) -> DataFrame:
    node = F.struct("digest", "offset", "length", "record_id", "url", "in_primary")
    primary_node = F.max(F.when(F.col("in_primary"), node))
    replica_node = F.max(F.when(~F.col("in_primary"), node))
    return nodes.groupBy("archive", key).agg(
        primary_node.alias("ours"), replica_node.alias("theirs")
    )


def _digests_match() -> Column:
    return F.col("ours.digest").eqNullSafe(F.col("theirs.digest"))


def _build_audit_report(pairs: DataFrame, status: Column) -> DataFrame:
    return pairs.withColumn("status", status).selectExpr(
        "archive",
        "status",
        "ours.offset",
        "ours.length",
        "theirs.offset AS replica_offset",
        "theirs.length AS replica_length",
        "coalesce(ours.record_id, theirs.record_id) AS record_id",
        "coalesce(ours.url, theirs.url) AS url",
    )
