"""Corpus conventions and helpers shared by all operators."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sizing import fits_broadcast, ensure_min_parallelism
from millrace.session import session_defaults

BATCH_BYTES = 1 << 20
_ID_FILTER_CELLS = 1 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(text, F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, with enough partitions to use every core."""
    return ensure_min_parallelism(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    Each batch is held both off-heap in the executor and in the Python worker, and neither readily frees that memory.
    """
    return session_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that compare documents with each other.

    Rows with a null id are dropped. Rows sharing an id are treated as versions of one document, and the one with
    the longest text is kept. Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    longest_row = F.max_by(row, F.struct(F.length("text"), "text", F.to_json(row)))
    return docs.groupBy("doc_id").agg(longest_row.alias("row")).select("row.*")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in the materialized ``ids``, using a null-safe anti join.

    If ``ids`` is too large to broadcast, a bounded-size bitset of the ids is used as a prefilter. Only rows whose
    bit is set go through the exact join, which avoids shuffling the remaining texts.
    """
    id_matches = docs["doc_id"].eqNullSafe(ids["doc_id"])
    if fits_broadcast(ids):
        return docs.join(F.broadcast(ids), id_matches, "left_anti")
    cell, mask = _bitset_position(ids["doc_id"])
    bitset = F.broadcast(
        ids.groupBy(cell.alias("cell")).agg(F.bit_or(mask).alias("bits"))
    )
    cell, mask = _bitset_position(docs["doc_id"])
    in_bitset = (cell == bitset["cell"]) & (bitset["bits"].bitwiseAND(mask) != 0)
    candidates = docs.join(bitset, in_bitset, "left_semi")
    return docs.join(bitset, in_bitset, "left_anti").union(
        candidates.join(ids, id_matches, "left_anti")
    )


def _bitset_position(doc_id: Column) -> tuple[Column, Column]:
    """Return the index of the 64-bit cell that an id hashes to, and its bit mask within that cell."""
    id_hash = F.xxhash64(doc_id.cast("long"))
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(id_hash, 58).cast("int"),
    )
    return F.pmod(id_hash, _ID_FILTER_CELLS), mask
