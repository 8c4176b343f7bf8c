"""Best-fit packing of documents into training sequences, planned on a histogram of lengths.

Pieces of equal length are interchangeable, as are sequences with equal free space. Best-fit decreasing
therefore runs on counts, at a cost that depends only on the capacity. Each piece is then assigned to a planned
slot by its rank among pieces of the same length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.names import quoted
from millrace.llm.batches import binary_array, sizes_to_offsets, chunks, concat_ranges
from millrace.llm.corpus import BATCH_BYTES, small_arrow_batches, select_texts
from millrace.llm.tokens import ID_TYPE, Encoder
from millrace.session import get_shuffle_partitions, stored
from millrace.sources.datasets import create_inline_table

CAPACITY = 2048


class Slots(NamedTuple):
    """Slots in consecutive sequences for pieces of one length with ranks in ``[first_rank, end_rank)``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize, split and pack every document. See :func:`split_into_pieces` and :func:`assign_slots`."""
    with small_arrow_batches(docs.sparkSession):
        return assign_slots(
            split_into_pieces(docs, tokenizer_file, capacity, eos_id), capacity
        )


def split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids (little-endian uint32 bytes). Only a document's first piece may be
    shorter than ``capacity``. A null or empty text yields just ``eos_id``. Rows with null or duplicate ids are kept.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A task has one core, but by default the tokenizer starts a thread per machine core, each with its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json)
        for chunk in chunks(batches, BATCH_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            row = np.repeat(np.arange(len(chunk)), piece_counts)
            piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            end = token_counts[row] - (piece_counts[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            token_bytes = np.insert(ids, offsets[1:], eos_id).view(np.uint8)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": binary_array(
                        token_bytes, sizes_to_offsets(end - start) * ID_TYPE.itemsize
                    ),
                }
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_slots(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of doc_id, piece and a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The pieces are shuffled once. Pieces of
    equal length are salted into buckets (``lane``) and ranked within each, so a common length does not cause skew.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    salt = F.pmod(F.xxhash64("doc_id", "piece"), get_shuffle_partitions(spark))
    salted = stored(
        pieces.select(F.struct("*").alias("row"), "length", salt.alias("lane"))
    )
    buckets = salted.groupBy("length", "lane").count()
    histogram = buckets.groupBy("length").sum("count").limit(capacity + 1).collect()
    slots = plan_best_fit(dict(histogram), capacity)

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    # Key by free space so each task emits its longest pieces first. The Parquet writer estimates page sizes from
    # the first rows, so starting with the shortest would make it buffer thousands of long pieces in a single page.
    free_space = (capacity - F.col("length")).alias("room")
    buckets = buckets.select(
        free_space, "lane", (running_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("room", "lane").orderBy(
        "row.doc_id", "row.piece", F.xxhash64("row")
    )
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    ranked = (
        salted.select("*", free_space)
        .join(buckets, ["room", "lane"])
        .withColumn("rank", rank)
    )
    plan = create_inline_table(
        spark, slots, ", ".join(f"{name} long" for name in Slots._fields)
    )
    assigned = ranked.join(F.broadcast(plan), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        *(f"row.{quoted(name)}" for name in pieces.columns),
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def build_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output to one row per sequence: sequence_id, length, ids, doc_ids, offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing bin packing on a histogram of piece lengths.

    Each length adds at most two groups of equivalent sequences, and filling a group with as many pieces as fit more
    than halves its free space. The plan therefore has O(capacity log capacity) rows, regardless of the piece count.
    """
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    # (free space, first sequence id, sequence count), sorted ascending. The initial group holds the empty sequences.
    groups = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_id, group_size = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            used = min(group_size, (count - rank) // per_sequence)
            plan.append(
                Slots(
                    length,
                    rank,
                    rank + used * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += used * per_sequence
            if free_space > per_sequence * length:
                insort(groups, (free_space - per_sequence * length, first_id, used))
            if group_size > used:
                insort(groups, (free_space, first_id + used, group_size - used))
    return plan
