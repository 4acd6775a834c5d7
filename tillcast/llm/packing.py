"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

The plan depends only on the number of pieces of each length, so its cost scales with sequence capacity rather than
corpus size (Krell et al., "Efficient sequence packing without cross-contamination", 2021).

Null and empty texts become a piece with only the end token, and long texts are split, never truncated. Every row is
processed, even with a null or duplicate id. Other document columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray, concat_ranges
from tillcast.llm.corpus import Columns, map_chunks, select_hashed_texts
from tillcast.llm.encoding import Encoder
from tillcast.llm.ranking import with_rank_per_key
from tillcast.llm.workspace import write_scratch_table
from tillcast.session import fits_broadcast


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in [`first_rank`, `end_rank`).

    The pieces fill consecutive sequences from `first_sequence`, with `per_sequence` in each, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int
) -> DataFrame:
    """Tokenize documents and split those longer than `capacity` into pieces of that length plus a remainder.

    Each piece has `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`
    (little-endian int32). An empty or null text yields one piece with the encoder's end token, or none if it has none.
    """

    def encode_and_split(chunk: pa.RecordBatch) -> Columns:
        token_ids = encoder.encode(chunk["text"])
        piece_counts = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(token_ids.size), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        pieces = RaggedArray(
            token_ids.values,
            np.append(
                token_ids.offsets[doc_indices] + piece_indices * capacity,
                len(token_ids.values),
            ),
        )
        return {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * capacity,
            "length": pieces.lengths,
            "ids": pieces.to_binary(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        select_hashed_texts(documents).select("doc_id", "text"),
        encode_and_split,
        schema,
    )


def plan_slots(length_counts: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing from a length histogram, without iterating over individual pieces.

    Identically filled sequences form a group with consecutive ids, which is assigned its pieces in a single step.
    """
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free tokens, first sequence, sequence count), sorted fullest first
    plan, next_sequence = [], 0
    for length in sorted(length_counts, reverse=True):
        num_placed = 0
        while remaining := length_counts[length] - num_placed:
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                free_tokens, first_sequence, num_sequences = groups.pop(best_fit)
            else:
                free_tokens = capacity
                first_sequence = next_sequence
                num_sequences = max(1, remaining // (capacity // length))
                next_sequence += num_sequences
            per_sequence = min(free_tokens // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    num_placed,
                    num_placed + num_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            num_placed += num_filled * per_sequence
            insort(
                groups,
                (free_tokens - per_sequence * length, first_sequence, num_filled),
            )
            if num_filled < num_sequences:
                insort(
                    groups,
                    (
                        free_tokens,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling every sequence contiguously from offset 0.

    `pieces` must have `doc_id`, `piece` and `length`; other columns are passed through, so drop unneeded ones first.
    Pieces of equal length are assigned slots by a rank based only on their content, and duplicate rows each get a slot.
    """
    spark = pieces.sparkSession
    keyed_pieces = write_scratch_table(
        pieces.select(F.col("length").alias("key"), F.struct("*").alias("row")),
        "pieces",
    )
    length_counts = dict(
        keyed_pieces.groupBy(F.least("key", F.lit(capacity + 1))).count().collect()
    )
    plan = np.array(plan_slots(length_counts, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots = spark.createDataFrame(pa.table(dict(zip(SlotRange._fields, plan.T))))
    ranked = with_rank_per_key(
        keyed_pieces, length_counts, ["row.doc_id", "row.piece"], F.xxhash64("row")
    )
    join_condition = F.expr("key = length AND rank >= first_rank AND rank < end_rank")
    assignments = ranked.join(
        F.broadcast(slots) if fits_broadcast(len(plan)) else slots, join_condition
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) div per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assignments.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, with the pieces' start `offsets` for masking attention between them."""
    sorted_pieces = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sorted_pieces.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )
