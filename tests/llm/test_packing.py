"""Test histogram-based planning against per-piece best-fit decreasing, and that packing round-trips exactly."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tillcast.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    split_into_pieces,
)


def best_fit_decreasing(lengths, capacity):
    """Pack the pieces using best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            used for used in sequence_lengths if used + length <= capacity
        ]:
            sequence_lengths.remove(max(candidates))
        sequence_lengths.append(max(candidates, default=0) + length)
    return sorted(sequence_lengths)


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30), max_size=10))
@settings(deadline=None, database=None)
def test_plan_matches_best_fit_decreasing(length_counts):
    sequence_lengths = Counter()
    assigned_counts = Counter()
    for slots in plan_slots(length_counts, 24):
        assert slots.first_rank == assigned_counts[slots.length]
        for i in range(slots.end_rank - slots.first_rank):
            sequence_index, slot_index = divmod(i, slots.per_sequence)
            assert (
                sequence_lengths[slots.first_sequence + sequence_index]
                == slots.first_offset + slot_index * slots.length
            )
            sequence_lengths[slots.first_sequence + sequence_index] += slots.length
            assigned_counts[slots.length] += 1
    assert assigned_counts == length_counts
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(
        Counter(length_counts).elements(), 24
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_slots({length: 10**10 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        plan_slots({9: 1}, 8)


def test_packed_sequences_contain_all_document_pieces(spark, encoder, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        *((i, generate_prose(i % 40, i % 40 * 9)) for i in range(150)),
    ]
    expected = Counter(
        (doc_id, start // 512, start, tuple(ids[start : start + 512]))
        for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 512)
    )
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), encoder, 512), 512
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert expected == Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            tuple(sequences[row.sequence_id][row.offset : row.offset + row.length]),
        )
        for row in packed_df.collect()
    )
    assert sorted(map(len, sequences.values())) == best_fit_decreasing(
        [len(p[3]) for p in expected.elements()], 512
    )
