"""Test shard distribution, rebalancing and slot assignment for the weighted hash tree."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tillcast.llm.ranking import with_rank_per_key
from tillcast.llm.sharding import (
    Branch,
    Shard,
    assign_shards,
    build_balanced_layout,
    shard_for_id,
    write_shards,
)

NUM_IDS = 40_000


def count_shard_assignments(spark, *layouts):
    """Count the IDs assigned to each combination of shards across the given layouts."""
    shard_cols = [
        shard_for_id(F.col("id"), layout).alias(f"shard_{index}")
        for index, layout in enumerate(layouts)
    ]
    return Counter(
        {
            tuple(row[:-1]): row[-1]
            for row in spark.range(NUM_IDS).groupBy(*shard_cols).count().collect()
        }
    )


def make_shard_tree(rack_weight):
    racks = [
        Branch("a", [Shard(0), Shard(1, 3)], rack_weight),
        Branch("b", [Shard(2)]),
        Branch("c", [Shard(3)]),
    ]
    return Branch(
        "root",
        [
            Branch("east", racks, 3),
            Branch("west", [Branch("d", [Shard(4), Shard(5, 0)])]),
        ],
    )


def test_distribution_matches_weights_and_ids_move_only_to_upweighted_subtree(spark):
    moves = count_shard_assignments(spark, make_shard_tree(1), make_shard_tree(2))
    initial_counts = Counter(shard for shard, _ in moves.elements())
    expected_shares = {0: 1 / 16, 1: 3 / 16, 2: 1 / 4, 3: 1 / 4, 4: 1 / 4}
    assert {
        shard: count / NUM_IDS for shard, count in initial_counts.items()
    } == pytest.approx(expected_shares, abs=0.01)
    assert {move for move in moves if move[0] != move[1]} == {
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
    }


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_adding_shard_moves_documents_only_to_new_shard(spark, shards):
    moves = count_shard_assignments(
        spark, build_balanced_layout(shards), build_balanced_layout(shards + 1)
    )
    assert {before for before, _ in moves} == set(range(shards))
    assert {after for before, after in moves if before != after} == {shards}


def test_rejects_branch_without_positive_weight_children(spark):
    with pytest.raises(ValueError, match="empty has no child"):
        shard_for_id(F.lit(1), Branch("root", [Branch("empty", [Shard(0, 0)])]))


def test_preserves_columns_and_assigns_unique_slots(spark):
    rows = [*EDGE_CASE_ROWS, *((doc_id, "") for doc_id in range(300))]
    actual = assign_shards(documents(spark, rows), build_balanced_layout(4)).collect()
    assert Counter((row.doc_id, row.text, row.key) for row in actual) == Counter(
        (*row, "other") for row in rows
    )
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_skewed_key_ranks_are_contiguous_and_independent_of_partitioning(spark):
    skewed_df = spark.range(20_000).selectExpr("if(id < 10, id, 10) AS key", "id")
    first_df, second_df = (
        with_rank_per_key(skewed_df.repartition(n), {10: 19_990}, ["id"], F.lit(0))
        for n in (2, 5)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert collect_sorted_rows(first_df.filter("key = 10"), "rank") == [
        (rank,) for rank in range(19_990)
    ]


def test_output_is_partitioned_by_shard(spark, odd, out):
    write_shards(odd, build_balanced_layout(4), out)
    written_df = spark.read.parquet(out)
    assert written_df.filter(
        F.col("shard") == shard_for_id(F.col("doc_id"), build_balanced_layout(4))
    ).count() == len(EDGE_CASE_ROWS)


def reference_shard(doc_id, node):
    def compute_hash_score(child):
        hashed = xxh64_intdigest(child.name.encode(), 42)
        hashed = (
            hashed
            if doc_id is None
            else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), hashed)
        )
        return (
            -math.log(((hashed >> 11) + 1) / 2**53) / child.weight
            if child.weight
            else math.inf
        )

    return (
        node.number
        if isinstance(node, Shard)
        else reference_shard(doc_id, min(node.children, key=compute_hash_score))
    )


def test_shards_match_reference_and_ties_resolve_to_first_child(spark):
    ids = [None, -(2**63), 2**63 - 1, *range(-50, 500)]
    layouts = (
        build_balanced_layout(40),
        make_shard_tree(3.0),
        Branch("root", [Branch("twin", [Shard(7)]), Branch("twin", [Shard(2)])]),
    )
    actual_df = spark.createDataFrame(zip(ids), "id long").select(
        "id", *(shard_for_id(F.col("id"), layout) for layout in layouts)
    )
    expected = {
        (doc_id, *(reference_shard(doc_id, layout) for layout in layouts[:2]), 7)
        for doc_id in ids
    }
    assert set(map(tuple, actual_df.collect())) == expected
