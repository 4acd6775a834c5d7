"""Test balanced parentheses and the prefix trie against reference implementations. All chat turns are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tests.llm.tries import NODE_COLUMNS, reference_trie
from tillcast.llm.parentheses import BalancedParentheses
from tillcast.llm.prefix_trie import build_prefix_trie, build_node_report
from tillcast.sources.storage import create_local_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
CONFLICTING_COLUMNS = "depth step size chunk members spine left".split()


def make_turns_df(spark, rows):
    return (
        create_local_df(spark, rows, TURNS_SCHEMA)
        .repartition(3)
        .withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})
    )


@pytest.mark.parametrize(
    ("size", "descent"),
    [(1, 0), (32, 1), (33, 0), (700, 0.5), (5000, 0.9), (4096, 0.999)],
)
def test_subtrees_and_leaves_match_stack_based_reference(size, descent):
    rng, depths = random.Random(size), [0]
    for _ in range(size - 1):
        depths.append(
            depths[-1] + 1
            if rng.random() < descent
            else rng.randint(1, max(depths[-1], 1))
        )
    bits = BalancedParentheses.of_depths(np.array(depths))
    tree = BalancedParentheses(bits)
    stack = []
    close_by_open = {}
    for position, is_open in enumerate(bits):
        if is_open:
            stack.append(position)
        else:
            close_by_open[stack.pop()] = position
    assert dict(zip(tree.opens, tree.find_close(tree.opens))) == close_by_open
    assert (tree.depth(tree.opens).tolist(), tree.height) == (depths, max(depths))
    assert tree.leaves.before(np.array([len(bits) - 1])) == sum(
        close_pos == open_pos + 1 for open_pos, close_pos in close_by_open.items()
    )


@pytest.mark.parametrize("shard_turns", [1, 300, 100_000])
def test_nodes_match_reference_for_any_shard_size(spark, shard_turns):
    rng = random.Random(2)
    sample_turns = [
        ("user", "hi"),
        ("use", "rhi"),
        ("assistant", "hi"),
        ("user", "né 😀"),
        ("", ""),
    ]
    paths = [
        rng.choices(sample_turns, [6, 1, 2, 1, 1], k=rng.randrange(7))
        for _ in range(200)
    ]
    long_path = [("user", "x" * 100_000), *rng.choices(sample_turns, k=150)]
    paths += [*[sample_turns[:3]] * 100, long_path, long_path[:120], long_path]
    conversations = dict(zip(rng.sample(range(-50, 1000), len(paths)), paths))
    rows = [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = create_local_df(spark, zip(conversations), "conv_id long")
    trie = build_prefix_trie(make_turns_df(spark, rows), ids_df, shard_turns)
    assert collect_sorted_rows(
        build_node_report(trie), *NODE_COLUMNS
    ) == reference_trie(conversations)


def test_nulls_become_empty_and_sort_first_and_duplicate_turns_are_kept(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, None, None, None),
        (2, 5, "", ""),
        *[(2, 6, "user", "a")] * 2,
        (None, 0, "x", "y"),
    ]
    expected = {
        1: [("", ""), ("user", "a")],
        2: [("", ""), ("user", "a"), ("user", "a")],
    }
    assert collect_sorted_rows(
        build_node_report(build_prefix_trie(make_turns_df(spark, rows))), *NODE_COLUMNS
    ) == reference_trie(expected)


def test_tied_turns_sort_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert collect_sorted_rows(
        build_prefix_trie(make_turns_df(spark, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_produces_no_nodes(spark):
    assert (
        collect_sorted_rows(
            build_node_report(build_prefix_trie(make_turns_df(spark, []))),
            *NODE_COLUMNS,
        )
        == []
    )
