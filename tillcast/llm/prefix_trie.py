"""Build a trie of conversation prefixes to measure the savings from prefix caching or prefix-shared training.

A node is a distinct prefix of turns, and its members are the conversations with that prefix. Sorting conversations by
their turn digests puts them in depth-first order. They are then split into shards of bounded size, even in the middle
of a common prefix or a group of duplicates. Each shard is a separate trie encoded as balanced parentheses. Two shards
can only share nodes on their boundary path (the *spine*), so only those nodes need merging and all others are final.

Null roles and texts are treated as empty, and long texts are not truncated. Turns are ordered by `turn`, nulls first,
with ties broken by digest. Duplicate rows count as repeated turns. Rows with a null `conv_id` and extra columns are
ignored. Empty input produces no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby, islice, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tillcast.llm.corpus import Columns, map_batches, map_chunks
from tillcast.llm.parentheses import BalancedParentheses
from tillcast.llm.workspace import write_scratch_table, workspace
from tillcast.session import prepare_lookup

# Approximate number of turns per shard. A single longer conversation is not split.
SHARD_TURNS = 200_000

# Each turn is encoded as a step: a digest of its role and text, plus the text's size in UTF-8 bytes.
_STEP_DTYPE = np.dtype([("digest", "V16"), ("size", ">u4")])
# `ends` counts the conversations that end at each node, and `members` lists their ids in node order.
_SHARD_SCHEMA = """chunk long, parentheses binary, sizes array<long>, ends array<long>, members array<long>,
    first_path binary, last_path binary"""
# `spine` is the merge key of a node shared with other shards; `parent_spine` is the same key for its parent.
_SUM_COLUMNS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens"]
_PARTIAL_NODE_SCHEMA = f"""conv_id long, depth long, parent_conv_id long, size long, {" long, ".join(_SUM_COLUMNS)} long,
    members array<long>, spine binary, parent_spine binary"""


class PrefixTrie(NamedTuple):
    """A trie of conversation prefixes. Each node is keyed by its smallest member `conv_id` and its `depth`.

    Attributes:
        nodes: One row per node, with `parent_conv_id` (null for the root), `size` (UTF-8 bytes of its last text),
            `n_convs` (member count), `n_ends` (members ending at the node) and `n_children`. `n_leaves` and
            `saved_tokens` are subtree totals, the latter being the sum of (`n_convs` - 1) * `size`.
        endings: The `members` that end at each node, in ascending order. A large group of duplicates spans several
            rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from rows with `conv_id`, `turn`, `role` and `text`.

    Args:
        conversations: Additional `conv_id`s to include. Those without turns belong only to the root.
        shard_turns: Target turns per shard. Bounds task memory and doesn't affect the result.
    """
    with workspace(turns.sparkSession, "prefix-trie") as work:
        paths = work.store(_build_paths(turns, conversations), "paths")
        sorted_paths = paths.repartitionByRange("text", "conv_id").sortWithinPartitions(
            "text", "conv_id"
        )
        shards = work.store(
            map_chunks(
                sorted_paths,
                _encode_trie_shard,
                _SHARD_SCHEMA,
                shard_turns * _STEP_DTYPE.itemsize,
            ),
            "shards",
        )
        partial_nodes = write_scratch_table(
            map_batches(_with_boundary_paths(shards), _decode, _PARTIAL_NODE_SCHEMA),
            "trie",
        )

    min_aggs = (
        F.min(name).alias(name) for name in ("conv_id", "depth", "size", "parent_spine")
    )
    spine_nodes = (
        partial_nodes.filter("spine IS NOT NULL")
        .groupBy("spine")
        .agg(*min_aggs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    )
    spine_nodes = write_scratch_table(spine_nodes, "spines")
    conv_id_lookup = prepare_lookup(
        spine_nodes.select(
            F.col("spine").alias("merged"), F.col("conv_id").alias("smallest")
        )
    )

    def resolve_conv_id(df: DataFrame, spine_col: str, conv_id_col: str) -> DataFrame:
        joined = df.join(conv_id_lookup, F.col(spine_col) == F.col("merged"), "left")
        return joined.withColumn(conv_id_col, F.coalesce("smallest", conv_id_col))

    nodes = partial_nodes.filter("spine IS NULL").unionByName(
        spine_nodes, allowMissingColumns=True
    )
    return PrefixTrie(
        resolve_conv_id(nodes, "parent_spine", "parent_conv_id").select(
            "conv_id", "depth", "parent_conv_id", "size", *_SUM_COLUMNS
        ),
        resolve_conv_id(partial_nodes.filter("n_ends > 0"), "spine", "conv_id").select(
            "conv_id", "depth", "members"
        ),
    )


def build_node_report(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the ascending, comma-separated decimal ids that end at each."""
    node_key = ["conv_id", "depth"]
    runs = trie.endings.select(
        *node_key,
        F.get("members", 0).alias("first"),
        F.array_join("members", ",").alias("listed"),
    )
    sorted_runs = (
        runs.repartition(*node_key)
        .sortWithinPartitions(*node_key, "first")
        .drop("first")
    )
    digests = sorted_runs.mapInArrow(
        _digest_runs, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, node_key, "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Concatenate the steps of each `conv_id` into a binary `text` column. Raw turn text is never shuffled."""
    role, text = (
        F.coalesce(turns[name].cast("string"), F.lit("")).cast("binary")
        for name in ("role", "text")
    )
    role_size, text_size = (
        F.unhex(F.lpad(F.hex(F.octet_length(value)), 8, "0")) for value in (role, text)
    )
    digest = F.unhex(F.substring(F.sha2(F.concat(role_size, role, text), 256), 1, 32))
    step = F.struct(
        turns["turn"].alias("turn"), F.concat(digest, text_size).alias("step")
    )
    steps = turns.select(turns["conv_id"].cast("long"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(F.col("conv_id").cast("long")),
            allowMissingColumns=True,
        )
    path = F.expr(
        "unhex(array_join(transform(sort_array(collect_list(step)), turn -> hex(turn.step)), ''))"
    )
    return (
        steps.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("text"))
    )


def _encode_trie_shard(chunk: pa.RecordBatch) -> Columns:
    """Encode sorted paths as a trie. Each adds a node per step after its longest common prefix with the previous path."""
    paths = RaggedArray.from_binary(chunk["text"], _STEP_DTYPE)
    starts = paths.offsets[:-1]
    lengths = paths.lengths
    lcp_lengths = np.concatenate([[0], np.minimum(lengths[:-1], lengths[1:])])
    path_indices = np.repeat(np.arange(paths.size), lcp_lengths)
    positions = concat_ranges(np.zeros_like(lcp_lengths), lcp_lengths)
    is_mismatch = (
        paths.values[starts[path_indices] + positions]
        != paths.values[starts[path_indices - 1] + positions]
    )
    np.minimum.at(lcp_lengths, path_indices[is_mismatch], positions[is_mismatch])
    new_node_counts = lengths - lcp_lengths
    depths = np.concatenate([[0], concat_ranges(lcp_lengths + 1, new_node_counts)])
    return {
        "parentheses": [np.packbits(BalancedParentheses.of_depths(depths)).tobytes()],
        "sizes": [
            np.concatenate(
                [
                    [0],
                    paths.values["size"][
                        concat_ranges(starts + lcp_lengths, new_node_counts)
                    ],
                ]
            )
        ],
        "ends": [np.bincount(np.cumsum(new_node_counts), minlength=len(depths))],
        "members": [chunk["conv_id"].to_numpy()],
        "first_path": [paths.at(0).tobytes()],
        "last_path": [paths.at(paths.size - 1).tobytes()],
    }


def _with_boundary_paths(shards: DataFrame) -> DataFrame:
    """Add the previous shard's last path as `path_before` and the next shard's first path as `path_after`.

    Only shard ids go through the single-partition window.
    """
    window = Window.orderBy("chunk")
    neighbours = shards.select(
        "chunk",
        F.lag("chunk").over(window).alias("left"),
        F.lead("chunk").over(window).alias("right"),
    )
    previous_paths = shards.selectExpr("chunk AS left", "last_path AS path_before")
    next_paths = shards.selectExpr("chunk AS right", "first_path AS path_after")
    return shards.join(
        neighbours.join(previous_paths, "left", "left").join(
            next_paths, "right", "left"
        ),
        "chunk",
        "left",
    )


def _decode(shards: pa.RecordBatch) -> Iterator[Columns]:
    return (
        _compute_partial_nodes(shards.slice(row, 1)) for row in range(shards.num_rows)
    )


def _compute_partial_nodes(shard: pa.RecordBatch) -> Columns:
    """Compute partial aggregates for the nodes of one shard.

    A node is *continued* if it also appears in the previous shard, which has already counted it as a child and excluded
    its first member from the savings. If that shard's last path ends at a continued node, it has also already counted
    one of this shard's leaves.
    """
    sizes, end_counts, members = (
        shard[name].flatten().to_numpy() for name in ("sizes", "ends", "members")
    )
    bits = np.unpackbits(
        RaggedArray.from_binary(shard["parentheses"]).values, count=2 * len(sizes)
    ).astype(bool)
    tree = BalancedParentheses(bits)
    nodes = np.arange(len(sizes))
    closes = tree.find_close(tree.opens)
    depths = tree.depth(tree.opens)
    subtree_ends = tree.nodes.before(closes)
    parents = _find_parents(depths)

    def sum_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_ends] - prefix_sums[nodes]

    paths = {
        name: shard[name][0].as_py()
        for name in ("path_before", "first_path", "last_path", "path_after")
    }
    left_keys = _shared_prefix_keys(paths["first_path"], paths["path_before"])
    right_keys = _shared_prefix_keys(paths["last_path"], paths["path_after"])
    spine_keys = np.full(len(nodes), None)
    (
        spine_keys[: len(left_keys)],
        spine_keys[np.flatnonzero(subtree_ends == len(nodes))[: len(right_keys)]],
    ) = (left_keys, right_keys)
    is_continued = nodes < len(left_keys)
    shares_leaf = bool(left_keys) and (
        len(left_keys) - 1
    ) * _STEP_DTYPE.itemsize == len(paths["path_before"])

    n_convs = sum_subtrees(end_counts)
    member_offsets = lengths_to_offsets(end_counts)
    min_conv_ids = _range_minima(
        members, member_offsets[nodes], member_offsets[subtree_ends]
    )
    return {
        "conv_id": min_conv_ids,
        "depth": depths,
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=depths == 0),
        "size": sizes,
        "n_convs": n_convs,
        "n_ends": end_counts,
        "n_children": np.bincount(
            parents[~is_continued & (depths > 0)], minlength=len(nodes)
        ),
        "n_leaves": tree.leaves.before(closes)
        - tree.leaves.before(tree.opens)
        - (is_continued & shares_leaf),
        "saved_tokens": sum_subtrees((n_convs - ~is_continued) * sizes),
        "members": RaggedArray(members, member_offsets).to_arrays(),
        "spine": pa.array(spine_keys, pa.binary()),
        "parent_spine": pa.array(spine_keys[parents], pa.binary(), mask=depths == 0),
    }


def _find_parents(depths: np.ndarray) -> np.ndarray:
    """Return each node's parent index: the closest preceding node one level up. The root is its own parent."""
    keys = depths * len(depths) + np.arange(len(depths))
    sorted_keys = np.sort(keys)
    return sorted_keys[
        np.maximum(np.searchsorted(sorted_keys, keys - len(depths)) - 1, 0)
    ] % len(depths)


def _shared_prefix_keys(shard_path: bytes, neighbour_path: bytes | None) -> list[bytes]:
    """Return a merge key for each node in the common prefix of two boundary paths, starting at the root."""
    if neighbour_path is None:
        return []
    steps = [
        np.frombuffer(path[: min(len(shard_path), len(neighbour_path))], _STEP_DTYPE)
        for path in (shard_path, neighbour_path)
    ]
    common_prefix = steps[0][: np.argmax(np.append(steps[0] != steps[1], True))]
    return list(
        accumulate(
            common_prefix,
            lambda parent_key, step: hashlib.sha256(
                parent_key + step.tobytes()
            ).digest(),
            initial=b"",
        )
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries by covering each range with two windows of size 2^n, as in a sparse table."""
    minima = np.empty(len(starts), values.dtype)
    width = 1
    while len(values):
        query_indices = np.flatnonzero((ends - starts) // width == 1)
        minima[query_indices] = np.minimum(
            values[starts[query_indices]], values[ends[query_indices] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each node's runs of ids through SHA-256 in order, without buffering. Partial hashes can't be merged."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )

    def hash_node(node_key: tuple[int, int], runs: Iterator[tuple]) -> dict:
        digest = hashlib.sha256(next(runs)[2].encode())
        for *_, ids_csv in runs:
            digest.update(f",{ids_csv}".encode())
        return {
            "conv_id": node_key[0],
            "depth": node_key[1],
            "ends_sha256": digest.hexdigest(),
        }

    node_digests = starmap(hash_node, groupby(rows, lambda row: row[:2]))
    while batch_rows := list(islice(node_digests, 10_000)):
        yield pa.RecordBatch.from_pylist(batch_rows)
