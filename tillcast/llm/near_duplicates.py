"""Near-duplicate document clustering using ProbMinHash LSH banding and exact verification.

Two texts are linked if the probability Jaccard similarity of their weighted shingles meets a threshold, and clusters
are the connected components of those links. Texts whose signatures match in a band share a bucket. Buckets are never
capped or expanded into all pairs:

1. Deduplicate exact copies, keeping one representative per text.
2. Merge overlapping buckets into candidate groups, each with a leader that shares buckets with many other texts.
3. Verify every member against its leader. This resolves a group of near duplicates of any size in linear time.
4. Prune members with too much weight in shingles that no other member has, since they cannot link to any of them.
   This eliminates texts that only share a passage or a template, also in linear time.
5. Split the remaining large groups with an exact prefix filter, repeating while it reduces the cost: two linked texts
   must share one of their rarest shingles. This separates pages assembled from boilerplate passages.
6. Compare each remaining group block by block, verifying only pairs that are not already connected.

Null and empty texts form one cluster, and long texts are shingled without truncation. Duplicate rows count as copies,
of which one is kept. The threshold is inclusive. Other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import (
    Columns,
    map_batches,
    map_chunks,
    map_groups,
    select_distinct_documents,
    select_hashed_texts,
    exclude_documents,
)
from tillcast.llm.probminhash import (
    compute_band_keys,
    make_shingle_entries,
    extract_shingles,
    probability_jaccard,
    similarity_upper_bounds,
)
from tillcast.llm.workspace import Workspace, workspace
from tillcast.session import prepare_lookup, materialize, spread

# Floating-point tolerance, so that rounding never drops a pair exactly at the threshold.
_TOLERANCE = 1e-9
# Composite key identifying a distinct text: two independent hashes, 96 bits in total.
_TEXT_KEY = ["text_hash", "text_crc"]
_EXPLODE_SHINGLES_SQL = "inline(arrays_zip(hashes, counts)) AS (hash, occurrences)"
_SHINGLE_WEIGHT_SQL = "1 + ln(occurrences)"


@dataclass(frozen=True)
class MatchingConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        threshold: Minimum similarity for two texts to be linked.
        shingle_words: Number of words per shingle.
        bands, band_registers: Signature dimensions. A pair with similarity s shares no bucket with probability
            (1 - s^band_registers)^bands: by default 6 in 100,000 at 0.8, and 3 in 100 billion at 0.9.
        block_texts: Approximate block size for the final comparison, in texts or thousands of shingles. Bounds task
            memory and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 6
    block_texts: int = 1024


def cluster_near_duplicates(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Assign each document to a cluster, returning `doc_id`, `text_hash`, `class_id`, `class_size` and `kept`.

    `class_id` is the cluster's minimum `doc_id` (nulls last). Exactly one row per cluster is kept, one with that id,
    even among duplicate rows. Texts without words cluster only with exact copies, and null texts with empty ones.
    """

    def compute_sketches(chunk: pa.RecordBatch) -> Columns:
        band_keys = compute_band_keys(
            extract_shingles(chunk["text"], config.shingle_words),
            config.bands,
            config.band_registers,
        )
        return {
            **{name: chunk[name] for name in ("doc_id", *_TEXT_KEY)},
            "buckets": band_keys.to_arrays(),
        }

    hashed_texts = select_hashed_texts(documents).withColumn(
        "text_crc", F.crc32(F.col("text").cast("binary"))
    )
    with workspace(documents.sparkSession, "near-duplicates") as scratch:
        sketches = map_chunks(
            hashed_texts,
            compute_sketches,
            "doc_id long, text_hash long, text_crc long, buckets array<long>",
        )
        nodes = scratch.store(
            sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
        )
        distinct_texts = scratch.store(_deduplicate_texts(nodes), "originals")
        duplicated_texts = prepare_lookup(
            distinct_texts.filter("copies > 1").select(
                *_TEXT_KEY, F.col("node").alias("original")
            )
        )
        exact_links = nodes.join(duplicated_texts, _TEXT_KEY).select("node", "original")

        members = _build_candidate_groups(distinct_texts, scratch)
        shingles = scratch.store(
            _compute_member_shingles(
                hashed_texts, distinct_texts, members, config, scratch
            ),
            "shingles",
        )
        comparisons = scratch.store(
            _compare_with_leaders(members, shingles, config), "compared"
        )
        leader_links = comparisons.filter("linked").select("node", "leader")
        groups = _partition_groups(
            _filter_linkable_members(comparisons, shingles, config, scratch),
            shingles,
            config,
            scratch,
        )
        block_links = _find_block_links(groups, shingles, config)
        components = connected_components(
            exact_links.union(leader_links).union(block_links), scratch
        )
        return materialize(_assign_clusters(nodes, components, scratch))


def drop_near_duplicates(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep one document per cluster, preserving all columns."""
    clusters = cluster_near_duplicates(documents, config).filter("class_size > 1")
    key_stats = clusters.groupBy("doc_id", "text_hash").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(key_stats.filter("NOT kept OR rows > 1"))
    return exclude_documents(documents, duplicate_keys).union(
        select_distinct_documents(documents, duplicate_keys.filter("kept"))
    )


def _deduplicate_texts(nodes: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its minimum `node`, number of `copies` and `buckets`."""
    aggregates = (
        F.min("node").alias("node"),
        F.count("*").alias("copies"),
        F.any_value("buckets").alias("buckets"),
    )
    return nodes.groupBy(_TEXT_KEY).agg(*aggregates)


def _build_candidate_groups(distinct_texts: DataFrame, scratch: Workspace) -> DataFrame:
    """Return (`leader`, `node`) pairs such that any two texts in a bucket are leader and member, or share a leader.

    A text's centrality is the total size of its shared buckets. Each bucket's pivot is its most central text, and the
    bucket's leader is the most central pivot among all buckets that contain that pivot.
    """
    entries = distinct_texts.select("node", F.explode("buckets").alias("bucket"))
    collisions = entries.join(
        spread(entries.groupBy("bucket").count().filter("count > 1")), "bucket"
    )
    nodes = collisions.groupBy("node").agg(
        F.sum("count").alias("centrality"), F.collect_list("bucket").alias("buckets")
    )
    entries = scratch.store(nodes, "centrality").select(
        "node", "centrality", F.explode("buckets").alias("bucket")
    )
    pivots = scratch.store(
        entries.groupBy("bucket").agg(
            F.max(F.struct("centrality", "node")).alias("pivot")
        ),
        "pivots",
    )
    best_pivot = F.max("pivot").over(Window.partitionBy("node"))
    node_pivots = entries.join(prepare_lookup(pivots), "bucket").select(
        "node", F.col("pivot.node").alias("pivot"), best_pivot["node"]
    )
    node_pivots = scratch.store(
        node_pivots.toDF("node", "pivot", "leader").distinct(), "met"
    )
    leaders = prepare_lookup(
        node_pivots.filter("node = pivot").select("pivot", "leader")
    )
    members = node_pivots.drop("leader").join(leaders, "pivot").select("leader", "node")
    return scratch.store(members.filter("leader != node").distinct(), "members")


def _compute_member_shingles(
    hashed_texts: DataFrame,
    distinct_texts: DataFrame,
    members: DataFrame,
    config: MatchingConfig,
    scratch: Workspace,
) -> DataFrame:
    """Recompute shingle `hashes` and `counts` per leader and member `node`, which is cheaper than storing all shingles."""

    def shingle_chunk(chunk: pa.RecordBatch) -> Columns:
        entries, offsets = extract_shingles(chunk["text"], config.shingle_words)
        hashes, counts = (
            RaggedArray(entries[field].copy(), offsets).to_arrays()
            for field in ("hash", "count")
        )
        return {"node": chunk["node"], "hashes": hashes, "counts": counts}

    candidate_nodes = prepare_lookup(
        members.select(F.explode(F.array("leader", "node")).alias("node"))
    )
    candidate_keys = scratch.store(
        distinct_texts.join(candidate_nodes, "node", "semi").select("node", *_TEXT_KEY),
        "wanted",
    )
    candidate_texts = (
        hashed_texts.join(prepare_lookup(candidate_keys), _TEXT_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_chunks(
        candidate_texts,
        shingle_chunk,
        "node long, hashes array<long>, counts array<int>",
    )


def _build_shingle_entries(hashes: pa.Array, counts: pa.Array) -> RaggedArray:
    values, offsets = RaggedArray.from_arrays(hashes)
    return RaggedArray(
        make_shingle_entries(values, RaggedArray.from_arrays(counts).values), offsets
    )


def _compare_with_leaders(
    members: DataFrame, shingles: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Flag each member as `linked` if its similarity to its leader meets the threshold."""

    def compare_pairs(pairs: pa.RecordBatch) -> Iterator[Columns]:
        member_shingles, leader_shingles = (
            _build_shingle_entries(pairs[f"{prefix}hashes"], pairs[f"{prefix}counts"])
            for prefix in ("", "leading_")
        )
        linked = [
            probability_jaccard(member_shingles.at(i), leader_shingles.at(i))
            >= config.threshold - _TOLERANCE
            for i in range(member_shingles.size)
        ]
        yield {"leader": pairs["leader"], "node": pairs["node"], "linked": linked}

    pairs = members.join(shingles, "node").join(
        shingles.toDF("leader", "leading_hashes", "leading_counts"), "leader"
    )
    return map_batches(pairs, compare_pairs, "leader long, node long, linked boolean")


def _find_unresolved_members(
    members: DataFrame, scratch: Workspace, *aggregates: str
) -> DataFrame:
    """Return members of groups with a pair not connected through the leader, adding the per-group `aggregates`."""
    has_open_pairs = F.expr("count(*) > 1 AND NOT bool_and(linked) AS has_open_pairs")
    group_stats = members.groupBy("leader").agg(
        has_open_pairs, *map(F.expr, aggregates)
    )
    return members.join(
        prepare_lookup(
            scratch.store(
                group_stats.filter("has_open_pairs").drop("has_open_pairs"), "open"
            )
        ),
        "leader",
    )


def _filter_linkable_members(
    comparisons: DataFrame,
    shingles: DataFrame,
    config: MatchingConfig,
    scratch: Workspace,
) -> DataFrame:
    """Return unresolved members that could link to another member, with their shingle count as `size`.

    A member's `excess` is the weight of the shingles unique to it within the group, divided by that of its other
    shingles. The similarity of two members is at most 1 / (1 + the sum of their excesses).
    """
    members = _find_unresolved_members(comparisons, scratch).join(shingles, "node")
    unique_weights = (
        members.select("leader", "node", F.expr(_EXPLODE_SHINGLES_SQL))
        .groupBy("leader", "hash")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("node"),
            F.expr(f"max({_SHINGLE_WEIGHT_SQL}) AS private"),
        )
        .filter("holders = 1")
        .select("leader", "node", "private")
    )
    total_weight_sql = f"aggregate(counts, 0D, (so_far, occurrences) -> so_far + {_SHINGLE_WEIGHT_SQL}) AS total"
    total_weights = members.selectExpr(
        "leader",
        "node",
        "linked",
        "size(hashes) AS size",
        total_weight_sql,
        "0D AS private",
    )
    excess = F.expr(
        f"sum(private) / greatest(max(total) - sum(private), {_TOLERANCE}) AS excess"
    )
    member_stats = total_weights.unionByName(
        unique_weights, allowMissingColumns=True
    ).groupBy("leader", "node")
    member_stats = scratch.store(
        member_stats.agg(
            F.max("linked").alias("linked"), F.max("size").alias("size"), excess
        ),
        "weighed",
    )
    upper_bound = F.expr("1 / (1 + excess + least_excess)")
    return _find_unresolved_members(
        member_stats, scratch, "min(excess) AS least_excess"
    ).filter(upper_bound >= config.threshold - _TOLERANCE)


def _partition_groups(
    members: DataFrame, shingles: DataFrame, config: MatchingConfig, scratch: Workspace
) -> DataFrame:
    """Split candidate groups into subgroups keyed by `leader`, so that any two linked members still share a group.

    Each row carries its group's block counts: `loose` for members not linked to their original leader, and `tied` for
    those that are. A group is split only if its subgroups send fewer rows to the final block comparison.
    """

    def with_block_counts(df: DataFrame) -> DataFrame:
        unlinked_blocks_sql, linked_blocks_sql = (
            f"ceil(sum(if({condition}, greatest(size / 1000, 1), 0)) / {config.block_texts})"
            for condition in ("NOT linked", "linked")
        )
        unresolved = _find_unresolved_members(
            df.select("leader", "node", "linked", "size"),
            scratch,
            f"{unlinked_blocks_sql} loose",
            f"{linked_blocks_sql} tied",
        )
        return scratch.store(
            unresolved.withColumn("tiles", F.expr("if(linked, loose, loose + tied)")),
            "groups",
        )

    groups = with_block_counts(members)
    final_groups = []
    while not (large_groups := groups.filter("loose > 1")).isEmpty():
        splits = scratch.store(
            _split_by_rarest_shingles(large_groups, shingles, config), "parts"
        )
        subgroups = with_block_counts(splits)
        split_costs = subgroups.join(
            splits.select("leader", "node", "whole"), ["leader", "node"]
        ).select("whole", "tiles")
        cost_deltas = (
            split_costs.union(large_groups.selectExpr("leader", "-tiles"))
            .groupBy("whole")
            .agg(F.sum("tiles").alias("change"))
        )
        groups_to_split = prepare_lookup(
            scratch.store(cost_deltas.filter("change < 0").select("whole"), "cheaper")
        )
        final_groups.append(
            groups.join(groups_to_split.toDF("leader"), "leader", "anti")
        )
        groups = subgroups.join(
            prepare_lookup(
                splits.join(groups_to_split, "whole").select("leader").distinct()
            ),
            "leader",
            "semi",
        )
    return reduce(DataFrame.unionByName, final_groups, groups)


def _split_by_rarest_shingles(
    groups: DataFrame, shingles: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Prefix-filter each parent group (`whole`) into subgroups whose members share one of their rarest passages.

    The shingles shared by two linked texts make up at least the threshold fraction of each text's weight. So in any
    fixed shingle order, at least that fraction remains from the first shared shingle onward. A passage is the set of
    shingles that occur in exactly the same members.
    """
    entries = groups.join(shingles, "node").selectExpr(
        "leader", "node", "linked", "size", _EXPLODE_SHINGLES_SQL
    )
    aggregates = F.count("*").alias("holders"), F.bit_xor(
        F.xxhash64("leader", "node")
    ).alias("passage")
    member_window = "PARTITION BY leader, node"
    remaining_fraction_sql = f"sum(weight) OVER ({member_window} ORDER BY holders DESC, passage) / sum(weight) OVER ({member_window})"
    return (
        entries.join(
            spread(entries.groupBy("leader", "hash").agg(*aggregates)),
            ["leader", "hash"],
        )
        .groupBy("leader", "node", "linked", "size", "holders", "passage")
        .agg(F.expr(f"sum({_SHINGLE_WEIGHT_SQL}) AS weight"))
        .withColumn("share_left", F.expr(remaining_fraction_sql))
        .filter(f"holders > 1 AND share_left >= {config.threshold - _TOLERANCE}")
        .selectExpr("leader AS whole", "passage AS leader", "node", "linked", "size")
    )


def _find_block_links(
    groups: DataFrame, shingles: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Find links that span each group's connected components by comparing each `loose` block with every block."""
    block_sql = "if(linked, loose + pmod(xxhash64(node), tied), pmod(xxhash64(node), loose)) AS block"
    partners_sql = "explode(sequence(0, tiles - 1)) AS partner"
    replicated = groups.join(shingles, "node").selectExpr(
        "leader", "node", "linked", "hashes", "counts", block_sql, partners_sql
    )
    tiles = replicated.withColumns(
        {"left": F.least("block", "partner"), "right": F.greatest("block", "partner")}
    )
    find_links = partial(_find_spanning_links, config.threshold - _TOLERANCE)
    return map_groups(
        tiles, ["leader", "left", "right"], find_links, "node long, other long"
    )


def _find_spanning_links(threshold: float, tile: pa.Table) -> Columns:
    """Find links between two blocks, skipping pairs that are already connected."""
    shingles = _build_shingle_entries(tile["hashes"], tile["counts"])
    nodes = tile["node"].to_numpy()
    blocks = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("left", "right")
    )
    candidate_mask = (
        similarity_upper_bounds(shingles.take(left), shingles.take(right)) >= threshold
    )
    component = np.where(tile["linked"].to_numpy(), -1, np.arange(len(nodes)))
    links = []
    for i, row_mask in zip(left, candidate_mask):
        candidates = right[row_mask]
        while len(candidates := candidates[component[candidates] != component[i]]):
            j, candidates = candidates[0], candidates[1:]
            if probability_jaccard(shingles.at(i), shingles.at(j)) >= threshold:
                component[component == component[i]] = component[j]
                links.append((i, j))
    return dict(zip(("node", "other"), nodes[np.array(links, int).reshape(-1, 2).T]))


def _assign_clusters(
    nodes: DataFrame, components: DataFrame, scratch: Workspace
) -> DataFrame:
    assignments = nodes.join(prepare_lookup(components), "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    representative = F.min(
        F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash", "node")
    )
    clusters = (
        assignments.groupBy("component")
        .agg(representative.alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return assignments.join(
        prepare_lookup(scratch.store(clusters, "classes")), "component", "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "coalesce(first.doc_id, doc_id) AS class_id",
        "coalesce(size, 1) AS class_size",
        "coalesce(first.node = node, true) AS kept",
    )
