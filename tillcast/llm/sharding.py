"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponential draw with its weight as the rate, seeded by a hash of its name and the
document id, and the lowest draw is selected (Weil et al., "CRUSH", 2006). A child therefore receives its parent's
documents in proportion to its weight. Changing one weight moves documents only into or out of that subtree, never
between the others. Ties go to the branch listed first or to the lowest shard number.

The shard depends only on the id, so texts may be null, empty or long. Rows with the same id, including null, share a
shard, and each duplicate row gets its own slot. Other columns are preserved unless an output column has the same name.
Empty input produces empty output.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.ranking import with_rank_per_key


@dataclass(frozen=True)
class Shard:
    """A leaf node, weighted relative to its siblings."""

    number: int
    weight: float = 1.0

    @property
    def name(self) -> str:
        """The name used as this shard's hash seed."""
        return f"shard-{self.number}"


@dataclass(frozen=True)
class Branch:
    """The root, a region or a rack. Its name is its hash seed, so it must be unique in the tree and never change."""

    name: str
    children: Sequence[Branch] | Sequence[Shard]
    weight: float = 1.0


def build_balanced_layout(
    n_shards: int, n_regions: int = 2, racks_per_region: int = 2
) -> Branch:
    """Build a tree of equally weighted regions and racks, assigning shards to racks round-robin.

    Adding a shard changes the weights within one rack only, so documents move only from that rack's other shards to the
    new one. All shards are equally likely if every rack has the same number of shards.
    """

    def build_rack(region_index: int, rack_index: int) -> Branch:
        shard_numbers = range(
            rack_index * n_regions + region_index,
            n_shards,
            n_regions * racks_per_region,
        )
        return Branch(
            f"rack-{region_index}-{rack_index}",
            [Shard(number) for number in shard_numbers],
        )

    def drop_empty(branches: list[Branch]) -> list[Branch]:
        return [branch for branch in branches if branch.children]

    def build_region(index: int) -> Branch:
        return Branch(
            f"region-{index}",
            drop_empty([build_rack(index, i) for i in range(racks_per_region)]),
        )

    return Branch(
        "root", drop_empty([build_region(index) for index in range(n_regions)])
    )


def shard_for_id(doc_id: Column, layout: Branch) -> Column:
    """Return the shard number for an id; null ids all map to one shard. All shards must be at the same tree depth."""

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(child["name"], doc_id.cast("long")), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.log(uniform) / child["weight"]).alias("draw"),
            child["target"].alias("target"),
        )

    level, selected = [layout], F.lit(0)
    while not all(isinstance(node, Shard) for node in level):
        next_level, choices = [], []
        for node in level:
            children = [
                child for child in getattr(node, "children", ()) if child.weight > 0
            ]
            if not children:
                raise ValueError(
                    f"{node.name} has no child with a weight, unlike the rest of its level"
                )
            targets = [
                getattr(child, "number", index)
                for index, child in enumerate(children, len(next_level))
            ]
            choices.append(
                [
                    {"name": c.name, "weight": c.weight, "target": t}
                    for c, t in zip(children, targets)
                ]
            )
            next_level += children
        lookup = F.from_json(
            F.lit(json.dumps(choices)),
            "array<array<struct<name:string,weight:double,target:int>>>",
        )
        level, selected = (
            next_level,
            F.array_min(F.transform(lookup[selected], score_child))["target"],
        )
    return selected


def assign_shards(documents: DataFrame, layout: Branch) -> DataFrame:
    """Add or replace `shard` and `slot`, a consecutive zero-based position within the shard in pseudo-random order.

    Only `doc_id` is required. Rows with the same id, including null, share a shard but get distinct slots. All columns
    are shuffled once, so drop unneeded ones first.
    """
    keyed = documents.select(
        shard_for_id(documents["doc_id"], layout).alias("key"),
        F.struct("*").alias("row"),
    )
    counts = dict(keyed.groupBy("key").count().collect())
    ranked = with_rank_per_key(
        keyed, counts, ["row.doc_id"], F.xxhash64(F.to_json("row"))
    )
    row = F.col("row").withField("shard", F.col("key")).withField("slot", F.col("rank"))
    return ranked.select(row.alias("row")).select("row.*")


def write_shards(documents: DataFrame, layout: Branch, output_dir: str) -> None:
    """Write the documents to a new Parquet table partitioned by shard. Large shards span multiple files."""
    sharded = documents.withColumn(
        "shard", shard_for_id(documents["doc_id"], layout)
    ).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(output_dir)
