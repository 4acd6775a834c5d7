"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.workspace import Workspace
from tillcast.session import prepare_lookup


def connected_components(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by the root (smallest node). Roots are omitted.

    `edges` has two integer columns. Each iteration takes a node's smallest neighbour as its parent, redirects parent
    edges to the grandparent, and moves all other edges to their endpoints' parents, until only star graphs remain (Liu
    and Tarjan, "Simple concurrent labeling algorithms for connected components", 2019). Path lengths halve in every
    iteration, the edge count never grows, and adjacency lists are never collected.
    """

    def orient_edge(src: Column, dst: Column) -> list[Column]:
        return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("other")]

    edges = scratch.store(edges.select(*orient_edge(edges[0], edges[1])), "links")
    while True:
        edges = edges.filter("node != other").select("node", "other")
        parents = scratch.store(
            edges.groupBy("node").agg(F.min("other").alias("component")), "parents"
        )
        lookup = prepare_lookup(parents)
        with_parents = edges.join(lookup.toDF("node", "parent"), "node").join(
            lookup.toDF("other", "above"), "other", "left"
        )
        new_edge = orient_edge(
            F.expr("if(other = parent, node, parent)"), F.coalesce("above", "other")
        )
        edges = scratch.store(
            with_parents.select(
                *new_edge, F.expr("other != parent OR above IS NOT NULL AS moved")
            ),
            "links",
        )
        if edges.filter("moved").isEmpty():
            return parents
