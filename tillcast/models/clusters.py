"""Cluster stores by their hourly distribution of bills."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import double_array
from tillcast.operators.calendar import bills_in_history
from tillcast.session import materialize
from tillcast.settings import DEFAULTS, Settings

_HOURS = range(24)
_CONVERGENCE_TOLERANCE = 1e-8

# An exponential variate derived from a hash of the store id. Picking the store with the largest weight / variate
# gives a weighted random sample that is independent of row order and partitioning.
_EXPONENTIAL_DRAW_SQL = f"-ln((pmod(xxhash64(store_id), {2**40}) + 0.5D) / {2**40})"


def cluster_stores(
    headers: DataFrame, num_clusters: int = 4, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run k-means on each store's share of bills by hour of day, returning `store_id, headers, cluster, distance`.

    Clusters are never empty and are numbered in order of their minimum store id. Each iteration is one Spark
    aggregation that collects only the centroids. Spark's built-in `KMeans` is not used because its initialization
    depends on partitioning, so the same rows could produce different clusters.
    """
    hourly_profiles = materialize(
        bills_in_history(headers, settings)
        .withColumn("hour", F.hour("opened_at"))
        .groupBy("store_id")
        .agg(
            F.count("*").alias("headers"),
            F.expr(
                f"array({', '.join(f'count_if(hour = {hour}) / count(*)' for hour in _HOURS)}) AS curve"
            ),
        )
    )
    centroids: list[np.ndarray] = []
    while True:
        while (
            len(centroids) < num_clusters
            and (new_centroid := _sample_initial_centre(hourly_profiles, centroids))
            is not None
        ):
            centroids.append(new_centroid)
        assignments = _assign_clusters(hourly_profiles, centroids)
        means, min_store_ids = _cluster_means(assignments)
        if len(means) == len(centroids) and np.allclose(
            means, centroids, rtol=0, atol=_CONVERGENCE_TOLERANCE
        ):
            break
        centroids = means

    cluster_ids_sql = double_array(np.argsort(np.argsort(min_store_ids)))
    return assignments.selectExpr(
        "store_id",
        "headers",
        f"int({cluster_ids_sql}[nearest]) AS cluster",
        f"{_squared_distances_sql(means)}[nearest] AS distance",
    )


def _squared_distances_sql(centroids: list[np.ndarray]) -> str:
    """Build a SQL expression for the squared Euclidean distance from `curve` to each centroid."""
    centroids_sql = f"CAST(array({', '.join(map(double_array, centroids))}) AS ARRAY<ARRAY<DOUBLE>>)"
    squared_diffs_sql = "zip_with(curve, centre, (a, b) -> (a - b) * (a - b))"
    return f"transform({centroids_sql}, centre -> aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square))"


def _sample_initial_centre(
    hourly_profiles: DataFrame, centroids: list[np.ndarray]
) -> np.ndarray | None:
    """Sample the next centroid with k-means++, or return None if every profile is already a centroid."""
    weight = F.expr(f"coalesce(array_min({_squared_distances_sql(centroids)}), 1D)")
    candidates = hourly_profiles.withColumn("weight", weight).filter("weight > 0")
    sampled_row = candidates.orderBy(
        F.expr(f"weight / {_EXPONENTIAL_DRAW_SQL}").desc(), "store_id"
    ).first()
    return np.array(sampled_row.curve) if sampled_row else None


def _assign_clusters(
    hourly_profiles: DataFrame, centroids: list[np.ndarray]
) -> DataFrame:
    with_distances = hourly_profiles.withColumn(
        "distances", F.expr(_squared_distances_sql(centroids))
    )
    return with_distances.withColumn(
        "nearest", F.expr("int(array_position(distances, array_min(distances))) - 1")
    )


def _cluster_means(assignments: DataFrame) -> tuple[list[np.ndarray], list[int]]:
    """Return the mean profile and minimum store id of each non-empty cluster. Decimals keep the sums exact."""
    sums_sql = ", ".join(
        f"sum(CAST(curve[{hour}] AS DECIMAL(18, 17)))" for hour in _HOURS
    )
    summary = assignments.groupBy("nearest").agg(
        F.expr(f"array({sums_sql}) AS sums"),
        F.count("*").alias("stores"),
        F.min("store_id").alias("lowest"),
    )
    rows = sorted(summary.collect())
    return [np.array(row.sums, dtype=float) / row.stores for row in rows], [
        row.lowest for row in rows
    ]
