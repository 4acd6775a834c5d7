"""Distributed prefix sums and consecutive row numbers that avoid sending a whole table or a hot key to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.session import prepare_lookup, materialize

# Target bucket size for row numbering. Small tables use smaller buckets, aiming for about _MIN_BUCKETS of them.
_ROWS_PER_BUCKET = 8192
_MIN_BUCKETS = 2048


def with_prefix_sums(
    df: DataFrame, block: Column, order_by: Column, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in `amounts` with its exclusive prefix sum (the sum over all preceding rows).

    `order_by` must be unique, and `block` must be non-decreasing in that order. Blocks are summed in parallel; only one
    row per block goes through a single task. `df` is read twice.
    """

    def prefix_sum(amount: Column, window: Window) -> Column:
        return F.coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    blocked = df.withColumn("block", block)
    block_sums = blocked.groupBy("block").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = block_sums.withColumns(
        {name: prefix_sum(F.col(name), Window.orderBy("block")) for name in amounts}
    )
    block_window = Window.partitionBy("block").orderBy(order_by)
    joined = blocked.join(prepare_lookup(materialize(offsets)), "block")
    return joined.select(
        *df.columns,
        *(
            (F.col(n) + prefix_sum(a, block_window)).alias(n)
            for n, a in amounts.items()
        ),
    )


def with_rank_per_key(
    df: DataFrame,
    counts: Mapping[int, int],
    salt_cols: Sequence[str],
    tiebreaker: Column,
) -> DataFrame:
    """Add a `rank` column that numbers the rows of each `key` consecutively from 0.

    Each key is salted by hashing `salt_cols` into a number of buckets proportional to its row count. Buckets are
    numbered in parallel and then shifted by their cumulative offsets. Within a bucket, rows are sorted by `salt_cols`
    and then `tiebreaker`, so ranks depend only on the data and not on input order or partitioning.

    Args:
        df: Rows with a small non-negative integer `key`. Read twice.
        counts: The row count for each key.
    """
    bucket_size = min(_ROWS_PER_BUCKET, sum(counts.values()) // _MIN_BUCKETS + 1)
    buckets_per_key = [
        counts.get(key, 0) // bucket_size + 1
        for key in range(max(counts, default=0) + 1)
    ]
    n_buckets = F.from_json(F.lit(str(buckets_per_key)), "array<long>")[
        F.col("key").cast("int")
    ]
    salted = df.withColumn("lane", F.pmod(F.xxhash64(*salt_cols), n_buckets))
    cum_count = F.sum("count").over(Window.partitionBy("key").orderBy("lane"))
    offsets = (
        salted.groupBy("key", "lane")
        .count()
        .select("key", "lane", (cum_count - F.col("count")).alias("base"))
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("key", "lane").orderBy(*salt_cols, tiebreaker)
        )
        - 1
    )
    joined = salted.join(prepare_lookup(materialize(offsets)), ["key", "lane"])
    return joined.select(*df.columns, (F.col("base") + local_rank).alias("rank"))
