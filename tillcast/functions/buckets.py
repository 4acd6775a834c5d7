"""Range bucketing by store ID. Stored tables are rewritten per bucket, regardless of the number of stores."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.session import prepare_lookup
from tillcast.sources.storage import create_local_df

_BUCKET_BITS = 6

BUCKET = f"shiftright(store_id, {_BUCKET_BITS})"

# A (day, bucket) pair. The day may also identify the month or year that starts on it.
DayBucket = tuple[date, int]


def in_buckets(buckets: Iterable[int]) -> str:
    """Return a SQL predicate testing whether `store_id` is in any of the given buckets."""
    return in_ranges("store_id", buckets, 1 << _BUCKET_BITS)


def in_ranges(column: str, bin_ids: Iterable[int], width: int = 1) -> str:
    """Return a SQL predicate matching the given fixed-width bins, using ranges so Parquet scans can skip pages."""
    ranges = []
    for _, run in groupby(enumerate(sorted(bin_ids)), lambda pair: pair[1] - pair[0]):
        consecutive = [bin_id for _, bin_id in run]
        ranges.append(
            f"{column} >= {consecutive[0] * width} AND {column} <= {(consecutive[-1] + 1) * width - 1}"
        )
    return " OR ".join(ranges) or "false"


def group_dates_by_buckets(
    day_buckets: Iterable[DayBucket],
) -> dict[frozenset[int], set[date]]:
    """Group dates that have the same set of buckets."""
    buckets_by_day = defaultdict(set)
    dates_by_buckets = defaultdict(set)
    for day, bucket in day_buckets:
        buckets_by_day[day].add(bucket)
    for day, buckets in buckets_by_day.items():
        dates_by_buckets[frozenset(buckets)].add(day)
    return dates_by_buckets


def filter_by_day_buckets(
    df: DataFrame, day_buckets: Collection[DayBucket]
) -> DataFrame:
    """Return the rows whose `day` and `bucket` match one of the given pairs, which must be distinct."""
    days, buckets = map(set, zip(*day_buckets))
    candidates_df = df.filter(F.col("day").isin(*days) & F.col("bucket").isin(*buckets))
    if len(day_buckets) == len(days) * len(buckets):
        return candidates_df
    lookup_df = create_local_df(df.sparkSession, day_buckets, "day date, bucket bigint")
    return candidates_df.join(
        prepare_lookup(lookup_df, len(day_buckets)), ["day", "bucket"], "semi"
    )


def filter_stores_by_day_buckets(
    df: DataFrame, day_buckets: Collection[DayBucket]
) -> DataFrame:
    """Apply `filter_by_day_buckets`, deriving each row's bucket from its `store_id`."""
    candidates_df = df.filter(in_buckets({bucket for _, bucket in day_buckets}))
    return filter_by_day_buckets(
        candidates_df.withColumn("bucket", F.expr(BUCKET)), day_buckets
    ).select(df.columns)
