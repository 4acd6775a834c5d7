"""Readings at requested timestamps, with microsecond precision.

There are two strategies, selected by the request count per store. Both scale with the number of entries
*plus* the number of readings, and requests with the same time of day share their history: a store queried
at the same times every day costs one reading per request, not one per request and historical day.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import DAY, MINUTE, time_of_day
from tillcast.operators.ledger import get_amount_columns
from tillcast.operators.readings import (
    add_placeholder_slots,
    forward_fill_slots,
    running_totals,
    sums,
)
from tillcast.session import fits_broadcast, spread
from tillcast.sources.tables import DateRange, union_all

BLOCK_DURATION = 30 * MINUTE

# `BroadcastRequests` processes each store in one task, so stores with more requests need `PartitionedRequests`.
MAX_REQUESTS_PER_TASK = 10_000
# Requests are broadcast as one array per store; this many take as much space as one row of a typical lookup table.
_REQUESTS_PER_ROW = 8
# If no store has more requests than this, all of a store's historical readings are also computed in one task.
_REQUESTS_PER_HISTORY = 2_000
# Up to this many hot stores are isolated with an IN filter, so the remaining stores can avoid `PartitionedRequests`.
_MAX_HOT_STORES = 1_000

_MIDNIGHT = f"unix_date(day) * {DAY}L"


@dataclass(frozen=True)
class Requests(ABC):
    """Base class for strategies that compute readings at requested timestamps.

    Attributes:
        cutoffs: The requests as `store_id, day, cutoff`, including duplicates.
        dates: The date range of the requests; None if there are none.
        count: The total number of requests.
        busiest: The maximum number of requests for a single store, if known.
    """

    cutoffs: DataFrame
    dates: DateRange | None
    count: int
    busiest: int | None = None

    @staticmethod
    def of(requests: DataFrame) -> Requests:
        """Select a strategy for `store_id, as_of` requests. Counts them eagerly, again if hot stores are split off."""
        cutoffs = requests.select(
            "store_id",
            F.to_date("as_of").alias("day"),
            time_of_day("as_of").alias("cutoff"),
        )
        store_stats = cutoffs.groupBy("store_id").agg(
            F.min("day").alias("first"),
            F.max("day").alias("last"),
            F.count("*").alias("asks"),
        )
        count_exprs = "coalesce(sum(asks), 0)", "coalesce(max(asks), 0)", "count(*)"
        first, last, count, max_per_store, store_count = store_stats.selectExpr(
            "min(first)", "max(last)", *count_exprs
        ).first()
        common_args = (
            cutoffs,
            DateRange(first, last) if first else None,
            count,
            max_per_store,
        )
        if max_per_store <= MAX_REQUESTS_PER_TASK:
            can_broadcast = fits_broadcast(store_count + count // _REQUESTS_PER_ROW)
            return (
                BroadcastRequests(*common_args)
                if can_broadcast
                else PartitionedRequests(*common_args)
            )

        hot_store_stats = store_stats.filter(
            f"asks > {MAX_REQUESTS_PER_TASK} AND store_id IS NOT NULL"
        )
        hot_stores = hot_store_stats.limit(_MAX_HOT_STORES + 1).collect()
        if 0 < len(hot_stores) <= min(_MAX_HOT_STORES, store_count - 1):
            is_hot = F.col("store_id").isNotNull() & F.col("store_id").isin(
                [store.store_id for store in hot_stores]
            )
            if isinstance(
                other_requests := Requests.of(requests.filter(~is_hot)),
                BroadcastRequests,
            ):
                return SkewedRequests(
                    *common_args, is_apart=is_hot, others=other_requests
                )
        return PartitionedRequests(*common_args)

    @abstractmethod
    def read(self, entries: DataFrame) -> DataFrame:
        """Return one reading per distinct request."""

    @abstractmethod
    def read_with_history(self, entries: DataFrame) -> DataFrame:
        """Return the requested readings, plus baseline-only readings at the same times on each store's earlier days."""


class BroadcastRequests(Requests):
    """Requests small enough to broadcast. Each entry's slot is looked up in its store's cutoffs during the scan.

    The request count bounds the size of each cutoff array and of the window over its slots.
    """

    def read(self, entries: DataFrame) -> DataFrame:
        amounts = get_amount_columns(entries)
        timestamps = F.expr(f"sort_array(collect_set({_MIDNIGHT} + cutoff)) AS cutoffs")
        ranked = self._ranked(
            entries,
            self.cutoffs.groupBy("store_id").agg(timestamps),
            f"{_MIDNIGHT} + coalesce(at, 0)",
        )
        # Slots aren't forward-filled here, so the cutoff itself can serve as the slot index.
        slots = ranked.selectExpr(
            "*", f"least(get(cutoffs, rank) - {_MIDNIGHT}, {DAY}) AS slot"
        )
        totals = running_totals(slots, amounts, spread_by=["store_id"])
        return totals.filter("asked").selectExpr(
            "store_id", "day", "slot AS cutoff", "asked", *amounts
        )

    def read_with_history(self, entries: DataFrame) -> DataFrame:
        amounts = get_amount_columns(entries)
        times = self._times_of_day()
        slots = self._ranked(entries, times, "at").withColumnRenamed("rank", "slot")
        # Forward-filling adds rows. Partitioning by store first avoids shuffling them for the windows across days.
        by_store = (self.busiest or self.count) <= _REQUESTS_PER_HISTORY
        totals = running_totals(
            slots, amounts, spread_by=["store_id"] if by_store else ["store_id", "day"]
        )
        return (
            forward_fill_slots(
                totals.join(F.broadcast(times), "store_id"), "size(cutoffs)"
            )
            .filter("day <= last_asked[slot]")
            .selectExpr("store_id", "day", "cutoffs[slot] AS cutoff", "asked", *amounts)
        )

    def _times_of_day(self) -> DataFrame:
        """Return each store's distinct `cutoffs` in ascending order, and each one's latest day in `last_asked`."""
        return (
            self.cutoffs.groupBy("store_id")
            .agg(F.expr("sort_array(collect_set(struct(cutoff, day))) AS asks"))
            .selectExpr(
                "*",
                "filter(asks, (ask, i) -> ask.cutoff IS DISTINCT FROM get(asks, i + 1).cutoff) AS latest",
            )
            .selectExpr(
                "store_id", "latest.cutoff AS cutoffs", "latest.day AS last_asked"
            )
        )

    def _ranked(
        self, entries: DataFrame, store_cutoffs: DataFrame, time_sql: str
    ) -> DataFrame:
        """Union entries and requests, adding their store's `cutoffs` and `rank`, the count of those before `time_sql`.

        The binary search is unrolled into one column per bit. A loop would fall back from codegen to
        interpreted evaluation, and Spark would then copy the array for every row.
        """
        rank = "0"
        search_exprs = [f"{time_sql} AS moment"]
        for bit in reversed(range((self.busiest or self.count).bit_length())):
            search_exprs.append(
                f"{rank} | if(get(cutoffs, {rank} | {2**bit - 1}) < moment, {2**bit}, 0) AS down_to_bit_{bit}"
            )
            rank = f"down_to_bit_{bit}"
        combined = union_all(
            [
                entries,
                self.cutoffs.selectExpr(
                    "store_id", "day", "cutoff AS at", "true AS asked"
                ),
            ]
        )
        return combined.join(F.broadcast(store_cutoffs), "store_id", "left").selectExpr(
            "*", *search_exprs, f"{rank} AS rank"
        )


class PartitionedRequests(Requests):
    """Requests of any volume, with any skew across stores.

    Each day is split into time blocks, whose opening totals are computed as for a fixed schedule. Each block
    is then processed independently, which distributes a store with many entries or requests across tasks.
    """

    def read(self, entries: DataFrame) -> DataFrame:
        amounts = get_amount_columns(entries)
        join_keys = ["store_id", "day", "block"]
        deltas = _aggregate_by_cutoff(self._merge_alike(entries))
        slots = union_all([_shift_to_next_block(deltas, amounts), self._asked_blocks()])
        opening_totals = running_totals(slots, amounts, spread_by=["store_id"]).filter(
            "asked"
        )
        probes = _with_block(self.cutoffs.distinct()).join(
            opening_totals.withColumnRenamed("slot", "block"), join_keys
        )
        return _sweep_blocks(deltas, probes, amounts)

    def read_with_history(self, entries: DataFrame) -> DataFrame:
        amounts = get_amount_columns(entries)
        join_keys = ["store_id", "block"]
        deltas = _aggregate_by_cutoff(entries)
        slots = add_placeholder_slots(
            "slot - 1", _shift_to_next_block(deltas, amounts), amounts
        )
        opening_totals = running_totals(
            union_all([slots, self._asked_blocks()]), amounts, spread_by=["store_id"]
        )
        times = (
            _with_block(self.cutoffs)
            .groupBy(*join_keys, "cutoff")
            .agg(
                F.collect_set("day").alias("asked_days"),
                F.max("day").alias("last_asked"),
            )
        )
        probes = (
            forward_fill_slots(opening_totals, DAY // BLOCK_DURATION)
            .withColumnRenamed("slot", "block")
            .transform(spread, *join_keys)
            .join(times, join_keys)
            .filter("day <= last_asked")
            .withColumn("asked", F.expr("array_contains(asked_days, day)"))
        )
        return _sweep_blocks(deltas, probes, amounts)

    def _asked_blocks(self) -> DataFrame:
        return _with_block(self.cutoffs).selectExpr(
            "store_id", "day", "block AS slot", "true AS asked"
        )

    def _merge_alike(self, entries: DataFrame) -> DataFrame:
        """Bucket each block's entries up to its earliest cutoff into one time, and those after its latest into another."""
        join_keys = ["store_id", "day", "block"]
        bounds = (
            _with_block(self.cutoffs)
            .groupBy(join_keys)
            .agg(F.min("cutoff").alias("low"), F.max("cutoff").alias("high"))
        )
        time_sql = f"CASE WHEN at <= low THEN low WHEN at <= high THEN at ELSE (block + 1L) * {BLOCK_DURATION} - 1 END"
        with_bounds = _with_block(entries, "at").join(spread(bounds), join_keys, "left")
        return with_bounds.selectExpr(
            "store_id", "day", f"{time_sql} AS at", *get_amount_columns(entries)
        )


@dataclass(frozen=True, kw_only=True)
class SkewedRequests(Requests):
    """Requests that can be broadcast except for a few hot stores, which use `PartitionedRequests` instead.

    Attributes:
        is_apart: Whether a row's `store_id` is a hot store; never null.
        others: The requests of all other stores.
    """

    is_apart: Column
    others: BroadcastRequests

    def read(self, entries: DataFrame) -> DataFrame:
        return union_all(
            requests.read(subset) for requests, subset in self._divide(entries)
        )

    def read_with_history(self, entries: DataFrame) -> DataFrame:
        return union_all(
            requests.read_with_history(subset)
            for requests, subset in self._divide(entries)
        )

    def _divide(self, entries: DataFrame) -> list[tuple[Requests, DataFrame]]:
        hot_requests = PartitionedRequests(
            self.cutoffs.filter(self.is_apart),
            self.dates,
            self.count - self.others.count,
        )
        return [
            (self.others, entries.filter(~self.is_apart)),
            (hot_requests, entries.filter(self.is_apart)),
        ]


def _with_block(df: DataFrame, time_col: str = "cutoff") -> DataFrame:
    return df.selectExpr("*", f"int({time_col} DIV {BLOCK_DURATION}) AS block")


def _aggregate_by_cutoff(entries: DataFrame) -> DataFrame:
    """Sum entries by the first `cutoff` that includes them.

    The result is used twice, and Spark reuses the scan and shuffle only if both plans are identical. The keys
    are never null; `coalesce` marks them non-nullable so Spark doesn't add null filters to just one branch.
    """
    keys = (
        "coalesce(store_id, 0) AS store_id",
        "coalesce(day, DATE '1970-01-01') AS day",
        "coalesce(at, 0) AS cutoff",
    )
    return _with_block(
        entries.groupBy(*map(F.expr, keys)).agg(*sums(get_amount_columns(entries)))
    )


def _shift_to_next_block(deltas: DataFrame, amounts: list[str]) -> DataFrame:
    return deltas.selectExpr("store_id", "day", "block + 1 AS slot", *amounts)


def _sweep_blocks(
    deltas: DataFrame, probes: DataFrame, amounts: list[str]
) -> DataFrame:
    """Add the block's deltas up to each probe's cutoff to the opening totals held in that probe row."""
    keys = ["store_id", "day", "cutoff", "asked"]
    window = "PARTITION BY store_id, day, block ORDER BY cutoff, is_probe ROWS UNBOUNDED PRECEDING"
    parts = [
        deltas.selectExpr("*", "false AS is_probe"),
        probes.selectExpr(*keys, "block", *amounts, "true AS is_probe"),
    ]
    return (
        union_all(parts)
        .selectExpr(
            "*",
            *(
                f"sum(if(is_probe, NULL, {name})) OVER ({window}) AS added_{name}"
                for name in amounts
            ),
        )
        .filter("is_probe")
        .selectExpr(
            *keys,
            *(
                f"coalesce({name} + added_{name}, {name}, added_{name}) AS {name}"
                for name in amounts
            ),
        )
    )
