"""Ledger entries for all days, indexed by time of day for historical lookups at a few arbitrary times."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.buckets import in_ranges
from tillcast.functions.clock import DAY, HOUR, MINUTE, minute_of_day
from tillcast.operators.ledger import ENTRY_KEY
from tillcast.operators.readings import running_totals, sums
from tillcast.session import prepare_lookup
from tillcast.sources.storage import SMALL_PAGE_OPTIONS
from tillcast.sources.tables import union_all

_HOURS = DAY // HOUR


class TimeIndexedEntries:
    """Ledger entries indexed so that a point-in-time lookup only needs the entries within its own minute.

    Earlier entries of the day are summarized by per-minute running totals, stored in one row per store, day and
    hour. As a result, amounts that would be null are read as 0, which is appropriate for counts.
    """

    def __init__(self, spark: SparkSession, path: str, amounts: Sequence[str]) -> None:
        self._spark = spark
        self._path = path
        self._amounts = amounts
        self._total = ", ".join(["slot int", *(f"{name} bigint" for name in amounts)])

    def write(self, entries_df: DataFrame) -> None:
        """Write the entries and their running totals, overwriting any existing data."""
        summed_df = (
            entries_df.filter(f"at < {DAY}")
            .groupBy(*ENTRY_KEY)
            .agg(*sums(self._amounts))
        )
        summed_df = summed_df.selectExpr(
            "*", f"int(at DIV {MINUTE}) AS slot", f"int(at DIV {HOUR}) AS hour"
        )
        self._write(summed_df, "entries", "slot")
        # The stored entries are clustered by minute, so they are partially aggregated before the shuffle.
        stored_df = self._read("entries", self._total)
        # Totals are valid until the next minute with entries, so forward-fill them through that minute's hour.
        hours_expr = f"explode(sequence(int(slot DIV 60), coalesce(int(next_slot DIV 60), {_HOURS - 1}))) AS hour"
        totals_df = (
            running_totals(
                stored_df.selectExpr("*", "false AS asked"),
                self._amounts,
                ["store_id", "day"],
            )
            .selectExpr(
                "store_id",
                "day",
                hours_expr,
                f"struct(slot, {', '.join(self._amounts)}) AS total",
            )
            .groupBy("store_id", "day", "hour")
            .agg(F.sort_array(F.collect_list("total")).alias("totals"))
        )
        self._write(totals_df, "totals")

    def read_for(self, requests_df: DataFrame) -> DataFrame:
        """Return entries that reproduce the stored totals for each requested `store_id` and `as_of` time of day.

        Each requested minute starts with an opening-balance entry for the day's running totals and ends with a
        reversing entry that resets them to zero.
        """
        keys_df = requests_df.select(
            "store_id", minute_of_day("as_of").alias("slot")
        ).distinct()
        store_counts = dict(keys_df.groupBy("slot").count().collect())
        keys_df = prepare_lookup(
            keys_df.selectExpr("*", "int(slot DIV 60) AS hour"),
            sum(store_counts.values()),
        )
        hour_filter = F.col("hour").isin(*{minute // 60 for minute in store_counts})

        entries_df = self._read("entries", f"at bigint, {self._total}").filter(
            hour_filter
        )
        entries_df = entries_df.filter(in_ranges("slot", store_counts)).join(
            keys_df, ["store_id", "slot"], "semi"
        )
        signed_amounts = (f"sign * total.{name} AS {name}" for name in self._amounts)
        boundaries_df = (
            self._read("totals", f"totals array<struct<{self._total}>>")
            .filter(hour_filter)
            .join(keys_df, ["store_id", "hour"])
            .selectExpr(
                "store_id",
                "day",
                "totals",
                "stack(2, slot, 1, slot + 1, -1) AS (edge, sign)",
            )
            .withColumn(
                "total",
                F.expr(
                    "try_element_at(filter(totals, total -> total.slot < edge), -1)"
                ),
            )
            .selectExpr("store_id", "day", f"edge * {MINUTE}L AS at", *signed_amounts)
        )
        return union_all([entries_df.select(*ENTRY_KEY, *self._amounts), boundaries_df])

    def _write(self, df: DataFrame, name: str, *sort_cols: str) -> None:
        sorted_df = df.hint("rebalance", "hour").sortWithinPartitions(
            "hour", *sort_cols, "store_id"
        )
        writer = sorted_df.write.partitionBy("hour").options(
            partitionOverwriteMode="static", **SMALL_PAGE_OPTIONS
        )
        writer.parquet(f"{self._path}/{name}", "overwrite")

    def _read(self, name: str, columns_ddl: str) -> DataFrame:
        reader = self._spark.read.schema(
            f"store_id bigint, day date, {columns_ddl}, hour int"
        )
        return reader.parquet(f"{self._path}/{name}")
