"""Backfill the snapshot table with what each report would have shown at every past refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.operators.calendar import store_days
from tillcast.operators.snapshot import SNAPSHOT_SCHEMA, snapshots_for_days
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.storage import DayPartitionedTable
from tillcast.sources.tables import DateRange, Tables


def _snapshot_table(spark: SparkSession, path: str) -> DayPartitionedTable:
    return DayPartitionedTable(spark, path, f"{SNAPSHOT_SCHEMA}, day date")


def backfill_snapshots(
    tables: Tables,
    path: str,
    dates: DateRange | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Write snapshots for every store-day with a bill, overwriting the affected day partitions.

    Tills don't record when a row was cancelled, so a row cancelled in the afternoon is also missing from
    that morning's snapshots.

    Args:
        tables: The till tables.
        path: The path of the snapshot table, partitioned by day.
        dates: The inclusive date range to write; defaults to all dates.
        settings: The business parameters.
    """
    snapshots_df = snapshots_for_days(
        tables, store_days(tables["pos_headers"]), dates, settings
    )
    _snapshot_table(tables.spark, path).replace_days(
        snapshots_df.withColumn("day", F.to_date("as_of"))
    )


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read the backfilled snapshots."""
    return _snapshot_table(spark, path).read().drop("day")
