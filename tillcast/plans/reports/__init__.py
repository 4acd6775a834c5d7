"""Snapshots, their trends, and the pages that are rendered and published from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.clock import timestamp_literal
from tillcast.jobs.backfill import backfill_snapshots, read_snapshots
from tillcast.operators.as_known import snapshots_as_known
from tillcast.session import materialize, new_scratch_path
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.schemas import ID_AND_TIME_COLUMNS
from tillcast.sources.tables import Tables, union_all

AFTER_SERVICE = datetime(2017, 3, 8, 19)
CYCLE_INSTANTS = (
    datetime(2017, 3, 8, 12, 30, 59),
    datetime(2017, 3, 8, 17, 30, 59),
    datetime(2017, 3, 8, 18, 30, 59),
)


def snapshot_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's point-in-time snapshot, applying only the corrections made by its as-of timestamp."""
    tables = Tables(spark, data_dir)
    return snapshots_as_known(tables, tables["refresh_requests"])


def snapshot_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshots of all past refreshes into a table partitioned by day, and read it back."""
    path = new_scratch_path(spark, "snapshots")
    backfill_snapshots(Tables(spark, data_dir), path)
    return read_snapshots(spark, path)
