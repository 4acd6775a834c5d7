"""Streaming jobs replayed over stored tables in several batches, with a restart after each batch."""

from __future__ import annotations

from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import new_scratch_path
from tillcast.sources.tables import Tables
from tillcast.streaming.alerts import PaceAlertStream
from tillcast.streaming.corrections import CorrectionsStream
from tillcast.streaming.job import StreamJob
from tillcast.streaming.kitchen import ItemRatesStream
from tillcast.streaming.occupancy import (
    OccupancyStream,
    OpenTabsStream,
    UntilCloseStream,
)
from tillcast.streaming.sales import PaidSalesStream
from tillcast.streaming.snapshot import SnapshotStream
from tillcast.streaming.trend import TrendStream

LAST_REFRESH = datetime(2017, 3, 8, 18, 58, 59)

Job = TypeVar("Job", bound=StreamJob)
