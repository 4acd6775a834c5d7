"""Calendar queries: working days, comparable days and the report refresh schedule."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import calendar
from tillcast.session import new_scratch_path
from tillcast.sources.tables import Tables

logger = logging.getLogger(__name__)


def day_calendar(
    spark: SparkSession, data_dir: str, *, rejects: str | None = None
) -> DataFrame:
    """Return holidays, bridge days and working days for the years in use. Write unparseable holidays to `rejects`."""
    tables = Tables(spark, data_dir)
    invalid_holidays = calendar.find_unparseable_holidays(tables["holidays"])
    if count := invalid_holidays.count():
        rejects = rejects or new_scratch_path(spark, "unreadable-holidays")
        invalid_holidays.write.parquet(rejects)
        logger.warning(
            "skipped %d unreadable holiday entries, listed in %s", count, rejects
        )
    return calendar.year_calendar(tables["holidays"], tables["refresh_requests"])


def comparable_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comparable days for each requested store-day, with their bill counts."""
    tables = Tables(spark, data_dir)
    return calendar.comparable_days(
        tables["refresh_requests"], tables["pos_headers"], tables["holidays"]
    )


def refresh_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report refresh times, and the shift active at each, for every store-day that has a bill."""
    return calendar.refresh_instants(
        calendar.store_days(Tables(spark, data_dir)["pos_headers"])
    )
