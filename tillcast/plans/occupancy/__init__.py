"""Occupancy (open tabs over time): time series, the stored sample log, its exports and its analysis."""

from __future__ import annotations

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.clock import to_micros, time_of_day
from tillcast.operators import occupancy
from tillcast.session import new_scratch_path
from tillcast.sources.tables import DateRange, Tables

# Second-of-minute range for each batch of samples. The last batch arrives out of order.
_LOAD_RANGES = ((0, 19), (40, 59), (20, 39))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["occupancy_samples"]


def occupancy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive open tab counts from `pos_tabs` at each refresh time, for each day on which a store opened a tab."""
    return occupancy.samples_from_tabs(Tables(spark, data_dir)).withColumnRenamed(
        "ts", "as_of"
    )


def occupancy_daily_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak occupancy and when it occurred, per store and day."""
    return occupancy.daily_peaks(Tables(spark, data_dir)["pos_tabs"])


def occupancy_until_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled samples, dropping those taken after occupancy first reaches zero in the evening."""
    return occupancy.truncate_at_first_evening_zero(_read_samples(spark, data_dir))


def occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's typical occupancy curve, separately for working days and off days."""
    tables = Tables(spark, data_dir)
    return occupancy.typical_occupancy(
        occupancy.latest_per_minute(tables["occupancy_samples"]), tables["holidays"]
    )


def occupancy_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polling outages: consecutive minutes within service hours that have no sample."""
    return occupancy.find_log_gaps(_read_samples(spark, data_dir))
