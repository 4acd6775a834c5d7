"""Historical analyses of baseline and projection reliability, and model-based alternatives."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import distributions, neighbours, projections, traffic
from tillcast.models import clusters, factors, forecasts
from tillcast.operators.calendar import daily_bills
from tillcast.sources.tables import Tables

# Train/test split date: models train on earlier days and predict from this date onward.
TRAIN_BEFORE = date(2017, 2, 22)


def _read_bills_and_holidays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return daily_bills(tables["pos_headers"]), tables["holidays"]


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly projections on past days and return their bias and error."""
    return projections.projection_errors(Tables(spark, data_dir))


def revenue_projection_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression per store and hour that predicts end-of-day sales from cumulative sales at that hour."""
    return projections.revenue_regressions(Tables(spark, data_dir))


def store_pace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores each day by their pace at 13:00, relative to each store's own baseline."""
    return projections.pace_ranking(Tables(spark, data_dir))


def similar_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store-day's five most similar earlier days by morning traffic, along with their afternoon traffic."""
    return neighbours.find_similar_days(Tables(spark, data_dir)["pos_headers"])


def off_day_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's bill count on weekday holidays and bridge days as a fraction of that weekday's baseline."""
    return traffic.off_day_effect(*_read_bills_and_holidays(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every store-day, flagged if its bill count is an outlier for the store and day class."""
    return traffic.flag_outlier_days(*_read_bills_and_holidays(spark, data_dir))


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean of each store's daily bill counts using iterative two-sigma clipping."""
    return traffic.clipped_baseline(*_read_bills_and_holidays(spark, data_dir))


def smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily bill counts with an exponentially smoothed level that tracks the trend."""
    return traffic.smoothed_baseline(*_read_bills_and_holidays(spark, data_dir))


def day_completion_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles, across all stores, of the fraction of the daily total reached by each quarter hour."""
    return distributions.completion_bands(Tables(spark, data_dir))


def tab_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit duration quantiles by start hour, per store and overall."""
    return distributions.stay_duration_quantiles(Tables(spark, data_dir)["pos_tabs"])


def rolling_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill amount quantiles per store and day over a rolling 28-day window."""
    return distributions.rolling_spend(Tables(spark, data_dir)["pos_headers"])


def store_day_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store-day's bill count with the expected count for a store of that size on that date."""
    return factors.store_day_factors(
        daily_bills(Tables(spark, data_dir)["pos_headers"])
    )


def store_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into four clusters by hourly traffic profile, independent of store size."""
    return clusters.cluster_stores(Tables(spark, data_dir)["pos_headers"])


def ticket_forecast_model(
    spark: SparkSession, data_dir: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the model's 13:00 forecast of each held-out day's bill count, alongside the heuristic projection."""
    return forecasts.forecast_bills(Tables(spark, data_dir), train_before)


def food_demand_forecast(
    spark: SparkSession, data_dir: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Return the model's day-ahead forecast of each held-out day's food demand, alongside the store's mean."""
    return forecasts.forecast_food(Tables(spark, data_dir), train_before)


def off_day_classifier(
    spark: SparkSession, data_dir: str, *, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict an off-day score for each held-out weekday. A high score on a working day suggests a missing holiday."""
    return forecasts.score_off_days(Tables(spark, data_dir), train_before)
