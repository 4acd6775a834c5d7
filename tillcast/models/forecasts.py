"""Forecasting models for bill counts and food demand, and a classifier for holiday-like days.

Each model is trained across all stores on the days before `train_before`, using features scaled to
each store's volume, and predicts the days on or after that date.
"""

from __future__ import annotations

from datetime import date, time

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.clock import to_micros, time_of_day
from tillcast.functions.numbers import QUANTITY
from tillcast.functions.rules import VALID_ITEM
from tillcast.operators.calendar import (
    FRIDAY,
    MONDAY,
    bills_in_history,
    daily_bills,
    with_day_class,
)
from tillcast.session import materialize
from tillcast.settings import DEFAULTS, MID_LUNCH_TIME, Settings
from tillcast.sources.tables import Tables

# Floating-point sums vary slightly with row order, so fitted parameters are rounded for reproducibility.
_DECIMAL_PLACES = 6

# Prior weight, in morning bills, that shrinks a store's afternoon ratio toward the chain-wide ratio.
_PRIOR_BILLS = 50

# Size of the trailing window, in business days, used for a store's recent level.
_RECENT_DAYS = 14

_IS_WEEKDAY = f"dayofweek(day) BETWEEN {MONDAY} AND {FRIDAY}"
_DAY_TYPE = f"""CASE
    WHEN is_workday OR NOT ({_IS_WEEKDAY}) THEN dayname(day)
    WHEN is_holiday THEN 'holiday'
    ELSE 'bridge' END"""


def forecast_bills(
    tables: Tables,
    train_before: date,
    at: time = MID_LUNCH_TIME,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each store-day's final bill count as of time `at`.

    The remaining count is a fitted blend of two estimates: the count so far scaled by the store's historical
    afternoon-to-morning ratio, and the store's typical afternoon count for the day type. The baseline is the
    count so far plus the store's mean remaining count.
    """
    bill_counts_df = (
        bills_in_history(tables["pos_headers"], settings)
        .groupBy("store_id", "day")
        .agg(
            F.count_if(time_of_day("opened_at") < to_micros(at)).alias("so_far"),
            F.count("*").alias("actual"),
        )
        .withColumn("rest", F.col("actual") - F.col("so_far"))
    )
    labeled_df = _label_days(bill_counts_df, tables, train_before)
    chain_ratio = (
        labeled_df.filter("is_training")
        .agg(F.try_divide(F.sum("rest"), F.sum("so_far")))
        .first()[0]
        or 0.0
    )
    smoothed_ratio = (
        _training_aggregate(F.sum, "rest") + chain_ratio * _PRIOR_BILLS
    ) / (_training_aggregate(F.sum, "so_far") + _PRIOR_BILLS)
    ratio_estimate = F.col("so_far") * F.coalesce(smoothed_ratio, F.lit(chain_ratio))
    seasonal_estimate = (
        F.col("factor")
        * _training_aggregate(F.sum, "rest")
        / _training_aggregate(F.sum, "factor")
    )
    features_df = _with_day_factor(labeled_df, "actual").withColumns(
        {
            "from_morning": ratio_estimate,
            "usual": F.coalesce(seasonal_estimate, ratio_estimate),
            "baseline": F.col("so_far")
            + F.coalesce(_training_aggregate(F.avg, "rest"), F.lit(0.0)),
        }
    )
    prediction = F.col("so_far") + _blend_estimates(
        features_df, ["from_morning", "usual"], "rest"
    )
    return features_df.filter("NOT is_training").select(
        "store_id", "day", "so_far", "actual", "baseline", prediction.alias("predicted")
    )


def forecast_food(
    tables: Tables, train_before: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast kilograms of food sold per store-day, using only earlier days.

    The forecast is the day-type factor times a fitted blend of the store's long-run and recent levels,
    both deseasonalized. The baseline is the store's training mean.
    """
    daily_food_df = (
        tables["pos_items"]
        .filter(
            f"{VALID_ITEM} AND quantity IS NOT NULL AND business_date > DATE '{settings.base_date}'"
        )
        .filter(F.col("group_id") == settings.item_groups.food)
        .groupBy("store_id", F.col("business_date").alias("day"))
        .agg(QUANTITY.total("quantity").alias("actual_kg"))
    )
    labeled_df = _label_days(daily_food_df, tables, train_before)
    chain_total, chain_days = (
        labeled_df.filter("is_training").agg(F.sum("actual_kg"), F.count("*")).first()
    )
    chain_mean = F.lit(float(chain_total / chain_days) if chain_days else 0.0)
    store_mean = F.try_divide(
        _training_aggregate(F.sum, "actual_kg").cast("double"),
        _training_aggregate(F.count, "actual_kg"),
    )

    def estimate_from_window(frame_start: int) -> Column:
        trailing_window = (
            Window.partitionBy("store_id").orderBy("day").rowsBetween(frame_start, -1)
        )
        level = F.sum("actual_kg").over(trailing_window) / F.sum("factor").over(
            trailing_window
        )
        return F.col("factor") * F.coalesce(level, chain_mean)

    features_df = _with_day_factor(labeled_df, "actual_kg").withColumns(
        {
            "long_run": estimate_from_window(Window.unboundedPreceding),
            "recent": estimate_from_window(-_RECENT_DAYS),
            "baseline_kg": F.coalesce(store_mean, chain_mean),
        }
    )
    prediction = _blend_estimates(features_df, ["long_run", "recent"], "actual_kg")
    return features_df.filter("NOT is_training").select(
        "store_id",
        F.col("day").alias("business_date"),
        "actual_kg",
        "baseline_kg",
        prediction.alias("predicted_kg"),
    )


def score_off_days(
    tables: Tables, train_before: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each store's weekdays from 0 to 1 by how closely their traffic resembles a non-working day.

    Fits a logistic regression on the shortfall of the day's bill count relative to the store's running weekday
    mean. If the training data does not contain both classes, the shortfall is used directly as the log-odds.
    """
    cumulative_window = Window.partitionBy("store_id").orderBy("day")
    labeled_df = _label_days(
        daily_bills(tables["pos_headers"], settings).filter(_IS_WEEKDAY),
        tables,
        train_before,
    )
    features_df = labeled_df.withColumns(
        {
            "is_off": ~F.col("is_workday"),
            "shortfall": 1
            - F.col("headers") / F.avg("headers").over(cumulative_window),
        }
    )
    slope, intercept = 1.0, 0.0
    if (
        labeled_df.filter("is_training").agg(F.count_distinct("is_workday")).first()[0]
        == 2
    ):
        train_df = features_df.filter("is_training").select(
            _assemble_features(["shortfall"]), F.expr("double(is_off) AS label")
        )
        model = LogisticRegression(regParam=0.01).fit(train_df)
        slope = round(float(model.coefficients[0]), 3)
        intercept = round(model.intercept, 3)
    score = 1 / (1 + F.exp(-(intercept + slope * F.col("shortfall"))))
    return features_df.filter("NOT is_training").select(
        "store_id", "day", "headers", "is_off", score.alias("score")
    )


def _label_days(daily_df: DataFrame, tables: Tables, train_before: date) -> DataFrame:
    """Add calendar flags, `day_type` and `is_training`, and materialize to avoid rescanning the fact table."""
    classified_df = with_day_class(daily_df, tables["holidays"])
    return materialize(
        classified_df.withColumns(
            {"day_type": F.expr(_DAY_TYPE), "is_training": F.col("day") < train_before}
        )
    )


def _training_aggregate(agg_func, column: str) -> Column:
    """Return a window aggregate of `column` over each store's training days."""
    ordered_window = Window.partitionBy("store_id").orderBy("day")
    store_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return agg_func(F.expr(f"if(is_training, {column}, NULL)")).over(store_window)


def _with_day_factor(labeled_df: DataFrame, value_col: str) -> DataFrame:
    """Add `factor`, the chain-wide ratio of training values to store means per day type. It is always positive."""
    factors_df = (
        labeled_df.withColumn("store_mean", _training_aggregate(F.avg, value_col))
        .filter("is_training")
        .groupBy("day_type")
        .agg(
            F.round(
                F.try_divide(F.sum(value_col).cast("double"), F.sum("store_mean")),
                _DECIMAL_PLACES,
            ).alias("factor")
        )
        .filter("factor > 0")
    )
    # Safe to broadcast: one row per day type (the seven days of the week, 'holiday' and 'bridge').
    return labeled_df.join(F.broadcast(factors_df), "day_type", "left").fillna(
        1.0, "factor"
    )


def _assemble_features(columns: list[str]) -> Column:
    return array_to_vector(F.array(*columns)).alias("features")


def _blend_estimates(
    features_df: DataFrame, estimate_cols: list[str], target_col: str
) -> Column:
    """Fit a weighted sum of the estimates to the target on training days and return it, floored at 0.

    Samples are weighted inversely to volume because the variance of a count grows with its size. The fit is
    a ridge regression toward equal weights, with a prior worth one average day, so it is well defined for
    any number of training days, including zero.
    """
    sample_weight = 1 / (
        1 + sum(F.abs(name) for name in estimate_cols) / len(estimate_cols)
    )
    moment_exprs = [
        F.sum(sample_weight * F.col(left) * F.col(right))
        for left in estimate_cols
        for right in (*estimate_cols, target_col)
    ]
    num_days, *moment_sums = (
        features_df.filter("is_training").agg(F.count("*"), *moment_exprs).first()
    )
    moments = np.array([total or 0.0 for total in moment_sums]).reshape(
        len(estimate_cols), -1
    )
    gram = moments[:, :-1]
    prior_weights = np.full(len(estimate_cols), 1 / len(estimate_cols))
    penalty = (1 + np.trace(gram) / len(estimate_cols)) / (1 + num_days)
    coefficients = np.linalg.solve(
        gram + penalty * np.eye(len(estimate_cols)),
        moments[:, -1] + penalty * prior_weights,
    )
    weights = coefficients.round(_DECIMAL_PLACES).tolist()
    return F.greatest(
        sum(
            weight * F.col(name)
            for weight, name in zip(weights, estimate_cols, strict=True)
        ),
        F.lit(0.0),
    )
