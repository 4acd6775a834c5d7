"""Time series analytics on each store's daily bill counts.

All functions take the output of `daily_bills` (one row per store and day), so the data collected per store
is bounded by the number of days, regardless of sales volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.operators.calendar import FRIDAY, MONDAY, with_day_class

_SERIES_KEYS = ["store_id", "is_workday"]


def off_day_effect(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compare each weekday holiday or bridge day in a store's date range with its workday average for that weekday."""
    weekdays_df = (
        daily.selectExpr(
            "*", "lead(day) OVER (PARTITION BY store_id ORDER BY day) AS next_counted"
        )
        .selectExpr(
            "store_id",
            "headers",
            "posexplode(sequence(day, coalesce(next_counted - 1, day))) AS (gap, day)",
        )
        .selectExpr(
            "store_id",
            "day",
            "if(gap = 0, headers, 0) AS headers",
            "dayofweek(day) AS weekday",
        )
        .filter(F.col("weekday").between(MONDAY, FRIDAY))
    )
    workday_headers = F.expr("if(is_workday, nullif(headers, 0), NULL)")
    weekday_window = Window.partitionBy("store_id", "weekday")
    return (
        with_day_class(weekdays_df, holidays)
        .withColumn("usual_days", F.count(workday_headers).over(weekday_window))
        .withColumn("usual_headers", F.avg(workday_headers).over(weekday_window))
        .filter("NOT is_workday")
        .selectExpr(
            "store_id",
            "day",
            "if(is_holiday, 'holiday', 'bridge') AS kind",
            "headers",
            "usual_days",
            "usual_headers",
            "headers / usual_headers AS ratio",
        )
    )


def flag_outlier_days(
    daily: DataFrame, holidays: DataFrame, mad_threshold: int = 4, min_days: int = 5
) -> DataFrame:
    """Flag days more than `mad_threshold` median absolute deviations from the median for their store and day class."""
    series_window = Window.partitionBy(_SERIES_KEYS)
    deviation = F.expr("abs(headers - median_headers)")
    mad = F.col("spread")
    return (
        with_day_class(daily, holidays)
        .withColumns(
            {
                "median_headers": F.median("headers").over(series_window),
                "days": F.count("*").over(series_window),
            }
        )
        .withColumn("spread", F.median(deviation).over(series_window))
        .withColumn(
            "unusual",
            (F.col("days") >= min_days) & (mad > 0) & (deviation > mad_threshold * mad),
        )
        .select(
            "store_id",
            "day",
            "is_workday",
            "headers",
            "median_headers",
            "spread",
            "unusual",
        )
    )


def clipped_baseline(
    daily: DataFrame, holidays: DataFrame, sigma_threshold: int = 2
) -> DataFrame:
    """Compute the baseline bill count per store and day class, applying sigma clipping until no outliers remain.

    With n counts, their sum S and their sum of squares Q, a count x is within k standard deviations when
    (n*x - S)^2 <= k^2 * (n*Q - S^2). The check uses exact integer arithmetic, so boundary values are retained.
    """
    decimal_type = "DECIMAL(38, 0)"
    inliers_sql = f"""aggregate(
        state.kept,
        struct(CAST(0 AS {decimal_type}) AS s, CAST(0 AS {decimal_type}) AS q),
        (sums, x) -> struct(sums.s + x AS s, sums.q + CAST(x AS {decimal_type}) * x AS q),
        sums -> filter(state.kept, x ->
            (size(state.kept) * x - sums.s) * (size(state.kept) * x - sums.s)
            <= {sigma_threshold**2} * (size(state.kept) * sums.q - sums.s * sums.s)))"""
    # Every iteration except the last removes at least one value, so n iterations are enough for n values.
    sigma_clip_sql = f"""aggregate(
        counts,
        struct(counts AS kept, -1 AS size_before, 0 AS passes),
        (state, unused) -> if(
            size(state.kept) = state.size_before,
            state,
            struct({inliers_sql} AS kept, size(state.kept) AS size_before, state.passes + 1 AS passes)))"""
    return (
        with_day_class(daily, holidays)
        .groupBy(_SERIES_KEYS)
        .agg(F.count("*").alias("days"), F.collect_list("headers").alias("counts"))
        .selectExpr(*_SERIES_KEYS, "days", f"inline(array({sigma_clip_sql}))")
        .selectExpr(
            *_SERIES_KEYS,
            "days",
            "bigint(size(kept)) AS kept_days",
            "passes - 1 AS rounds",
            "aggregate(kept, 0L, (total, x) -> total + x) / size(kept) AS kept_avg",
            "array_min(kept) AS kept_min",
            "array_max(kept) AS kept_max",
        )
    )


def smoothed_baseline(
    daily: DataFrame,
    holidays: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Apply Holt's linear smoothing to each store's workdays and non-workdays as separate series.

    `expected` is the one-step-ahead forecast for a day, and `level` is the estimate after observing that day.
    """
    prev_step_sql = "try_element_at(steps, -1)"
    forecast_sql = f"({prev_step_sql}.level + {prev_step_sql}.trend)"
    level_sql = f"coalesce({level_weight}D * next.headers + {1 - level_weight}D * {forecast_sql}, next.headers)"
    trend_sql = f"coalesce({trend_weight}D * ({level_sql} - {prev_step_sql}.level) + {1 - trend_weight}D * {prev_step_sql}.trend, 0D)"
    steps_sql = f"""aggregate(
        series,
        CAST(array() AS ARRAY<STRUCT<day: DATE, headers: BIGINT, expected: DOUBLE, level: DOUBLE, trend: DOUBLE>>),
        (steps, next) -> array_append(
            steps, struct(next.day, next.headers, {forecast_sql} AS expected, {level_sql} AS level, {trend_sql} AS trend)))"""
    return (
        with_day_class(daily, holidays)
        .groupBy(_SERIES_KEYS)
        .agg(F.expr("sort_array(collect_list(struct(day, headers))) AS series"))
        .selectExpr(*_SERIES_KEYS, f"inline({steps_sql})")
        .select("store_id", "day", "is_workday", "headers", "expected", "level")
    )
