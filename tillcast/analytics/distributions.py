"""Quantiles of bill amounts, stay durations and intraday completion, using mergeable sketches of bounded size.

Quantiles are not interpolated: each is a value observed in its group.
"""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.clock import DAY, at_time, format_minute
from tillcast.functions.numbers import COUNT, MONEY, RATIO, NumericType, divide_half_up
from tillcast.functions.rules import VALID_BILL
from tillcast.operators.calendar import with_day_class
from tillcast.operators.ledger import ledger
from tillcast.operators.readings import read_on_schedule
from tillcast.session import spread
from tillcast.settings import DEFAULTS, Schedule, Settings
from tillcast.sources.tables import Tables

QUARTER_HOURS = Schedule(time(11, 30), time(19), timedelta(minutes=15))

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# A KLL sketch of this size is exact up to 1,024 values, with a rank error of about 0.3% beyond that.
_KLL_SIZE = 1024


def _fractions_sql(percentiles: tuple[int, ...]) -> str:
    return f"array({', '.join(f'{percentile / 100}D' for percentile in percentiles)})"


def _approx_quantiles(column: str, percentiles: tuple[int, ...]) -> Column:
    return F.expr(
        f"percentile_approx({column}, {_fractions_sql(percentiles)}, {_PERCENTILE_ACCURACY}) AS quantiles"
    )


def _quantile_columns(
    percentiles: tuple[int, ...], numeric_type: NumericType
) -> list[str]:
    """Return SQL expressions that expand the `quantiles` array into columns such as `p50`."""
    return [
        f"{numeric_type.from_whole(f'quantiles[{index}]')} AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]


def completion_bands(
    tables: Tables, cutoffs: Schedule = QUARTER_HOURS, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute chain-wide quantiles of the share of a store's daily bills opened before each cutoff, by day class."""
    percentiles = (10, 50, 90)
    shares_df = (
        read_on_schedule(
            ledger(tables, ["bills_before"], settings), cutoffs, day_end=True
        )
        .withColumn(
            "bills", F.max("bills_before").over(Window.partitionBy("store_id", "day"))
        )
        .filter(f"cutoff < {DAY}")
        .withColumn(
            "share",
            F.expr(
                divide_half_up(RATIO.to_whole("coalesce(bills_before, 0)"), "bills")
            ),
        )
    )
    return (
        with_day_class(shares_df, tables["holidays"])
        .groupBy("is_workday", "cutoff")
        .agg(F.count("*").alias("store_days"), _approx_quantiles("share", percentiles))
        .withColumn("cutoff", at_time(F.lit(settings.base_date), F.col("cutoff")))
        .withColumn("cutoff", format_minute("cutoff"))
        .selectExpr(
            "is_workday", "cutoff", "store_days", *_quantile_columns(percentiles, RATIO)
        )
    )


def stay_duration_quantiles(tabs: DataFrame) -> DataFrame:
    """Compute tab duration quantiles in seconds by arrival hour, per store and chain-wide (null `store_id`)."""
    percentiles = (50, 90, 99)
    return (
        tabs.filter("closed_at > opened_at")
        .selectExpr(
            "store_id",
            "hour(opened_at) AS opened_hour",
            "bigint(closed_at - opened_at) AS stay",
        )
        .groupingSets(
            [["store_id", "opened_hour"], ["opened_hour"]], "store_id", "opened_hour"
        )
        .agg(
            F.count("*").alias("tabs"),
            _approx_quantiles("stay", percentiles),
            F.max("stay").alias("longest"),
        )
        .selectExpr(
            "store_id",
            "opened_hour",
            "tabs",
            *_quantile_columns(percentiles, COUNT),
            "longest",
        )
    )


def rolling_spend(headers: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute bill subtotal quantiles per store and day over a trailing window of `window_days` calendar days.

    Each day is sketched once. Each window then merges its daily sketches instead of reprocessing the bills.
    """
    percentiles = (25, 50, 75, 95)
    return (
        headers.filter(
            f"{VALID_BILL} AND opened_at IS NOT NULL AND subtotal IS NOT NULL"
        )
        .groupBy("store_id", F.to_date("opened_at").alias("opened_on"))
        .agg(
            F.expr(
                f"kll_sketch_agg_bigint({MONEY.to_whole('subtotal')}, {_KLL_SIZE}) AS sketch"
            )
        )
        .transform(spread, "store_id")
        .withColumn(
            "day",
            F.expr(f"explode(sequence(opened_on, opened_on + {window_days - 1}))"),
        )
        .groupBy("store_id", "day")
        .agg(
            F.expr(f"kll_merge_agg_bigint(sketch, {_KLL_SIZE}) AS sketch"),
            F.max("opened_on").alias("latest"),
        )
        .filter("latest = day")
        .withColumn(
            "quantiles",
            F.expr(
                f"kll_sketch_get_quantile_bigint(sketch, {_fractions_sql(percentiles)})"
            ),
        )
        .selectExpr(
            "store_id",
            "day",
            "kll_sketch_get_n_bigint(sketch) AS bills",
            *_quantile_columns(percentiles, MONEY),
        )
    )
