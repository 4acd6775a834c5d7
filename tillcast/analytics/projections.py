"""Intraday store rankings and end-of-day projection accuracy."""

from __future__ import annotations

from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import DAY, HOUR
from tillcast.functions.numbers import MONEY, RATIO, divide_half_up
from tillcast.operators.calendar import store_days
from tillcast.operators.ledger import ledger
from tillcast.operators.measures import Measures
from tillcast.operators.readings import read_on_schedule
from tillcast.session import materialize
from tillcast.settings import (
    DEFAULTS,
    HOURLY_CHECKS,
    MID_LUNCH_TIME,
    Schedule,
    Settings,
)
from tillcast.sources.tables import Tables

_CUTOFF_HOUR = f"int(cutoff DIV {HOUR}) AS cutoff_hour"


def _end_of_day_sql(column: str) -> str:
    return f"max(if(cutoff = {DAY}, {column}, NULL)) OVER (PARTITION BY store_id, day)"


def projection_errors(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute guest and revenue projection errors against end-of-day actuals per store, hour and measure."""
    measures = Measures(
        ["projected_tickets", "projected_revenue", "paid_people", "net_revenue"],
        settings,
    )
    return (
        measures.on_schedule(
            tables, store_days(tables["pos_headers"]), HOURLY_CHECKS, day_end=True
        )
        .selectExpr(
            "store_id",
            _CUTOFF_HOUR,
            f"CAST(projected_tickets - {_end_of_day_sql('paid_people')} AS {MONEY.type}) AS tickets",
            f"CAST(projected_revenue - {_end_of_day_sql('net_revenue')} AS {MONEY.type}) AS revenue",
        )
        .unpivot(
            ["store_id", "cutoff_hour"], ["tickets", "revenue"], "measure", "error"
        )
        .filter("cutoff_hour < 24 AND error IS NOT NULL")
        .groupBy("store_id", "cutoff_hour", "measure")
        .agg(
            F.count("*").alias("days"),
            MONEY.quotient(MONEY.total("error"), F.count("*")).alias("mean_error"),
            MONEY.quotient(MONEY.total(F.abs("error")), F.count("*")).alias(
                "mean_abs_error"
            ),
            F.max(F.abs("error")).alias("max_abs_error"),
        )
    )


def revenue_regressions(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a least-squares regression of end-of-day item sales on cumulative item sales per store and hour."""
    entries_df = ledger(tables, ["item_sales"], settings).filter(
        F.col("day") > settings.base_date
    )
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    r2 = "pow(regr_sxy(y, x), 2) / (regr_sxx(y, x) * regr_syy(y, x))"
    return (
        read_on_schedule(entries_df, HOURLY_CHECKS, day_end=True)
        .withColumn("sold", F.col("item_sales") / 10**MONEY.places)
        .selectExpr(
            "store_id",
            _CUTOFF_HOUR,
            "coalesce(sold, 0D) AS x",
            f"{_end_of_day_sql('sold')} AS y",
        )
        .filter("cutoff_hour < 24 AND y IS NOT NULL")
        .groupBy("store_id", "cutoff_hour")
        .agg(
            F.count("*").alias("days"),
            F.expr(f"if({x_varies}, regr_slope(y, x), NULL) AS slope"),
            F.expr(f"if({x_varies}, regr_intercept(y, x), NULL) AS intercept"),
            F.expr(f"if({x_varies} AND {y_varies}, {r2}, NULL) AS r2"),
        )
    )


def pace_ranking(
    tables: Tables, cutoff: time = MID_LUNCH_TIME, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank stores each day by pace: guest count divided by baseline bill count at `cutoff`. Ties share a rank.

    Ranks are derived from store counts per distinct pace, so no single task sorts all of a day's stores.
    """
    pace_df = materialize(
        Measures(["tickets", "before_avg"], settings)
        .on_schedule(tables, store_days(tables["pos_headers"]), Schedule.once(cutoff))
        .filter("tickets IS NOT NULL AND before_avg IS NOT NULL")
        .withColumn(
            "pace",
            F.expr(
                RATIO.from_whole(
                    divide_half_up(RATIO.to_whole("tickets"), "before_avg")
                )
            ),
        )
    )
    ranks_df = (
        pace_df.groupBy("day", "pace")
        .agg(F.count("*").alias("tied"))
        .selectExpr(
            "day",
            "pace",
            "1 + sum(tied) OVER (PARTITION BY day ORDER BY pace DESC) - tied AS place",
            "sum(tied) OVER (PARTITION BY day) AS stores",
        )
    )
    ranked_stores_df = pace_df.join(ranks_df, ["day", "pace"])
    return ranked_stores_df.select(
        "day", "store_id", "tickets", "before_avg", "pace", "place", "stores"
    )
