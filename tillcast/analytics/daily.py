"""Metrics for complete business days.

Each analysis unions the rows it needs from several tables and aggregates them once, instead of joining
one aggregate per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.clock import time_of_day
from tillcast.functions.numbers import COUNT, MONEY, QUANTITY
from tillcast.functions.rules import (
    VALID_BILL,
    VALID_DISCOUNT,
    VALID_ITEM,
    food_quantity,
    in_shift,
)
from tillcast.operators.sales import paid_sales
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.tables import Tables, union_all

# Two daily monetary totals reconcile if they differ by less than this amount.
BALANCE_TOLERANCE = "0.01"


def _select_items(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    items_df = (
        tables["pos_items"]
        .filter(VALID_ITEM)
        .withColumn("food", food_quantity(settings))
    )
    return items_df.selectExpr(
        "store_id",
        "business_date AS day",
        "sold_at AS ts",
        "line_total AS sold",
        "line_total AS net",
        "food",
    )


def _select_discounts(tables: Tables) -> DataFrame:
    discounts_df = tables["pos_discounts"].filter(VALID_DISCOUNT)
    return discounts_df.selectExpr(
        "store_id",
        "business_date AS day",
        "received_at AS ts",
        "amount AS discount",
        "-amount AS net",
    )


def _select_bills(tables: Tables) -> DataFrame:
    headers_df = tables["pos_headers"]
    return headers_df.selectExpr(
        "store_id",
        "to_date(opened_at) AS day",
        "opened_at AS ts",
        "1 AS bill",
        "subtotal",
        "cancelled",
    )


def _select_sales(tables: Tables) -> DataFrame:
    return paid_sales(tables).selectExpr(
        "store_id", "business_date AS day", "party_size", "total AS taken"
    )


def _union_dated_rows(*dfs: DataFrame) -> DataFrame:
    return union_all(dfs).filter("day IS NOT NULL")


def month_to_date(tables: Tables) -> DataFrame:
    """Compute net revenue and its month-to-date running total per store and business date."""
    mtd_window = Window.partitionBy(
        "store_id", F.trunc("business_date", "month")
    ).orderBy("business_date")
    return (
        _union_dated_rows(_select_items(tables), _select_discounts(tables))
        .groupBy("store_id", F.col("day").alias("business_date"))
        .agg(MONEY.total("net").alias("day_net"))
        .withColumn("month_total", F.sum("day_net").over(mtd_window).cast(MONEY.type))
    )


def closing_metrics(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute paying guests, net revenue, food quantity and per-guest averages per store and business date."""
    return (
        _union_dated_rows(
            _select_sales(tables),
            _select_items(tables, settings),
            _select_discounts(tables),
        )
        .groupBy("store_id", F.col("day").alias("business_date"))
        .agg(
            COUNT.total("party_size").alias("tickets"),
            MONEY.total("discount").alias("discount_total"),
            MONEY.total("net").alias("net_revenue"),
            QUANTITY.total("food").alias("food_kg"),
        )
        .withColumns(
            {
                "avg_ticket": MONEY.quotient("net_revenue", "tickets"),
                "food_per_person": QUANTITY.quotient("food_kg", "tickets"),
            }
        )
    )


def shift_metrics(tables: Tables, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate bills, sales, food quantity and discounts per store, day and shift (lunch, dinner or 'outside')."""
    is_lunch, is_dinner = (
        F.expr(in_shift("clock", shift)) for shift in (settings.lunch, settings.dinner)
    )
    shift = (
        F.when(is_lunch, settings.lunch.name)
        .when(is_dinner, settings.dinner.name)
        .otherwise("outside")
    )
    return (
        _union_dated_rows(
            _select_bills(tables),
            _select_items(tables, settings),
            _select_discounts(tables),
        )
        .filter("ts IS NOT NULL")
        .withColumn("clock", time_of_day("ts"))
        .groupBy("store_id", "day", shift.alias("shift"))
        .agg(
            F.count("bill").alias("headers"),
            MONEY.total("sold").alias("gross_sales"),
            QUANTITY.total("food").alias("food_kg"),
            MONEY.total("discount").alias("discount_total"),
            MONEY.total("net").alias("net_revenue"),
        )
    )


def reconciliation(tables: Tables) -> DataFrame:
    """Reconcile line item, bill and payment totals per store and day, and report the differences."""
    return (
        _union_dated_rows(
            _select_items(tables),
            _select_discounts(tables),
            _select_sales(tables),
            _select_bills(tables).filter(VALID_BILL),
        )
        .groupBy("store_id", "day")
        .agg(
            MONEY.total("sold").alias("item_sales"),
            MONEY.total("discount").alias("discounts"),
            MONEY.total("taken").alias("takings"),
            MONEY.total("subtotal").alias("header_sales"),
        )
        .withColumns(
            {
                "header_gap": F.expr("header_sales - item_sales").cast(MONEY.type),
                "cash_gap": F.expr("takings - item_sales + discounts").cast(MONEY.type),
            }
        )
        .withColumn(
            "balanced",
            F.expr(f"greatest(abs(header_gap), abs(cash_gap)) < {BALANCE_TOLERANCE}"),
        )
    )
