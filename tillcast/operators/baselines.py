"""Baseline statistics for each metric at the same time of day on comparable days."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import time_of_day
from tillcast.functions.numbers import CENTS, divide_half_up
from tillcast.operators.calendar import history_class, with_day_class
from tillcast.operators.ledger import ledger
from tillcast.operators.requests import Requests
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.tables import Tables

SUMMARY_TYPE = "struct<days: bigint, sum: bigint, min: bigint, max: bigint>"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Series(NamedTuple):
    """A metric with one value per day and cutoff time, defined in SQL over a reading. Null excludes the day.

    Attributes:
        amounts: The ledger amounts the metric depends on.
        finished: SQL for its value on a completed day.
        current: SQL for its value on the reporting day, when later rows are not yet available.
    """

    amounts: tuple[str, ...]
    finished: str
    current: str


def _to_cents(money: str) -> str:
    return divide_half_up(money, "100")


def daily_series(settings: Settings = DEFAULTS) -> dict[str, Series]:
    """Return the baseline series definitions by name. Money is in integer cents and food is in grams."""
    before_col = "shift_bills_before" if settings.within_shift else "bills_before"
    after_col = "shift_bills_after" if settings.within_shift else "bills_after"
    sales = Series(
        ("sales_before",), _to_cents("sales_before"), _to_cents("sales_before")
    )
    if settings.aligned_discounts:
        discount_cols = ("discounts_before", "discounts_before_seen")
        discount = Series(
            discount_cols, *(_to_cents(f"coalesce({col}, 0)") for col in discount_cols)
        )
    else:
        discount_cols = ("day_discounts", "day_discounts_seen")
        discount = Series(discount_cols, *map(_to_cents, discount_cols))
    food_cols = ("food_before", "food_before_seen")
    mention_cols = ("mentions_before", "mentions_before_seen")
    return {
        "before": Series(
            (before_col,), f"nullif({before_col}, 0)", f"nullif({before_col}, 0)"
        ),
        "after": Series((after_col,), f"nullif({after_col}, 0)", "NULL"),
        "sales": sales,
        "discount": discount,
        "revenue": Series(
            sales.amounts + discount.amounts,
            f"{sales.finished} - {discount.finished}",
            f"{sales.current} - {discount.current}",
        ),
        "partner": Series(mention_cols, *mention_cols),
        "food": Series(food_cols, *food_cols),
        "later_food": Series(
            ("food_after", "food_lines_after"),
            "if(food_lines_after > 0, food_after, NULL)",
            "NULL",
        ),
        # Food weight and bill count, restricted to days where both are non-null.
        "paired_food": Series(
            (*food_cols, "bills_before"),
            *(f"nvl2(bills_before, {col}, NULL)" for col in food_cols),
        ),
        "paired_bills": Series(
            (*food_cols, "bills_before"),
            *(f"nvl2({col}, bills_before, NULL)" for col in food_cols),
        ),
    }


def required_amounts(series: Mapping[str, Series]) -> set[str]:
    """Return the ledger amounts that the given series depend on."""
    return {amount for spec in series.values() for amount in spec.amounts}


def with_baselines(
    readings_df: DataFrame,
    series: Mapping[str, Series],
    holidays_df: DataFrame,
    settings: Settings = DEFAULTS,
    required_fields: Collection[str] | None = None,
) -> DataFrame:
    """Return the requested readings with a `(days, sum, min, max)` struct per series over their comparable days.

    A single cumulative window, with one row per day, covers all requested days for a store and cutoff time.
    Each day is assigned to the cohort it provides history for and, if requested, to the cohort it is
    compared with. These can differ on Sundays, holidays and bridge days.

    If `required_fields` is given, only those fields (such as `food.sum`) are computed.
    """
    cohorts_df = (
        with_day_class(readings_df, holidays_df)
        .selectExpr("*", "explode(array(true, false)) AS cohort")
        .selectExpr(
            "*",
            f"cohort <=> {history_class(settings)} AS member",
            "asked AND cohort = is_workday AS compared",
        )
        .filter("member OR compared")
        .selectExpr(
            "*",
            *(
                f"bigint(if(member, {spec.finished}, NULL)) AS finished_{name}"
                for name, spec in series.items()
            ),
            *(
                f"bigint(if(member AND {settings.include_today}, {spec.current}, NULL)) AS current_{name}"
                for name, spec in series.items()
            ),
        )
    )
    window_sql = f"OVER (PARTITION BY store_id, cutoff, cohort ORDER BY day {PRECEDING_ROWS_FRAME})"

    def build_summary_sql(name: str) -> str:
        fields = {
            "days": f"count(finished_{name}) {window_sql} + nvl2(current_{name}, 1, 0)",
            "sum": f"coalesce(sum(finished_{name}) {window_sql}, 0) + coalesce(current_{name}, 0)",
            "min": f"least(min(finished_{name}) {window_sql}, current_{name})",
            "max": f"greatest(max(finished_{name}) {window_sql}, current_{name})",
        }
        field_exprs = (
            f"{sql} AS {field}"
            for field, sql in fields.items()
            if required_fields is None or f"{name}.{field}" in required_fields
        )
        return f"struct({', '.join(field_exprs)}) AS {name}"

    return (
        cohorts_df.selectExpr(
            *readings_df.columns, "compared", *map(build_summary_sql, series)
        )
        .filter("compared")
        .drop("compared")
    )


def with_single_day_baselines(
    readings_df: DataFrame,
    series: Mapping[str, Series],
    holidays_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the same result as `with_baselines` without a window, for readings that have no earlier days."""
    include_condition = (
        f"{settings.include_today} AND (is_workday <=> {history_class(settings)})"
    )
    value_exprs = (
        f"bigint(if({include_condition}, {spec.current}, NULL)) AS {name}"
        for name, spec in series.items()
    )
    summary_exprs = (
        f"struct(nvl2({name}, 1L, 0L) AS days, coalesce({name}, 0) AS sum, {name} AS min, {name} AS max) AS {name}"
        for name in series
    )
    return (
        with_day_class(readings_df, holidays_df)
        .selectExpr("*", *value_exprs)
        .selectExpr(*readings_df.columns, *summary_exprs)
    )


def summarise_series(value_sql: str, name: str) -> Column:
    """Aggregate a SQL expression into a `(days, sum, min, max)` struct. Expects one row per day."""
    cast_sql = f"bigint({value_sql})"
    fields_sql = f"count({cast_sql}) AS days, coalesce(sum({cast_sql}), 0) AS sum, min({cast_sql}) AS min, max({cast_sql}) AS max"
    return F.expr(f"struct({fields_sql}) AS {name}")


def merged_summary(name: str) -> Column:
    """Return an aggregate that merges a series' partial summaries over disjoint sets of days."""
    fields_sql = f"sum({name}.days) AS days, sum({name}.sum) AS sum, min({name}.min) AS min, max({name}.max) AS max"
    return F.expr(f"struct({fields_sql}) AS {name}")


def daily_values(
    tables: Tables,
    requests_df: DataFrame,
    series_names: list[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the daily inputs to each request's baselines: `store_id, as_of, day` and the named series.

    Each request also has a row for its own day, with null values unless that day counts as a comparable day.
    """
    series = {name: daily_series(settings)[name] for name in series_names}
    requests = Requests.of(requests_df)
    readings_df = requests.read_with_history(
        ledger(tables, required_amounts(series), settings, requests.dates)
    )
    history_df = with_day_class(readings_df, tables["holidays"]).withColumn(
        "serves", F.expr(history_class(settings))
    )
    distinct_requests_df = (
        requests_df.select("store_id", "as_of")
        .distinct()
        .withColumn("day", F.to_date("as_of"))
    )
    request_cohorts_df = with_day_class(
        distinct_requests_df, tables["holidays"]
    ).select(
        "store_id",
        "as_of",
        time_of_day("as_of").alias("cutoff"),
        F.col("day").alias("today"),
        F.col("is_workday").alias("cohort"),
    )
    value_exprs = (
        f"bigint(CASE WHEN day < today THEN {spec.finished}"
        f" WHEN serves = cohort AND {settings.include_today} THEN {spec.current} END) AS {name}"
        for name, spec in series.items()
    )
    return (
        history_df.join(request_cohorts_df, ["store_id", "cutoff"])
        .filter("day = today OR (day < today AND serves = cohort)")
        .selectExpr("store_id", "as_of", "day", *value_exprs)
    )


def daily_net_revenue(
    tables: Tables, requests_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the daily inputs to the revenue baseline. Each request's rows are contiguous and sorted by date."""
    return (
        daily_values(tables, requests_df, ["sales", "discount"], settings)
        .filter("sales IS NOT NULL AND discount IS NOT NULL")
        .repartition("store_id", "as_of")
        .sortWithinPartitions("store_id", "as_of", "day")
        .selectExpr(
            "store_id",
            "as_of",
            "day",
            f"{CENTS.from_whole('sales')} AS sales_amount",
            f"{CENTS.from_whole('discount')} AS discount_amount",
            f"{CENTS.from_whole('sales - discount')} AS net_amount",
        )
    )


def baseline_bands(
    tables: Tables, requests_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact p10, p50 and p90 of the daily count of bills opened before each request's cutoff time."""
    return (
        daily_values(tables, requests_df, ["before"], settings)
        .groupBy("store_id", "as_of")
        .agg(
            F.count("before").alias("days"),
            F.sort_array(F.collect_list("before")).alias("counts"),
        )
        .selectExpr(
            "store_id",
            "as_of",
            "days",
            *(
                f"get(counts, int((days * {percentile} + 99) DIV 100) - 1) AS p{percentile}"
                for percentile in (10, 50, 90)
            ),
        )
    )
