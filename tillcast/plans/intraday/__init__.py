"""Intraday metrics and baselines for each distinct store and as-of timestamp in `refresh_requests`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.numbers import trend_direction
from tillcast.functions.rules import current_shift
from tillcast.operators import baselines
from tillcast.operators.calendar import with_day_class
from tillcast.operators.measures import Measures
from tillcast.settings import DEFAULTS, CohortRule, Settings
from tillcast.sources.tables import Tables

_BEFORE_MEASURES = ("before_avg", "before_min", "before_max")
_AFTER_MEASURES = ("after_avg", "after_min", "after_max")
_REVENUE_MEASURES = ("revenue_avg", "revenue_min", "revenue_max")


def _compute_measures(
    spark: SparkSession, data_dir: str, *names: str, settings: Settings = DEFAULTS
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return Measures(names, settings).at_requests(tables, tables["refresh_requests"])


def open_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tabs open at the as-of timestamp, regardless of the day they were opened."""
    return _compute_measures(spark, data_dir, "open_tabs")


def stale_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open tabs carried over from earlier days, which inflate today's guest count."""
    return _compute_measures(spark, data_dir, "open_tabs", "stale_tabs")


def tickets_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count today's guests as the party sizes of paid sales plus one per open tab. Null until the first paid sale."""
    return _compute_measures(
        spark, data_dir, "paid_count", "paid_people", "open_tabs", "tickets"
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute today's gross line-item sales, total discounts and net revenue."""
    return _compute_measures(
        spark, data_dir, "gross_sales", "discount_total", "net_revenue"
    )


def discount_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down today's discounts by name: exact partner matches, names containing the partner token, and others."""
    partner_measures = ("partner_amount", "partner_count", "partner_customers")
    return _compute_measures(
        spark,
        data_dir,
        "discount_total",
        *partner_measures,
        "other_amount",
        "other_count",
    )


def category_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute today's quantity sold per product category: food in kilograms, the others in whole units."""
    return _compute_measures(spark, data_dir, "drinks", "food_kg", "desserts", "candy")


def average_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute today's net revenue per guest."""
    return _compute_measures(spark, data_dir, "tickets", "net_revenue", "avg_ticket")


def baseline_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max bill count on comparable days up to the same time of day."""
    return _compute_measures(
        spark, data_dir, "before_days", *_BEFORE_MEASURES
    ).withColumnRenamed("before_days", "days")


def baseline_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max count of bills opened on comparable days after the same time of day."""
    return _compute_measures(
        spark, data_dir, "after_days", *_AFTER_MEASURES
    ).withColumnRenamed("after_days", "days")


def baseline_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bill count percentiles on comparable days up to the same time. These are robust to a single outlier."""
    tables = Tables(spark, data_dir)
    return baselines.baseline_bands(tables, tables["refresh_requests"])


def shift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the before and after bill count baselines, restricted to the shift of the as-of timestamp."""
    settings = Settings(within_shift=True)
    measures_df = _compute_measures(
        spark, data_dir, *_BEFORE_MEASURES, *_AFTER_MEASURES, settings=settings
    )
    return measures_df.select(
        "store_id",
        "as_of",
        current_shift("as_of", settings).alias("shift"),
        *_BEFORE_MEASURES,
        *_AFTER_MEASURES,
    )


def calendar_cohort_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both bill count baselines over completed days only, treating past holidays and Sundays as off days."""
    settings = Settings(cohort_rule=CohortRule.CALENDAR, include_today=False)
    measures_df = _compute_measures(
        spark, data_dir, *_BEFORE_MEASURES, *_AFTER_MEASURES, settings=settings
    ).withColumn("day", F.to_date("as_of"))
    classified_df = with_day_class(measures_df, Tables(spark, data_dir)["holidays"])
    return classified_df.select(
        "store_id", "as_of", "is_workday", *_BEFORE_MEASURES, *_AFTER_MEASURES
    )


def daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inputs to the revenue baseline, one row per request and comparable day."""
    tables = Tables(spark, data_dir)
    return baselines.daily_net_revenue(tables, tables["refresh_requests"])


def revenue_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max sales on comparable days up to the same time, net of full-day discounts."""
    return _compute_measures(
        spark, data_dir, "revenue_days", *_REVENUE_MEASURES
    ).withColumnRenamed("revenue_days", "days")


def aligned_revenue_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue baseline with one cutoff time for sales and discounts, keeping days without discounts."""
    measures_df = _compute_measures(
        spark,
        data_dir,
        "revenue_days",
        *_REVENUE_MEASURES,
        settings=Settings(aligned_discounts=True),
    )
    return measures_df.withColumnRenamed("revenue_days", "days")


def partner_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean count of discounts containing the partner token on comparable days up to the same time."""
    return _compute_measures(
        spark, data_dir, "partner_days", "partner_avg"
    ).withColumnRenamed("partner_days", "days")


def food_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean food quantity sold on comparable days up to the same time, in total and per bill."""
    return _compute_measures(spark, data_dir, "food_kg_avg", "food_per_person_avg")


def food_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare today's total and per-guest food quantities with their baselines, labeling each up, flat or down."""
    names = ("food_kg", "food_kg_avg", "food_per_person", "food_per_person_avg")
    filled_df = _compute_measures(spark, data_dir, *names).withColumns(
        {name: F.expr(f"coalesce({name}, 0)") for name in names}
    )
    return filled_df.select(
        "store_id",
        "as_of",
        "food_kg",
        "food_kg_avg",
        trend_direction("food_kg", "food_kg_avg").alias("food_direction"),
        "food_per_person",
        "food_per_person_avg",
        trend_direction("food_per_person", "food_per_person_avg").alias(
            "per_person_direction"
        ),
    )


def pace_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how far today's guest count is from the mean and max of comparable days up to the same time."""
    return _compute_measures(
        spark,
        data_dir,
        "tickets",
        "before_avg",
        "before_max",
        "diff_vs_avg",
        "diff_vs_max",
    )


def ticket_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the end-of-day guest count as the current count plus the mean count of later bills on comparable days."""
    return _compute_measures(
        spark, data_dir, "tickets", "after_avg", "projected_tickets"
    )


def revenue_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project end-of-day revenue, assuming the average spend per guest stays constant."""
    return _compute_measures(
        spark, data_dir, "avg_ticket", "projected_tickets", "projected_revenue"
    )


def food_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project today's remaining food demand and the resulting end-of-day total."""
    return _compute_measures(
        spark, data_dir, "food_kg", "later_food_avg", "projected_food_kg"
    )
