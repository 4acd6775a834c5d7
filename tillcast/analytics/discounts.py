"""Monthly and cumulative discount analytics: totals, name cardinality and name frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import MONEY
from tillcast.functions.rules import (
    VALID_DISCOUNT,
    discount_name,
    is_partner_discount,
    mentions_partner,
)
from tillcast.settings import DEFAULTS, Settings

# HyperLogLog with 2**15 registers has a standard error of 0.6%, and is exact at low cardinality.
_HLL_PRECISION = 15


def _add_month_column(discounts: DataFrame) -> DataFrame:
    valid_df = discounts.filter(f"{VALID_DISCOUNT} AND business_date IS NOT NULL")
    return valid_df.withColumn("month", F.trunc("business_date", "month"))


def discounts_since_base(
    discounts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count and sum each store's valid discounts after the base date. Both are 0 if none of its discounts qualify."""
    eligible_amount = F.expr(
        f"if({VALID_DISCOUNT} AND business_date > DATE '{settings.base_date}', amount, NULL)"
    )
    return discounts.groupBy("store_id").agg(
        F.count(eligible_amount).alias("discount_count"),
        MONEY.total(eligible_amount).alias("discount_total"),
    )


def partner_statement(discounts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate partner discounts, name variants that mention the partner, and all discounts per store and month."""
    is_partner = is_partner_discount(settings)
    return (
        _add_month_column(discounts)
        .withColumns(
            {
                "partner": F.when(is_partner, F.col("amount")),
                "variant": F.when(
                    ~is_partner & mentions_partner(settings), F.col("amount")
                ),
            }
        )
        .groupBy("store_id", "month")
        .agg(
            F.count("partner").alias("partner_count"),
            MONEY.total("partner").alias("partner_amount"),
            # Count distinct dates with a day-of-month bitmap to avoid a second shuffle.
            F.expr(
                "bigint(bit_count(bit_or(shiftleft(nvl2(partner, 1L, 0L), day(business_date))))) AS partner_days"
            ),
            F.count("variant").alias("variant_count"),
            MONEY.total("variant").alias("variant_amount"),
            MONEY.total("amount").alias("discount_total"),
        )
        .withColumn(
            "partner_share", F.expr("double(partner_amount) / double(discount_total)")
        )
    )


def distinct_names(discounts: DataFrame) -> DataFrame:
    """Estimate the number of distinct discount names per month, by store and chain-wide (null `store_id`).

    The chain-wide estimate merges the per-store sketches, so the long tail of coupon codes is never shuffled.
    """
    # Hash the names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(discount_name()), _HLL_PRECISION)
    sketches_df = (
        _add_month_column(discounts)
        .filter("name IS NOT NULL")
        .groupBy("month", "store_id")
        .agg(F.count("*").alias("discounts"), sketch.alias("names"))
    )
    merged_df = sketches_df.groupingSets(
        [["month", "store_id"], ["month"]], "month", "store_id"
    ).agg(
        F.sum("discounts").alias("discounts"), F.hll_union_agg("names").alias("names")
    )
    # Union the sketch with itself: a full sketch's estimate depends on row order until it has been merged.
    estimate = F.hll_sketch_estimate(F.hll_union("names", "names"))
    return merged_df.select(
        "month", "store_id", "discounts", estimate.alias("distinct_names")
    )


def find_frequent_names(
    discounts: DataFrame, min_percent: int = 1, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact counts for names used on at least `min_percent` of a month's named, non-partner discounts."""
    name_counts_df = (
        _add_month_column(discounts)
        .filter(~is_partner_discount(settings) & F.col("month").isNotNull())
        .groupBy("month", discount_name().alias("name"))
        .agg(F.count("*").alias("uses"))
    )
    monthly_totals_df = name_counts_df.groupBy("month").agg(
        F.sum("uses").alias("month_rows")
    )
    # Safe to broadcast: there is only one row per calendar month.
    return name_counts_df.join(F.broadcast(monthly_totals_df), "month").filter(
        F.col("uses") * 100 >= F.col("month_rows") * min_percent
    )
