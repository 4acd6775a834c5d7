"""Daily and monthly aggregations of sales and discounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics import daily, discounts
from tillcast.operators import sales
from tillcast.sources.tables import Tables


def paid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every closed and paid sale with its sale mode, party size and payment total."""
    return sales.paid_sales(Tables(spark, data_dir))


def sale_mode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid sales by store, business date and sale mode (table, counter, etc.)."""
    return sales.sale_mode_summary(paid_sales(spark, data_dir))


def chain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of paid sales over month, store and sale mode, with subtotals and the grand total."""
    return sales.chain_rollup(paid_sales(spark, data_dir))


def month_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-date net revenue per store and business date."""
    return daily.month_to_date(Tables(spark, data_dir))


def day_close_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-day report: paying guests, revenue and food sold per store and business date."""
    return daily.closing_metrics(Tables(spark, data_dir))


def shift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bills, sales, food and discounts by store, day and the shift in which they were recorded."""
    return daily.shift_metrics(Tables(spark, data_dir))


def discounts_since_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's discount count and total amount over the full history."""
    return discounts.discounts_since_base(Tables(spark, data_dir)["pos_discounts"])


def partner_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the partner's monthly statement per store, including receipts that only partially match its discount name."""
    return discounts.partner_statement(Tables(spark, data_dir)["pos_discounts"])


def discount_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of discount names per month, by store and overall."""
    return discounts.distinct_names(Tables(spark, data_dir)["pos_discounts"])


def frequent_discount_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the names that appear on at least 1% of the chain's non-partner discounts, per month."""
    return discounts.find_frequent_names(Tables(spark, data_dir)["pos_discounts"])
