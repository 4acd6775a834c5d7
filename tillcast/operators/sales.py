"""Paid sales: POS operations joined to their sales and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import CENTS, COUNT, MONEY, divide_truncate
from tillcast.functions.rules import SALE_OPERATION, VALID_PAYMENT
from tillcast.session import prepare_lookup
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.schemas import OPERATION_KEY
from tillcast.sources.tables import Tables


def paid_sales(tables: Tables) -> DataFrame:
    """Return one row per closed, uncancelled sale with a known sale mode and a valid payment.

    Payments are aggregated before the join, so a split bill counts its party once. A sale that is both
    live and archived yields two rows. The three tables are joined in one shuffle on a high-cardinality key,
    which avoids skew from large stores. Sort-merge joins are hinted because the tables compress so well
    that Spark would otherwise broadcast millions of rows.
    """
    operations = tables["pos_operations"].filter(SALE_OPERATION)
    sales = tables["pos_sales"].filter("closed")
    payments = tables["pos_payments"].filter(VALID_PAYMENT)
    modes = tables["sale_modes"].selectExpr("sale_mode_id", "upper(name) AS mode")
    return (
        payments.groupBy(OPERATION_KEY)
        .agg(MONEY.total("amount").alias("total"))
        .join(operations.hint("merge"), OPERATION_KEY)
        .join(sales.hint("merge"), OPERATION_KEY)
        .join(prepare_lookup(modes), "sale_mode_id")
        .selectExpr(
            *OPERATION_KEY,
            "business_date",
            "closed_at",
            "sale_mode_id",
            "mode",
            "party_size",
            "total",
        )
    )


def sale_mode_summary(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute guests, revenue and average ticket (truncated to cents) per store, business date and sale mode."""
    return (
        sales.filter("business_date IS NOT NULL")
        .groupBy("store_id", "business_date", "sale_mode_id", "mode")
        .agg(
            F.count("*").alias("paid_count"),
            F.sum("party_size").alias("people"),
            MONEY.total("total").alias("total"),
        )
        .withColumns(
            {
                "unit": F.when(
                    F.col("sale_mode_id").isin(*settings.people_modes), "people"
                ).otherwise("services"),
                "mode_ticket": F.expr(
                    CENTS.from_whole(divide_truncate("total * 100", "people"))
                ),
            }
        )
    )


def chain_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate paid sales by every combination of month, store and sale mode; a null dimension means "all".

    The cube is computed over monthly totals, so individual sales are aggregated only once.
    """
    monthly = (
        sales.filter("business_date IS NOT NULL")
        .groupBy(
            F.trunc("business_date", "month").alias("month"), "store_id", "sale_mode_id"
        )
        .agg(
            F.count("*").alias("paid_count"),
            F.sum("party_size").alias("people"),
            F.sum("total").alias("takings"),
        )
    )
    return (
        monthly.cube("month", "store_id", "sale_mode_id")
        .agg(
            F.sum("paid_count").alias("paid_count"),
            F.count_distinct("store_id").alias("stores"),
            COUNT.total("people").alias("people"),
            MONEY.total("takings").alias("takings"),
        )
        .withColumn("spend_per_person", MONEY.quotient("takings", "people"))
    )
