"""Data quality checks for till table faults that cause snapshots to silently drop or double-count values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.rules import VALID_PAYMENT
from tillcast.session import prepare_lookup
from tillcast.sources.schemas import OPERATION_KEY
from tillcast.sources.tables import Tables, union_all

# Date columns and validity flag columns for each table with row IDs.
_DATE_AND_FLAG_COLUMNS = {
    "pos_items": (["business_date", "sold_at"], ["cancelled", "transferred"]),
    "pos_discounts": (["business_date", "received_at"], ["cancelled"]),
    "pos_headers": (["opened_at"], ["cancelled"]),
}


def integrity_faults(tables: Tables) -> DataFrame:
    """Return `store_id, fault, cases` for each fault type found in a store. A source row may have several faults."""
    fault_dfs = [
        _count_operation_faults(tables),
        _count_tab_faults(tables["pos_tabs"]),
        *(
            _count_row_faults(tables[table], *columns)
            for table, columns in _DATE_AND_FLAG_COLUMNS.items()
        ),
    ]
    return (
        union_all(fault_dfs)
        .groupBy("store_id", "fault")
        .agg(F.sum("cases").alias("cases"))
        .filter("cases > 0")
    )


def _count_faults(df: DataFrame, **fault_exprs: str) -> DataFrame:
    """Sum each fault's SQL expression per store. An expression is either a predicate or a count."""
    sum_exprs = (
        F.expr(f"sum(bigint({expr})) AS {fault}") for fault, expr in fault_exprs.items()
    )
    totals_df = df.groupBy("store_id").agg(*sum_exprs)
    return totals_df.unpivot("store_id", list(fault_exprs), "fault", "cases")


def _count_operation_faults(tables: Tables) -> DataFrame:
    """Count operation, sale and payment faults, aggregating on the operation key to avoid an anti-join per fault."""
    modes_df = tables["sale_modes"].selectExpr("sale_mode_id", "1 AS known_modes")
    sales_df = tables["pos_sales"].join(
        prepare_lookup(modes_df), "sale_mode_id", "left"
    )
    combined_df = union_all(
        [
            tables["pos_operations"].selectExpr(*OPERATION_KEY, "1 AS operations"),
            sales_df.selectExpr(
                *OPERATION_KEY,
                "1 AS sales",
                "int(closed) AS closed_sales",
                "known_modes",
            ),
            tables["pos_payments"].selectExpr(
                *OPERATION_KEY, "1 AS payments", f"int({VALID_PAYMENT}) AS paid"
            ),
        ]
    )
    count_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns
        if name not in OPERATION_KEY
    )
    unmatched_counts_df = _count_faults(
        combined_df.groupBy(OPERATION_KEY).agg(*count_exprs),
        sale_without_operation="if(operations = 0, sales, 0)",
        payment_without_operation="if(operations = 0, payments, 0)",
        closed_without_payment="if(paid = 0, closed_sales, 0)",
        unknown_mode="sales - known_modes",
    )
    operation_counts_df = (
        tables["pos_operations"]
        .filter("source IN ('live', 'archive')")
        .groupBy("store_id", "operation_id")
        .count()
    )
    return unmatched_counts_df.unionByName(
        _count_faults(operation_counts_df, in_both_sources="count > 1")
    )


def _count_tab_faults(tabs: DataFrame) -> DataFrame:
    return _count_faults(
        tabs,
        tab_reversed="closed_at < opened_at",
        tab_status="status = nvl2(closed_at, 'open', 'closed')",
    )


def _count_row_faults(df: DataFrame, dates: list[str], flags: list[str]) -> DataFrame:
    """Count duplicate IDs, null dates and null flags. ID bitmaps are far cheaper to shuffle than the raw IDs."""

    def count_nulls_sql(columns: list[str]) -> str:
        return f"count_if({' OR '.join(f'{column} IS NULL' for column in columns)})"

    id_buckets_df = df.groupBy("store_id", F.shiftright("row_id", 6)).agg(
        F.expr(
            "count(*) - bit_count(bit_or(shiftleft(1L, int(row_id & 63)))) AS repeats"
        ),
        F.expr(f"{count_nulls_sql(dates)} AS without_date"),
        F.expr(f"{count_nulls_sql(flags)} AS without_flag"),
    )
    return _count_faults(
        id_buckets_df,
        repeated_row="repeats",
        undated="without_date",
        null_flag="without_flag",
    )
