"""Loading, correcting, archiving and auditing the POS tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.analytics.audit import integrity_faults
from tillcast.analytics.daily import reconciliation
from tillcast.session import new_scratch_path
from tillcast.sources.tables import Tables


def pos_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues per store: orphaned rows, duplicates, invalid tabs, missing dates and flags."""
    return integrity_faults(Tables(spark, data_dir))


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store-day's revenue across three source tables and report the discrepancies."""
    return reconciliation(Tables(spark, data_dir))
