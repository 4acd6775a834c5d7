"""Decompose daily bill counts into store size factors and chain-wide date factors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import double_array
from tillcast.session import materialize

_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000
_ANDERSON_HISTORY_SIZE = 50


def store_day_factors(daily: DataFrame) -> DataFrame:
    """Model `headers` from `daily_bills` as a store factor times a date factor; `lift` is actual divided by fitted.

    Uses iterative proportional fitting, so the fit matches the totals for every store and every date. Store
    factors are derived from the date factors and stay on the executors. Only the date factors, one value per
    calendar day, are passed between Spark jobs.
    """
    daily = materialize(daily)
    date_rows = sorted(
        daily.groupBy(F.unix_date("day")).agg(F.sum("headers")).collect()
    )
    date_totals = np.array([total for _, total in date_rows], dtype=float)
    epoch_days_sql = (
        f"CAST(array({', '.join(str(day) for day, _ in date_rows)}) AS ARRAY<INT>)"
    )
    indexed = daily.withColumn(
        "position", F.expr(f"int(array_position({epoch_days_sql}, unix_date(day))) - 1")
    )

    # Stores that were open on the same dates can be aggregated and fitted as a single store.
    store_groups = materialize(
        indexed.groupBy("store_id")
        .agg(
            F.expr("sort_array(collect_list(position)) AS positions"),
            F.sum("headers").alias("total"),
        )
        .groupBy("positions")
        .agg(F.sum("total").alias("total"))
    )

    def update_date_factors(log_factors: np.ndarray) -> np.ndarray:
        date_factors_sql = double_array(np.exp(log_factors))
        store_factor_sql = f"total / aggregate(positions, 0D, (so_far, position) -> so_far + {date_factors_sql}[position])"
        store_factors = store_groups.withColumn(
            "size", F.expr(store_factor_sql)
        ).select(F.explode("positions").alias("position"), "size")
        store_factor_sums = [
            total
            for _, total in sorted(
                store_factors.groupBy("position").sum("size").collect()
            )
        ]
        return np.log(date_totals / store_factor_sums)

    log_factors = (
        _solve_fixed_point(update_date_factors, np.log(date_totals))
        if date_rows
        else date_totals
    )
    store_window = "OVER (PARTITION BY store_id)"
    return (
        indexed.withColumn(
            "factor", F.expr(f"{double_array(np.exp(log_factors))}[position]")
        )
        .selectExpr(
            "store_id",
            "day",
            "headers",
            f"factor * sum(headers) {store_window} / sum(factor) {store_window} AS fitted",
        )
        .withColumn("lift", F.col("headers") / F.col("fitted"))
    )


def _solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], estimate: np.ndarray
) -> np.ndarray:
    """Solve `update_fn(x) = x` using Anderson acceleration to reduce iterations, restarting if a step overshoots."""
    results, residuals = [], []
    for _ in range(_MAX_ITERATIONS):
        result = update_fn(estimate)
        residual = result - estimate
        if np.abs(residual).max() < _TOLERANCE:
            return result
        if len(residuals) > 1 and np.linalg.norm(residual) > 2 * np.linalg.norm(
            residuals[-1]
        ):
            estimate, results, residuals = results[-1], [], []
            continue
        results = [*results[-_ANDERSON_HISTORY_SIZE:], result]
        residuals = [*residuals[-_ANDERSON_HISTORY_SIZE:], residual]
        coefficients = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual)[0]
        correction = np.diff(results, axis=0).T @ coefficients
        estimate = result - correction / max(1.0, np.abs(correction).max())
    raise RuntimeError(f"the factors did not settle in {_MAX_ITERATIONS} passes")
