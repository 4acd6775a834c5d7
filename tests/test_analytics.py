"""Validate approximate and iterative analytics against brute-force reference results."""

from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction
from statistics import mean, pvariance

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.chain import csv_to_df
from tests.compare import (
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
    run_sql,
)
from tillcast.analytics import traffic
from tillcast.analytics.discounts import distinct_names
from tillcast.plans import sales, studies
from tillcast.plans.definitions import load_sql_definition


@pytest.fixture(params=["dirty_dir", "busy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result_df, group_keys, count_column, groups, error):
    """Assert that each percentile column (`p..`) holds a value from its group, with a rank error of at most `error`."""
    rows_by_key = {
        tuple(row[key] for key in group_keys): row
        for row in result_df.toArrow().to_pylist()
    }
    assert len(rows_by_key) == groups.num_rows > 0
    for key, group in zip(
        groups.select(group_keys).to_pylist(), groups["members"], strict=True
    ):
        row, group_values = rows_by_key[tuple(key.values())], group.values.to_numpy()
        assert row[count_column] == len(group_values)
        for column in (name for name in row if name[1:].isdigit()):
            value = float(row[column])
            quantile = int(column[1:]) / 100
            assert value in group_values
            assert (group_values <= value).mean() >= quantile - error
            assert (group_values < value).mean() <= quantile + error


def test_tab_duration_quantiles(spark, data_dir):
    sql = """
        SELECT store_id, hour(opened_at) AS opened_hour, list(epoch_us(closed_at - opened_at) // 1000000) AS members
        FROM pos_tabs WHERE closed_at > opened_at GROUP BY GROUPING SETS ((store_id, opened_hour), (opened_hour))
    """
    result_df = studies.tab_duration_quantiles(spark, data_dir)
    groups = run_sql(data_dir, sql)
    assert_quantiles(
        result_df, ["store_id", "opened_hour"], "tabs", groups, error=0.002
    )
    assert sorted(row.longest for row in result_df.collect()) == sorted(
        map(max, groups["members"].to_pylist())
    )


def test_rolling_spend_quantiles(spark, data_dir):
    sql = """
        WITH bills AS (
            SELECT store_id, opened_at::DATE AS day, subtotal FROM pos_headers WHERE NOT cancelled AND subtotal NOTNULL
        )
        SELECT d.store_id, d.day, list(subtotal::DOUBLE) AS members
        FROM (SELECT DISTINCT store_id, day FROM bills) d
        JOIN bills b ON b.store_id = d.store_id AND b.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL
    """
    result_df = studies.rolling_spend_quantiles(spark, data_dir)
    assert_quantiles(
        result_df, ["store_id", "day"], "bills", run_sql(data_dir, sql), error=0.01
    )


def test_completion_bands(spark, data_dir):
    sql = f"""
        SELECT is_workday, cutoff, list(share) AS members
        FROM (
            SELECT d.store_id, day, is_workday, headers, strftime(until, '%H:%M') AS cutoff,
                   (20000 * count_if(opened_at < until) + count(*)) // (2 * count(*)) / 10000 AS share
            FROM (SELECT *, day + to_minutes(unnest(range(690, 1141, 15))) AS until
                  FROM ({load_sql_definition("daily_bills")})) d
            JOIN pos_headers h ON h.store_id = d.store_id AND opened_at::DATE = day
            GROUP BY ALL
        )
        GROUP BY ALL
    """
    result_df = studies.day_completion_bands(spark, data_dir)
    assert_quantiles(
        result_df,
        ["is_workday", "cutoff"],
        "store_days",
        run_sql(data_dir, sql),
        error=0.01,
    )


def test_distinct_name_estimates(spark, data_dir):
    sql = f"""
        SELECT month, store_id, count(*), count(DISTINCT plain_name)
        FROM (SELECT *, date_trunc('month', business_date)::DATE AS month FROM ({load_sql_definition("valid_discounts")}))
        WHERE month NOTNULL AND name NOTNULL
        GROUP BY GROUPING SETS ((month, store_id), (month))
    """
    exact = {
        tuple(row[:2]): row[2:]
        for row in map(list, map(dict.values, run_sql(data_dir, sql).to_pylist()))
    }
    actual = sales.discount_name_counts(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for month, store, discount_count, estimate in actual:
        assert [discount_count, estimate] == [
            exact[month, store][0],
            pytest.approx(exact[month, store][1], rel=0.03),
        ]


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    valid_exprs = (
        "DATE '2017-03-08' AS business_date",
        "1 AS amount",
        "false AS cancelled",
    )
    coupons_df = spark.range(60_000, numPartitions=1).selectExpr(
        "id % 2 AS store_id", "'coupon ' || id AS name", *valid_exprs
    )
    variants = (
        coupons_df,
        coupons_df.sortWithinPartitions(F.desc("name")),
        coupons_df.union(coupons_df).repartition(7),
    )
    first, *others = (
        collect_sorted_rows(distinct_names(df), "store_id", "distinct_names")
        for df in variants
    )
    assert [estimate for _, estimate in first] == pytest.approx(
        [60_000, 30_000, 30_000], rel=0.03
    )
    assert others == [first, first]


def load_daily_series(data_dir):
    series = defaultdict(list)
    for row in run_sql_definition(data_dir, "daily_bills").sort_by("day").to_pylist():
        series[row["store_id"], row["is_workday"]].append(row)
    return series


def clip(counts):
    values, iterations = list(map(Fraction, counts)), 0
    while True:
        mean_count, variance = mean(values), pvariance(values)
        inliers = [
            count for count in values if (count - mean_count) ** 2 <= 4 * variance
        ]
        if inliers == values:
            return (
                len(counts),
                len(values),
                iterations,
                pytest.approx(float(mean_count)),
                min(values),
                max(values),
            )
        values, iterations = inliers, iterations + 1


def test_clipped_baseline(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in studies.clipped_baseline(spark, data_dir).collect()
    }
    assert actual == {
        key: clip([day["headers"] for day in days])
        for key, days in load_daily_series(data_dir).items()
    }


def test_sigma_clipping_keeps_boundary_values_and_handles_large_counts(spark):
    cases = [
        [1, 1, 1, 1, 6],
        [7] * 9,
        [3**power for power in range(25)],
        [10**12] * 5 + [10**12 + 1],
    ]
    rows = [
        (store, date(2017, 1, 9) + timedelta(weeks=week), count)
        for store, counts in enumerate(cases)
        for week, count in enumerate(counts)
    ]
    daily_df = spark.createDataFrame(rows, "store_id bigint, day date, headers bigint")
    actual = sorted(
        traffic.clipped_baseline(
            daily_df, csv_to_df(spark, "holidays", "day_text")
        ).collect()
    )
    assert [row[2:] for row in actual] == list(map(clip, cases))


def test_smoothed_baseline(spark, data_dir):
    expected_rows = []
    for days in load_daily_series(data_dir).values():
        forecast = None
        level = float(days[0]["headers"])
        trend = 0
        for index, day in enumerate(days):
            if index:
                forecast, previous_level = level + trend, level
                level = 0.3 * day["headers"] + 0.7 * forecast
                trend = 0.1 * (level - previous_level) + 0.9 * trend
            expected_rows.append({**day, "expected": forecast, "level": level})
    result_df = studies.smoothed_baseline(spark, data_dir)
    assert_same_rows(
        result_df, pa.Table.from_pylist(expected_rows).select(result_df.columns)
    )
