"""Check that shuffle and task sizes stay bounded as data grows. Limits are scaled down to match the synthetic data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.work import measured
from tillcast import Tables
from tillcast.operators.baselines import daily_series, with_baselines
from tillcast.operators.requests import Requests
from tillcast.sources.schemas import COLUMNS, ddl
from tillcast.sources.storage import TotalsTable, create_empty_df
from tillcast.streaming.kitchen import ItemRatesStream


@pytest.fixture
def small_limits(monkeypatch):
    monkeypatch.setattr("tillcast.session.MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr("tillcast.session.VALUES_PER_TASK", 1000)


@pytest.fixture
def sold_twice(spark):
    """Return tables with 2,000 line items for one day, each appearing twice. The first is deleted a day later."""

    def make_table_df(name, num_rows, **exprs):
        cast_exprs = (
            f"CAST({exprs.get(column, 'NULL')} AS {dtype}) {column}"
            for column, dtype in COLUMNS[name].items()
        )
        return spark.range(num_rows).selectExpr(*cast_exprs)

    line_item = {
        "store_id": "id DIV 4000",
        "row_id": "id % 2000",
        "group_id": 4,
        "quantity": 1,
        "line_total": 1,
    }
    sale = {
        "business_date": "'2017-03-07'",
        "sold_at": "'2017-03-07 12:00:00'",
        "cancelled": 0,
        "transferred": 0,
    }
    delete_event = {
        "change_id": 1,
        "table_name": "'pos_items'",
        "version": 1,
        "changed_at": "'2017-03-08'",
        "deleted": 1,
    }
    frames = {
        "pos_items": make_table_df("pos_items", 4000, **line_item, **sale),
        "pos_discounts": create_empty_df(spark, ddl("pos_discounts")),
        "pos_changes": make_table_df("pos_changes", 1, **line_item, **delete_event),
    }
    return Tables(spark, frames=frames)


def rows_per_task(df):
    return Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )


def store_days(spark, num_stores, num_days):
    day_expr = f"DATE '2015-12-30' + int(nullif(id DIV {num_stores}, 0)) AS day"
    columns = (
        "'chain' AS origin",
        "'pos_items' AS table",
        f"id % {num_stores} AS store_id",
        day_expr,
    )
    return spark.range(num_stores * num_days).selectExpr(
        *columns, "true AS has_rows", "1L AS row_count", "id AS run"
    )


def test_stored_totals_are_aggregated_with_bounded_task_size(spark, out, small_limits):
    table = TotalsTable(
        spark, out, {"store_id": "bigint", "day": "date"}, {"bills": "bigint"}
    )
    for batch_id in (0, 1, 1):
        table.add(
            batch_id,
            spark.range(2000).selectExpr(
                "id AS store_id", "DATE '2017-03-08' AS day", "1L AS bills"
            ),
        )
    task_sizes = rows_per_task(table.totals().filter("bills = 2"))
    assert task_sizes.total() == 2000
    assert max(task_sizes.values()) < 150


def test_entries_are_aggregated_before_shuffle_when_requests_exceed_broadcast_limit(
    spark, small_limits
):
    as_of_expr = (
        "TIMESTAMP_NTZ '2017-01-01 12:00:00' + make_dt_interval(int(id)) AS as_of"
    )
    requests = Requests.of(spark.range(300).selectExpr("1L AS store_id", as_of_expr))
    entry_exprs = (
        "1L AS store_id",
        "DATE '2017-01-02' AS day",
        "id * 1000000 AS at",
        "1L AS item_sales",
    )
    with measured(spark) as metrics:
        readings = requests.read(spark.range(86_400).selectExpr(*entry_exprs)).collect()
    assert Counter(row.item_sales for row in readings) == {43_201: 1, None: 299}
    assert metrics.rows_shuffled < 2000


@pytest.mark.parametrize("method", ["read", "read_with_history"])
def test_skewed_store_does_not_force_shuffle_of_other_stores_entries(
    spark, monkeypatch, method
):
    monkeypatch.setattr("tillcast.operators.requests.MAX_REQUESTS_PER_TASK", 100)
    midnight = "TIMESTAMP_NTZ '2017-01-02'"
    skewed_df = spark.range(144).selectExpr(
        "1L AS store_id", f"{midnight} + INTERVAL 10 MINUTES * id AS as_of"
    )
    regular_df = spark.range(96).selectExpr(
        "2L AS store_id", f"{midnight} + INTERVAL 15 MINUTES * id AS as_of"
    )
    entry_exprs = (
        "if(id = 0, 1L, 2L) AS store_id",
        "DATE '2017-01-02' AS day",
        "id * 1000000 AS at",
        "1L AS item_sales",
    )
    read = getattr(Requests.of(skewed_df.union(regular_df)), method)
    with measured(spark) as metrics:
        readings = read(spark.range(86_400).selectExpr(*entry_exprs)).collect()
    expected = [(1, second, 1) for second in range(0, 86_400, 600)]
    expected += [(2, second, second or None) for second in range(0, 86_400, 900)]
    assert (
        sorted(
            (row.store_id, row.cutoff // 1_000_000, row.item_sales) for row in readings
        )
        == expected
    )
    assert metrics.rows_shuffled < 3000


def make_fifty_day_readings(spark, times):
    """Build 50 days of readings for one store with a bill each morning and `times` requests on the last afternoon."""
    as_of_expr = "TIMESTAMP_NTZ '2017-03-08 12:00:00' + INTERVAL 1 SECOND * id AS as_of"
    entry_exprs = (
        "1L AS store_id",
        "DATE '2017-03-08' - int(id) AS day",
        "1L AS at",
        "1L AS bills_before",
    )
    requests = Requests.of(
        spark.range(times).selectExpr("id DIV 100000 + 1 AS store_id", as_of_expr)
    )
    return requests.read_with_history(spark.range(50).selectExpr(*entry_exprs))


def test_baselines_do_not_shuffle_historical_readings(spark):
    readings_df = make_fifty_day_readings(spark, times=100)
    holidays_df = create_empty_df(spark, ddl("holidays"))
    with measured(spark) as metrics:
        actual = with_baselines(
            readings_df, {"before": daily_series()["before"]}, holidays_df
        ).collect()
    assert Counter(tuple(row.before) for row in actual) == {(43, 43, 1, 1): 100}
    assert metrics.rows_shuffled < 1000


def test_skewed_store_history_is_distributed_across_tasks(spark):
    task_sizes = rows_per_task(
        make_fifty_day_readings(spark, times=2001).filter("cutoff % 1000000000 = 0")
    )
    assert task_sizes.total() == 100 > 2 * max(task_sizes.values())


def test_large_line_item_batch_is_counted_with_bounded_task_size(
    spark, out, sold_twice, small_limits
):
    job = ItemRatesStream(sold_twice, out)
    with measured(spark) as metrics:
        job.write_batch(job.transform(sold_twice), 0)
    assert [row.line_count for row in job.read().collect()] == [2000, 2000]
    assert metrics.rows_per_task <= 2000
