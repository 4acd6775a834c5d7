"""Tests for streaming jobs under crashes, restarts and edge-case batch boundaries."""

from datetime import date, time, timedelta

import pytest
from pyspark.sql import functions as F

from tests.chain import csv_to_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.work import measured
from tillcast.functions.clock import HOUR, to_micros
from tillcast.jobs.entries_by_time import TimeIndexedEntries
from tillcast.sources.tables import union_all
from tillcast.streaming.corrections import CorrectionsStream
from tillcast.streaming.sales import PaidSalesStream


def test_rows_read_per_batch_do_not_grow_with_change_history(spark, store, out):
    def make_bills_df(first_id, last_id, version=0):
        return spark.range(first_id, last_id + 1).selectExpr(
            *(
                "id * 1000 AS row_id",
                "1L AS store_id",
                "TIMESTAMP_NTZ '2017-03-01' AS opened_at",
                "false AS cancelled",
            ),
            *(
                f"{version}L AS version",
                "id AS change_id",
                "'pos_headers' AS table_name",
                "false AS deleted",
            ),
            f"CAST({version} AS DECIMAL(19, 4)) AS subtotal",
        )

    def measure_rows_read(batch_id, *id_range, version):
        changes_df = union_all(
            [store["pos_changes"].limit(0), make_bills_df(*id_range, version)]
        )
        with measured(spark) as metrics:
            job.write_batch(
                job.transform(store.replace(pos_changes=changes_df)), batch_id
            )
        return metrics.rows_read

    job = CorrectionsStream(store.replace(pos_headers=make_bills_df(1, 20_000)), out)
    job.rows_per_file = 1000
    measure_rows_read(0, 1, 50, version=1)
    baseline_rows_read = measure_rows_read(1, 7, 7, version=2)
    measure_rows_read(2, 3000, 20_000, version=1)
    assert measure_rows_read(3, 7, 7, version=3) < 1.2 * baseline_rows_read
    assert collect_sorted_rows(
        job.read().filter("day = '2017-03-01'"), "header_sales"
    ) == [(49 + 3 + 17_001,)]


def test_request_scans_only_one_minute_of_bill_history(spark, out):
    entries_df = spark.range(200_000).selectExpr(
        "1L AS store_id",
        "DATE '2017-03-01' + int(id % 5) AS day",
        f"{12 * HOUR} + id * 18000 AS at",
        "1L AS bills",
    )
    history = TimeIndexedEntries(spark, out, ["bills"])
    history.write(entries_df)
    cutoffs = ["11:59:59", "12:20:30.000001", "15:00:00"]
    requests_df = csv_to_df(
        spark,
        "refresh_requests",
        "as_of\n" + "\n".join(f"2017-03-08 {cutoff}" for cutoff in cutoffs),
    )
    total_exprs = [
        f"coalesce(sum(if(at <= {to_micros(time.fromisoformat(cutoff))}, bills, 0)), 0)"
        for cutoff in cutoffs
    ]
    with measured(spark) as metrics:
        actual = (
            history.read_for(requests_df)
            .groupBy("day")
            .agg(*map(F.expr, total_exprs))
            .toArrow()
        )
    assert_same_rows(actual, entries_df.groupBy("day").agg(*map(F.expr, total_exprs)))
    assert metrics.rows_read < 3 * 200_000 / 60


def test_minute_totals_are_partially_aggregated_before_shuffle(spark, out, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    entry_exprs = (
        "1L AS store_id",
        "DATE '2017-03-01' AS day",
        "id * 3000000 AS at",
        "1L AS bills",
    )
    with measured(spark) as metrics:
        TimeIndexedEntries(spark, out, ["bills"]).write(
            spark.range(24_000).selectExpr(*entry_exprs)
        )
    # Entries are shuffled once for the merge and once for the write; they span 1,200 minutes.
    assert metrics.rows_shuffled < 2 * 24_000 + 3 * 1200


def test_paid_sales_keeps_state_bounded_and_counts_late_payments(spark, store, out):
    def process_batch(batch_id, sale_ids, paid_ids):
        day = date(2017, 1, 1) + timedelta(weeks=batch_id)
        join_lines = "\n".join
        csv_lines = {
            "pos_operations": [
                "business_date,op_type,cancelled",
                *(f"live,{n},{day},sale,false" for n in sale_ids),
            ],
            "pos_sales": [
                "sale_mode_id,closed",
                *(f"live,{n},3,true" for n in sale_ids),
            ],
            "pos_payments": ["amount", *(f"live,{n},10" for n in paid_ids)],
        }
        batch_dfs = {
            table: csv_to_df(spark, table, f"source,operation_id,{join_lines(lines)}")
            for table, lines in csv_lines.items()
        }
        job.write_batch(job.transform(store.replace(**batch_dfs)), batch_id)
        return job.state.read().count()

    job = PaidSalesStream(store, out)
    job.idle_batches = 1
    state_sizes = [
        process_batch(batch_id, *[range(5 * batch_id, 5 * batch_id + 5)] * 2)
        for batch_id in range(4)
    ]
    # Replay batch 4 to simulate a crash before its commit.
    state_sizes += [
        process_batch(4, [], [0]),
        process_batch(4, [], [0]),
        process_batch(5, [20], [20]),
        process_batch(6, [], [0]),
    ]
    assert state_sizes == [5, 5, 5, 5, 1, 1, 1, 1]
    assert collect_sorted_rows(job.read(), "operation_id", "payments", "total") == [
        (0, 3, 30),
        *((n, 1, 10) for n in range(1, 21)),
    ]
