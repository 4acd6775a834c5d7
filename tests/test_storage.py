"""Tests for idempotent writes and failure recovery in stored tables."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tillcast.sources.storage import (
    BatchLog,
    CompactingLog,
    DayPartitionedTable,
    MergeOnReadTable,
    StateTable,
    TotalsTable,
)

SCHEMA = "day date, key bigint, value bigint"
MONDAY = date(2017, 3, 6)
TUESDAY = date(2017, 3, 7)


def greatest(rows):
    return rows.groupBy("day", "key").agg(F.max("value").alias("value"))


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_upsert_creates_table_and_leaves_other_partitions_unchanged(spark, rows, out):
    table = MergeOnReadTable(spark, out, SCHEMA, greatest)
    assert table.read().isEmpty()
    table.upsert(rows((MONDAY, 1, 5), (TUESDAY, 1, 5), (None, 1, 5)))
    mtimes_before = get_file_mtimes(f"{out}/day={MONDAY}")
    table.upsert(rows((TUESDAY, 1, 4), (TUESDAY, 2, 6), (None, 1, 9)))
    assert collect_sorted_rows(table.read()) == [
        (None, 1, 9),
        (MONDAY, 1, 5),
        (TUESDAY, 1, 5),
        (TUESDAY, 2, 6),
    ]
    assert collect_sorted_rows(table.read([MONDAY, date(2000, 1, 1)])) == [
        (MONDAY, 1, 5)
    ]
    assert get_file_mtimes(f"{out}/day={MONDAY}") == mtimes_before


def test_upsert_writes_only_incoming_rows_and_compacts_completed_days(spark, rows, out):
    def count_rows_per_file():
        return [
            pq.read_metadata(file).num_rows
            for file in Path(out, f"day={MONDAY}").glob("part-*")
        ]

    table = MergeOnReadTable(spark, out, SCHEMA, greatest)
    table.appends_per_merge = 3
    for minute in range(4):
        table.upsert(rows((MONDAY, minute // 2, minute)))
    assert count_rows_per_file() == [1, 1, 1, 1]
    table.upsert(rows((TUESDAY, 0, 0)))
    assert count_rows_per_file() == [2]
    table.upsert(rows((MONDAY, 0, 9)))
    assert sorted(count_rows_per_file()) == [1, 2]
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, 0, 9),
        (MONDAY, 1, 3),
        (TUESDAY, 0, 0),
    ]


def test_merge_failure_during_partition_overwrite_keeps_all_rows_readable(
    spark, rows, out
):
    table = MergeOnReadTable(spark, out, SCHEMA, greatest)
    initial_rows = [(MONDAY, 1, 5), (MONDAY, 2, 6), (TUESDAY, 1, 7)]
    table.upsert(rows(*initial_rows))

    def fail_after_partial_write(merged_df):
        DayPartitionedTable(spark, out, SCHEMA).replace_days(
            merged_df.filter("key = 2")
        )
        raise OSError("lost the cluster")

    with patch.object(table, "replace_days", fail_after_partial_write), pytest.raises(
        OSError, match="lost"
    ):
        table.merge({MONDAY})
    assert collect_sorted_rows(table.read()) == initial_rows
    table.upsert(rows((MONDAY, 0, 4)))
    assert collect_sorted_rows(table.read()) == [(MONDAY, 0, 4), *initial_rows]


def test_merge_failure_during_conflict_resolution_leaves_table_unchanged(
    spark, rows, out
):
    table = MergeOnReadTable(spark, out, SCHEMA, greatest)
    table.upsert(rows((MONDAY, 1, 5)))
    with pytest.raises(Exception, match="lost"):
        MergeOnReadTable(
            spark,
            out,
            SCHEMA,
            lambda df: df.filter("assert_true(key < 0, 'lost') IS NULL"),
        ).merge({MONDAY})
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1, 5)]


def test_totals_count_replayed_batch_once_even_after_merge(spark, rows, out):
    table = TotalsTable(
        spark, out, {"day": "date", "store_id": "bigint"}, {"value": "bigint"}
    )
    for batch_id in (0, 1, 1, 2, 2):
        table.add(
            batch_id,
            rows((MONDAY, 1, 10**batch_id)).withColumnRenamed("key", "store_id"),
        )
        if batch_id == 1:
            table.merge({MONDAY})
    assert collect_sorted_rows(table.totals()) == [(MONDAY, 1, 111)]


def test_append_new_leaves_existing_rows_unchanged(spark, rows, out):
    table = DayPartitionedTable(spark, out, SCHEMA)
    table.append_new(rows((MONDAY, 1, 5)), ["day", "key"])
    table.append_new(
        rows((MONDAY, 1, 9), (MONDAY, 2, 6), (TUESDAY, 1, 7)), ["day", "key"]
    )
    assert collect_sorted_rows(table.read()) == [
        (MONDAY, 1, 5),
        (MONDAY, 2, 6),
        (TUESDAY, 1, 7),
    ]


def test_replayed_or_failed_step_restarts_from_same_state(spark, out):
    state = StateTable(spark, out, "id bigint")

    def run_step(step):
        state.save(step, state.read_before(step).union(spark.range(step, step + 1)))

    for step in (0, 0, 3, 7, 7):
        run_step(step)
    with pytest.raises(Exception, match="lost"):
        state.save(8, spark.range(1).filter("assert_true(id < 0, 'lost') IS NULL"))
    assert (state.last_step(), collect_sorted_rows(state.read())) == (
        7,
        [(0,), (3,), (7,)],
    )
    run_step(8)
    assert collect_sorted_rows(state.read()) == [(0,), (3,), (7,), (8,)]
    with pytest.raises(ValueError, match="older"):
        run_step(7)


def test_batch_log_append_is_idempotent(spark, out):
    log = BatchLog(spark, out, "id bigint")
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1):
        log.append(batch_id, spark.range(batch_id, batch_id + 1))
    assert (
        collect_sorted_rows(log.read()),
        collect_sorted_rows(log.read(before=1)),
    ) == ([(0,), (1,)], [(0,)])


def test_log_compaction_reduces_row_count_and_preserves_total(spark, out):
    log = CompactingLog(
        spark, out, "id bigint", lambda rows: rows.agg(F.sum("id").alias("id"))
    )
    log.batches_per_merge = 2
    for batch_id in (0, 1, 1, 2, 3, 4):
        log.append(batch_id, spark.range(10**batch_id, 10**batch_id + 1))
        actual = collect_sorted_rows(log.read_through(batch_id))
    assert actual == [(1111,), (10000,)]


def test_compacting_log_reuses_directories_without_data_loss_when_never_read(
    spark, out, monkeypatch
):
    monkeypatch.setattr(CompactingLog, "batches_per_merge", 3)
    log = CompactingLog(spark, out, "id bigint", lambda rows: rows)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 6, 7):
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    assert sorted(row.id for row in log.read_through(7).collect()) == list(range(8))
    assert len(list(Path(out).rglob("batch=*"))) == 3
