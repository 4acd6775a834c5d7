"""Validate each strategy for computing readings against brute-force sums of the ledger entries."""

import random
from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest
from pyspark.sql import functions as F

from tillcast.functions.clock import DAY, to_micros
from tillcast.operators.readings import read_on_schedule, read_rolled_up, roll_up
from tillcast.operators.requests import (
    BLOCK_DURATION,
    BroadcastRequests,
    PartitionedRequests,
    Requests,
)
from tillcast.settings import Schedule

DAYS = [date(2017, 1, 29) + timedelta(days=n) for n in range(6)]

# Cover midnight, block boundaries, and one microsecond on either side of each.
TIMES = [
    block * BLOCK_DURATION + offset
    for block in (0, 1, 24, 25, 47, 48)
    for offset in (-1, 0, 1, 7_000_000)
]


@pytest.fixture(scope="module")
def entry_rows():
    choice = random.Random(3).choice
    times = [micros for micros in TIMES if 0 <= micros <= DAY]
    amounts = [None, None, -2, 1, 5]
    return [
        (
            choice([1, 1, 2]),
            choice(DAYS[:5]),
            choice(times),
            *(choice(amounts) for _ in range(3)),
        )
        for _ in range(150)
    ]


@pytest.fixture
def entries(spark, entry_rows):
    amounts_ddl = "item_sales bigint, month_net bigint, tab_balance bigint"
    return spark.createDataFrame(
        entry_rows, f"store_id bigint, day date, at bigint, {amounts_ddl}"
    )


@pytest.fixture(scope="module")
def asked():
    choice = random.Random(4).choice
    return [
        (
            choice([1, 1, 3]),
            choice(DAYS),
            choice([micros for micros in TIMES if 0 <= micros < DAY]),
        )
        for _ in range(64)
    ]


@pytest.fixture(params=[BroadcastRequests, PartitionedRequests])
def requests(spark, asked, request):
    request_rows = [
        (store, datetime.combine(day, time()) + timedelta(microseconds=micros))
        for store, day, micros in asked
    ]
    base_requests = Requests.of(
        spark.createDataFrame(request_rows, "store_id bigint, as_of timestamp_ntz")
    )
    return request.param(
        base_requests.cutoffs, base_requests.dates, base_requests.count
    )


def totals(entry_rows, store, day, cutoff):
    """Return day-to-date, month-to-date and all-time sums as of the cutoff. A sum with no non-null inputs is None."""
    as_of_rows = [
        row for row in entry_rows if row[0] == store and row[1:3] <= (day, cutoff)
    ]
    window_starts = {3: day, 4: day.replace(day=1), 5: date.min}
    window_values = (
        [row[i] for row in as_of_rows if row[1] >= start and row[i] is not None]
        for i, start in window_starts.items()
    )
    return tuple(sum(values) if values else None for values in window_values)


def index_by_key(readings_df):
    rows = readings_df.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    return {row[:3]: row[4:] for row in rows}


def test_read_returns_totals_at_requested_cutoffs(entries, entry_rows, requests, asked):
    assert index_by_key(requests.read(entries)) == {
        key: totals(entry_rows, *key) for key in asked
    }


def test_read_with_history_includes_prior_days(entries, entry_rows, requests, asked):
    readings_df = requests.read_with_history(entries.drop("month_net", "tab_balance"))
    assert index_by_key(readings_df.filter("asked")).keys() == set(asked)
    expected_keys = {
        (store, history_day, cutoff)
        for store, day, cutoff in asked
        for history_day in DAYS
        if history_day <= day
    }
    actual = dict.fromkeys(expected_keys, (None,)) | index_by_key(readings_df)
    assert actual == {key: totals(entry_rows, *key)[:1] for key in expected_keys}


def test_scheduled_readings_with_and_without_roll_up(entries, entry_rows):
    schedule = Schedule(time(0, 30), time(12, 30), timedelta(hours=6))
    cutoffs = [*(to_micros(time(hour, 30)) for hour in (0, 6, 12)), DAY]
    expected = {
        (*row[:2], cutoff): totals(entry_rows, *row[:2], cutoff)
        for row in entry_rows
        for cutoff in cutoffs
    }
    for source_df in (entries, roll_up(entries, schedule)):
        assert (
            index_by_key(read_on_schedule(source_df, schedule, day_end=True))
            == expected
        )


def test_single_shuffle_readings_with_and_without_roll_up(entries, entry_rows):
    schedule = Schedule(time(0, 30), time(12, 30), timedelta(hours=6))
    cutoffs = [to_micros(time(hour, 30)) for hour in (0, 6, 12)]
    keys = {
        (*row[:2], cutoff)
        for row in entry_rows
        for cutoff in cutoffs
        if any(row[3:]) and row[2] <= cutoff
    }
    for source_df in (entries, roll_up(entries, schedule)):
        assert index_by_key(read_rolled_up(source_df, schedule)) == {
            key: totals(entry_rows, *key) for key in keys
        }


def test_skewed_store_readings_are_distributed_across_tasks(spark, entries, request):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    )
    as_of_expr = "TIMESTAMP_NTZ '2017-01-30' + INTERVAL 1 SECOND * id AS as_of"
    readings_df = Requests.of(
        spark.range(60_000).selectExpr("1L AS store_id", as_of_expr)
    ).read(entries)
    task_sizes = Counter(
        readings_df.withColumn("task", F.spark_partition_id())
        .toArrow()["task"]
        .to_pylist()
    )
    assert task_sizes.total() == 60_000 > 2 * max(task_sizes.values())
