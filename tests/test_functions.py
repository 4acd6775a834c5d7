"""Validate time and numeric expressions against plain Python equivalents."""

from datetime import datetime, time, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tillcast.functions import clock
from tillcast.functions.numbers import (
    MONEY,
    format_decimal_comma,
    divide_truncate,
    divide_half_up,
)
from tillcast.functions.rules import current_shift
from tillcast.settings import DEFAULTS, Schedule

few_large_examples = settings(max_examples=5, deadline=None, database=None)


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(-50, 50)), min_size=20
    )
)
@example(
    [(dividend, divisor) for dividend in range(-12, 13) for divisor in range(-6, 7)]
)
def test_integer_division_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    for a, b, truncated, rounded in df.selectExpr(
        "*", divide_truncate("a", "b"), divide_half_up("a", "b")
    ).collect():
        expected = [
            (Decimal(a) / b).to_integral_value(mode) if b else None
            for mode in (ROUND_DOWN, ROUND_HALF_UP)
        ]
        assert [truncated, rounded] == expected


@few_large_examples
@given(st.lists(st.decimals(-(10**14), 10**14, places=4), min_size=20))
@example([Decimal("0.0000"), Decimal("-0.0001"), Decimal("1234567.5000")])
def test_money_round_trips_through_scaled_integers_and_formats_with_decimal_comma(
    spark, values
):
    df = spark.createDataFrame([(value,) for value in values], f"money {MONEY.type}")
    round_trip_df = df.selectExpr(
        "money", f"{MONEY.from_whole(MONEY.to_whole('money'))} AS back"
    )
    for money, restored, formatted in round_trip_df.select(
        "*", format_decimal_comma("back")
    ).collect():
        assert (restored, formatted) == (money, f"{money:.4f}".replace(".", ","))


@few_large_examples
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)), min_size=20))
@example(
    [
        datetime(2017, 3, 12, 2, 30, 0, 1),
        datetime(2017, 11, 5, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999),
    ]
)
def test_wall_clock_ignores_session_time_zone(spark, timestamps):
    df = spark.createDataFrame(
        [(timestamp,) for timestamp in timestamps], "ts timestamp_ntz"
    )
    since_midnight = clock.time_of_day("ts")
    format_exprs = [
        clock.format_date("ts"),
        clock.format_time("ts"),
        clock.format_minute("ts"),
    ]
    result_df = df.select(
        "ts",
        since_midnight,
        clock.at_time("ts", since_midnight),
        clock.minute_start("ts"),
        *format_exprs,
    )
    for ts, *values in result_df.collect():
        expected_times = [
            clock.to_micros(ts.time()),
            ts,
            ts.replace(second=0, microsecond=0),
        ]
        assert values == [
            *expected_times,
            f"{ts:%d/%m/%Y}",
            f"{ts:%H:%M:%S}",
            f"{ts:%H:%M}",
        ]


def test_dinner_shift_starts_strictly_after_6pm(spark):
    boundary = datetime(2017, 3, 8, 18)
    df = spark.createDataFrame(
        [(boundary,), (boundary + timedelta(microseconds=1),)], "as_of timestamp_ntz"
    )
    assert [
        shift for (shift,) in df.select(current_shift("as_of", DEFAULTS)).collect()
    ] == ["lunch", "dinner"]


@pytest.mark.parametrize(
    ("now", "due"),
    [
        (time(11, 30), None),
        (time(11, 30, 59), time(11, 30, 59)),
        (time(12, 0, 10), time(11, 59, 59)),
        (time(18, 59), time(18, 58, 59)),
        (time(18, 59, 1), None),
    ],
)
def test_refreshes_are_due_only_in_service_hours(now, due):
    actual = DEFAULTS.refreshes.due_at(datetime.combine(datetime(2017, 3, 8), now))
    assert (actual and actual.time()) == due


def test_schedule_rejects_start_after_end():
    with pytest.raises(ValueError, match="first <= last"):
        Schedule(time(12), time(11))
