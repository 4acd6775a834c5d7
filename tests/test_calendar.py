"""Tests for holidays, bridge days and refresh timestamps."""

import logging
from datetime import date, datetime

import pytest

from tests.chain import MALFORMED_HOLIDAYS, csv_to_df, write_tables
from tests.compare import collect_sorted_rows
from tillcast.operators.calendar import (
    refresh_instants,
    find_unparseable_holidays,
    year_calendar,
)
from tillcast.plans.calendar import day_calendar


@pytest.mark.parametrize(
    ("holiday", "weekdays_off"),
    [
        ("15-06-17", [date(2017, 6, 15), date(2017, 6, 16)]),
        ("28-02-17", [date(2017, 2, 27), date(2017, 2, 28)]),
        ("15-11-17", [date(2017, 11, 15)]),
        ("18-11-17", []),
    ],
    ids=["thursday", "tuesday", "wednesday", "saturday"],
)
def test_only_thursday_and_tuesday_holidays_add_bridge_days(
    spark, holiday, weekdays_off
):
    calendar_df = year_calendar(
        csv_to_df(spark, "holidays", f"day_text\n{holiday}"),
        csv_to_df(spark, "refresh_requests", "as_of"),
    )
    assert calendar_df.count() == 365
    assert [
        day
        for (day,) in collect_sorted_rows(
            calendar_df.filter("NOT is_workday AND weekday(day) < 5"), "day"
        )
    ] == weekdays_off


def test_unparseable_holidays_are_reported(spark, dirty, dirty_dir, caplog):
    unparseable = {
        text
        for (text,) in collect_sorted_rows(
            find_unparseable_holidays(dirty["holidays"]), "day_text"
        )
    }
    assert unparseable == set(MALFORMED_HOLIDAYS)
    with caplog.at_level(logging.WARNING):
        day_calendar(spark, dirty_dir)
    rejects_df = spark.read.parquet(caplog.text.split("listed in ")[1].split()[0])
    assert {
        text for (text,) in collect_sorted_rows(rejects_df, "day_text")
    } == unparseable


def test_day_has_390_lunch_and_59_dinner_refreshes(spark):
    days_df = spark.createDataFrame(
        [(1, date(2017, 3, 12))], "store_id bigint, day date"
    )
    timestamps, shifts = zip(
        *collect_sorted_rows(refresh_instants(days_df), "as_of", "shift"), strict=True
    )
    assert (timestamps[0], timestamps[-1]) == (
        datetime(2017, 3, 12, 11, 30, 59),
        datetime(2017, 3, 12, 18, 58, 59),
    )
    assert shifts == ("lunch",) * 390 + ("dinner",) * 59


def test_all_unparseable_holidays_are_written_to_rejects(spark, tmp_path, out, caplog):
    entries = [{"day_text": f"day {number}"} for number in range(60)]
    day_calendar(
        spark, write_tables(tmp_path / "tables", {"holidays": entries}), rejects=out
    )
    assert spark.read.parquet(out).distinct().count() == 60
    assert f"skipped 60 unreadable holiday entries, listed in {out}" in caplog.text
