"""Working-day calendar, comparable-day selection and report refresh schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import at_time, to_micros
from tillcast.functions.rules import current_shift
from tillcast.session import spread
from tillcast.settings import DEFAULTS, CohortRule, Schedule, Settings

# Values returned by Spark's `dayofweek`.
MONDAY, FRIDAY, SATURDAY = 2, 6, 7

# Holiday dates use the dd-MM-yy format, with the year interpreted as 20yy.
_HOLIDAY_FORMAT = r"\A([0-9]{2})-([0-9]{2})-([0-9]{2})\z"


def _parse_holiday_date() -> Column:
    iso_text = F.regexp_replace("day_text", _HOLIDAY_FORMAT, "20$3-$2-$1")
    return F.when(F.col("day_text").rlike(_HOLIDAY_FORMAT), iso_text.try_cast("date"))


def find_unparseable_holidays(holidays_df: DataFrame) -> DataFrame:
    """Return the holiday rows that the calendar skips because they are not valid dd-MM-yy dates."""
    return holidays_df.filter(_parse_holiday_date().isNull())


def _holidays_and_bridge_days(holidays_df: DataFrame) -> DataFrame:
    """Return one row per holiday or bridge day (a Friday directly after a holiday or a Monday directly before one)."""
    return (
        holidays_df.select(_parse_holiday_date().alias("holiday"))
        .selectExpr(
            "holiday", "explode(array(holiday - 1, holiday, holiday + 1)) AS day"
        )
        .filter(
            f"day = holiday OR dayofweek(day) = if(day > holiday, {FRIDAY}, {MONDAY})"
        )
        .groupBy("day")
        .agg(
            F.expr("bool_or(day = holiday) AS is_holiday"),
            F.expr("bool_or(day != holiday) AS is_bridge"),
        )
    )


def with_day_class(df: DataFrame, holidays_df: DataFrame) -> DataFrame:
    """Add the `is_holiday`, `is_bridge` and `is_workday` flags based on the `day` column."""
    # Safe to broadcast: two-digit years span one century, so the lookup always has fewer than 37,000 rows.
    return df.join(
        F.broadcast(_holidays_and_bridge_days(holidays_df)), "day", "left"
    ).withColumns(
        {
            "is_holiday": F.expr("coalesce(is_holiday, false)"),
            "is_bridge": F.expr("coalesce(is_bridge, false)"),
            "is_workday": F.expr(
                f"is_holiday IS NULL AND dayofweek(day) BETWEEN {MONDAY} AND {FRIDAY}"
            ),
        }
    )


def year_calendar(holidays_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Return all dates, with calendar flags, for each year that contains a holiday or a request's `as_of`."""
    years_df = holidays_df.select(F.year(_parse_holiday_date()).alias("year")).union(
        requests_df.select(F.year("as_of"))
    )
    days_df = years_df.distinct().selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS day"
    )
    return with_day_class(days_df, holidays_df)


def history_class(settings: Settings) -> str:
    """Return SQL for the `is_workday` cohort that `day` provides history for; null on or before the base date."""
    cohort_sql = (
        "is_workday"
        if settings.cohort_rule is CohortRule.CALENDAR
        else f"dayofweek(day) != {SATURDAY}"
    )
    return f"if(day > DATE '{settings.base_date}', {cohort_sql}, NULL)"


def store_days(df: DataFrame, timestamp_col: str = "opened_at") -> DataFrame:
    """Return the distinct `(store_id, day)` pairs, deriving `day` from non-null values of `timestamp_col`."""
    return (
        df.filter(f"{timestamp_col} IS NOT NULL")
        .selectExpr("store_id", f"to_date({timestamp_col}) AS day")
        .distinct()
    )


def bills_in_history(headers_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the bills opened after the base date, including cancelled bills, with a `day` column."""
    return headers_df.withColumn("day", F.to_date("opened_at")).filter(
        f"day > DATE '{settings.base_date}'"
    )


def daily_bills(headers_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count bills (`headers`) per store and day after the base date. Days with no bills are omitted."""
    return (
        bills_in_history(headers_df, settings)
        .groupBy("store_id", "day")
        .agg(F.count("*").alias("headers"))
    )


def comparable_days(
    requests_df: DataFrame,
    headers_df: DataFrame,
    holidays_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the comparable days and their bill counts for each requested store and day."""
    requested_days_df = with_day_class(store_days(requests_df, "as_of"), holidays_df)
    history_df = with_day_class(
        daily_bills(headers_df, settings), holidays_df
    ).selectExpr(
        "store_id",
        f"{history_class(settings)} AS is_workday",
        "day AS history_day",
        "headers",
    )
    return (
        requested_days_df.join(history_df, ["store_id", "is_workday"])
        .filter("history_day <= day" if settings.include_today else "history_day < day")
        .select("store_id", "day", "history_day", "is_workday", "headers")
    )


def explode_ticks(schedule: Schedule) -> Column:
    """Return a generator expression that yields one row per scheduled time of day."""
    return F.expr(
        f"explode(sequence({to_micros(schedule.first)}L, {to_micros(schedule.last)}L, {to_micros(schedule.step)}L))"
    )


def refresh_instants(
    store_days_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every refresh timestamp for the given store-days, with its shift and the shift's start and end."""
    is_lunch = F.col("shift") == settings.lunch.name
    lunch, dinner = settings.lunch, settings.dinner
    shift_start = F.when(is_lunch, to_micros(lunch.start)).otherwise(
        to_micros(dinner.start)
    )
    shift_end = F.when(is_lunch, to_micros(lunch.end)).otherwise(to_micros(dinner.end))
    return (
        spread(store_days_df)
        .withColumn("tick", explode_ticks(settings.refreshes))
        .withColumn("as_of", at_time("day", F.col("tick")))
        .withColumn("shift", current_shift("as_of", settings))
        .withColumns(
            {
                "shift_start": at_time("day", shift_start),
                "shift_end": at_time("day", shift_end),
            }
        )
        .select("store_id", "as_of", "shift", "shift_start", "shift_end")
    )
