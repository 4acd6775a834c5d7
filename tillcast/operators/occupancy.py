"""Occupancy: the number of open tabs per minute.

A sample is `(store_id, ts, open_tabs)`, polled from the POS or reconstructed from the tabs. Samples with a
null count are always ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.clock import (
    MINUTE,
    at_time,
    to_micros,
    format_minute,
    minute_of_day,
    time_of_day,
)
from tillcast.functions.rules import EVER_OPEN_TAB
from tillcast.operators.calendar import store_days, with_day_class
from tillcast.operators.ledger import ledger
from tillcast.operators.readings import read_on_schedule
from tillcast.operators.requests import BLOCK_DURATION
from tillcast.session import prepare_lookup, materialize
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.tables import DateRange, Tables

STORE_DAY = ["store_id", "day"]
_NOT_AFTER_CLOSING = "closed_at IS NULL OR ts <= closed_at"


def _prepare_samples(samples: DataFrame) -> DataFrame:
    return samples.filter("open_tabs IS NOT NULL").selectExpr(
        "store_id", "to_date(ts) AS day", "ts", "open_tabs"
    )


def _is_evening_zero(settings: Settings) -> Column:
    return (F.col("open_tabs") == 0) & (
        time_of_day("ts") >= to_micros(settings.closing_from)
    )


def samples_from_tabs(
    tables: Tables,
    dates: DateRange | None = None,
    settings: Settings = DEFAULTS,
    stop_at_closing: bool = False,
) -> DataFrame:
    """Build a sample at every refresh time of each day on which a store opened a tab.

    Args:
        tables: Supplies `pos_tabs`.
        dates: Restrict the output to these dates; tabs left open from earlier days still count.
        settings: The business parameters.
        stop_at_closing: Truncate each store-day after its first evening sample with no open tabs.
    """
    days = store_days(tables.between("pos_tabs", dates))
    entries = ledger(tables, ["tab_balance"], settings, dates)
    samples = (
        read_on_schedule(entries, settings.refreshes, days)
        .filter("asked")
        .withColumns(
            {
                "ts": at_time("day", F.col("cutoff")),
                "open_tabs": F.expr("coalesce(tab_balance, 0)"),
            }
        )
    )
    if stop_at_closing:
        closed_at = F.min(F.when(_is_evening_zero(settings), F.col("ts"))).over(
            Window.partitionBy(STORE_DAY)
        )
        samples = samples.withColumn("closed_at", closed_at).filter(_NOT_AFTER_CLOSING)
    return samples.select("store_id", "ts", "open_tabs")


def closing_times(samples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return `closed_at`, the time of the first evening sample with no open tabs, for each store-day that has one."""
    return (
        _prepare_samples(samples)
        .filter(_is_evening_zero(settings))
        .groupBy(STORE_DAY)
        .agg(F.min("ts").alias("closed_at"))
    )


def cut_at_closing(samples: DataFrame, closings: DataFrame) -> DataFrame:
    """Drop samples after their store-day's closing time. Days without a closing time keep all samples."""
    return (
        _prepare_samples(samples)
        .join(closings, STORE_DAY, "left")
        .filter(_NOT_AFTER_CLOSING)
        .select("store_id", "ts", "open_tabs")
    )


def truncate_at_first_evening_zero(
    samples: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep each store-day's samples up to and including its first evening sample with no open tabs."""
    return cut_at_closing(
        samples, prepare_lookup(materialize(closing_times(samples, settings)))
    )


def latest_per_minute(samples: DataFrame) -> DataFrame:
    """Build the occupancy log, `store_id, day, minute, ts, open_tabs`, from the latest sample per store and minute.

    Timestamp ties are broken by the highest count, so the result doesn't depend on row order
    and logs can be merged in any order by reapplying this function.
    """
    return (
        _prepare_samples(samples)
        .groupBy(*STORE_DAY, minute_of_day("ts"))
        .agg(F.expr("max(struct(ts, open_tabs)) AS latest"))
        .select(
            *STORE_DAY,
            format_minute("latest.ts").alias("minute"),
            "latest.ts",
            "latest.open_tabs",
        )
    )


def pivot_occupancy_log(log: DataFrame) -> DataFrame:
    """Pivot each store's log to `row_label, cells`: a header row of dates and one row per minute.

    The date columns differ by store, so the cells are concatenated into a string instead of using `pivot`.
    A row has at most one cell per calendar day.
    """
    dates = log.groupBy("store_id").agg(F.expr("sort_array(collect_set(day)) AS days"))
    header = dates.selectExpr(
        "store_id",
        "'minute' AS row_label",
        "array_join(transform(days, day -> date_format(day, 'yyMMdd')), ',') AS cells",
    )
    minute_rows = (
        log.groupBy("store_id", "minute")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(day, string(open_tabs)))) AS counts"
            )
        )
        .join(dates, "store_id")
        .withColumn(
            "cells", F.expr("array_join(transform(days, day -> counts[day]), ',', '')")
        )
        .selectExpr("store_id", "minute AS row_label", "cells")
    )
    return header.unionByName(minute_rows)


def typical_occupancy(log: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute mean, median and max open tabs per store and minute, split by working and non-working days."""
    return (
        with_day_class(log, holidays)
        .groupBy("store_id", "is_workday", "minute")
        .agg(
            F.count("*").alias("days"),
            F.avg("open_tabs").alias("mean_tabs"),
            F.median("open_tabs").alias("median_tabs"),
            F.max("open_tabs").alias("max_tabs"),
        )
    )


def find_log_gaps(samples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find runs of service minutes with no sample, up to closing time, for each store-day that has samples."""
    first = to_micros(settings.refreshes.first) // MINUTE
    last = to_micros(settings.refreshes.last) // MINUTE
    closing_minute = F.min(F.when(_is_evening_zero(settings), F.col("minute")))
    days = (
        _prepare_samples(samples)
        .withColumn("minute", minute_of_day("ts").cast("bigint"))
        .groupBy(STORE_DAY)
        .agg(
            F.collect_set("minute").alias("logged"),
            F.least(closing_minute, F.lit(last)).alias("until"),
        )
    )
    # Gaps lie between consecutive logged minutes; sentinels just outside the expected range catch gaps at the edges.
    logged_sql = f"sort_array(filter(logged, m -> m BETWEEN {first} AND until))"
    gaps_sql = "transform(posts, (m, i) -> struct(m + 1 AS start, get(posts, i + 1) - 1 AS stop))"
    return (
        days.selectExpr(
            *STORE_DAY,
            f"concat(array({first - 1}), {logged_sql}, array(until + 1)) AS posts",
        )
        .selectExpr(*STORE_DAY, f"inline({gaps_sql})")
        .filter("start <= stop")
        .select(
            "store_id",
            at_time("day", F.col("start") * MINUTE).alias("gap_start"),
            at_time("day", F.col("stop") * MINUTE).alias("gap_end"),
            F.expr("stop - start + 1 AS missing_minutes"),
        )
    )


def daily_peaks(tabs: DataFrame) -> DataFrame:
    """Return tabs opened, peak concurrent tabs and the time of the first opening at that peak, per store-day.

    Each time block's peak is computed relative to the block's start, so the window over a store's full
    history only processes per-block peaks and net changes. Peaks are stored as `(-level, ts)`, so `min`
    selects the highest level and breaks ties by the earliest timestamp.
    """
    delta_sql = f"if({EVER_OPEN_TAB}, 1, 0)"
    events = (
        tabs.filter("opened_at IS NOT NULL")
        .selectExpr(
            "store_id",
            f"stack(2, opened_at, {delta_sql}, 1, closed_at, -{delta_sql}, 0) AS (ts, change, opened)",
        )
        .filter("ts IS NOT NULL AND (opened = 1 OR change != 0)")
        .groupBy("store_id", "ts")
        .agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"))
        .withColumns(
            {
                "day": F.to_date("ts"),
                "block": F.floor(time_of_day("ts") / BLOCK_DURATION),
            }
        )
    )
    level_sql = "sum(change) OVER (PARTITION BY store_id, day, block ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    blocks = (
        events.withColumn("level", F.expr(level_sql))
        .groupBy(*STORE_DAY, "block")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.expr("min(if(opened > 0, struct(-level AS depth, ts), NULL)) AS peak"),
        )
    )
    start_level_sql = "sum(change) OVER (PARTITION BY store_id ORDER BY day, block ROWS UNBOUNDED PRECEDING) - change"
    return (
        blocks.withColumn("carried", F.expr(start_level_sql))
        .filter("opened > 0")
        .groupBy(STORE_DAY)
        .agg(
            F.sum("opened").alias("tabs_opened"),
            F.expr("min(struct(peak.depth - carried AS depth, peak.ts)) AS peak"),
        )
        .selectExpr(
            *STORE_DAY, "tabs_opened", "-peak.depth AS peak_tabs", "peak.ts AS peak_at"
        )
    )
