"""Readings: the running totals of ledger entries at given times of day.

A reading is `(store_id, day, cutoff, asked, <amounts>)`. `asked` is false for readings that weren't
requested and only serve as a baseline for other days.

Joining entries to cutoffs would cause a row explosion. Instead, each day's cutoffs are indexed and each
entry is bucketed into the *slot* of the first cutoff that includes it. Partial aggregation then reduces a
store-day to at most one row per slot before the shuffle, regardless of sales volume, and a single window
computes all its readings.

This module handles a fixed `Schedule`, where slots are computed arithmetically. See `requests` for arbitrary times.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import DAY, to_micros
from tillcast.operators.ledger import (
    ENTRY_KEY,
    PERIOD_PARTITION_KEYS,
    get_amount_columns,
)
from tillcast.session import spread
from tillcast.settings import Schedule
from tillcast.sources.tables import union_all

_INTRADAY_WINDOW = "PARTITION BY store_id, day ORDER BY day, slot"


def read_on_schedule(
    entries: DataFrame,
    schedule: Schedule,
    days: DataFrame | None = None,
    day_end: bool = False,
) -> DataFrame:
    """Compute readings at every scheduled tick, partitioned by store.

    Each store has one row per day and tick, so sales volume causes no skew, and downstream
    windows across days need no further shuffle.

    Args:
        entries: Ledger entries.
        schedule: The times of day at which to compute readings.
        days: The requested `store_id` and `day` pairs; defaults to all that have an entry. Other days
            get readings from their first entry onward, with `asked` set to false.
        day_end: Add an end-of-day reading at cutoff 24:00 that includes all of the day's entries.
    """
    amounts = get_amount_columns(entries)
    slots = entries.selectExpr(
        "store_id", "day", f"{_first_tick('at', schedule)} AS slot", *amounts
    )
    if days is None:
        slots = add_placeholder_slots("0", slots, amounts).selectExpr(
            "*", "true AS asked"
        )
    else:
        slots = union_all(
            [slots, days.selectExpr("store_id", "day", "0 AS slot", "true AS asked")]
        )
    filled = forward_fill_slots(
        running_totals(slots, amounts, spread_by=["store_id"]), schedule.size + day_end
    )
    cutoff = _tick_time("slot", schedule)
    return filled.selectExpr(
        "store_id", "day", f"{cutoff} AS cutoff", "day_asked AS asked", *amounts
    )


def read_rolled_up(entries: DataFrame, schedule: Schedule) -> DataFrame:
    """Compute baseline-only readings at every tick from each day's first non-null amount, partitioned by store.

    Uses one shuffle with no partial aggregation, so it is best for entries already aggregated by `roll_up`.
    """
    amounts = get_amount_columns(entries)
    non_null_entries = entries.filter(f"coalesce({', '.join(amounts)}) IS NOT NULL")
    slots = non_null_entries.selectExpr(
        "store_id", "day", f"{_first_tick('at', schedule)} AS slot", *amounts
    )
    next_slot = f"lead(slot) OVER ({_INTRADAY_WINDOW}) AS next_slot"
    total_exprs = (_running_total(name, "RANGE") for name in amounts)
    totals = spread(slots, "store_id").selectExpr(
        "store_id", "day", "slot", "false AS asked", next_slot, *total_exprs
    )
    filled = forward_fill_slots(
        totals.filter("slot IS DISTINCT FROM next_slot"), schedule.size
    )
    return filled.selectExpr(
        "store_id",
        "day",
        f"{_tick_time('slot', schedule)} AS cutoff",
        "asked",
        *amounts,
    )


def read_single_day(
    entries: DataFrame, stores: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the given stores' readings at `as_of` by summing only that day's entries, in one shuffle."""
    amounts = get_amount_columns(entries)
    day = f"DATE '{as_of.date()}'"
    cutoff = to_micros(as_of.time())
    filtered = entries.filter(
        f"day = {day} AND {_first_tick('at', Schedule.once(as_of.time()))} = 0"
    )
    combined = union_all(
        [
            filtered.selectExpr("store_id", *amounts),
            stores.selectExpr("store_id", "true AS asked"),
        ]
    )
    totals = (
        combined.groupBy("store_id")
        .agg(F.expr("bool_or(asked) AS asked"), *sums(amounts))
        .filter("asked")
    )
    return totals.selectExpr(
        "store_id", f"{day} AS day", f"{cutoff}L AS cutoff", "asked", *amounts
    )


def roll_up(entries: DataFrame, schedule: Schedule) -> DataFrame:
    """Aggregate each store-day's entries to at most one row per tick, plus one for those after the last tick."""
    tick_time = _tick_time(_first_tick("at", schedule), schedule)
    return entries.groupBy("store_id", "day", F.expr(tick_time).alias("at")).agg(
        *sums(get_amount_columns(entries))
    )


def roll_up_parts(parts: Iterable[DataFrame], schedule: Schedule) -> DataFrame:
    """Roll up DataFrames with different amount columns separately, to avoid shuffling null-padded columns.

    The aggregated parts are co-partitioned, so combining them needs no further shuffle.
    """
    merged = union_all(roll_up(entries, schedule) for entries in parts)
    return merged.groupBy(*ENTRY_KEY).agg(*sums(get_amount_columns(merged)))


def sums(amounts: Sequence[str]) -> list[Column]:
    """Return a sum expression for each amount column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in amounts]


def add_placeholder_slots(
    placeholder_slot: str, slots: DataFrame, amounts: Sequence[str]
) -> DataFrame:
    """For each row, add one with null amounts at `placeholder_slot` on the same day, so that slot gets a reading."""
    return slots.selectExpr("*", "explode(array(true, false)) AS counts").selectExpr(
        "store_id",
        "day",
        f"if(counts, slot, {placeholder_slot}) AS slot",
        *(f"if(counts, {name}, NULL) AS {name}" for name in amounts),
    )


def running_totals(
    slots: DataFrame, amounts: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Compute running totals at each occupied slot from rows of `store_id, day, slot, asked` and amounts.

    Also adds `next_slot`, the day's next occupied slot, and `day_asked`, the `asked` flag of the day's first slot.
    """
    return (
        slots.groupBy("store_id", "day", "slot")
        .agg(F.expr("coalesce(bool_or(asked), false) AS asked"), *sums(amounts))
        .transform(spread, *spread_by)
        .selectExpr(
            "store_id",
            "day",
            "slot",
            "asked",
            f"first(asked) OVER ({_INTRADAY_WINDOW} ROWS UNBOUNDED PRECEDING) AS day_asked",
            f"lead(slot) OVER ({_INTRADAY_WINDOW}) AS next_slot",
            *map(_running_total, amounts),
        )
    )


def forward_fill_slots(totals: DataFrame, slots_per_day: int | str) -> DataFrame:
    """Forward-fill running totals into empty slots, with `asked` false. `slots_per_day` may be a SQL expression."""
    slots_sql = (
        f"explode(sequence(occupied, coalesce(next_slot, {slots_per_day}) - 1)) AS slot"
    )
    return (
        totals.filter(f"slot < {slots_per_day}")
        .withColumnRenamed("slot", "occupied")
        .selectExpr("*", slots_sql)
        .withColumn("asked", F.expr("asked AND slot = occupied"))
    )


def _running_total(name: str, frame: str = "ROWS") -> str:
    """Return SQL for an amount's running total. A RANGE `frame` includes all rows in the same slot."""
    partition_keys = PERIOD_PARTITION_KEYS.get(name, "store_id, day")
    return f"sum({name}) OVER (PARTITION BY {partition_keys} ORDER BY day, slot {frame} UNBOUNDED PRECEDING) AS {name}"


def _first_tick(time_sql: str, schedule: Schedule) -> str:
    """Return SQL for the index of the first tick at or after a time of day, or `schedule.size` if there is none."""
    first = to_micros(schedule.first)
    step = to_micros(schedule.step)
    return f"int(least(greatest(({time_sql} - {first} + {step - 1}) DIV {step}, 0), {schedule.size}))"


def _tick_time(tick: str, schedule: Schedule) -> str:
    """Return SQL for the time of day at a tick index, or 24:00 if it is past the last tick."""
    return f"if({tick} < {schedule.size}, {to_micros(schedule.first)}L + {tick} * {to_micros(schedule.step)}L, {DAY})"
