"""Intraday measure definitions and their evaluation across stores and timestamps.

A measure is null when it is undefined: `tickets` before the day's first paid sale, a baseline without
comparable days, or a division by zero. Nulls propagate through the formulas; only the snapshot replaces them with 0.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import at_time
from tillcast.functions.numbers import (
    COUNT,
    MONEY,
    QUANTITY,
    NumericType,
    divide_truncate,
    divide_half_up,
)
from tillcast.operators.baselines import (
    required_amounts,
    daily_series,
    merged_summary,
    with_baselines,
    with_single_day_baselines,
)
from tillcast.operators.ledger import ledger
from tillcast.operators.readings import read_on_schedule, read_single_day, sums
from tillcast.operators.requests import Requests
from tillcast.settings import DEFAULTS, Schedule, Settings
from tillcast.sources.tables import DateRange, Tables, union_all

_READING_KEY = ["store_id", "day", "cutoff"]


class Measure(NamedTuple):
    """A measure's numeric type and SQL formula. The formula yields a scaled integer in the type's smallest unit.

    In a formula, `$name` is the running total of a ledger amount, and `$name.days`, `.sum`, `.min` and `.max`
    aggregate a daily series over the comparable days.
    """

    unit: NumericType
    formula: str


_OPEN_TABS = "coalesce($tab_balance, 0)"
_TICKETS = f"($people_paid + {_OPEN_TABS})"
_DISCOUNTS = "coalesce($discounts, 0)"
_NET_REVENUE = f"($item_sales - {_DISCOUNTS})"
_FOOD = "coalesce($food_weight, 0)"
_AVG_TICKET = divide_half_up(_NET_REVENUE, _TICKETS)
_BEFORE_AVG = divide_truncate("$before.sum", "$before.days")
_AFTER_AVG = divide_truncate("$after.sum", "$after.days")
_LATER_FOOD_AVG = divide_half_up("$later_food.sum", "$later_food.days")
_PROJECTED_TICKETS = f"({_TICKETS} + {_AFTER_AVG})"

MEASURES = {
    # Guests
    "paid_count": Measure(COUNT, "coalesce($sales_paid, 0)"),
    "paid_people": Measure(COUNT, "$people_paid"),
    "open_tabs": Measure(COUNT, _OPEN_TABS),
    "stale_tabs": Measure(COUNT, f"{_OPEN_TABS} - coalesce($todays_tabs, 0)"),
    "tickets": Measure(COUNT, _TICKETS),
    # Revenue
    "gross_sales": Measure(MONEY, "$item_sales"),
    "discount_total": Measure(MONEY, _DISCOUNTS),
    "net_revenue": Measure(MONEY, _NET_REVENUE),
    "avg_ticket": Measure(MONEY, _AVG_TICKET),
    "month_total": Measure(MONEY, "coalesce($month_net, 0)"),
    # Discounts
    "partner_amount": Measure(MONEY, "coalesce($partner_discounts, 0)"),
    "partner_count": Measure(COUNT, "coalesce($partner_uses, 0)"),
    "partner_customers": Measure(COUNT, "coalesce($partner_mentions, 0)"),
    "other_amount": Measure(MONEY, "coalesce($other_discounts, 0)"),
    "other_count": Measure(COUNT, "coalesce($other_uses, 0)"),
    # Products; quantities sold by the piece are truncated to whole units after summing
    "drinks": Measure(COUNT, "coalesce($drink_units, 0) DIV 1000"),
    "desserts": Measure(COUNT, "coalesce($dessert_units, 0) DIV 1000"),
    "candy": Measure(COUNT, "coalesce($candy_units, 0) DIV 1000"),
    "food_kg": Measure(QUANTITY, _FOOD),
    "food_per_person": Measure(QUANTITY, divide_half_up(_FOOD, _TICKETS)),
    # Comparable days
    "before_days": Measure(COUNT, "$before.days"),
    "before_avg": Measure(COUNT, _BEFORE_AVG),
    "before_min": Measure(COUNT, "$before.min"),
    "before_max": Measure(COUNT, "$before.max"),
    "after_days": Measure(COUNT, "$after.days"),
    "after_avg": Measure(COUNT, _AFTER_AVG),
    "after_min": Measure(COUNT, "$after.min"),
    "after_max": Measure(COUNT, "$after.max"),
    "revenue_days": Measure(COUNT, "$revenue.days"),
    "revenue_avg": Measure(
        MONEY, divide_half_up("$revenue.sum * 100", "$revenue.days")
    ),
    "revenue_min": Measure(MONEY, "$revenue.min * 100"),
    "revenue_max": Measure(MONEY, "$revenue.max * 100"),
    "partner_days": Measure(COUNT, "$partner.days"),
    "partner_avg": Measure(COUNT, divide_truncate("$partner.sum", "$partner.days")),
    "food_kg_avg": Measure(QUANTITY, divide_half_up("$food.sum", "$food.days")),
    "food_per_person_avg": Measure(
        QUANTITY, divide_half_up("$paired_food.sum", "$paired_bills.sum")
    ),
    "later_food_avg": Measure(QUANTITY, _LATER_FOOD_AVG),
    # Pace and projections
    "diff_vs_avg": Measure(COUNT, f"{_TICKETS} - {_BEFORE_AVG}"),
    "diff_vs_max": Measure(COUNT, f"{_TICKETS} - $before.max"),
    "projected_tickets": Measure(COUNT, _PROJECTED_TICKETS),
    "projected_revenue": Measure(MONEY, f"{_AVG_TICKET} * {_PROJECTED_TICKETS}"),
    "projected_food_kg": Measure(QUANTITY, f"{_FOOD} + {_LATER_FOOD_AVG}"),
}


class Measures:
    """A selection of measures. Evaluation reads only the tables and columns they depend on.

    Attributes:
        so_far: Ledger amounts whose running totals the formulas use on the reported day.
        series: Daily series that the formulas aggregate over comparable days.
    """

    def __init__(self, names: Sequence[str], settings: Settings = DEFAULTS) -> None:
        if unknown := [name for name in names if name not in MEASURES]:
            raise ValueError(
                f"unknown measures {unknown}; choose from {sorted(MEASURES)}"
            )
        inputs = {
            ref
            for name in names
            for ref in re.findall(r"\$(\w+)", MEASURES[name].formula)
        }
        self._names = names
        self._settings = settings
        self._fields = {
            ref
            for name in names
            for ref in re.findall(r"\$(\w+\.\w+)", MEASURES[name].formula)
        }
        self.series = {
            name: series
            for name, series in daily_series(settings).items()
            if name in inputs
        }
        self.so_far = inputs - self.series.keys()

    @property
    def amounts(self) -> set[str]:
        """The ledger amounts that the measures depend on."""
        return self.so_far | required_amounts(self.series)

    def at_requests(
        self, tables: Tables, requests: DataFrame, history: DataFrame | None = None
    ) -> DataFrame:
        """Return `store_id, as_of` and the measures for each distinct request, with microsecond precision.

        `history` optionally supplies precomputed ledger entries for the baselines, to avoid rebuilding them.
        """
        reader = Requests.of(requests)
        build_ledger = partial(
            ledger, tables, settings=self._settings, dates=reader.dates
        )
        parts = []
        if self.so_far:
            parts.append(reader.read(build_ledger(self.so_far)))
        if self.series:
            readings = reader.read_with_history(
                build_ledger(required_amounts(self.series))
                if history is None
                else history
            )
            baselines = with_baselines(
                readings, self.series, tables["holidays"], self._settings, self._fields
            )
            parts.append(baselines.selectExpr(*_READING_KEY, *self.series))
        return self.evaluate(
            reduce(lambda left, right: left.join(right, _READING_KEY), parts)
        ).drop("day", "cutoff")

    def on_schedule(
        self,
        tables: Tables,
        days: DataFrame,
        schedule: Schedule,
        dates: DateRange | None = None,
        day_end: bool = False,
    ) -> DataFrame:
        """Return `store_id, day, cutoff, as_of` and the measures at every scheduled tick of the given store-days.

        Args:
            tables: The POS tables and the holidays.
            days: The `store_id` and `day` pairs to report; duplicates are ignored.
            schedule: The times of day to report.
            dates: Report only these dates, and prune input rows they don't depend on.
            day_end: Add an end-of-day row at cutoff 24:00 that covers all of the day's data.
        """
        days = days.filter(dates.holds("day")) if dates else days
        entries = ledger(tables, self.amounts, self._settings, dates)
        return self.evaluate(
            self.summarise(
                entries, tables["holidays"], days, schedule, day_end, self._fields
            )
        )

    def summarise(
        self,
        entries: DataFrame,
        holidays: DataFrame,
        days: DataFrame,
        schedule: Schedule,
        day_end: bool = False,
        fields: Collection[str] | None = None,
    ) -> DataFrame:
        """Compute the formula inputs from existing ledger entries (the first step of `on_schedule`).

        `fields` limits the baseline fields, as in `with_baselines`. Summaries passed to `combine` need all fields.
        """
        readings = read_on_schedule(entries, schedule, days, day_end)
        summaries = (
            with_baselines(readings, self.series, holidays, self._settings, fields)
            if self.series
            else readings
        )
        amounts = sorted(self.so_far.intersection(entries.columns))
        return summaries.filter("asked").selectExpr(
            *_READING_KEY, *amounts, *self.series
        )

    def summarise_own_day(
        self,
        entries: DataFrame,
        holidays: DataFrame,
        stores: DataFrame,
        as_of: datetime,
    ) -> DataFrame:
        """Like `summarise`, but for one timestamp and only that day's entries, which avoids sorts and windows."""
        readings = with_single_day_baselines(
            read_single_day(entries, stores, as_of),
            self.series,
            holidays,
            self._settings,
        )
        return readings.selectExpr(
            *_READING_KEY,
            *sorted(self.so_far.intersection(entries.columns)),
            *self.series,
        )

    def combine(self, *summaries: DataFrame) -> DataFrame:
        """Merge partial summaries for the same timestamps, each computed from different days' entries."""
        totals = sums(sorted(self.so_far))
        return (
            union_all(summaries)
            .groupBy(_READING_KEY)
            .agg(*totals, *map(merged_summary, self.series))
        )

    def evaluate(self, summaries: DataFrame) -> DataFrame:
        """Apply the measure formulas to the summaries (the second step of `on_schedule`)."""
        selected = {name: MEASURES[name] for name in self._names}
        exprs = (
            f"{unit.from_whole(formula.replace('$', ''))} AS {name}"
            for name, (unit, formula) in selected.items()
        )
        # Whole-stage codegen would put all formulas into one method, too large for the JVM to JIT-compile and
        # several times slower. The identity lambda disables it for this projection, so Spark splits the code.
        as_of = F.transform(F.array(at_time("day", F.col("cutoff"))), lambda x: x)[0]
        return summaries.select(
            *_READING_KEY, as_of.alias("as_of"), *map(F.expr, exprs)
        )
