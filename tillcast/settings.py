"""Business parameters: service hours, shifts, item groups and the rules for comparable days."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from enum import Enum


@dataclass(frozen=True)
class Schedule:
    """Evenly spaced times of day ("ticks"), from `first` through `last`."""

    first: time
    last: time
    step: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if self.last < self.first or self.step <= timedelta(0):
            raise ValueError("a schedule needs first <= last and a positive step")

    @classmethod
    def once(cls, at: time) -> Schedule:
        """Create a schedule with a single tick at the given time."""
        return cls(at, at)

    @property
    def size(self) -> int:
        """The number of ticks in a day."""
        span = datetime.combine(date.min, self.last) - datetime.combine(
            date.min, self.first
        )
        return span // self.step + 1

    def due_at(self, now: datetime) -> datetime | None:
        """Return the latest tick at or before `now`, or None outside the schedule's window.

        The window ends one second after the last tick, so a clock with minute resolution still triggers that tick.
        """
        first_tick = datetime.combine(now.date(), self.first)
        if (
            not first_tick
            <= now
            <= datetime.combine(now.date(), self.last) + timedelta(seconds=1)
        ):
            return None
        return (
            first_tick + min((now - first_tick) // self.step, self.size - 1) * self.step
        )


@dataclass(frozen=True)
class Shift:
    """A named time-of-day interval with inclusive bounds."""

    name: str
    start: time
    end: time


@dataclass(frozen=True)
class ItemGroups:
    """The POS `group_id` of each product category. Food is sold by the kilogram."""

    drinks: int = 9
    food: int = 12
    desserts: int = 4
    candy: int = 11


class CohortRule(Enum):
    """The rule for classifying past days. The reporting day is always classified by the holiday calendar."""

    WEEKDAY = "weekday"
    """A working day is compared with past Sundays to Fridays, an off day with past Saturdays."""

    CALENDAR = "calendar"
    """A working day is compared with past working days, an off day with past off days."""


@dataclass(frozen=True)
class Settings:
    """Business settings that can be configured per chain.

    Attributes:
        base_date: The exclusive start date of the history.
        partner_name: The name of the partner company's discount.
        partner_token: The substring of a discount name that identifies a partner customer.
        item_groups: The item group ID of each product category.
        people_modes: Sale modes whose party size counts people; the others count services.
        refreshes: The daily report refresh schedule.
        lunch: The active shift up to and including `dinner_after`.
        dinner: The active shift after `dinner_after`.
        dinner_after: The last time of day at which lunch is the active shift.
        closing_from: The time of day from which a store with no open tabs is considered closed.
        cohort_rule: The rule for selecting past days that are comparable with a given day.
        include_today: Whether to include the reporting day's rows so far in its own baselines.
        aligned_discounts: Whether the revenue baseline applies the same cutoff time to discounts and
            sales, and keeps days without discounts. Otherwise it subtracts the full day's discounts.
        within_shift: Whether to restrict the bill count baselines to the active shift.
    """

    base_date: date = date(2017, 1, 2)
    partner_name: str = "ACME TV"
    partner_token: str = "ACME"
    item_groups: ItemGroups = ItemGroups()
    people_modes: tuple[int, ...] = (3, 4)
    refreshes: Schedule = Schedule(time(11, 30, 59), time(18, 58, 59))
    lunch: Shift = Shift("lunch", time(11, 0), time(17, 0))
    dinner: Shift = Shift("dinner", time(17, 30), time(23, 59))
    dinner_after: time = time(18, 0)
    closing_from: time = time(17, 0)
    cohort_rule: CohortRule = CohortRule.WEEKDAY
    include_today: bool = True
    aligned_discounts: bool = False
    within_shift: bool = False


DEFAULTS = Settings()

# The hourly schedule for projection and pace checks, and the mid-lunch cutoff time.
HOURLY_CHECKS = Schedule(time(12), time(18), timedelta(hours=1))
MID_LUNCH_TIME = time(13)
