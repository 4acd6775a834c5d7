"""Intraday point-of-sale analytics for restaurant chains, on Apache Spark."""

from tillcast.operators.measures import MEASURES, Measures
from tillcast.session import build_session
from tillcast.settings import CohortRule, ItemGroups, Schedule, Settings, Shift
from tillcast.sources.tables import DateRange, Tables

__all__ = [
    "MEASURES",
    "CohortRule",
    "DateRange",
    "ItemGroups",
    "Measures",
    "Schedule",
    "Settings",
    "Shift",
    "Tables",
    "build_session",
]
