"""Business rules that determine which rows are counted. Nulls fail every predicate unless noted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.functions.clock import to_micros, time_of_day
from tillcast.settings import Settings, Shift

VALID_ITEM = "NOT cancelled AND NOT transferred"
VALID_DISCOUNT = "amount > 0 AND NOT cancelled"
VALID_BILL = "NOT cancelled"
SALE_OPERATION = "op_type = 'sale' AND NOT cancelled"

# Tills leave `cancelled` unset on normal payments, so null is valid here.
VALID_PAYMENT = "cancelled IS NULL OR NOT cancelled"

# A tab that was open for a nonzero duration: over [opened_at, closed_at), or from opened_at until now.
EVER_OPEN_TAB = "opened_at IS NOT NULL AND (closed_at > opened_at OR (closed_at IS NULL AND status = 'open'))"


def discount_name() -> Column:
    """Normalize the discount name. Staff enter it manually, so comparisons ignore case and trailing spaces."""
    return F.upper(F.rtrim("name"))


def is_partner_discount(settings: Settings) -> Column:
    """Check whether the discount is the partner company's own. Returns null if the discount name is null."""
    return discount_name() == settings.partner_name.rstrip(" ").upper()


def mentions_partner(settings: Settings) -> Column:
    """Check whether the discount name contains the partner token, which identifies a customer from the partner."""
    return discount_name().contains(settings.partner_token.upper())


def food_quantity(settings: Settings) -> Column:
    """Return the quantity in kilograms for food line items, or null for other items."""
    return F.when(F.col("group_id") == settings.item_groups.food, F.col("quantity"))


def in_shift(time_col: str, shift: Shift) -> str:
    """Return a SQL predicate testing whether a time-of-day column is within the shift, bounds inclusive."""
    return f"{time_col} BETWEEN {to_micros(shift.start)} AND {to_micros(shift.end)}"


def current_shift(as_of_col: str, settings: Settings) -> Column:
    """Return the name of the shift that a report covers at the timestamp in `as_of_col`."""
    is_dinner = time_of_day(as_of_col) > to_micros(settings.dinner_after)
    return F.when(is_dinner, settings.dinner.name).otherwise(settings.lunch.name)
