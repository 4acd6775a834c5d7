"""Exact arithmetic for money and weights, so that results do not depend on row order."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class NumericType(NamedTuple):
    """A Spark numeric type and its scale (number of decimal places).

    Wide running totals are stored as unscaled integers (ten-thousandths, grams), because
    Spark adds 64-bit integers many times faster than decimals of more than 18 digits.
    """

    type: str
    places: int

    def to_whole(self, value: str) -> str:
        """Return SQL that converts a decimal to its unscaled integer value."""
        return f"CAST({value} * {10**self.places} AS BIGINT)"

    def from_whole(self, unscaled: str) -> str:
        """Return SQL that converts an unscaled integer back to this type; the inverse of `to_whole`."""
        scaled = (
            f"({unscaled}) * {Decimal(1).scaleb(-self.places)}"
            if self.places
            else unscaled
        )
        return f"CAST({scaled} AS {self.type})"

    def total(self, value: Column | str) -> Column:
        """Sum a group's non-null values, returning 0 if there are none."""
        return F.coalesce(F.sum(value), F.lit(0)).cast(self.type)

    def quotient(self, dividend: Column | str, divisor: Column | str) -> Column:
        """Divide a decimal by a count, rounding half away from zero; null if the count is 0."""
        return F.try_divide(dividend, divisor).cast(self.type)


COUNT = NumericType("bigint", 0)
CENTS = NumericType("decimal(15,2)", 2)
QUANTITY = NumericType("decimal(18,3)", 3)
MONEY = NumericType("decimal(19,4)", 4)
RATIO = NumericType("decimal(19,4)", 4)


def divide_truncate(dividend: str, divisor: str) -> str:
    """Return SQL for integer division truncated toward zero; null if the divisor is 0."""
    return f"(({dividend}) DIV nullif({divisor}, 0))"


def divide_half_up(dividend: str, divisor: str) -> str:
    """Return SQL for integer division rounded half away from zero; null if the divisor is 0."""
    return divide_truncate(
        f"({dividend}) + if(({dividend}) < 0, -1, 1) * (abs({divisor}) DIV 2)", divisor
    )


def double_array(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles, without loss of precision."""
    return f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS ARRAY<DOUBLE>)"


def trend_direction(value: str, baseline: str) -> Column:
    """Compare the named value and baseline columns, returning 'up', 'flat' or 'down'."""
    return F.expr(
        f"CASE WHEN {value} > {baseline} THEN 'up' WHEN {value} = {baseline} THEN 'flat' ELSE 'down' END"
    )


def format_decimal_comma(column: str) -> Column:
    """Format a numeric column with a decimal comma, keeping the full scale of its type."""
    return F.expr(f"replace(string({column}), '.', ',')")
