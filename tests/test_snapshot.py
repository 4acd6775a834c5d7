"""Tests for the snapshot and its measures: hand-calculated values, invariants and settings."""

from datetime import date, time
from decimal import Decimal

import pytest

from tests.compare import collect_sorted_rows
from tests.one_store import EXPECTED, INSTANTS
from tillcast import (
    Measures,
)
from tillcast.operators.calendar import refresh_instants, store_days
from tillcast.operators.sales import paid_sales, sale_mode_summary


def get_expected_measures(as_of):
    return {
        name: Decimal(str(values[INSTANTS.index(as_of)]))
        for name, values in EXPECTED.items()
    }


def extract_measures(row):
    return {name: row[name] for name in EXPECTED}


def test_mode_ticket_is_truncated_not_rounded(store):
    summary_df = sale_mode_summary(paid_sales(store)).filter(
        "business_date = '2017-03-08'"
    )
    assert collect_sorted_rows(summary_df, "mode", "people", "unit", "mode_ticket") == [
        ("TABLE", 4, "people", Decimal("13.25"))
    ]


def test_rejects_unknown_measures():
    with pytest.raises(ValueError, match="tips"):
        Measures(["tickets", "tips"])
