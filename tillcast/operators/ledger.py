"""Convert POS rows into ledger entries: additive amounts that take effect at a given time of a store's day.

An entry is `(store_id, day, at, <amounts>)`. The running total at time of day T is the sum of an
amount over the day's entries with `at <= T`, so all metrics share the same aggregation:

- a row that is visible from its timestamp onward is posted at that time;
- a row that must be strictly earlier than T is posted one microsecond later;
- a row that counts only *until* a given time is posted at midnight and reversed at that time;
- a row that is not visible during its own day is posted at 24:00;
- a row from an `untimed` till, which stores only its current state, counts toward its day's metrics from midnight.

Amounts are integers (see `NumericType`). Amounts that do not apply to an entry are null, so a sum
stays null until at least one entry contributes to it.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions import rules
from tillcast.functions.clock import DAY, to_micros, time_of_day
from tillcast.functions.numbers import MONEY, QUANTITY
from tillcast.operators.sales import paid_sales
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.schemas import OPERATION_TABLES
from tillcast.sources.tables import DateRange, Tables, union_all

ENTRY_KEY = ("store_id", "day", "at")

# Window partition keys, as SQL, for the running totals that do not reset daily.
PERIOD_PARTITION_KEYS = {
    "month_net": "store_id, trunc(day, 'month')",
    "tab_balance": "store_id",
}


class Posting(NamedTuple):
    """A rule for deriving one ledger entry from a source row.

    Attributes:
        at: SQL for the time of day at which the entry takes effect.
        amounts: SQL expression for each amount, keyed by name.
        condition: SQL predicate that selects the rows producing the entry.
        for_baselines: Whether the amounts are needed for historical days as well as the reporting day.
    """

    at: str
    amounts: dict[str, str]
    condition: str = "true"
    for_baselines: bool = False


_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"
_WEIGHED_FOOD = "is_food AND sold_at IS NOT NULL AND quantity IS NOT NULL"

# In addition to the columns added by the per-table functions below, the postings use:
#   clock        the time of day of the row's timestamp, regardless of its date
#   seen_at      the time on `day` at which the row becomes visible, or 24:00 if it is not visible that day
#   counts_from  same as `seen_at`, but midnight for rows from untimed tills
# Amounts ending in `_seen` exclude rows timestamped on a later date and are used for the reporting day.
ITEM_POSTINGS = (
    Posting(
        "counts_from",
        {
            "item_sales": "money",
            "month_net": "money",
            "drink_units": "if(is_drink, units, NULL)",
            "food_weight": "if(is_food, units, NULL)",
            "dessert_units": "if(is_dessert, units, NULL)",
            "candy_units": "if(is_candy, units, NULL)",
        },
    ),
    Posting(
        "clock + 1",
        {
            "food_before": "units",
            "food_before_seen": f"if(seen_at < {DAY}, units, NULL)",
        },
        _WEIGHED_FOOD,
        for_baselines=True,
    ),
    Posting(
        "0",
        {"food_after": "units", "food_lines_after": "1"},
        _WEIGHED_FOOD,
        for_baselines=True,
    ),
    Posting(
        "clock",
        {"food_after": "-units", "food_lines_after": "-1"},
        _WEIGHED_FOOD,
        for_baselines=True,
    ),
)
DISCOUNT_POSTINGS = (
    Posting(
        "counts_from",
        {
            "discounts": "money",
            "month_net": "-money",
            "partner_discounts": "if(is_partner, money, NULL)",
            "partner_uses": "if(is_partner, 1, NULL)",
            "partner_mentions": "if(mentions_partner, 1, NULL)",
            "other_discounts": "if(NOT is_partner, money, NULL)",
            "other_uses": "if(NOT is_partner, 1, NULL)",
        },
    ),
    Posting("0", {"day_discounts": "money"}, for_baselines=True),
    Posting("seen_at", {"day_discounts_seen": "money"}),
    Posting(
        "clock + 1",
        {
            "discounts_before": "money",
            "discounts_before_seen": f"if(seen_at < {DAY}, money, NULL)",
        },
        "received_at IS NOT NULL",
        for_baselines=True,
    ),
    Posting(
        "clock + 1",
        {
            "mentions_before": "1",
            "mentions_before_seen": f"if(seen_at < {DAY}, 1, NULL)",
        },
        "received_at IS NOT NULL AND mentions_partner",
        for_baselines=True,
    ),
)
BILL_POSTINGS = tuple(
    Posting(at, amounts, condition, for_baselines=True)
    for at, amounts, condition in (
        (
            "clock + 1",
            {
                "bills_before": "1",
                "sales_before": f"if({rules.VALID_BILL}, money, NULL)",
            },
            "true",
        ),
        ("0", {"bills_after": "1"}, "true"),
        ("clock", {"bills_after": "-1"}, "true"),
        # A bill's shift is active from `shift_from` (inclusive) to `shift_until` (exclusive).
        (
            "least(greatest(clock + 1, shift_from), shift_until)",
            {"shift_bills_before": "1"},
            "in_shift",
        ),
        ("shift_until", {"shift_bills_before": "-1"}, "in_shift"),
        ("shift_from", {"shift_bills_after": "1"}, "in_shift"),
        (
            "least(greatest(clock, shift_from), shift_until)",
            {"shift_bills_after": "-1"},
            "in_shift",
        ),
    )
)
SALE_AMOUNTS = {"sales_paid": "1", "people_paid": "party_size"}
SALE_POSTINGS = (Posting("seen_at", SALE_AMOUNTS),)
TAB_POSTINGS = (
    Posting(
        "clock",
        {
            "tab_balance": "change",
            "todays_tabs": "if(to_date(opened_at) = day, change, NULL)",
        },
    ),
)


def get_amount_columns(entries_df: DataFrame) -> list[str]:
    """Return the names of the amount columns in a DataFrame of ledger entries."""
    return [column for column in entries_df.columns if column not in ENTRY_KEY]


def ledger(
    tables: Tables,
    amounts: Collection[str],
    settings: Settings = DEFAULTS,
    dates: DateRange | None = None,
) -> DataFrame:
    """Build ledger entries for the given amounts, scanning only the required source tables, once each.

    If the reporting `dates` are given, rows that cannot affect their metrics are filtered out.
    """
    return union_all(ledger_by_table(tables, amounts, settings, dates))


def ledger_by_table(
    tables: Tables,
    amounts: Collection[str],
    settings: Settings = DEFAULTS,
    dates: DateRange | None = None,
) -> list[DataFrame]:
    """Build ledger entries as one DataFrame per source table, each with only that table's amount columns."""
    sources = (
        (ITEM_POSTINGS, _item_rows),
        (DISCOUNT_POSTINGS, _discount_rows),
        (BILL_POSTINGS, _bill_rows),
        (SALE_POSTINGS, _sale_rows),
        (TAB_POSTINGS, _tab_rows),
    )
    entry_dfs = []
    for postings, read_rows in sources:
        if selected_postings := _filter_postings(amounts, postings):
            scan_range = dates and DateRange(
                _earliest_required_date(selected_postings, dates.first, settings),
                dates.last,
            )
            entry_dfs.append(
                _apply_postings(
                    read_rows(tables, scan_range, settings), selected_postings, settings
                )
            )
    return entry_dfs


def sale_entries(paid_sales_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build ledger entries from already matched sales with `store_id, business_date, closed_at, party_size`."""
    return _apply_postings(
        _with_time_columns(paid_sales_df, "business_date", "closed_at"),
        SALE_POSTINGS,
        settings,
    )


def tab_changes(tabs_df: DataFrame) -> DataFrame:
    """Unpivot tabs into `store_id, opened_at, ts, change` events: +1 when a tab opens and -1 when it closes."""
    return (
        tabs_df.filter(rules.EVER_OPEN_TAB)
        .selectExpr(
            "store_id",
            "opened_at",
            "stack(2, opened_at, 1, closed_at, -1) AS (ts, change)",
        )
        .filter("ts IS NOT NULL")
    )


def _filter_postings(
    amount_names: Collection[str], postings: Sequence[Posting]
) -> list[Posting]:
    pruned_postings = (
        posting._replace(
            amounts={
                name: sql
                for name, sql in posting.amounts.items()
                if name in amount_names
            }
        )
        for posting in postings
    )
    return [posting for posting in pruned_postings if posting.amounts]


def _earliest_required_date(
    postings: Sequence[Posting], start_date: date, settings: Settings
) -> date:
    if any("month_net" in posting.amounts for posting in postings):
        start_date = start_date.replace(day=1)
    return (
        min(start_date, settings.base_date)
        if any(posting.for_baselines for posting in postings)
        else start_date
    )


def _item_rows(
    tables: Tables, dates: DateRange | None, settings: Settings
) -> DataFrame:
    items_df = tables.between("pos_items", dates).filter(rules.VALID_ITEM)
    groups = settings.item_groups
    if "first_seen" in items_df.columns:
        # For lines first extracted on their business date, impute `sold_at` as just before the extract,
        # so that untimed tills also get food baselines.
        impute_condition = (
            "untimed AND sold_at IS NULL AND to_date(first_seen) = business_date"
        )
        items_df = items_df.withColumn(
            "sold_at",
            F.expr(f"if({impute_condition}, first_seen - {_ONE_MICROSECOND}, sold_at)"),
        )
    return _with_time_columns(items_df, "business_date", "sold_at").selectExpr(
        "*",
        f"{MONEY.to_whole('line_total')} AS money",
        f"{QUANTITY.to_whole('quantity')} AS units",
        f"group_id = {groups.drinks:d} AS is_drink",
        f"group_id = {groups.food:d} AS is_food",
        f"group_id = {groups.desserts:d} AS is_dessert",
        f"group_id = {groups.candy:d} AS is_candy",
    )


def _discount_rows(
    tables: Tables, dates: DateRange | None, settings: Settings
) -> DataFrame:
    discounts_df = tables.between("pos_discounts", dates).filter(rules.VALID_DISCOUNT)
    return _with_time_columns(discounts_df, "business_date", "received_at").withColumns(
        {
            "money": F.expr(MONEY.to_whole("amount")),
            "is_partner": rules.is_partner_discount(settings),
            "mentions_partner": rules.mentions_partner(settings),
        }
    )


def _bill_rows(
    tables: Tables, dates: DateRange | None, settings: Settings
) -> DataFrame:
    is_lunch = rules.in_shift("clock", settings.lunch)
    is_dinner = rules.in_shift("clock", settings.dinner)
    shift_boundary = to_micros(settings.dinner_after) + 1
    return _with_time_columns(
        tables.between("pos_headers", dates), "to_date(opened_at)", "opened_at"
    ).selectExpr(
        "*",
        f"{MONEY.to_whole('subtotal')} AS money",
        f"{is_lunch} OR {is_dinner} AS in_shift",
        f"if({is_lunch}, 0, {shift_boundary}) AS shift_from",
        f"if({is_dinner}, {DAY}, {shift_boundary}) AS shift_until",
    )


def _sale_rows(
    tables: Tables, dates: DateRange | None, settings: Settings
) -> DataFrame:
    filtered_tables = {
        table: tables.between(table, dates) for table in OPERATION_TABLES
    }
    filtered_tables["pos_sales"] = _override_untimed_rows(
        filtered_tables["pos_sales"], closed_at=f"TIMESTAMP_NTZ '{date.min}'"
    )
    return _with_time_columns(
        paid_sales(tables.replace(**filtered_tables)), "business_date", "closed_at"
    )


def _tab_rows(tables: Tables, dates: DateRange | None, settings: Settings) -> DataFrame:
    # For untimed tills, status alone determines whether a tab is open, throughout the reporting range.
    range_start_sql = f"TIMESTAMP_NTZ '{dates.first}'" if dates else "NULL"
    tabs_df = _override_untimed_rows(
        tables.with_day("pos_tabs"), opened_at=range_start_sql, closed_at="NULL"
    )
    if dates:
        # A tab opened on any earlier date may still be open.
        open_condition = (
            f"closed_at IS NULL OR to_date(closed_at) >= DATE '{dates.first}'"
        )
        tabs_df = tabs_df.filter(
            f"to_date(opened_at) <= DATE '{dates.last}' AND ({open_condition})"
        )
    return _with_time_columns(tab_changes(tabs_df), "to_date(ts)", "ts")


def _override_untimed_rows(df: DataFrame, **overrides: str) -> DataFrame:
    """Override columns with the given SQL expressions for rows from untimed tills."""
    if "untimed" not in df.columns:
        return df
    return df.withColumns(
        {
            column: F.expr(f"if(untimed, {sql}, {column})")
            for column, sql in overrides.items()
        }
    )


def _with_time_columns(df: DataFrame, day_sql: str, timestamp_col: str) -> DataFrame:
    """Add `day`, `clock`, `seen_at` and `counts_from`, dropping rows where `day` is null."""
    seen_at = F.expr(
        f"CASE WHEN stamp_day = day THEN clock WHEN stamp_day < day THEN 0 ELSE {DAY} END"
    )
    timed_df = (
        df.withColumns(
            {
                "day": F.expr(day_sql),
                "stamp_day": F.to_date(timestamp_col),
                "clock": time_of_day(timestamp_col),
            }
        )
        .filter("day IS NOT NULL")
        .withColumns({"seen_at": seen_at, "counts_from": seen_at})
    )
    return _override_untimed_rows(timed_df, counts_from="0")


def _apply_postings(
    df: DataFrame, postings: Sequence[Posting], settings: Settings
) -> DataFrame:
    """Generate one ledger entry per source row and matching posting."""
    amount_names = list(
        dict.fromkeys(name for posting in postings for name in posting.amounts)
    )

    def build_predicate(posting: Posting) -> str:
        history_condition = (
            f"day > DATE '{settings.base_date}'" if posting.for_baselines else "true"
        )
        return f"({history_condition} AND {posting.condition})"

    def build_case_sql(exprs: Iterable[str | None]) -> str:
        when_clauses = (
            f"WHEN {index} THEN bigint({sql})" for index, sql in enumerate(exprs) if sql
        )
        return f"CASE posting {' '.join(when_clauses)} END"

    df = df.filter(" OR ".join(map(build_predicate, postings)))
    if len(postings) == 1:
        fields = {"at": postings[0].at, **postings[0].amounts}
        return df.selectExpr(
            "store_id",
            "day",
            *(f"bigint({sql}) AS {name}" for name, sql in fields.items()),
        )
    # Explode a literal array of posting indices to avoid allocating an array of entries for every row.
    exploded_df = df.withColumn("posting", F.explode(F.lit(list(range(len(postings))))))
    at_sql = build_case_sql(
        f"if({build_predicate(posting)}, {posting.at}, NULL)" for posting in postings
    )
    amount_exprs = (
        f"{build_case_sql(posting.amounts.get(name) for posting in postings)} AS {name}"
        for name in amount_names
    )
    return exploded_df.selectExpr(
        "store_id", "day", f"{at_sql} AS at", *amount_exprs
    ).filter("at IS NOT NULL")
