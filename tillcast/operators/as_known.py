"""Point-in-time snapshots that include only the corrections made by each request's `as_of` timestamp.

Reapplying corrections per request would scale with table size times request count. Instead, all requests share
the readings of the fully corrected tables, and each reverses the changes made after its timestamp. A change only
affects requests between its row's day and its `changed_at`, a small set regardless of the length of the history.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.clock import time_of_day
from tillcast.operators.baselines import required_amounts, summarise_series
from tillcast.operators.calendar import history_class, with_day_class
from tillcast.operators.corrections import (
    CORRECTABLE,
    IDENTITY,
    ROW_KEY,
    corrected,
    winning_changes,
)
from tillcast.operators.ledger import (
    PERIOD_PARTITION_KEYS,
    SALE_AMOUNTS,
    get_amount_columns,
    ledger,
)
from tillcast.operators.requests import Requests
from tillcast.operators.snapshot import snapshot_inputs, to_snapshots
from tillcast.session import prepare_lookup, materialize
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.schemas import COLUMNS
from tillcast.sources.tables import DateRange, Tables, union_all

# `today` is the request date; `day` is the date of a reading or ledger entry.
_REQUEST_KEY = ["store_id", "today", "cutoff"]


def snapshots_as_known(
    tables: Tables, requests_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one snapshot per distinct `store_id` and `as_of`, applying `pos_changes` up to that timestamp."""
    measures = snapshot_inputs(settings)
    requests = Requests.of(requests_df)
    baseline_amounts = required_amounts(measures.series)
    holidays_df = tables["holidays"]
    cutoffs_df = requests_df.select(
        "store_id", "as_of", F.to_date("as_of").alias("day")
    ).distinct()
    cutoffs_df = with_day_class(cutoffs_df, holidays_df).withColumn(
        "cutoff", time_of_day("as_of")
    )
    cutoffs_df = cutoffs_df.selectExpr(
        "store_id", "as_of", "day AS today", "cutoff", "is_workday AS cohort"
    )
    request_lookup_df = prepare_lookup(materialize(cutoffs_df))
    corrected_tables = corrected(tables, tables["pos_changes"])
    correctable_amounts = measures.amounts - {"tab_balance", *SALE_AMOUNTS}
    reversals_df = _join_reversals_to_requests(
        request_lookup_df,
        _build_reversal_entries(tables, correctable_amounts, settings),
        requests.dates or DateRange(),
    )

    def build_corrected_entries(amounts: Collection[str]) -> DataFrame:
        return _with_counts(ledger(corrected_tables, amounts, settings, requests.dates))

    current_day_df = requests.read(
        build_corrected_entries(measures.so_far)
    ).withColumnRenamed("day", "today")
    month_reversals_df = reversals_df.filter(
        "day < today AND day >= trunc(today, 'month')"
    ).select(*_REQUEST_KEY, "month_net")
    component_dfs = [
        current_day_df,
        reversals_df.filter("day = today AND at <= cutoff"),
        month_reversals_df,
    ]
    running_totals_df = _add_up(union_all(component_dfs), _REQUEST_KEY, measures.so_far)

    history_df = (
        requests.read_with_history(build_corrected_entries(baseline_amounts))
        .join(request_lookup_df, ["store_id", "cutoff"])
        .filter("day <= today")
    )
    daily_totals_df = _add_up(
        union_all([history_df, reversals_df.filter("at <= cutoff")]),
        [*_REQUEST_KEY, "cohort", "day"],
        baseline_amounts,
    )
    summary_exprs = (
        summarise_series(
            f"if(day < today, {spec.finished}, {spec.current if settings.include_today else 'NULL'})",
            name,
        )
        for name, spec in measures.series.items()
    )
    comparable_df = with_day_class(daily_totals_df, holidays_df).filter(
        f"cohort = {history_class(settings)}"
    )
    inputs_df = running_totals_df.join(
        comparable_df.groupBy(_REQUEST_KEY).agg(*summary_exprs), _REQUEST_KEY, "left"
    )
    return to_snapshots(measures.evaluate(inputs_df.withColumnRenamed("today", "day")))


def _with_counts(entries_df: DataFrame) -> DataFrame:
    """Add an entry count per daily amount, so its sum can revert to null when all its entries are reversed."""
    daily_amounts = (
        name
        for name in get_amount_columns(entries_df)
        if name not in PERIOD_PARTITION_KEYS
    )
    return entries_df.selectExpr(
        "*", *(f"nvl2({name}, 1L, NULL) AS {name}_count" for name in daily_amounts)
    )


def _add_up(
    df: DataFrame, group_cols: list[str], amounts: Collection[str]
) -> DataFrame:
    def build_sum_sql(name: str) -> str:
        return (
            f"sum({name})"
            if name in PERIOD_PARTITION_KEYS
            else f"if(sum({name}_count) > 0, sum({name}), NULL)"
        )

    return df.groupBy(group_cols).agg(
        *(F.expr(build_sum_sql(name)).alias(name) for name in sorted(amounts))
    )


def _build_reversal_entries(
    tables: Tables, amounts: Collection[str], settings: Settings
) -> DataFrame:
    """Build entries that reverse each change at `changed_at`: subtract the new version, restore the superseded one."""
    changes_df = winning_changes(
        tables["pos_changes"].drop("reason"), [*IDENTITY, "changed_at"]
    )
    precedence_window = Window.partitionBy(IDENTITY).orderBy(
        F.desc("version"), F.desc("change_id")
    )
    superseded_at = F.min("changed_at").over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_changes_df = materialize(
        changes_df.withColumn("beaten_at", superseded_at).filter(
            "beaten_at IS NULL OR changed_at < beaten_at"
        )
    )

    def build_signed_versions(table: str) -> DataFrame:
        table_changes_df = effective_changes_df.filter(F.col("table_name") == table)
        first_changes_df = table_changes_df.groupBy(ROW_KEY).agg(
            F.min("changed_at").alias("beaten_at")
        )
        versions_df = union_all(
            [table_changes_df, tables[table].join(first_changes_df, ROW_KEY)]
        )
        signed_df = versions_df.selectExpr(
            *COLUMNS[table],
            "stack(2, -1, changed_at, 1, beaten_at) AS (sign, moved_at)",
        )
        # The ledger treats `store_id` as opaque, so pack `sign` and `moved_at` into it to pass them through.
        return signed_df.filter("moved_at IS NOT NULL").withColumn(
            "store_id", F.struct("store_id", "sign", "moved_at")
        )

    entries_df = _with_counts(
        ledger(
            tables.replace(
                **{table: build_signed_versions(table) for table in CORRECTABLE}
            ),
            amounts,
            settings,
        )
    )
    signed_exprs = (
        f"store_id.sign * {name} AS {name}" for name in get_amount_columns(entries_df)
    )
    return materialize(
        entries_df.selectExpr(
            "store_id.store_id",
            "store_id.moved_at AS changed_at",
            "day",
            "at",
            *signed_exprs,
        )
    )


def _join_reversals_to_requests(
    requests_df: DataFrame, reversals_df: DataFrame, dates: DateRange
) -> DataFrame:
    """Join reversals to the requests they affect, exploding each reversal's date range into a join key."""
    start_sql = f"greatest(day, DATE '{dates.first}')"
    end_sql = f"least(to_date(changed_at), DATE '{dates.last}')"
    exploded_df = reversals_df.filter(f"{start_sql} <= {end_sql}").selectExpr(
        "*", f"explode(sequence({start_sql}, {end_sql})) AS today"
    )
    return exploded_df.join(requests_df, ["store_id", "today"]).filter(
        "as_of < changed_at"
    )
