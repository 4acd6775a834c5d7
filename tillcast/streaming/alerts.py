"""Alerts for stores whose cumulative daily bill count is outside its historical range."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import at_time, timestamp_literal, to_micros, time_of_day
from tillcast.operators.baselines import PRECEDING_ROWS_FRAME
from tillcast.operators.calendar import history_class, explode_ticks, with_day_class
from tillcast.settings import DEFAULTS, HOURLY_CHECKS, Settings
from tillcast.sources.storage import DayPartitionedTable, StateTable
from tillcast.sources.tables import Tables, union_all
from tillcast.streaming.job import StreamJob

MIN_COMPARABLE_DAYS = 5

# One row per store, day and cutoff. `passed` means the store has a bill at or after the cutoff, and `reached` means the
# check is ready to evaluate. `working` and `off` hold the historical baselines for workdays and non-workdays.
_RANGE_TYPE = "struct<days: bigint, low: bigint, high: bigint>"
_CHECKS_SCHEMA = (
    "store_id bigint, day date, cutoff bigint, so_far bigint, passed boolean, reached boolean, is_latest boolean,"
    f" working {_RANGE_TYPE}, off {_RANGE_TYPE}"
)
_CHECK_WINDOW = "OVER (PARTITION BY day, cutoff)"
_ALERTS_SCHEMA = "store_id bigint, as_of timestamp_ntz, so_far bigint, usual_min bigint, usual_max bigint, alert string"


class PaceAlertStream(StreamJob):
    """Checks on the hour whether a store's cumulative bill count is outside the range of comparable days.

    `pos_headers` must arrive in `opened_at` order; late bills from before a store's latest day are reported and
    ignored. A check is evaluated once the store itself, or most other stores, have a bill past the cutoff that day, or
    once the store starts a later day. This detects a store with a POS outage, while clock skew on one terminal cannot
    trigger checks for other stores. The state holds each store's latest day and baselines over all earlier days.

    Args:
        clock: Returns the stores' current local time. Other stores' bills cannot trigger checks later than this.
    """

    inputs = ("pos_headers",)
    ordered_by = "opened_at"

    def __init__(
        self,
        static_tables: Tables,
        output_dir: str,
        settings: Settings = DEFAULTS,
        clock: Callable[[], datetime] = lambda: datetime.max,
    ) -> None:
        super().__init__(static_tables, output_dir, settings)
        self._clock = clock
        self._holidays = static_tables["holidays"]
        self._checks = StateTable(self.spark, f"{output_dir}/checks", _CHECKS_SCHEMA)
        self._alerts = DayPartitionedTable(
            self.spark, f"{output_dir}/alerts", f"{_ALERTS_SCHEMA}, day date"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self._checks.read_before(batch_id).filter("is_latest")
        latest_day_df = state_df.groupBy("store_id").agg(F.max("day").alias("latest"))
        self.report_out_of_order(
            batch_df.join(latest_day_df, "store_id")
            .filter("opened_at < latest")
            .drop("latest"),
            batch_id,
        )
        most_others_passed = F.expr(
            f"2 * count_if(passed) {_CHECK_WINDOW} > count(*) {_CHECK_WINDOW} - 1"
        )
        counts_df = (
            union_all([state_df, _count_bills_before_cutoffs(batch_df)])
            .groupBy("store_id", "day", "cutoff")
            .agg(
                F.sum("so_far").alias("so_far"),
                *(F.max(name).alias(name) for name in ("passed", "working", "off")),
            )
            .withColumn(
                "reached",
                F.col("passed") | (most_others_passed & _is_due(self._clock())),
            )
        )
        checks_df = self._checks.save(batch_id, self._with_history(counts_df))
        self._raise_alerts(checks_df.filter("reached OR NOT is_latest"))

    def close_day(self, now: datetime = datetime.max) -> None:
        """Evaluate the pending checks due by `now` (all by default). The streaming query must be stopped."""
        self._raise_alerts(
            self._checks.read().filter("is_latest AND NOT reached").filter(_is_due(now))
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("day")

    def _with_history(self, counts_df: DataFrame) -> DataFrame:
        """Roll the baselines forward from the day held in state through the days that follow it."""
        window_spec = "PARTITION BY store_id, cutoff ORDER BY day"
        running_window = f"OVER ({window_spec})"
        preceding_window = f"OVER ({window_spec} {PRECEDING_ROWS_FRAME})"

        def build_baseline_sql(column: str, is_workday: bool) -> str:
            bill_count = f"if({history_class(self.settings)} = {is_workday}, nullif(so_far, 0), NULL)"
            return f"""struct(
                coalesce(max({column}.days) {running_window}, 0) + count({bill_count}) {preceding_window} AS days,
                least(min({column}.low) {running_window}, min({bill_count}) {preceding_window}) AS low,
                greatest(max({column}.high) {running_window}, max({bill_count}) {preceding_window}) AS high
            ) AS {column}"""

        state_day = "max(nvl2(working, day, NULL)) OVER (PARTITION BY store_id, cutoff)"
        return (
            with_day_class(counts_df, self._holidays)
            .withColumn("left_behind", F.expr(f"coalesce(day < {state_day}, false)"))
            .filter("NOT left_behind")
            .selectExpr(
                "store_id",
                "day",
                "cutoff",
                "so_far",
                "passed",
                "reached",
                f"lead(day) {running_window} IS NULL AS is_latest",
                build_baseline_sql("working", True),
                build_baseline_sql("off", False),
            )
        )

    def _raise_alerts(self, ready_checks_df: DataFrame) -> None:
        """Append alerts for checks outside their baseline range, skipping alerts already written."""
        alerts_df = (
            with_day_class(ready_checks_df, self._holidays)
            .withColumns(
                {
                    "usual": F.expr("if(is_workday, working, off)"),
                    "as_of": at_time("day", F.col("cutoff")),
                }
            )
            .filter(
                f"usual.days >= {MIN_COMPARABLE_DAYS} AND so_far NOT BETWEEN usual.low AND usual.high"
            )
            .selectExpr(
                "store_id",
                "as_of",
                "so_far",
                "usual.low AS usual_min",
                "usual.high AS usual_max",
                "if(so_far > usual.high, 'above', 'below') AS alert",
                "day",
            )
        )
        self._alerts.append_new(alerts_df, ["store_id", "as_of"])


def _is_due(now: datetime) -> Column:
    return at_time("day", F.col("cutoff")) <= timestamp_literal(now)


def _count_bills_before_cutoffs(headers_df: DataFrame) -> DataFrame:
    """Return partial bill counts per cutoff, pre-aggregated by hour so that only hourly counts are exploded."""
    start_micros = to_micros(HOURLY_CHECKS.first)
    step_micros = to_micros(HOURLY_CHECKS.step)
    return (
        headers_df.filter("opened_at IS NOT NULL")
        .withColumn("clock", time_of_day("opened_at"))
        .withColumn(
            "since", F.expr(f"clock - pmod(clock - {start_micros}, {step_micros})")
        )
        .groupBy("store_id", F.to_date("opened_at").alias("day"), "since")
        .count()
        .withColumn("cutoff", explode_ticks(HOURLY_CHECKS))
        .selectExpr(
            "store_id",
            "day",
            "cutoff",
            "if(since < cutoff, count, 0) AS so_far",
            "since >= cutoff AS passed",
        )
    )
