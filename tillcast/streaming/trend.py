"""Trend indicators computed from a stream of refresh requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.functions.numbers import MONEY
from tillcast.jobs.entries_by_time import TimeIndexedEntries
from tillcast.operators.baselines import required_amounts
from tillcast.operators.ledger import ledger
from tillcast.operators.measures import Measures
from tillcast.operators.trend import (
    MEMORY_SCHEMA,
    TREND_MEASURES,
    headlines,
    remember,
    trend_rows,
    with_previous,
)
from tillcast.session import materialize
from tillcast.sources.storage import BatchLog, StateTable
from tillcast.sources.tables import union_all
from tillcast.streaming.job import StreamJob

_TRENDS_SCHEMA = (
    "store_id bigint, as_of timestamp_ntz, measure string,"
    f" current_value {MONEY.type}, previous_value {MONEY.type}, direction string"
)


class TrendStream(StreamJob):
    """Appends trend rows for `refresh_requests` that arrive in `as_of` order.

    The state holds each store's latest `as_of` timestamp and its five measure values. Requests at that timestamp
    are skipped as duplicates; earlier ones are skipped and reported as out of order. Bill history is partitioned
    by time of day once, so each batch reads only the 30-minute partitions it needs.
    """

    inputs = ("refresh_requests",)
    ordered_by = "as_of"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        amount_columns = sorted(
            required_amounts(Measures(TREND_MEASURES, self.settings).series)
        )
        history = TimeIndexedEntries(
            self.spark, f"{self.folder}/history", amount_columns
        )
        if batch_id == 0:
            history.write(ledger(self.static, amount_columns, self.settings))
        state_table = StateTable(self.spark, f"{self.folder}/memory", MEMORY_SCHEMA)
        previous_state = state_table.read_before(batch_id)
        requests = batch_df.join(
            previous_state.selectExpr("store_id", "as_of AS answered"),
            "store_id",
            "left",
        )
        self.report_out_of_order(
            requests.filter("as_of < answered").drop("answered"), batch_id
        )
        new_requests = materialize(
            requests.filter("answered IS NULL OR as_of > answered").select(
                "store_id", "as_of"
            )
        )
        measure_values = headlines(
            self.static, new_requests, self.settings, history.read_for(new_requests)
        )
        comparisons = with_previous(
            union_all(
                [measure_values.selectExpr("*", "true AS is_new"), previous_state]
            )
        )
        self._trends().append(batch_id, trend_rows(comparisons.filter("is_new")))
        state_table.save(batch_id, remember(previous_state, comparisons))

    def read(self) -> DataFrame:
        return self._trends().read()

    def _trends(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/trends", _TRENDS_SCHEMA)
