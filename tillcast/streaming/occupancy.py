"""Streaming jobs that track occupancy from samples and POS tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import minute_start
from tillcast.jobs.occupancy import OccupancyLog
from tillcast.operators.ledger import tab_changes
from tillcast.operators.occupancy import closing_times, cut_at_closing
from tillcast.session import prepare_lookup
from tillcast.sources.schemas import ddl
from tillcast.sources.storage import BatchLog, StateTable
from tillcast.sources.tables import union_all
from tillcast.streaming.job import StreamJob


class OccupancyStream(StreamJob):
    """Upserts `occupancy_samples` into the occupancy log. Samples may arrive in any order.

    The log is the only state, so there is no watermark and late samples are always accepted.
    """

    inputs = ("occupancy_samples",)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._log().upsert(batch_df)

    def read(self) -> DataFrame:
        return self._log().read().drop("ts")

    def _log(self) -> OccupancyLog:
        return OccupancyLog(self.spark, f"{self.folder}/log")


class UntilCloseStream(StreamJob):
    """Filters out `occupancy_samples` recorded after their store closes for the day.

    The state holds each store's latest closing time. Joining it to the samples avoids shuffling all of a
    store's samples into a single task.
    """

    inputs = ("occupancy_samples",)
    ordered_by = "ts"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = StateTable(
            self.spark,
            f"{self.folder}/closings",
            "store_id bigint, day date, closed_at timestamp_ntz",
        )
        latest_closings = (
            state_table.read_before(batch_id)
            .groupBy("store_id")
            .agg(F.max("closed_at").alias("closed_at"))
        )
        candidate_closings = latest_closings.withColumn(
            "day", F.to_date("closed_at")
        ).unionByName(closing_times(batch_df, self.settings))
        closings = state_table.save(
            batch_id,
            candidate_closings.groupBy("store_id", "day").agg(
                F.min("closed_at").alias("closed_at")
            ),
        )
        self._passed().append(
            batch_id, cut_at_closing(batch_df, prepare_lookup(closings))
        )

    def read(self) -> DataFrame:
        return self._passed().read()

    def _passed(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/passed", ddl("occupancy_samples"))


class OpenTabsStream(StreamJob):
    """Counts opened, closed and currently open tabs per minute from `pos_tabs`.

    A minute is finalized (`settled`) once a tab opens in a later minute, since subsequent tabs cannot affect it.
    Finalized minutes are appended to the output. The minute of each store's latest opening and those of any later
    closings remain in state. Late events for a finalized minute are counted in the earliest pending minute.
    """

    inputs = ("pos_tabs",)
    ordered_by = "opened_at"

    _MINUTES = "store_id bigint, minute_start timestamp_ntz, opened bigint, closed bigint, open_tabs bigint"

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        pending_counts = self._state().read_before(batch_id).filter("NOT settled")
        starting_counts = pending_counts.groupBy("store_id").agg(
            F.min("minute_start").alias("earliest"),
            F.expr("min_by(open_tabs - opened + closed, minute_start) AS carried"),
        )
        batch_counts = (
            tab_changes(batch_df)
            .groupBy("store_id", minute_start("ts").alias("minute_start"))
            .agg(
                F.expr("count_if(change > 0) AS opened"),
                F.expr("count_if(change < 0) AS closed"),
            )
            .join(starting_counts, "store_id", "left")
            .selectExpr(
                "store_id",
                "greatest(minute_start, earliest) AS minute_start",
                "opened",
                "closed",
            )
        )
        minute_counts = (
            union_all(
                [
                    pending_counts,
                    batch_counts,
                    starting_counts.withColumnRenamed("earliest", "minute_start"),
                ]
            )
            .groupBy("store_id", "minute_start")
            .agg(
                *(
                    F.expr(f"coalesce(sum({name}), 0) AS {name}")
                    for name in ("opened", "closed", "carried")
                )
            )
            .selectExpr(
                "store_id",
                "minute_start",
                "opened",
                "closed",
                "sum(carried + opened - closed) OVER (PARTITION BY store_id ORDER BY minute_start) AS open_tabs",
                "minute_start < max(if(opened > 0, minute_start, NULL)) OVER (PARTITION BY store_id) AS settled",
            )
        )
        self._settled().append(
            batch_id,
            self._state()
            .save(batch_id, minute_counts)
            .filter("settled")
            .drop("settled"),
        )

    def read(self) -> DataFrame:
        """Return the counts for finalized minutes and the provisional counts for pending minutes."""
        state_table = self._state()
        return (
            self._settled()
            .read(before=state_table.last_step() or 0)
            .unionByName(state_table.read().drop("settled"))
        )

    def _state(self) -> StateTable:
        return StateTable(
            self.spark, f"{self.folder}/recent", f"{self._MINUTES}, settled boolean"
        )

    def _settled(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/minutes", self._MINUTES)
