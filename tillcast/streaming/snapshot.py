"""Store snapshots updated incrementally from POS streams."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from tillcast.jobs.profile import SnapshotProfile
from tillcast.jobs.refresh import Refresher
from tillcast.operators.ledger import ENTRY_KEY, ledger, sale_entries
from tillcast.operators.readings import roll_up
from tillcast.operators.snapshot import SNAPSHOT_SCHEMA
from tillcast.session import materialize, run_concurrently
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.schemas import STORE_TABLES
from tillcast.sources.storage import StateTable, TotalsTable
from tillcast.sources.tables import Tables, union_all
from tillcast.streaming.job import StreamJob
from tillcast.streaming.sales import (
    PARTIAL_SALES_SCHEMA,
    merge_partial_sales,
    filter_paid_sales,
    extract_partial_sales,
)


class SnapshotStream(StreamJob):
    """Maintains each store's snapshot from streams of the seven POS tables. Rows may arrive in any order.

    POS rows are read once. Items, discounts, bills and tabs are additive, so each batch is stored as totals per
    refresh time, and completed days are added to a `SnapshotProfile`. Operations stay in state to be merged with
    later partial records, and are evicted once they are known not to be sales dated today or later. After each
    batch during service hours, the stored snapshots are overwritten with those for the most recent refresh time.

    Args:
        static: Static lookup tables that provide `sale_modes` and `holidays`.
        folder: Root directory for the checkpoint, state and snapshots.
        settings: The business parameters.
        clock: Returns the stores' wall-clock time. It must not go back to an earlier date.
        refresher: If provided, logs and publishes each refresh.
    """

    inputs = STORE_TABLES

    def __init__(
        self,
        static: Tables,
        folder: str,
        settings: Settings = DEFAULTS,
        clock: Callable[[], datetime] = datetime.now,
        refresher: Refresher | None = None,
    ) -> None:
        super().__init__(static, folder, settings)
        self._clock = clock
        self._refresher = refresher
        self._profile = SnapshotProfile(self.spark, f"{folder}/profile", settings)
        self._additive = self._profile.additive_amounts
        key_types = dict(zip(ENTRY_KEY, ("bigint", "date", "bigint")))
        amount_types = dict.fromkeys(self._additive, "bigint")
        self._totals = TotalsTable(
            self.spark, f"{folder}/totals", key_types, amount_types
        )
        self._operations = StateTable(
            self.spark, f"{folder}/operations", PARTIAL_SALES_SCHEMA
        )
        self._snapshots = StateTable(self.spark, f"{folder}/snapshots", SNAPSHOT_SCHEMA)

    def transform(self, streams: Tables) -> DataFrame:
        """Union ledger entries, partial sales and one null-day entry per input row to register its store."""
        store_id_dfs = (streams[table].select("store_id") for table in self.inputs)
        return union_all(
            [
                ledger(streams, self._additive, self.settings),
                extract_partial_sales(streams),
                *store_id_dfs,
            ]
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        now = self._clock()
        steps = self._add_entries, self._add_pieces
        run_concurrently(
            self.spark,
            [partial(step, batch_df, batch_id, now.date()) for step in steps],
        )
        if as_of := self.settings.refreshes.due_at(now):
            snapshots = self._snapshots.save(batch_id, self._snapshots_at(as_of))
            if self._refresher:
                self._refresher.attempt(as_of, lambda: snapshots)

    def read(self) -> DataFrame:
        return self._snapshots.read()

    def _add_entries(self, batch_df: DataFrame, batch_id: int, today: date) -> None:
        entries = batch_df.filter("operation_id IS NULL").selectExpr(
            *ENTRY_KEY, *self._additive
        )
        entries = materialize(roll_up(entries, self.settings.refreshes))
        self._totals.add(batch_id, entries)
        self._profile.follow(
            self._totals,
            self.static,
            today,
            self._totals.totals([None]),
            changed=entries,
        )

    def _add_pieces(self, batch_df: DataFrame, batch_id: int, today: date) -> None:
        # Put the batch first so the union runs in the stream's session and inherits its partition size settings.
        partial_sales = union_all(
            [
                batch_df.filter("operation_id IS NOT NULL"),
                self._operations.read_before(batch_id),
            ]
        )
        candidate_sales = merge_partial_sales(partial_sales).filter(
            f"is_sale IS NULL OR (is_sale AND business_date >= DATE '{today}')"
        )
        self._operations.save(batch_id, candidate_sales)

    def _snapshots_at(self, as_of: datetime) -> DataFrame:
        paid_sales = filter_paid_sales(
            self._operations.read(), self.static["sale_modes"]
        )
        entries = union_all(
            [
                self._totals.totals([as_of.date()]),
                sale_entries(paid_sales, self.settings),
            ]
        )
        return self._profile.snapshots_at(
            as_of, self._totals.totals([None]), entries, self.static["holidays"]
        )
