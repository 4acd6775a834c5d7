"""Item sales over sliding 30-minute windows, for the kitchen."""

from __future__ import annotations

from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.clock import from_event_time, to_event_time
from tillcast.functions.numbers import MONEY, QUANTITY
from tillcast.functions.rules import VALID_ITEM
from tillcast.session import (
    prepare_lookup,
    cached,
    repartition_by_row_count,
    materialize,
)
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.storage import DayPartitionedTable, TotalsTable
from tillcast.sources.tables import Tables
from tillcast.streaming.job import StreamJob

_LINE_KEY = ["store_id", "row_id"]
_WINDOW_KEY_COLUMNS = {
    "store_id": "bigint",
    "group_id": "int",
    "period_start": "timestamp_ntz",
    "day": "date",
}
_METRIC_COLUMNS = {
    "line_count": "bigint",
    "quantity": QUANTITY.type,
    "revenue": MONEY.type,
}


class ItemRatesStream(StreamJob):
    """Aggregates `pos_items` per store and product category over 30-minute windows that slide every 15 minutes.

    Line items are deduplicated against previously seen IDs. These are partitioned by day, and each batch reads
    only the partitions for the days it contains. Late data is accepted by default. Setting `max_lateness` adds a
    watermark that drops items further behind the latest event time, which avoids rereading old partitions.
    """

    inputs = ("pos_items",)

    def __init__(
        self,
        static: Tables,
        folder: str,
        settings: Settings = DEFAULTS,
        max_lateness: timedelta | None = None,
    ) -> None:
        super().__init__(static, folder, settings)
        self._max_lateness = max_lateness
        self._seen = DayPartitionedTable(
            self.spark,
            f"{folder}/seen",
            "store_id bigint, row_id bigint, batch_id bigint, day date",
        )
        self._rates = TotalsTable(
            self.spark, f"{folder}/rates", _WINDOW_KEY_COLUMNS, _METRIC_COLUMNS
        )

    def transform(self, streams: Tables) -> DataFrame:
        line_items = (
            streams["pos_items"]
            .filter(f"{VALID_ITEM} AND sold_at IS NOT NULL")
            .filter(F.col("group_id").isin(*astuple(self.settings.item_groups)))
            .withColumns(
                {"sold": to_event_time("sold_at"), "day": F.to_date("sold_at")}
            )
            .select(*_LINE_KEY, "day", "sold", "group_id", "quantity", "line_total")
        )
        if self._max_lateness is None:
            return line_items
        line_items = line_items.withWatermark(
            "sold", f"{self._max_lateness.total_seconds():.0f} seconds"
        )
        return line_items.dropDuplicates([*_LINE_KEY, "sold"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            line_items = materialize(
                repartition_by_row_count(batch_df, *_LINE_KEY).dropDuplicates(_LINE_KEY)
            )
        seen_keys = self._seen.read(self._seen.days_of(line_items)).filter(
            F.col("batch_id") < batch_id
        )
        # Semi-join first, so full day partitions are only scanned and only duplicate keys reach the anti-join.
        new_items = materialize(
            line_items.join(
                seen_keys.join(
                    prepare_lookup(line_items.select(_LINE_KEY)), _LINE_KEY, "semi"
                ),
                _LINE_KEY,
                "anti",
            )
        )
        self._seen.append(
            new_items.select(*_LINE_KEY, F.lit(batch_id).alias("batch_id"), "day")
        )
        self._rates.add(batch_id, _aggregate_by_window(new_items))

    def read(self) -> DataFrame:
        return self._rates.totals().drop("day")


def _aggregate_by_window(line_items: DataFrame) -> DataFrame:
    period_start = from_event_time("window.start")
    return (
        line_items.groupBy(
            "store_id", "group_id", F.window("sold", "30 minutes", "15 minutes")
        )
        .agg(
            F.count("*").alias("line_count"),
            QUANTITY.total("quantity").alias("quantity"),
            MONEY.total("line_total").alias("revenue"),
        )
        .withColumns({"period_start": period_start, "day": F.to_date(period_start)})
        .drop("window")
    )
