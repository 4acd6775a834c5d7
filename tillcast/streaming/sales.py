"""Paid sales from streams of operations, sales and payments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import MONEY
from tillcast.functions.rules import SALE_OPERATION, VALID_PAYMENT
from tillcast.session import prepare_lookup, materialize
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.id_ranges import RangePartitionedTable
from tillcast.sources.schemas import OPERATION_KEY, OPERATION_TABLES
from tillcast.sources.storage import MergeOnReadTable, StateTable
from tillcast.sources.tables import Tables, union_all
from tillcast.streaming.job import StreamJob

# Operation state field -> (data type, aggregate function used to merge partial records).
_OPERATION_FIELDS = {
    "is_sale": ("boolean", "max"),
    "business_date": ("date", "max"),
    "closed": ("boolean", "max"),
    "closed_at": ("timestamp_ntz", "max"),
    "sale_mode_id": ("bigint", "max"),
    "party_size": ("int", "max"),
    "payments": ("bigint", "sum"),
    "total": (MONEY.type, "sum"),
}
_RETAINED_FIELDS = ("business_date", "party_size", "payments", "total")


def _schema(field_names: Iterable[str]) -> str:
    columns = ", ".join(f"{name} {_OPERATION_FIELDS[name][0]}" for name in field_names)
    return f"store_id bigint, source string, operation_id bigint, {columns}"


PARTIAL_SALES_SCHEMA = _schema(_OPERATION_FIELDS)
# `touched` is the ID of the last batch that contained a record for the operation.
_STATE_SCHEMA = f"{PARTIAL_SALES_SCHEMA}, touched bigint"
# Range numbers wrap modulo this limit, so sparse IDs don't each create a partition directory.
_RANGES_PER_STORE = 4096


def extract_partial_sales(tables: Tables) -> DataFrame:
    """Union operations, sales and valid payments into partial sale records keyed by operation."""
    is_sale = f"coalesce({SALE_OPERATION}, false) AS is_sale"
    payments = tables["pos_payments"].filter(VALID_PAYMENT)
    return union_all(
        [
            tables["pos_operations"].selectExpr(
                *OPERATION_KEY, is_sale, "business_date"
            ),
            tables["pos_sales"],
            payments.selectExpr(
                *OPERATION_KEY, "1L AS payments", "coalesce(amount, 0) AS total"
            ),
        ]
    )


def merge_partial_sales(partial_sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial records per operation. The result can be merged again, so records may arrive in any order."""
    agg_exprs = (
        F.expr(f"CAST({agg_func}({name}) AS {data_type}) AS {name}")
        for name, (data_type, agg_func) in _OPERATION_FIELDS.items()
    )
    return partial_sales.groupBy(OPERATION_KEY).agg(*agg_exprs, *extra_aggs)


def filter_paid_sales(operations: DataFrame, sale_modes: DataFrame) -> DataFrame:
    """Filter merged operations to closed sales with at least one payment and a known sale mode."""
    known_modes = prepare_lookup(sale_modes.select("sale_mode_id"))
    return operations.filter("is_sale AND closed AND payments > 0").join(
        known_modes, "sale_mode_id", "left_semi"
    )


class PaidSalesStream(StreamJob):
    """Maintains a paid sales table from streams of the three operation tables. Rows may arrive in any order.

    The state holds recently updated operations. Idle operations are evicted to a table partitioned by store and ID
    range, and restored if another record arrives. This keeps the state bounded without dropping late data. Tills
    assign increasing operation IDs, so new operations need no lookup: their IDs are above the high-water mark of
    evicted IDs.
    """

    inputs = OPERATION_TABLES
    idle_batches = 30
    ids_per_range = 16_384

    def __init__(
        self, static: Tables, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(static, folder, settings)
        self.state = StateTable(self.spark, f"{folder}/active", _STATE_SCHEMA)
        self._highest_idle = StateTable(
            self.spark, f"{folder}/highest", "store_id bigint, source string, id bigint"
        )
        partition_expr = f"concat_ws('_', store_id, pmod(operation_id DIV {self.ids_per_range}, {_RANGES_PER_STORE}))"
        self._idle = RangePartitionedTable(
            self.spark,
            f"{folder}/idle",
            _STATE_SCHEMA,
            partition_expr,
            _get_latest_operation_state,
        )

    def transform(self, streams: Tables) -> DataFrame:
        return extract_partial_sales(streams)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        active_operations = self.state.read_before(batch_id)
        max_evicted_ids = self._highest_idle.read_before(batch_id)
        partial_sales = [
            active_operations,
            batch_df.withColumn("touched", F.lit(batch_id)),
        ]
        if batch_id > self.idle_batches:
            batch_keys = (
                batch_df.select(OPERATION_KEY)
                .distinct()
                .join(prepare_lookup(max_evicted_ids), ["store_id", "source"])
            )
            lookup_keys = materialize(
                batch_keys.filter("operation_id <= id").join(
                    active_operations, OPERATION_KEY, "anti"
                )
            )
            partial_sales.append(
                self._idle.near(lookup_keys, batch_id).join(
                    lookup_keys, OPERATION_KEY, "semi"
                )
            )
        operations = merge_partial_sales(
            union_all(partial_sales), F.max("touched").alias("touched")
        )
        if batch_id and batch_id % self.idle_batches == 0:
            operations = self._time_out(
                materialize(operations), max_evicted_ids, batch_id
            )
        updated_operations = self.state.save(batch_id, operations).filter(
            f"touched = {batch_id}"
        )
        self._paid().upsert(
            filter_paid_sales(updated_operations, self.static["sale_modes"]).select(
                *OPERATION_KEY, *_RETAINED_FIELDS
            )
        )

    def read(self) -> DataFrame:
        return self._paid().read()

    def _time_out(
        self, operations: DataFrame, max_evicted_ids: DataFrame, batch_id: int
    ) -> DataFrame:
        """Evict idle operations to the idle table, update the high-water marks and return the active operations."""
        is_idle = F.col("touched") <= batch_id - self.idle_batches
        self._idle.upsert(operations.filter(is_idle), batch_id)
        evicted_ids = max_evicted_ids.union(
            operations.filter(is_idle).select(OPERATION_KEY)
        )
        self._highest_idle.save(
            batch_id,
            evicted_ids.groupBy("store_id", "source").agg(F.max("id").alias("id")),
        )
        return operations.filter(~is_idle)

    def _paid(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.spark,
            f"{self.folder}/paid_sales",
            _schema(_RETAINED_FIELDS),
            _get_latest_paid_sales,
            "business_date",
        )


def _get_latest_operation_state(versions: DataFrame) -> DataFrame:
    agg_exprs = (
        F.max_by(name, "touched").alias(name)
        for name in (*_OPERATION_FIELDS, "touched")
    )
    return versions.groupBy(OPERATION_KEY).agg(*agg_exprs)


def _get_latest_paid_sales(versions: DataFrame) -> DataFrame:
    """Return each paid sale's latest version by payment count, since paid sales change only by gaining payments."""
    return versions.groupBy(OPERATION_KEY).agg(
        *(F.max_by(name, "payments").alias(name) for name in _RETAINED_FIELDS)
    )
