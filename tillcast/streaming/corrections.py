"""Daily store metrics updated incrementally from a stream of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.functions.numbers import COUNT, MONEY
from tillcast.operators.corrections import (
    CORRECTABLE,
    IDENTITY,
    changed_values,
    stored_values,
)
from tillcast.session import prepare_lookup, materialize
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.id_ranges import (
    ID_RANGE_SCHEMA,
    RangePartitionedTable,
    filter_ranges_containing_ids,
    read_files,
)
from tillcast.sources.storage import StateTable, TotalsTable
from tillcast.sources.tables import Tables, union_all
from tillcast.streaming.job import StreamJob

# Metric name -> (unit, SQL expression for an active row's contribution).
_METRICS = {
    "gross_sales": (MONEY, "if(table_name = 'pos_items', value, NULL)"),
    "discount_total": (MONEY, "if(table_name = 'pos_discounts', value, NULL)"),
    "headers": (COUNT, "if(table_name = 'pos_headers', 1, 0)"),
    "header_sales": (MONEY, "if(table_name = 'pos_headers', value, NULL)"),
    "standing_rows": (COUNT, "1"),
}
_VALUES_SCHEMA = f"table_name string, store_id bigint, row_id bigint, day date, value {MONEY.type}, sign int"

# Row versions are ordered by struct comparison. Base rows have a null version and change_id, so any change is newer.
_VERSION_TYPE = (
    f"struct<version: bigint, change_id: bigint, day: date, value: {MONEY.type}>"
)
_LATEST_VERSIONS_SCHEMA = (
    f"table_name string, store_id bigint, row_id bigint, new {_VERSION_TYPE}"
)


class CorrectionsStream(StreamJob):
    """Applies `pos_changes` to each store's daily metrics. Changes may arrive out of order or arbitrarily late.

    Metrics are initialized from the base tables, whose values are written to files sorted by ID. The latest change
    for each corrected row is stored in range partitions that cover about as many IDs as one file. Each batch reads
    only the files and partitions covering its IDs, regardless of how many changes preceded it. It then applies the
    delta between the old and new versions, so a row whose date changes is subtracted from its previous day.
    """

    inputs = ("pos_changes",)
    rows_per_file = 250_000

    def __init__(
        self, static: Tables, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(static, folder, settings)
        self._values = f"{folder}/values"
        self._id_ranges = StateTable(
            self.spark, f"{folder}/id_ranges", f"file string, {ID_RANGE_SCHEMA}"
        )
        metric_types = {name: unit.type for name, (unit, _) in _METRICS.items()}
        self._figures = TotalsTable(
            self.spark,
            f"{folder}/figures",
            {"store_id": "bigint", "day": "date"},
            metric_types,
        )

    def transform(self, streams: Tables) -> DataFrame:
        return changed_values(streams["pos_changes"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        initial_deltas = [self._file_stored_values()] if batch_id == 0 else []
        updates = materialize(self._replaced_by(batch_df, batch_id))
        self.winners().upsert(updates, batch_id)
        unpivot_expr = "stack(2, -1, old.day, old.value, 1, new.day, new.value) AS (sign, day, value)"
        deltas = union_all(
            [
                updates.selectExpr("table_name", "store_id", unpivot_expr),
                *initial_deltas,
            ]
        )
        self._figures.add(batch_id, _aggregate_deltas(deltas))

    def read(self) -> DataFrame:
        daily_metrics = (
            self._figures.totals()
            if self._figures.days()
            else _aggregate_deltas(self._stored_rows())
        )
        return (
            daily_metrics.filter("standing_rows > 0")
            .withColumn(
                "net_revenue", F.expr("gross_sales - discount_total").cast(MONEY.type)
            )
            .select(
                "store_id",
                "day",
                "gross_sales",
                "discount_total",
                "net_revenue",
                "headers",
                "header_sales",
            )
        )

    def stored_rows_near(self, changes: DataFrame) -> DataFrame:
        """Read base values from the files whose ID ranges cover any of the changed rows."""
        candidate_files = (
            filter_ranges_containing_ids(self._id_ranges.read(), changes)
            .select("file")
            .distinct()
        )
        return read_files(
            self.spark, [row.file for row in candidate_files.collect()], _VALUES_SCHEMA
        )

    def winners(self) -> RangePartitionedTable:
        """Return the table of each corrected row's latest change (`new`). Available from the first batch onward."""
        partition_expr = (
            f"concat_ws('_', table_name, shiftright(row_id, {self._id_ranges.note()}))"
        )
        return RangePartitionedTable(
            self.spark,
            f"{self.folder}/winners",
            _LATEST_VERSIONS_SCHEMA,
            partition_expr,
            _get_latest_versions,
        )

    def _stored_rows(self) -> DataFrame:
        return union_all(
            stored_values(self.static, table) for table in CORRECTABLE
        ).withColumn("sign", F.lit(1))

    def _file_stored_values(self) -> DataFrame:
        sort_columns = "table_name", "row_id"
        writer = (
            self._stored_rows()
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write
        )
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(
            self._values, "overwrite"
        )
        base_values = self.spark.read.schema(_VALUES_SCHEMA).parquet(self._values)
        grouped_by_file = base_values.groupBy(
            F.col("_metadata.file_path").alias("file"), "table_name"
        )
        agg_exprs = (
            F.min("row_id").alias("low"),
            F.max("row_id").alias("high"),
            F.count("*").alias("ids"),
        )
        id_ranges = materialize(grouped_by_file.agg(*agg_exprs))
        # IDs may be sparse, so size the range partitions of the latest-change table from the median ID gap.
        (median_id_gap,) = id_ranges.selectExpr(
            "coalesce(approx_percentile((double(high) - low + 1) / ids, 0.5), 1)"
        ).first()
        self._id_ranges.save(
            0,
            id_ranges.drop("ids"),
            str(min(round(median_id_gap * self.rows_per_file).bit_length(), 63)),
        )
        return base_values

    def _replaced_by(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return the `old` and `new` versions of each row that has a newer version in this batch."""
        changed_keys = prepare_lookup(changes.select(IDENTITY).distinct())
        base_rows = self.stored_rows_near(changes).join(
            changed_keys, IDENTITY, "left_semi"
        )
        previous_changes = (
            self.winners()
            .near(changes, batch_id)
            .join(changed_keys, IDENTITY, "left_semi")
        )
        versions = [
            base_rows.selectExpr(
                *IDENTITY,
                f"CAST(struct(NULL, NULL, day, value) AS {_VERSION_TYPE}) AS old",
            ),
            previous_changes.selectExpr(*IDENTITY, "new AS old"),
            changes.selectExpr(
                *IDENTITY, "struct(version, change_id, day, value) AS new"
            ),
        ]
        return _get_latest_versions(union_all(versions)).filter(
            "new IS NOT NULL AND (old IS NULL OR new > old)"
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(IDENTITY).agg(
        *(F.max(name).alias(name) for name in versions.drop(*IDENTITY).columns)
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum additions (`sign` 1) and retractions (`sign` -1) into metric deltas per store and day."""
    agg_exprs = (
        unit.total(F.expr(f"sign * {value_expr}")).alias(name)
        for name, (unit, value_expr) in _METRICS.items()
    )
    return deltas.filter("day IS NOT NULL").groupBy("store_id", "day").agg(*agg_exprs)
