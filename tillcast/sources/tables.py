"""Read access to a directory of point-of-sale (POS) tables, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from copy import copy
from datetime import date
from functools import cache, partial, reduce
from os import PathLike
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.session import run_concurrently
from tillcast.sources import files
from tillcast.sources.id_ranges import list_files, read_files
from tillcast.sources.pulled import PulledFolder
from tillcast.sources.schemas import (
    COLUMNS,
    METADATA_COLUMNS,
    PULLED_TABLES,
    STORE_TABLES,
    check_schema,
    ddl,
    lacks_timestamps,
    table_path,
)

Folders = str | PathLike | Sequence[str]

# Columns from which a row's day can be derived, mapped to the SQL expression that derives it.
_DAY_COLUMNS = {
    "day": "day",
    "business_date": "business_date",
    "opened_at": "to_date(opened_at)",
}


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date = date.min
    last: date = date.max

    def holds(self, day_expr: str) -> str:
        """Return a SQL predicate testing whether a date is in the range, in a form that supports pushdown."""
        return f"{day_expr} >= DATE '{self.first}' AND {day_expr} <= DATE '{self.last}'"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), frames)


class Tables:
    """Input tables accessed by name, as in `tables["pos_items"]`, with schema validation on first use.

    All tables in a pulled directory are read from the same snapshot: the latest pull when any of them is first used.

    Args:
        spark: The Spark session.
        input_dirs: One or more table directories. Each table is read from the first one that contains it.
        frames: DataFrames from other sources, such as a catalog. They take precedence over the directories.
        optional: The columns, by table, that may be missing from the files. Missing ones are read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dirs: Folders = (),
        frames: Mapping[str, DataFrame] | None = None,
        optional: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.folders = (
            [str(input_dirs)]
            if isinstance(input_dirs, str | PathLike)
            else list(input_dirs)
        )
        self._frames = dict(frames or {})
        self._optional = optional or {}
        self._opened: dict[str, DataFrame] = {}
        self._found: dict[str, list[str]] = {}
        self._pulled_folder = cache(partial(PulledFolder, spark))

    def __getitem__(self, table: str) -> DataFrame:
        return self._stored(table).selectExpr(*COLUMNS[table])

    def replace(self, **frames: DataFrame) -> Tables:
        """Return a copy with the given tables overridden."""
        updated = copy(self)
        updated._frames = {**self._frames, **frames}
        return updated

    def with_day(self, table: str, dates: DateRange | None = None) -> DataFrame:
        """Read a table with any `METADATA_COLUMNS` it has. Rows outside `dates` are pruned on a best-effort basis."""
        df = self._stored(table, dates)
        return df.selectExpr(
            *COLUMNS[table],
            *(column for column in METADATA_COLUMNS if column in df.columns),
        )

    def between(self, table: str, dates: DateRange | None) -> DataFrame:
        """Return the result of `with_day`, filtered to `dates` on whichever partition and date columns it has.

        The filters are pushed down to the Parquet scan and enable partition pruning on day-partitioned tables.
        """
        df = self.with_day(table, dates)
        day_exprs = [
            day_expr
            for column, day_expr in _DAY_COLUMNS.items()
            if column in df.columns
        ]
        return (
            df.filter(" AND ".join(map(dates.holds, day_exprs)))
            if dates and day_exprs
            else df
        )

    def stores(self) -> DataFrame:
        """Return the distinct `store_id` values across all `STORE_TABLES`."""
        return union_all(
            self._stored(table).select("store_id") for table in STORE_TABLES
        ).distinct()

    def check(self, tables: Iterable[str]) -> None:
        """Validate the given tables concurrently, to fail fast with `SchemaMismatch`.

        Pulled tables are skipped because they were validated at ingestion.
        """
        unvalidated_tables = [
            table
            for table in tables
            if table not in self._frames and not self._pulled(table)
        ]
        run_concurrently(
            self.spark, [partial(self._stored, table) for table in unvalidated_tables]
        )

    def lack_times(self) -> bool:
        """Return whether any table opened so far lacks timestamps, which indicates a snapshot-only POS source."""
        return any(
            lacks_timestamps(table, columns) for table, columns in self._found.items()
        )

    def files(self, tables: Iterable[str]) -> DataFrame:
        """List the tables' files or pulled partitions as `table`, `file` and a `stamp` for change detection."""

        def list_table_files(table: str) -> DataFrame:
            return list_files(
                self.spark, [table_path(self._folder_of(table), table)]
            ).withColumn("table", F.lit(table))

        plain_tables = []
        tables_by_snapshot = defaultdict(list)
        for table in tables:
            if snapshot := self._pulled(table):
                tables_by_snapshot[snapshot].append(table)
            else:
                plain_tables.append(table)
        listing_dfs = run_concurrently(
            self.spark, [partial(list_table_files, table) for table in plain_tables]
        )
        listing_dfs += [
            snapshot.parts().filter(F.col("table").isin(names))
            for snapshot, names in tables_by_snapshot.items()
        ]
        return union_all(df.select("table", "file", "stamp") for df in listing_dfs)

    def is_plain_folder(self, table: str) -> bool:
        """Return whether a table is an unpartitioned directory of files that isn't managed by pulls."""
        path = table_path(self._folder_of(table), table)
        has_names = partial(files.has_names, self.spark, path)
        return not self._pulled(table) and has_names("") and not has_names("*=")

    def read_files(self, table: str, filenames: Collection[str]) -> DataFrame:
        """Read the given entries from a table's `files` listing, including each row's source `file`."""
        if snapshot := self._pulled(table):
            return snapshot.read_parts(table, filenames)
        if filenames and table not in self._found:
            self._open(table)
        return read_files(self.spark, filenames, self._schema_of(table))

    def _folder_of(self, table: str) -> str:
        if not self.folders:
            raise KeyError(
                f"{table} was not given and there is no folder to read it from"
            )
        *preferred_dirs, fallback_dir = self.folders
        return next(
            (
                path
                for path in preferred_dirs
                if files.exists(self.spark, table_path(path, table))
            ),
            fallback_dir,
        )

    def _pulled(self, table: str) -> PulledFolder | None:
        snapshot = self._pulled_folder(self._folder_of(table))
        return snapshot if snapshot.pull and table in PULLED_TABLES else None

    def _stored(self, table: str, dates: DateRange | None = None) -> DataFrame:
        if table in self._frames:
            return self._frames[table]
        if dates and (snapshot := self._pulled(table)):
            return snapshot.read(table, *dates)
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def _open(self, table: str) -> DataFrame:
        """Open a table. Non-pulled tables are validated first, as Spark silently fills missing columns with nulls."""
        if snapshot := self._pulled(table):
            df = snapshot.read(table)
            return (
                df.groupBy("sale_mode_id").agg(F.min("name").alias("name"))
                if table == "sale_modes"
                else df
            )
        path = table_path(self._folder_of(table), table)
        schema = StructType.fromDDL(ddl(table))
        try:
            schema = self.spark.read.parquet(path).schema
        except AnalysisException as error:
            # An empty day-partitioned table has no files to infer a schema from.
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        check_schema(table, schema, self._optional.get(table, ()))
        self._found[table] = schema.names
        return self.spark.read.schema(self._schema_of(table)).parquet(path)

    def _schema_of(self, table: str) -> str:
        return (
            f"{ddl(table)}, untimed boolean"
            if "untimed" in self._found.get(table, ())
            else ddl(table)
        )
