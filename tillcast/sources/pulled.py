"""Storage layout for POS tables that are synced by incremental pulls while being read concurrently.

Each table is partitioned by store bucket and period. A bucket has one partition for the open days, one per recent day
(where nearly all late-arriving rows land), one per earlier month, and one for undated rows. A pull writes new versions
of the changed partitions alongside the current ones, and they become visible when it commits the new partition
manifest. Readers therefore rely on the manifest and never list the table directories.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.functions.buckets import BUCKET
from tillcast.sources.files import make_folder
from tillcast.sources.schemas import (
    COLUMNS,
    METADATA_COLUMNS,
    PULLED_TABLES,
    table_path,
)
from tillcast.sources.storage import (
    StateTable,
    create_empty_df,
    with_dynamic_overwrite,
    create_partitioned_writer,
)

# `file` is the directory of a partition's current version, and `stamp` is the number of the pull that wrote it.
_PARTITIONS_SCHEMA = "table string, part string, file string, stamp bigint, first_day date, last_day date"

# A partition rotates through this many directories, so a reader must finish before it is rewritten that many times.
_COPIES_OF_FINISHED_DAYS, _COPIES_OF_OTHERS = 2, 8
# A month keeps daily partitions until this many days after its end.
_RECENT_DAYS = 6


def period_sql(day_expr: str, first_open_day: date) -> str:
    """Return a SQL expression for a day's partition period: 'open', the date, the month or 'undated'."""
    is_recent = f"last_day({day_expr}) >= DATE '{first_open_day}' - {_RECENT_DAYS}"
    closed_period = f"if({is_recent}, string({day_expr}), left(string({day_expr}), length(string({day_expr})) - 3))"
    return f"if({day_expr} >= DATE '{first_open_day}', 'open', coalesce({closed_period}, 'undated'))"


def partition_sql(first_open_day: date) -> str:
    """Return a SQL expression that derives a row's partition name from its `store_id` and `day`."""
    return f"concat_ws('_', {period_sql('day', first_open_day)}, {BUCKET})"


class PulledFolder:
    """A snapshot of the directory, pinned to the latest committed pull at construction time.

    Attributes:
        pull: The number of that pull, or 0 if none has been committed.
        first_open_day: The first day that the pull did not treat as closed.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._folder = base_dir
        self._parts = StateTable(spark, f"{base_dir}/parts", _PARTITIONS_SCHEMA)
        self._found: dict[str, list] = {}
        self.pull, note = self._parts.newest() or (0, date.min.isoformat())
        self.first_open_day = date.fromisoformat(note)

    def parts(self) -> DataFrame:
        """Return the partition manifest for all tables."""
        return self._parts.read_before(self.pull + 1)

    def read(
        self, table: str, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a table, pruned to the partitions that overlap `start` through `end` if both are given."""
        predicate = (
            f"last_day >= DATE '{start}' AND first_day <= DATE '{end}'"
            if start and end
            else "true"
        )
        if predicate not in self._found:
            # This collects only directory names, which Spark needs on the driver anyway to read them.
            self._found[predicate] = (
                self.parts().filter(predicate).select("table", "file").collect()
            )
        return self.read_parts(
            table,
            [
                file
                for table_name, file in self._found[predicate]
                if table_name == table
            ],
        )

    def read_parts(self, table: str, dirs: Collection[str]) -> DataFrame:
        """Read the given partition directories, including `METADATA_COLUMNS`, `origin` and the directory as `file`."""
        path = table_path(self._folder, table)
        schema = ", ".join(map(" ".join, _get_column_types(table).items()))
        reader = self._spark.read.schema(schema).option("basePath", path)
        return (
            reader.parquet(*(f"{path}/file={name}" for name in dirs))
            if dirs
            else create_empty_df(self._spark, schema)
        )

    def next_parts(
        self,
        store_days_df: DataFrame,
        stale_dirs: Mapping[str, list[str]],
        first_open_day: date,
    ) -> DataFrame:
        """Build the next pull's manifest from its store-days, assigning directories to new and stale partitions."""
        manifest = store_days_df.groupBy(
            "table", F.expr(partition_sql(first_open_day)).alias("part")
        )
        manifest = manifest.agg(
            F.min("day").alias("first_day"), F.max("day").alias("last_day")
        )
        stale_paths = [
            f"{table}/{name}" for table, dirs in stale_dirs.items() for name in dirs
        ]
        needs_write = F.isnull("file") | F.concat_ws("/", "table", "file").isin(
            stale_paths
        )
        max_versions = f"if(last_day < DATE '{first_open_day}', {_COPIES_OF_FINISHED_DAYS}, {_COPIES_OF_OTHERS})"
        next_dir = F.expr(
            f"concat(part, '.', coalesce((int(substring_index(file, '.', -1)) + 1) % {max_versions}, 0))"
        )
        updates = {"file": next_dir, "stamp": F.lit(self.pull + 1)}
        manifest = manifest.join(
            self.parts().drop("first_day", "last_day"), ["table", "part"], "left"
        )
        return manifest.withColumns(
            {
                name: F.when(needs_write, updates[name]).otherwise(F.col(name))
                for name in updates
            }
        )

    def write_parts(
        self, table: str, df: DataFrame, dirs: Collection[str], first_open_day: date
    ) -> None:
        """Write complete partitions to the directories assigned by `next_parts`."""
        partitioned_df = df.withColumn("part", F.expr(partition_sql(first_open_day)))
        dir_col = F.lit(None)
        for version in {name.rpartition(".")[2] for name in dirs}:
            candidate = F.concat("part", F.lit(f".{version}"))
            dir_col = F.when(candidate.isin(*dirs), candidate).otherwise(dir_col)
        output_df = partitioned_df.withColumn("file", dir_col).select(
            *_get_column_types(table)
        )
        with_dynamic_overwrite(create_partitioned_writer(output_df, "file")).parquet(
            table_path(self._folder, table)
        )

    def commit(self, manifest_df: DataFrame, first_open_day: date) -> None:
        """Commit the next pull by saving its manifest. All of its partitions must already be written."""
        for table in PULLED_TABLES:
            make_folder(self._spark, table_path(self._folder, table))
        self._parts.save(self.pull + 1, manifest_df, first_open_day.isoformat())


def _get_column_types(table: str) -> dict[str, str]:
    return COLUMNS[table] | {
        "store_id": "bigint",
        **METADATA_COLUMNS,
        "origin": "string",
        "file": "string",
    }
