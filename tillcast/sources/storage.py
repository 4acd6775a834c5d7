"""Plain Parquet output tables whose writes can be retried after a failure. Each table assumes a single writer."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.session import (
    cached,
    repartition_by_row_count,
    run_concurrently,
    shuffle_partitions,
    temporary_folder,
    unless_configured,
)
from tillcast.sources import files

# Options for sorted files read with narrow range filters, since Parquet skips data at page granularity.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}
# Options for many small files. On a local disk Hadoop adds a hidden checksum file to each, doubling the file count.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_CONCURRENT_RENAMES = 8


def create_partitioned_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a partitioned writer, rebalanced so small partitions get one file and large ones span several tasks."""
    return df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )


def with_dynamic_overwrite(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable dynamic partition overwrite, which replaces only the partitions present in the data."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def write_text_files(
    lines_df: DataFrame,
    output_dir: str,
    filename: str,
    actions: Iterable[Callable[[], object]] = (),
) -> None:
    """Write each store's lines, which must lie in one partition, as the file `store_id=<id>/<name>`.

    Executors write the files aside, and only when all are complete are they renamed over their predecessors.
    The actions `beside` run during that writing, and must all succeed too before any file is replaced.
    """
    spark = lines_df.sparkSession

    def publish_files(staged_files: list[tuple[str, str]]) -> None:
        files.move_files(
            spark,
            [
                (path, f"{output_dir}/{store_dir}/{filename}")
                for store_dir, path in staged_files
            ],
        )

    with temporary_folder(spark, "_new", inside=output_dir) as staging_dir:
        writer = lines_df.write.partitionBy("store_id").options(
            maxRecordsPerFile=0, **NO_CHECKSUM_OPTIONS
        )
        run_concurrently(
            spark, [*actions, partial(writer.text, f"{staging_dir}/files")]
        )
        staged_files = files.list_files_in_subfolders(
            spark, f"{staging_dir}/files", "part-"
        )
        if len(dict(staged_files)) < len(staged_files):
            raise ValueError("the lines of a store must lie in one partition")
        run_concurrently(
            spark,
            [
                partial(publish_files, staged_files[i::_MAX_CONCURRENT_RENAMES])
                for i in range(_MAX_CONCURRENT_RENAMES)
            ],
        )


def claim_output_folder(
    spark: SparkSession, output_dir: str, job_name: str, input_dirs: Iterable[str] = ()
) -> None:
    """Mark `output_dir` as owned by a job, so that the job can overwrite only its own earlier output.

    The directory must be new, empty or already marked by that job, and must not be one of `input_dirs`.
    """
    marker = f"{output_dir}/_WRITTEN_BY_{job_name}"
    if files.qualify_path(spark, output_dir) in {
        files.qualify_path(spark, input_dir) for input_dir in input_dirs
    }:
        raise ValueError(
            f"{job_name} can't write to the folder that it reads: {output_dir}"
        )
    if files.has_names(spark, output_dir, "") and not files.exists(spark, marker):
        raise FileExistsError(f"{output_dir} holds files that {job_name} didn't write")
    files.touch(spark, marker)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows to be empty."""
    return spark.sql(
        "SELECT from_json(NULL, :schema) AS row LIMIT 0", args={"schema": schema}
    ).select("row.*")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that executors need no Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it doesn't exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


def read_partitioned_text(
    spark: SparkSession, path: str, partition_ddl: str, wholetext: bool = False
) -> DataFrame:
    """Read text files as `value` plus the partition columns. Return an empty DataFrame if no partitions exist."""
    schema = f"value string, {partition_ddl}"
    if not files.has_names(spark, path, f"{partition_ddl.split()[0]}="):
        return create_empty_df(spark, schema)
    # Cap the task count: by default Spark starts one to list each directory and one per few dozen small files.
    num_tasks = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    with unless_configured(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    ):
        return (
            spark.read.schema(schema)
            .text(path, wholetext=wholetext)
            .coalesce(num_tasks)
        )


class DayPartitionedTable:
    """A table partitioned by day, so that a write touches only the affected days.

    Rows with a null day have their own partition. The table is created by the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, day: str = "day"
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._day = day

    def days(self) -> set[date | None]:
        """Return the days that have a partition."""
        values = (
            name.partition("=")[2]
            for name in files.list_names(self._spark, self._path, f"{self._day}=")
        )
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing the files of other partitions."""
        if days is not None:
            return self._read_paths(
                sorted(map(self._folder, self.days().intersection(days)))
            )
        return self._read_paths(
            [self._path]
            if files.has_names(self._spark, self._path, f"{self._day}=")
            else []
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the day partitions present in `df`."""
        with_dynamic_overwrite(self._writer(df)).parquet(self._path)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._writer(df).mode("append").parquet(self._path)

    def append_new(self, df: DataFrame, key_columns: list[str]) -> None:
        """Append only the rows whose key doesn't already exist in the affected partitions."""
        with cached(df):
            self.append(df.join(self.read(self.days_of(df)), key_columns, "left_anti"))

    def days_of(self, df: DataFrame) -> set[date | None]:
        """Return the distinct days in `df`. Dates have low cardinality, so they are safe to collect."""
        return {day for (day,) in df.select(self._day).distinct().collect()}

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # The union rebinds the DataFrame to this table's session. A stateful micro-batch's session has adaptive
        # query execution disabled, so every task would write a file for every day.
        df = (
            create_empty_df(self._spark, self._schema)
            .unionByName(df)
            .hint("rebalance", self._day)
        )
        # Sorting enables Parquet page skipping for readers that filter by store.
        sorted_df = df.sortWithinPartitions(
            self._day, *{"store_id"}.intersection(df.columns)
        )
        return sorted_df.write.partitionBy(self._day).options(**SMALL_PAGE_OPTIONS)

    def _folder(self, day: date | None) -> str:
        return f"{self._path}/{self._day}={day or _NULL_PARTITION}"

    def _read_paths(self, paths: list[str]) -> DataFrame:
        empty_df = create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return (
            reader.parquet(*paths).selectExpr(*empty_df.columns) if paths else empty_df
        )


class MergeOnReadTable(DayPartitionedTable):
    """A table that implements upserts as appends, so that write cost depends only on the incoming rows.

    Rows are merged on read. When a new day partition appears, existing partitions with many appends are compacted.

    Args:
        merge_fn: Reduces raw and previously merged rows to one row per key, in the table's schema.
            An append may be retried after a failure, so duplicates must not affect the result.
    """

    appends_per_merge = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        day: str = "day",
    ) -> None:
        super().__init__(spark, path, schema, day)
        self._resolve = merge_fn
        self._staging = f"{path}/_merge/staged"
        self._staged = DayPartitionedTable(spark, self._staging, schema, day)
        self._pending = f"{path}/_merge/pending"

    def read(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Read merged rows for the given days (all by default). Results are complete even if compaction failed."""
        if not files.is_flag_set(self._spark, self._pending):
            return self._resolve(super().read(days))
        staged_days = self._staged.days()
        requested_days = self.days() | staged_days if days is None else set(days)
        return self._resolve(
            super()
            .read(requested_days - staged_days)
            .unionByName(self._staged.read(requested_days))
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows into any day partition, regardless of its age."""
        self._finish_merge()
        existing_days = self.days()
        self.append(df)
        if self.days() != existing_days:
            self.merge(
                {
                    day
                    for day in existing_days
                    if self._appends(day) >= self.appends_per_merge
                }
            )

    def merge(self, days: set[date | None]) -> None:
        """Compact the given days. The merged rows are fully staged before any existing file is replaced."""
        self._finish_merge()
        if days:
            writer = (
                self._writer(self.read(days))
                .mode("overwrite")
                .option("partitionOverwriteMode", "static")
            )
            writer.parquet(self._staging)
            files.set_flag(self._spark, self._pending, True)
            self._finish_merge()

    def _finish_merge(self) -> None:
        if files.is_flag_set(self._spark, self._pending):
            self.replace_days(self._staged.read())
            files.set_flag(self._spark, self._pending, False)

    def _appends(self, day: date | None) -> int:
        """Count the writes to a partition from Spark's file names, `part-<task>-<36-character write UUID>`."""
        return len(
            {
                name.split("-", 2)[2][:36]
                for name in files.list_names(self._spark, self._folder(day), "part-")
            }
        )


class TotalsTable(MergeOnReadTable):
    """Totals by store, day and any additional keys. Each batch is counted exactly once, even if it is retried.

    Args:
        key_types: The type of each key column, including `store_id` and `day`. Keys per store-day must be few.
        amounts: The type of each column to sum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_types: Mapping[str, str],
        amounts: Mapping[str, str],
    ) -> None:
        columns = {
            **key_types,
            **amounts,
            "first_batch": "bigint",
            "last_batch": "bigint",
        }
        super().__init__(
            spark,
            path,
            ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
            self._add_up,
        )
        self._keys = list(key_types)
        self._amounts = amounts

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Add a batch to the totals. `df` must have one row per key."""
        self.upsert(
            df.withColumns(
                dict.fromkeys(["first_batch", "last_batch"], F.lit(batch_id))
            )
        )

    def totals(self, days: Iterable[date | None] | None = None) -> DataFrame:
        """Return the keys and totals for the given days (all by default)."""
        return self.read(days).drop("first_batch", "last_batch")

    def _add_up(self, df: DataFrame) -> DataFrame:
        """Deduplicate, then sum by key. For each `last_batch`, the row with the lowest `first_batch` covers the rest."""
        dedup_aggs = (
            F.min_by(name, "first_batch").alias(name)
            for name in (*self._amounts, "first_batch")
        )
        sum_aggs = (
            F.sum(name).cast(dtype).alias(name) for name, dtype in self._amounts.items()
        )
        batch_range_aggs = F.min("first_batch").alias("first_batch"), F.max(
            "last_batch"
        ).alias("last_batch")
        deduped_df = (
            repartition_by_row_count(df, "store_id", "day")
            .groupBy(*self._keys, "last_batch")
            .agg(*dedup_aggs)
        )
        return deduped_df.groupBy(self._keys).agg(*sum_aggs, *batch_range_aggs)


class StateTable:
    """Job state persisted between numbered steps, such as batches, refreshes or loads.

    The state is double-buffered: step n reads the latest earlier state from one directory and writes to the other.
    A failed or retried step therefore restarts from the same state, and the table never holds more than
    two versions.
    """

    _MARKER = "_STEP_"

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._schema = schema
        self._slots = (f"{path}/a", f"{path}/b")

    def last_step(self) -> int | None:
        """Return the latest committed step, or None if there is none."""
        return max(self._saved(), default=None)

    def note(self) -> str:
        """Return the note saved with the latest state, or an empty string."""
        return (self.newest() or (0, ""))[1]

    def newest(self) -> tuple[int, str] | None:
        """Return the latest committed step and its note, or None if there is none."""
        return max(
            ((step, note) for step, (_, note) in self._saved().items()), default=None
        )

    def read(self) -> DataFrame:
        """Read the latest state, which is empty before the first step."""
        commits = self._saved()
        return self._rows(commits[max(commits)][0] if commits else None)

    def read_before(self, step: int) -> DataFrame:
        """Read the latest state committed before `step`."""
        return self._rows(self._slot_before(step))

    def save(self, step: int, df: DataFrame, note: str = "") -> DataFrame:
        """Commit the resulting state of `step` and return it, read back from storage."""
        source_slot = self._slot_before(step)
        target_slot = next(slot for slot in self._slots if slot != source_slot)
        df.write.mode("overwrite").parquet(target_slot)
        files.touch(self._spark, f"{target_slot}/{self._MARKER}{step}_{note}")
        return self._rows(target_slot)

    def advance(self, df: DataFrame, note: str = "") -> DataFrame:
        """Commit a state as the next step, with an optional short alphanumeric note."""
        return self.save((self.last_step() or 0) + 1, df, note)

    def forget_after(self, step: int) -> None:
        """Roll back the states of later steps, so that processing can resume from `step`."""
        for saved_step, (slot, _) in self._saved().items():
            if saved_step > step:
                create_empty_df(self._spark, self._schema).write.mode(
                    "overwrite"
                ).parquet(slot)

    def _slot_before(self, step: int) -> str | None:
        commits = self._saved()
        if commits and step < max(commits):
            raise ValueError(
                f"step {step} is older than the stored step {max(commits)}"
            )
        earlier_steps = [saved_step for saved_step in commits if saved_step < step]
        return commits[max(earlier_steps)][0] if earlier_steps else None

    def _saved(self) -> dict[int, tuple[str, str]]:
        """Map each committed step to its directory and note."""
        markers = (
            (slot, name.removeprefix(self._MARKER).partition("_"))
            for slot in self._slots
            for name in files.list_names(self._spark, slot, self._MARKER)
        )
        return {int(step): (slot, note) for slot, (step, _, note) in markers}

    def _rows(self, slot: str | None) -> DataFrame:
        return (
            self._spark.read.schema(self._schema).parquet(slot)
            if slot
            else create_empty_df(self._spark, self._schema)
        )


class BatchLog:
    """An append-only table with one partition per micro-batch, so that retries are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return it, read back from storage."""
        df.write.mode("overwrite").parquet(f"{self._path}/batch={batch_id}")
        return self.read_batches([batch_id])

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing other partitions."""
        paths = [f"{self._path}/batch={batch_id}" for batch_id in batch_ids]
        reader = self._spark.read.schema(self._schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID lower than `before`."""
        df = read_or_empty(self._spark, self._path, f"{self._schema}, batch bigint")
        return (df if before is None else df.where(f"batch < {before}")).drop("batch")


class CompactingLog:
    """A `BatchLog` with periodic compaction, for jobs that read it back on every batch.

    Batches are stored in a ring buffer of directories, each of which is reused once its batch has been compacted.

    Args:
        spark: The Spark session.
        path: The log's directory.
        schema: The DDL schema of its rows.
        merge_fn: Compacts the rows of many batches into a smaller, equivalent set of rows.
    """

    batches_per_merge = 60

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._batches = BatchLog(spark, f"{path}/ring", schema)
        self._merged = StateTable(spark, f"{path}/merged", schema)
        self._merge = merge_fn

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return it, read back from storage."""
        if len(self._unmerged(batch_id)) > self.batches_per_merge:
            self.read_through(batch_id - 1)
        return self._batches.append(batch_id % self.batches_per_merge, df)

    def read_through(self, batch_id: int) -> DataFrame:
        """Read all batches through `batch_id`, compacting when due to bound the number of directories read."""
        unmerged_slots = [
            unmerged_id % self.batches_per_merge
            for unmerged_id in self._unmerged(batch_id)
        ]
        df = self._merged.read().unionByName(self._batches.read_batches(unmerged_slots))
        return (
            df
            if len(unmerged_slots) < self.batches_per_merge
            else self._merged.save(batch_id, self._merge(df))
        )

    def _unmerged(self, last_batch_id: int) -> range:
        last_merged_id = self._merged.last_step()
        return range(
            0 if last_merged_id is None else last_merged_id + 1, last_batch_id + 1
        )
