"""File pruning by ID range: read or rewrite only the files of a table that may contain the given IDs."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import prepare_lookup
from tillcast.sources.files import exists
from tillcast.sources.storage import (
    create_local_df,
    create_empty_df,
    with_dynamic_overwrite,
)

ID_RANGE_SCHEMA = "table_name string, low bigint, high bigint"


def filter_ranges_containing_ids(
    ranges_df: DataFrame,
    ids_df: DataFrame,
    join_keys: Sequence[str] = ("table_name",),
    block_bits: int = 0,
) -> DataFrame:
    """Return the ranges (see `ID_RANGE_SCHEMA`) containing a `row_id` with the same join keys. A range may appear twice.

    Uses a binned range join: a range narrower than 2^n overlaps at most two bins of that width, so IDs and ranges can
    be equi-joined on the bin instead of cross-joined. IDs that differ only in their lowest `block_bits` bits are
    treated as one, which suits long runs of IDs but may give false positives for ranges that end close to an ID.
    """
    low, high, row_id = (
        f"shiftright({name}, {block_bits})" for name in ("low", "high", "row_id")
    )
    bits_expr = (
        f"int(least(ceil(log2(CAST({high} AS DECIMAL(20)) - {low} + 1)), 63)) AS bits"
    )
    sized_ranges_df = ranges_df.filter("low IS NOT NULL").selectExpr("*", bits_expr)
    bit_widths = [
        bits for (bits,) in sized_ranges_df.select("bits").distinct().collect()
    ]
    if not bit_widths:
        return ranges_df.limit(0)
    binned_ranges_df = sized_ranges_df.selectExpr(
        "*",
        f"explode(sequence(shiftright({low}, bits), shiftright({high}, bits))) AS cell",
    )
    distinct_ids_df = ids_df.select(
        F.struct(*join_keys).alias("named"), F.expr(f"{row_id} AS id")
    ).distinct()
    exploded_ids_df = distinct_ids_df.withColumn("width", F.explode(F.lit(bit_widths)))
    contains_id = F.expr(
        f"bits = width AND cell = shiftright(id, width) AND id BETWEEN {low} AND {high}"
    )
    return binned_ranges_df.join(
        exploded_ids_df, (F.struct(*join_keys) == F.col("named")) & contains_id, "semi"
    ).select(ranges_df.columns)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list the data files in `paths`, with each file's `path`, URI (`file`) and version hash (`stamp`)."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "path",
        "_metadata.file_path AS file",
        "xxhash64(length, modificationTime) AS stamp",
    )


def read_files(spark: SparkSession, files: Collection[str], schema: str) -> DataFrame:
    """Read Parquet files, adding each row's source URI as `file`. Return an empty DataFrame if `files` is empty."""
    if not files:
        return create_empty_df(spark, f"{schema}, file string")
    escaped_paths = (
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in sorted(files)
    )
    return (
        spark.read.schema(schema)
        .parquet(*escaped_paths)
        .selectExpr("*", "_metadata.file_path AS file")
    )


class RangePartitionedTable:
    """A table with one row per key, partitioned by ID range so a micro-batch touches only the affected partitions.

    Each partition has two copies. A batch reads the latest copy written by an earlier batch and overwrites the other,
    so a failed or replayed batch starts from the same state again.

    Args:
        spark: The Spark session.
        path: The table's root directory.
        schema: The table schema as a DDL string.
        range_expr: A SQL expression for a row's range partition. Each partition must hold a bounded number of keys.
        resolve: A function that deduplicates the union of existing and new rows to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        range_expr: str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._range = F.expr(range_expr).alias("range")
        self._resolve = resolve

    def near(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Read the partitions that the rows of `df` belong to, as they were before batch `batch_id`."""
        return self._read(self._copies(df, batch_id))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of a micro-batch into their range partitions."""
        copy_by_range = self._copies(df, batch_id)
        existing_df = self._read(copy_by_range)
        source_copies_df = prepare_lookup(
            create_local_df(
                self._spark, copy_by_range.items(), "range string, copy int"
            ),
            len(copy_by_range),
        )
        merged_df = self._resolve(
            existing_df.unionByName(df.select(existing_df.columns))
        ).select("*", self._range)
        output_df = merged_df.join(source_copies_df, "range", "left").withColumn(
            "copy", F.expr("coalesce(1 - copy, 0)")
        )
        writer = (
            output_df.withColumn("batch", F.lit(batch_id).cast("bigint"))
            .repartition("range")
            .write
        )
        with_dynamic_overwrite(writer.partitionBy("range", "copy")).parquet(self._path)

    def _copies(self, df: DataFrame, batch_id: int) -> dict[str, int]:
        # This collects only partition directory names, which the driver needs anyway to read them.
        candidate_dirs = (
            f"{self._path}/range={name}"
            for (name,) in df.select(self._range).distinct().collect()
        )
        if not (
            partition_dirs := [
                path for path in candidate_dirs if exists(self._spark, path)
            ]
        ):
            return {}
        reader = self._spark.read.schema("batch bigint, range string, copy int").option(
            "basePath", self._path
        )
        prior_batches_df = reader.parquet(*partition_dirs).filter(f"batch < {batch_id}")
        return dict(
            prior_batches_df.groupBy("range").agg(F.max_by("copy", "batch")).collect()
        )

    def _read(self, copy_by_range: dict[str, int]) -> DataFrame:
        partition_dirs = (
            f"{self._path}/range={name}/copy={copy}"
            for name, copy in copy_by_range.items()
        )
        return (
            self._spark.read.schema(self._schema).parquet(*partition_dirs)
            if copy_by_range
            else create_empty_df(self._spark, self._schema)
        )
