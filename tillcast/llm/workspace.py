"""Intermediate tables in shared storage that truncate lineage and enable column pruning in later steps."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import new_scratch_path, temporary_folder

# A row can hold a megabyte, so check sizes frequently to keep row groups small for readers.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. The path must not already exist."""
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame as a scratch table, which stays in shared storage because lazy results still read it."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


class Workspace:
    """A directory of temporary tables that are needed only until an operator has computed its result."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def path(self, label: str) -> str:
        """Return a new, unique path in the workspace."""
        return f"{self._folder}/{label}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize a DataFrame in the workspace to avoid recomputing it."""
        return write_table(df, self.path(label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Workspace]:
    """Yield a temporary workspace and delete its tables on exit."""
    with temporary_folder(spark, label) as folder:
        yield Workspace(folder)
