"""Helpers for Spark session setup, shared scratch storage, caching, partitioning and concurrency."""

from __future__ import annotations

import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources import files

# A narrow lookup table with this many rows takes about 25 MB.
MAX_BROADCAST_ROWS = 500_000
# A task that groups or sorts this many values (rows x columns) uses about 100 MB of memory.
VALUES_PER_TASK = 4_000_000

_ARCHIVE_NAME = "tillcast-code.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()

RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep small shuffles parallel: readings fan out after their shuffle, and partitioned writes have per-file overhead.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A refresh runs the same few dozen stages every minute, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration. The library also works with any other session."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillcast/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a new directory under `inside` (default: the shared directory) and delete it recursively on exit."""
    temp_dir = (
        f"{inside}/{label}-{uuid.uuid4().hex}"
        if inside
        else new_scratch_path(spark, label)
    )
    fs, path = files.get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    try:
        yield temp_dir
    finally:
        fs.delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, for jobs that run Python code on them.

    Skipped if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _SHIP_PACKAGE_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(f"/{_ARCHIVE_NAME}") for name in sc.listFiles
        ):
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        archive_path = f"{new_scratch_path(spark, 'code')}/{_ARCHIVE_NAME}"
        files.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, archive_path))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, so the result is cheap to reuse and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Partitions cached on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def unless_configured(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset config keys. A streaming query started in the block keeps its own copy."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions.

    Falls back to one per core. On a cluster, which may still be scaling up, the fallback is at least Spark's default.
    """
    config_keys = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    )
    for key in config_keys:
        if configured := spark.conf.get(key, None):
            return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _is_local(spark)
        else max(num_cores, int(spark.conf.get(config_keys[-1])))
    )


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to the full shuffle partition count, hashing on `columns` or round-robin if none are given.

    Adaptive query execution (AQE) coalesces small shuffle partitions, which slows down a following step that fans out
    rows or has per-file overhead. An explicit partition count prevents this.
    """
    return rows.repartition(shuffle_partitions(rows.sparkSession), *columns)


def repartition_by_row_count(
    rows: DataFrame, *columns: str, row_count: int | None = None
) -> DataFrame:
    """Repartition by `columns`, scaling the partition count with the row count to bound the data per task.

    Spark sizes tasks by compressed bytes, but POS rows need many times that much memory when grouped by a nearly
    unique key. Triggers a count unless `row_count` is provided.
    """
    num_values = (rows.count() if row_count is None else row_count) * len(rows.columns)
    if num_values <= VALUES_PER_TASK:
        return rows.repartition(*columns)
    return rows.repartition(
        max(
            math.ceil(num_values / VALUES_PER_TASK),
            shuffle_partitions(rows.sparkSession),
        ),
        *columns,
    )


def prepare_lookup(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Prepare a narrow lookup table with one row per key for a join whose other side may be skewed.

    A small table is broadcast. A large one gets its own shuffle, without which Spark would not split the join's
    skewed partitions. Triggers a job to check the size unless `row_count` is provided.
    """
    is_small = (
        rows.offset(MAX_BROADCAST_ROWS).isEmpty()
        if row_count is None
        else fits_broadcast(row_count)
    )
    return F.broadcast(rows) if is_small else spread(rows)


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with `row_count` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Return the results of independent Spark actions, run concurrently so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
