"""Base class and Spark configuration defaults for streaming jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillcast.session import shuffle_partitions, unless_configured
from tillcast.settings import DEFAULTS, Settings
from tillcast.sources.tables import Tables

logger = logging.getLogger(__name__)

# Keyed state grows large when lateness is unbounded. RocksDB keeps it off the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Keep partitions small: a POS row takes a few bytes in a file or shuffle, but a few hundred during aggregation.
_TASK_SIZE_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


class StreamJob(ABC):
    """Base class for a streaming query that stores its checkpoint, state and output in one directory.

    Spark replays the last micro-batch after a failure, so `write_batch` must be idempotent.
    A new instance using the same directory resumes from the checkpoint.

    Args:
        static: Static lookup tables, such as `holidays`.
        folder: The job's dedicated root directory.
        settings: The business parameters.
    """

    inputs: ClassVar[tuple[str, ...]]
    """The tables that the job reads as streams."""

    ordered_by: ClassVar[str | None] = None
    """The timestamp column that batches must be ordered by, if any. Row order within a batch never matters."""

    output_mode: ClassVar[str] = "append"

    def __init__(
        self, static: Tables, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = static.spark
        self.static = static
        self.folder = folder
        self.settings = settings

    def start(self, streams: Tables, **trigger: str | bool) -> StreamingQuery:
        """Start the query on the input streams, passing `trigger` to `DataStreamWriter` (default: every minute)."""
        writer = (
            self.transform(streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
        )
        # Each shuffle partition has its own state store, which every batch must open and commit.
        defaults = {
            **_STATE_STORE_DEFAULTS,
            "spark.sql.shuffle.partitions": str(shuffle_partitions(self.spark)),
        }
        with unless_configured(self.spark, defaults | _TASK_SIZE_DEFAULTS):
            return writer.start()

    def transform(self, streams: Tables) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `write_batch`."""
        return streams[self.inputs[0]]

    def report_out_of_order(self, late_rows: DataFrame, batch_id: int) -> None:
        """Write skipped out-of-order rows to the `out_of_order` directory and log their count."""
        if count := late_rows.count():
            path = f"{self.folder}/out_of_order/batch={batch_id}"
            late_rows.write.parquet(path, "overwrite")
            logger.warning(
                "ignored %d rows that came out of order, kept in %s", count, path
            )

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output with one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""
