"""Shared helpers for document DataFrames: text cleaning, chunked processing and row filtering."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillcast.llm.arrays import batch_slices
from tillcast.session import prepare_lookup, materialize, ship_package

# Column values keyed by name. Omitted output columns are filled with nulls.
Columns = Mapping[str, pa.Array | np.ndarray | list]

# Limit the text per chunk, because vectorized code needs tens of bytes of memory per byte of text.
CHUNK_BYTES = 2 << 20
# Minimum size counted for each text, which also caps the number of rows per chunk.
_MIN_ROW_BYTES = 1 << 10


def clean_text_column(documents: DataFrame) -> Column:
    """Return the text column used by all operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(documents["text"].cast("string"), F.lit("")))


def select_hashed_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, the cleaned `text` and a `text_hash` that distinguishes rows with the same `doc_id`."""
    texts = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        clean_text_column(documents).alias("text"),
    )
    return texts.withColumn("text_hash", F.xxhash64("text"))


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose (`doc_id`, `text_hash`) is in the materialized `excluded_keys`, keeping all columns."""
    return _join_on_document_key(documents, excluded_keys, "anti")


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one document per (`doc_id`, `text_hash`) in the materialized `selected_keys`, keeping all columns."""
    matched = _join_on_document_key(documents, selected_keys, "semi")
    grouped = matched.groupBy(matched["doc_id"], F.xxhash64(clean_text_column(matched)))
    return grouped.agg(F.any_value(F.struct("*")).alias("document")).select(
        "document.*"
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, returning `doc_id`, `text` and a boolean `label`.

    Null labels and ids with conflicting labels are ignored. If an id has several texts, only one is kept.
    """
    non_null_labels = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("boolean").alias("label")
    ).dropna()
    doc_labels = non_null_labels.groupBy("doc_id").agg(
        F.bool_and("label").alias("label"), F.bool_or("label").alias("any_label")
    )
    eligible = doc_labels.where("label = any_label").join(
        select_hashed_texts(documents).select("doc_id").distinct(), "doc_id"
    )
    sampled = eligible.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_texts = select_hashed_texts(documents).join(
        prepare_lookup(materialize(sampled)), "doc_id"
    )
    return labelled_texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def make_arrow_udf(
    spark: SparkSession, function: Callable, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `function` on each row. Struct results must be returned as tuples."""
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = pa.array(
            [function(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )
        _release_memory()
        return results

    # Mark the UDF as nondeterministic so Spark doesn't copy it into a filter and evaluate it twice.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Columns | list[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `function` to consecutive rows with up to `chunk_bytes` of `text`; a longer text gets its own chunk.

    If the schema has a `chunk` column, it is filled with an id that is unique per call and increases with row order.
    The id depends on the partitioning, so it is only stable once the result is materialized.
    """
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in _iter_with_memory_release(batches)
            for row_slice in batch_slices(
                np.maximum(pc.binary_length(batch["text"]).to_numpy(), _MIN_ROW_BYTES),
                chunk_bytes,
            )
        )
        for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
            result = function(chunk)
            for columns in result if isinstance(result, list) else [result]:
                yield _to_record_batch(
                    {**columns, "chunk": np.full(_row_count(columns), chunk_id)},
                    arrow_schema,
                )

    return rows.mapInArrow(apply, schema)


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each Arrow batch, as sized by Spark, and stream the results without buffering."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for batch in _iter_with_memory_release(batches)
            for columns in function(batch)
        )

    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `function` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = _prepare_arrow_schema(rows, schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(function(group), arrow_schema)])

    return rows.groupBy(*keys).applyInArrow(apply, schema)


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = prepare_lookup(
        keys.select("doc_id", "text_hash").toDF("listed_id", "listed_hash")
    )
    same_id = documents["doc_id"].eqNullSafe(keys["listed_id"])
    return documents.join(
        keys,
        same_id & (F.xxhash64(clean_text_column(documents)) == keys["listed_hash"]),
        how,
    )


def _prepare_arrow_schema(rows: DataFrame, schema: str) -> pa.Schema:
    ship_package(rows.sparkSession)
    return to_arrow_schema(StructType.fromDDL(schema))


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across jobs and would otherwise retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch
        _release_memory()


def _row_count(columns: Columns) -> int:
    return len(next(iter(columns.values()), ()))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    null_column = pa.nulls(_row_count(columns))
    return pa.record_batch(
        [columns.get(name, null_column) for name in schema.names], schema=schema
    )
