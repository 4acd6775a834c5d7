"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the other tables
(`labels` and `benchmark`). All stages except the last preserve the input columns.

Every stage follows the `tillcast.llm` conventions: null text is treated as empty, long texts are not truncated, ids
may be null or duplicated, extra columns pass through unchanged, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.packing import pack_pieces
from tillcast.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    train_toxicity_model,
    split_training_pieces,
)
from tillcast.llm.secret_scan import redact_secrets
from tillcast.llm.toxicity import drop_toxic
from tillcast.llm.workspace import write_scratch_table, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents. Empty texts are kept."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Also deduplicates identical rows and empty texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping documents. Texts without credentials, including nulls, are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token `ids` and sequence position. Empty text yields one EOS token."""
    return pack_pieces(split_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with workspace(spark, "pipeline") as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        return write_scratch_table(last_stage(spark, docs, sf_dir), last_name)
