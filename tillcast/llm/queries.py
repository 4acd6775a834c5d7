"""Predefined queries over the corpus operators, each taking a SparkSession and a directory of Parquet tables.

The directory contains `documents` (`doc_id`, `text`) and, for the queries that need them, `labels` (`doc_id`,
`quality`, `toxic`), `benchmark` (`item_id`, `text`) and `pages` (`page_id`, `url`, `html`). The queries return
checksums and counts instead of large outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.alignment import Alignment
from tillcast.llm.decontamination import measure_contamination
from tillcast.llm.encoding import Encoder
from tillcast.llm.main_text import extract_main_text, fit_page_model, weakly_label_pages
from tillcast.llm.near_duplicates import cluster_near_duplicates
from tillcast.llm.packing import pack_pieces, split_into_pieces
from tillcast.llm.personal_data import ENTITY_TYPES, sanitise
from tillcast.llm.quality import assess_quality, fit_line_model, weak_line_labels
from tillcast.llm.secret_scan import BASE_RULES, find_secrets
from tillcast.llm.sharding import assign_shards, build_balanced_layout, shard_for_id
from tillcast.llm.token_counts import length_histogram
from tillcast.llm.token_store import TokenStore
from tillcast.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from tillcast.llm.vocabularies import Vocabulary
from tillcast.session import new_scratch_path
from tillcast.sources.schemas import table_path

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
END_ID = 0
SEQUENCE_TOKENS = 2048
SHARDS = 40


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels in `data_dir`, holding out a quarter of the ids for testing."""
    return fit_toxicity(
        documents, _read_training_labels(documents.sparkSession, data_dir)
    )


def split_training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a training sequence, and add a checksum of each piece's token ids."""
    pieces = split_into_pieces(
        documents, Encoder.from_file(PACKING_TOKENIZER, end_id=END_ID), SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score, predicted label and number of matched terms."""
    documents = read_table(spark, data_dir)
    return score_toxicity(documents, train_toxicity_model(documents, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("hits").cast("long").alias("n_hits"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and size, and whether deduplication keeps the document."""
    return cluster_near_duplicates(read_table(spark, data_dir)).drop("text_hash")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, then read back each document's offset, length and checksum."""
    encoder = Encoder.from_file(STORAGE_TOKENIZER, end_id=END_ID)
    store = TokenStore.write(
        read_table(spark, data_dir), encoder, new_scratch_path(spark, "tokens")
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, a digest of the matched item ids and a contamination flag."""
    return measure_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncation totals for each document length in tokens."""
    return length_histogram(
        read_table(spark, data_dir), Encoder.from_file(STORAGE_TOKENIZER)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by entity type, a digest of those entities, and all entity and term spans."""
    return _build_span_report(
        sanitise(read_table(spark, data_dir)), [kind.name for kind in ENTITY_TYPES]
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's length, checksum and position in the packed training sequences."""
    return pack_pieces(
        split_training_pieces(read_table(spark, data_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stored size, shard and slot, and the shard it would get if one more shard were added."""
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    doc_stats = read_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(
        doc_stats.withColumn("law", F.lit("key")), build_balanced_layout(SHARDS)
    )
    return sharded.withColumn(
        "grown_shard", shard_for_id(F.col("doc_id"), build_balanced_layout(SHARDS + 1))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and keep flag, using a line model trained on the labels in `data_dir`."""
    documents = read_table(spark, data_dir)
    model = fit_line_model(
        weak_line_labels(documents, _read_training_labels(spark, data_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assess_quality(documents, model).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base rule, a digest of those matches, and the spans from all rules."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir)), [rule.kind for rule in BASE_RULES]
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on the pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_page_model(weakly_label_pages(pages)))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "certainty",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the token alignment between a byte-level tokenizer and a SentencePiece model for each document."""
    stats = Alignment(
        read_table(spark, data_dir), *map(Vocabulary.from_file, ALIGNED_TOKENIZERS)
    ).summaries()
    digest = (
        F.when(F.col("n_a") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return stats.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest,
        "n_group_links",
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _build_span_report(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
