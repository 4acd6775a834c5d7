"""Exact corpus token statistics, all derived from a single histogram of document lengths.

Null and empty texts have no content tokens; long texts are encoded in full. Every row is counted, including duplicates.
Ids and other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import Columns, map_chunks, select_hashed_texts
from tillcast.llm.encoding import ENCODING_CHUNK_BYTES, Encoder
from tillcast.llm.ranking import with_prefix_sums
from tillcast.session import materialize


def length_histogram(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return one row per distinct length `n_tokens`. Null and empty texts contain only the encoder's end id, if any.

    A corpus of T tokens has at most sqrt(2 T) distinct lengths, so the result stays small. Each row has these columns,
    derived from the histogram and its suffix sums:

    - `n_documents`: the number of documents of this length.
    - `longer_documents`, `longer_tokens`: the number of longer documents and their total token count.
    - `cut_tokens`: the tokens removed by truncating to a context limit of this length.
    - `truncated_tokens`: the tokens remaining after that truncation. Each extra token of context, up to the next
      observed length, increases it by `longer_documents`.
    - `quantile`: the fraction of documents of this length or shorter.
    - `total_documents`, `total_tokens`: the size of the corpus.
    """

    def count_tokens(chunk: pa.RecordBatch) -> Columns:
        return {"n_tokens": encoder.encode(chunk["text"]).lengths}

    lengths = map_chunks(
        select_hashed_texts(documents).select("text"),
        count_tokens,
        "n_tokens long",
        ENCODING_CHUNK_BYTES,
    )
    histogram = materialize(
        lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    length = F.col("n_tokens")
    count = F.col("n_documents")
    totals = histogram.agg(F.sum(count), F.sum(length * count)).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    suffix_amounts = {"longer_documents": count, "longer_tokens": length * count}
    cut_tokens = F.col("longer_tokens") - length * F.col("longer_documents")
    return with_prefix_sums(
        histogram, -F.shiftright(length, 12), -length, suffix_amounts
    ).withColumns(
        {
            "cut_tokens": cut_tokens,
            "truncated_tokens": total_tokens - cut_tokens,
            "quantile": (total_documents - F.col("longer_documents")) / total_documents,
            "total_documents": total_documents,
            "total_tokens": total_tokens,
        }
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """Count the documents over each `context_limit` (`cut_documents`) and the tokens retained (`truncated_tokens`)."""
    limit = F.col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(context_limits)).cast("array<long>"))
    )
    # Suffix sums decrease with length, so their maximum over the lengths above a limit is the total above that limit.
    exceeds_limit = F.col("n_tokens") > limit
    longer_docs = F.max(
        F.when(exceeds_limit, F.expr("longer_documents + n_documents")).otherwise(0)
    )
    longer_tokens = F.max(
        F.when(
            exceeds_limit, F.expr("longer_tokens + n_documents * n_tokens")
        ).otherwise(0)
    )
    retained_tokens = F.max("total_tokens") - longer_tokens + limit * longer_docs
    return exploded.groupBy(limit).agg(
        longer_docs.alias("cut_documents"), retained_tokens.alias("truncated_tokens")
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return, per `share` from 0 to 1, the smallest `n_tokens` that covers at least that fraction of the documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
