"""Test the token length histogram against per-document token counts."""

import numpy as np

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tillcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)


def test_suffix_sums_give_exact_totals_truncations_and_quantiles(
    spark, encoder, plain_ids
):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_prose(doc_id % 9, doc_id % 9 * 700))
            for doc_id in range(28)
        ),
    ]
    lengths = np.array([len(plain_ids(text)) for _, text in rows])
    histogram_df = length_histogram(documents(spark, rows), encoder)
    assert collect_sorted_rows(histogram_df) == [
        (
            n,
            (lengths == n).sum(),
            (lengths > n).sum(),
            lengths[lengths > n].sum(),
            (lengths - n).clip(0).sum(),
            lengths.clip(0, n).sum(),
            (lengths <= n).mean(),
            len(rows),
            lengths.sum(),
        )
        for n in np.unique(lengths)
    ]
    limits = [0, 1, 2048, 4096, 10**7]
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == [
        (limit, (lengths > limit).sum(), lengths.clip(0, limit).sum())
        for limit in limits
    ]
    assert collect_sorted_rows(length_quantiles(histogram_df, quantiles)) == [
        (quantile, np.quantile(lengths, quantile, method="inverted_cdf"))
        for quantile in quantiles
    ]
