"""A Parquet-backed inverted index, partitioned by document into segments of a few megabytes of text.

Each term has one posting list per segment. This bounds the list size even for very frequent terms and lets segments be
searched in parallel. Each segment also has a directory row, with a null term, that lists its documents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray, find_run_offsets
from tillcast.llm.corpus import Columns, map_chunks, map_groups, select_hashed_texts
from tillcast.llm.workspace import write_table
from tillcast.session import fits_broadcast

_SCHEMA = "chunk long, term binary, gaps binary, doc_ids array<long>, text_hashes array<long>, lengths array<long>"


class Postings(NamedTuple):
    """The terms in a batch of texts, a sorted posting list for each term, and the length of each text."""

    terms: pa.Array
    lists: RaggedArray
    lengths: np.ndarray


class Segment(NamedTuple):
    """The input to a search function: a segment's number, its documents and the postings of the query terms."""

    number: int
    doc_ids: pa.Array
    text_hashes: pa.Array
    postings: Postings


def build_posting_lists(
    term_ids: np.ndarray, postings: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct term ids and a sorted, deduplicated posting list for each. All inputs must be below 2^32."""
    packed_pairs = term_ids.astype("<u8")
    packed_pairs <<= 32
    packed_pairs |= postings.astype(np.uint32)
    packed_pairs.sort()
    postings, term_ids = (
        packed_pairs[find_run_offsets(packed_pairs)[:-1]].view("<u4").reshape(-1, 2).T
    )
    offsets = find_run_offsets(term_ids)
    return term_ids[offsets[:-1]], RaggedArray(postings, offsets)


class InvertedIndex:
    """An inverted index stored as Parquet at the given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = spark.read.schema(_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str,
        build_postings: Callable[[pa.Array], Postings],
        segment_bytes: int,
    ) -> InvertedIndex:
        """Write a new index in a single pass without a shuffle."""

        def index_segment(chunk: pa.RecordBatch) -> list[Columns]:
            terms, posting_lists, lengths = build_postings(chunk["text"])
            doc_ids = chunk["doc_id"].to_pylist()
            text_hashes = chunk["text_hash"].to_numpy()
            directory = {
                "doc_ids": [doc_ids],
                "text_hashes": [text_hashes],
                "lengths": [lengths],
            }
            return [
                directory,
                {"term": terms, "gaps": _delta_encode(posting_lists).to_binary()},
            ]

        write_table(
            map_chunks(
                select_hashed_texts(documents), index_segment, _SCHEMA, segment_bytes
            ),
            path,
        )
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `text_hash` and `length` for each indexed row, keyed by `segment` and `ordinal` within it."""
        entries = F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "lengths"))
        exploded = (
            self._directories().select("chunk", entries).select("chunk", "pos", "col.*")
        )
        return exploded.toDF("segment", "ordinal", "doc_id", "text_hash", "length")

    def search(
        self, terms: pa.Array, search_fn: Callable[[Segment], Columns], schema: str
    ) -> DataFrame:
        """Apply `search_fn` to every segment. Only the postings of the given terms are shuffled."""

        def search_segment(rows: pa.Table) -> Columns:
            directory = rows.filter(rows["term"].is_null())
            term_rows = rows.filter(rows["term"].is_valid())
            doc_ids, text_hashes, lengths = (
                directory[name][0].values
                for name in ("doc_ids", "text_hashes", "lengths")
            )
            posting_lists = _delta_decode(
                RaggedArray.from_binary(term_rows["gaps"], "<u4")
            )
            postings = Postings(
                term_rows["term"].combine_chunks(), posting_lists, lengths.to_numpy()
            )
            return search_fn(
                Segment(rows["chunk"][0].as_py(), doc_ids, text_hashes, postings)
            )

        query_terms = self._rows.sparkSession.createDataFrame(
            pa.table({"term": terms.cast(pa.binary())})
        )
        matched_rows = self._rows.join(
            F.broadcast(query_terms) if fits_broadcast(len(terms)) else query_terms,
            "term",
            "semi",
        )
        return map_groups(
            matched_rows.unionByName(self._directories(), allowMissingColumns=True),
            ["chunk"],
            search_segment,
            schema,
        )

    def _directories(self) -> DataFrame:
        return self._rows.filter("term IS NULL").drop("term", "gaps")


def _delta_encode(posting_lists: RaggedArray) -> RaggedArray:
    """Encode each posting list as gaps between consecutive values, since small integers compress well."""
    gaps = np.diff(posting_lists.values, prepend=posting_lists.values[:1])
    starts = posting_lists.offsets[:-1]
    gaps[starts] = posting_lists.values[starts]
    return RaggedArray(gaps, posting_lists.offsets)


def _delta_decode(gaps: RaggedArray) -> RaggedArray:
    prefix_sums = np.cumsum(gaps.values, dtype=np.int64)
    starts = gaps.offsets[:-1]
    return RaggedArray(
        prefix_sums
        - np.repeat(prefix_sums[starts] - gaps.values[starts], gaps.lengths),
        gaps.offsets,
    )
