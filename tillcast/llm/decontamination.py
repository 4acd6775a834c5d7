"""Benchmark contamination detection for training documents, using a positional inverted index.

A window is 13 consecutive words of a benchmark item, or the whole item if it is shorter and has at least one word. It
matches a document containing its words in the same order: an exact match has no intervening words, and a proximity
match has a few. The index is built once per corpus and can be reused across benchmarks.

Null or empty texts and items have no words, and long ones are not truncated. Each row gets its own result, even if
its id is null or duplicated; duplicate items count once. Other columns are ignored. An empty corpus produces no rows,
and an empty benchmark flags no documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
)
from tillcast.llm.corpus import Columns, clean_text_column, exclude_documents
from tillcast.llm.postings import InvertedIndex, Postings, Segment, build_posting_lists
from tillcast.llm.words import split_words
from tillcast.llm.workspace import workspace
from tillcast.session import materialize
from tillcast.sources.tables import union_all

WINDOW_WORDS = 13
SEGMENT_BYTES = 6 << 20
# Approximate text size of each benchmark block sent to the executors. Each block requires one index scan.
BLOCK_BYTES = 8 << 20

# Batch size for processing windows and their candidate positions.
_BATCH_SIZE = 1 << 16
_MATCHES_SCHEMA = "segment long, ordinal int, doc_id long, item_id string, exact boolean, start long, end long"


class _Windows(NamedTuple):
    """The windows of a benchmark block, each stored as an item index and a range in the block's word `codes`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def build_word_index(
    documents: DataFrame, index_dir: str, segment_bytes: int = SEGMENT_BYTES
) -> InvertedIndex:
    """Build and persist a positional word index, with positions relative to the start of each segment."""
    return InvertedIndex.build(
        documents, index_dir, _build_word_postings, segment_bytes
    )


def find_matching_passages(
    index: InvertedIndex,
    benchmark: DataFrame,
    slop: int = 2,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find passages in the indexed documents that match windows of the benchmark items (`item_id`, `text`).

    Each row has the document (`segment`, `ordinal`, `doc_id`), `item_id` as a string, and the word range [`start`,
    `end`). `exact` is false for proximity matches, which have 1 to `slop` intervening words per window. Overlapping
    matches with the same item and match type are merged. Items without words match nothing.
    """
    items = benchmark.select(
        benchmark["item_id"].cast("string").alias("item_id"),
        clean_text_column(benchmark).alias("text"),
    )
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")) + 16)
    ).first()
    n_blocks = (total_bytes or 0) // block_bytes + 1
    matches = []
    for block in range(n_blocks):
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).distinct()
        windows = _build_windows(block_items.toArrow(), window_words)
        matches.append(
            materialize(
                index.search(
                    windows.vocabulary,
                    partial(_search_segment, windows, slop),
                    _MATCHES_SCHEMA,
                )
            )
        )
    return union_all(matches)


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, min_percent: int = 5, slop: int = 2
) -> DataFrame:
    """Return the `contamination_report` for a single benchmark, using a temporary index."""
    with workspace(documents.sparkSession, "decontamination") as scratch:
        index = build_word_index(documents, scratch.path("index"))
        return materialize(
            contamination_report(
                index, find_matching_passages(index, benchmark, slop), min_percent
            )
        )


def contamination_report(
    index: InvertedIndex, passages: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Report how much of each indexed document is covered by matching passages. Texts without words are not flagged.

    The columns are `doc_id`, `text_hash`, `n_words`, `n_hit` (words in exact matches), `n_near` (words in exact or
    proximity matches), `item_ids` (distinct ids of exactly matched items, sorted as strings; items with null ids count
    towards `n_hit` but aren't listed) and `contaminated` (`n_hit` > 0 and at least `min_percent` percent of `n_words`).
    """
    preceding_rows = (
        Window.partitionBy("segment", "ordinal")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered(end: Column) -> Column:
        return F.greatest(
            end - F.greatest("start", F.max(end).over(preceding_rows)), F.lit(0)
        )

    is_exact = F.col("exact")
    passage_coverage = passages.withColumns(
        {
            "hit": count_newly_covered(F.when(is_exact, F.col("end"))),
            "near": count_newly_covered(F.col("end")),
        }
    )
    doc_coverage = passage_coverage.groupBy("segment", "ordinal").agg(
        F.sum("hit").alias("n_hit"),
        F.sum("near").alias("n_near"),
        F.array_sort(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    report = (
        index.documents()
        .join(doc_coverage, ["segment", "ordinal"], "left")
        .fillna(0, ["n_hit", "n_near"])
    )
    return report.select(
        "doc_id",
        "text_hash",
        F.col("length").alias("n_words"),
        "n_hit",
        "n_near",
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= min_percent * F.col("length"))
        ).alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, min_percent: int = 5
) -> DataFrame:
    """Filter out documents that are contaminated by the benchmark."""
    return exclude_documents(
        documents,
        measure_contamination(documents, benchmark, min_percent, slop=0).filter(
            "contaminated"
        ),
    )


def _build_word_postings(texts: pa.Array) -> Postings:
    vocabulary, codes = split_words(texts)
    terms, positions = build_posting_lists(codes.values, np.arange(len(codes.values)))
    return Postings(vocabulary.take(terms), positions, codes.lengths)


def _build_windows(items: pa.Table, window_words: int) -> _Windows:
    vocabulary, codes = split_words(items["text"])
    sizes = np.minimum(codes.lengths, window_words).astype(np.int32)
    window_counts = np.where(sizes > 0, codes.lengths - sizes + 1, 0)
    item_indices = np.repeat(np.arange(codes.size, dtype=np.int32), window_counts)
    starts = concat_ranges(codes.offsets[:-1], window_counts).astype(np.int32)
    return _Windows(
        items["item_id"].combine_chunks(),
        vocabulary,
        codes.values,
        item_indices,
        starts,
        sizes[item_indices],
    )


def _search_segment(windows: _Windows, slop: int, segment: Segment) -> Columns:
    """Search one segment for all windows and merge overlapping matches."""
    terms, posting_lists, doc_lengths = segment.postings
    index = _PositionalIndex(posting_lists, lengths_to_offsets(doc_lengths))
    term_ids = (
        pc.index_in(windows.vocabulary, value_set=terms)
        .fill_null(-1)
        .to_numpy()[windows.codes]
    )
    missing_cumsum = lengths_to_offsets(term_ids < 0)
    candidates = np.flatnonzero(
        missing_cumsum[windows.starts + windows.sizes] == missing_cumsum[windows.starts]
    )
    spans = [np.empty((3, 0), np.int64)]
    for size in np.unique(windows.sizes[candidates]):
        same_size_windows = candidates[windows.sizes[candidates] == size]
        for batch in np.array_split(
            same_size_windows, len(same_size_windows) // _BATCH_SIZE + 1
        ):
            phrases = term_ids[windows.starts[batch, None] + np.arange(size)]
            for phrase_ids, start, end in index.matches(phrases, slop):
                group = 2 * windows.items[batch[phrase_ids]] + (end - start == size)
                spans.append(_merge_overlaps(np.stack([group, start, end])))
    group, start, end = _merge_overlaps(np.concatenate(spans, axis=1))
    ordinals = index.documents_at(start)
    return {
        "segment": np.full(len(group), segment.number),
        "ordinal": ordinals,
        "doc_id": segment.doc_ids.take(ordinals),
        "item_id": windows.item_ids.take(group // 2),
        "exact": group % 2 == 1,
        "start": start - index.bounds[ordinals],
        "end": end - index.bounds[ordinals],
    }


class _PositionalIndex:
    """Vectorized phrase search over a segment's posting lists. `bounds` holds the document offsets."""

    def __init__(self, posting_lists: RaggedArray, bounds: np.ndarray) -> None:
        self.bounds = bounds
        self._lists = posting_lists
        self._keys = np.append(
            posting_lists.owners() << 33 | posting_lists.values,
            posting_lists.size << 33,
        )

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ordinal of the document containing each position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (row indices into `phrases`, starts, ends).

        Candidate starts are the positions of a phrase's rarest term minus its offset in the phrase. The other terms,
        rarest first, prune candidates where they do not occur nearby. A final pass verifies the word order.
        """
        term_counts = self._lists.lengths[phrases]
        by_frequency = np.argsort(term_counts, axis=1, kind="stable")
        for batch in batch_slices(term_counts.min(axis=1), _BATCH_SIZE):
            phrase_ids = np.arange(batch.start, batch.stop)
            anchors = self._lists.take(phrases[phrase_ids, by_frequency[phrase_ids, 0]])
            phrase_ids = phrase_ids[anchors.owners()]
            starts = (
                (anchors.values - by_frequency[phrase_ids, 0])[:, None]
                - np.arange(slop + 1)
            ).ravel()
            phrase_ids = np.repeat(phrase_ids, slop + 1)[starts >= 0]
            starts = starts[starts >= 0]
            for rank in range(phrases.shape[1]):
                offsets = by_frequency[phrase_ids, rank]
                gaps = (
                    self._next(phrases[phrase_ids, offsets], starts + offsets)
                    - starts
                    - offsets
                )
                is_valid = gaps <= np.where(offsets > 0, slop, 0)
                phrase_ids = phrase_ids[is_valid]
                starts = starts[is_valid]
            ends = starts + 1
            doc_ends = self.bounds[self.documents_at(starts) + 1]
            for offset in range(1, phrases.shape[1]):
                ends = (
                    np.minimum(self._next(phrases[phrase_ids, offset], ends), doc_ends)
                    + 1
                )
            is_valid = (ends <= doc_ends) & (ends - starts <= phrases.shape[1] + slop)
            yield phrase_ids[is_valid], starts[is_valid], ends[is_valid]

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position, or a value >= 2^33 if there is none."""
        key_prefixes = terms.astype(np.int64) << 33
        return (
            self._keys[np.searchsorted(self._keys, key_prefixes + positions)]
            - key_prefixes
        )


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each group; the three rows of `spans` hold group, start and end."""
    group, start, end = spans[:, np.lexsort(spans[1::-1])]
    running_max_end = np.maximum.accumulate(group << 32 | end)
    is_boundary = np.ones(len(group) + 1, bool)
    is_boundary[1:-1] = (group << 32 | start)[1:] >= running_max_end[:-1]
    return np.stack(
        [
            group[is_boundary[:-1]],
            start[is_boundary[:-1]],
            running_max_end[is_boundary[1:]] & 0xFFFFFFFF,
        ]
    )
