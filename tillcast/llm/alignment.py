"""Token alignment between two tokenizers, for cross-tokenizer distillation and label transfer.

Both tokenizers encode the same bytes. Given their token-byte incidence matrices A and B, `A @ B.T` has one entry per
pair of overlapping tokens (a *link*), whose value is the number of shared bytes. Token boundaries common to both split
a text into *groups*. The same product of the token-group incidence matrices gives the token pairs within each group.

A text has no tokens, and all its counts are zero, if it is null, empty or does not round-trip through both tokenizers.
Long texts are not truncated. Each row is a separate document, even if its id or text is null or duplicated. All pairs
tied for a token's highest count are marked as best. Other columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    batch_slices,
    find_run_offsets,
)
from tillcast.llm.corpus import Columns, map_batches, map_chunks, select_hashed_texts
from tillcast.llm.encoding import ENCODING_CHUNK_BYTES
from tillcast.llm.sparse import SparseEntries, IncidenceMatrix
from tillcast.llm.vocabularies import Vocabulary
from tillcast.llm.workspace import write_scratch_table
from tillcast.session import spread

# Broadcast the counts for up to this many id pairs (32 MB). Larger tables are joined to the segments instead.
MAX_BROADCAST_PAIRS = 2_000_000

# Approximate number of tokens per alignment batch, sized so that the matrices fit in the CPU cache.
_TOKENS_PER_BATCH = 1 << 15
# Bits per token id when an id pair is packed into one integer.
_ID_BITS = 20
# A segment is one row holding the token ids for a few megabytes of consecutive documents.
_SEGMENTS_SCHEMA = "chunk long, doc_ids array<long>, a_counts array<long>, b_counts array<long>, a binary, b binary"
_LINKS_SCHEMA = "doc_id long, a_index long, b_index long, a_id long, b_id long"
_SUMMARY_COLUMNS = (
    "doc_id n_a n_b n_groups n_links n_group_links n_best count_sum".split()
)


@dataclass
class _TokenBatch:
    """One tokenizer's token ids for a batch of documents, with the byte length of each vocabulary entry."""

    ids: RaggedArray
    sizes: np.ndarray

    @cached_property
    def bounds(self) -> np.ndarray:
        """Byte offsets of the tokens in the concatenated documents."""
        return lengths_to_offsets(self.sizes[self.ids.values])

    @cached_property
    def documents(self) -> np.ndarray:
        return self.ids.owners()

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(token_values)[self.ids.offsets])


@dataclass
class _AlignedBatch:
    """Both encodings of a document batch. The matrices are block diagonal, so one product aligns the whole batch."""

    doc_ids: pa.Array
    a: _TokenBatch
    b: _TokenBatch

    def overlaps(self) -> Iterator[SparseEntries]:
        return IncidenceMatrix.of_stretches(self.a.bounds).product(
            IncidenceMatrix.of_stretches(self.b.bounds).transposed()
        )

    def shared_groups(self) -> Iterator[SparseEntries]:
        return self.in_groups(self.a).product(self.in_groups(self.b).transposed())

    def in_groups(self, tokens: _TokenBatch) -> IncidenceMatrix:
        group_indices = lengths_to_offsets(self.ends_group(tokens))
        return IncidenceMatrix.of_members(group_indices[:-1], group_indices[-1])

    def ends_group(self, tokens: _TokenBatch) -> np.ndarray:
        return self._is_cut[tokens.bounds[1:]]

    def id_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and packed id pair of each link."""
        links = SparseEntries(
            *map(
                np.concatenate,
                zip(SparseEntries(*np.empty((3, 0), np.int64)), *self.overlaps()),
            )
        )
        pairs = (
            self.a.ids.values[links.rows] << _ID_BITS | self.b.ids.values[links.columns]
        )
        return self.a.documents[links.rows], pairs

    def group_link_counts(self) -> np.ndarray:
        """Count the `shared_groups` links per document without materializing them."""
        return self.a.per_document(
            self.in_groups(self.a).product_sums(self.in_groups(self.b).transposed())
        )

    def listed(self, links: SparseEntries) -> Columns:
        doc_indices = self.a.documents[links.rows]
        return {
            "doc_id": self.doc_ids.take(doc_indices),
            "a_index": links.rows - self.a.ids.offsets[doc_indices],
            "b_index": links.columns - self.b.ids.offsets[doc_indices],
            "a_id": self.a.ids.values[links.rows],
            "b_id": self.b.ids.values[links.columns],
            "shared_bytes": links.values,
        }

    def groups_as_text(self) -> pa.Array:
        """Format each document's groups as a string such as `a1,a2|b1;a3|b2,b3`."""
        a_ends = self.ends_group(self.a)
        b_ends = self.ends_group(self.b)
        group_sizes = np.column_stack(
            [np.diff(np.flatnonzero(ends), prepend=-1) for ends in (a_ends, b_ends)]
        )
        is_b = np.repeat(np.tile([False, True], len(group_sizes)), group_sizes.ravel())
        b_separators = 2 * b_ends
        b_separators[self.b.ids.offsets[1:][self.b.ids.lengths > 0] - 1] = 3
        codes = np.empty(len(is_b), np.int64)
        codes[~is_b], codes[is_b] = (
            4 * self.a.ids.values + a_ends,
            4 * self.b.ids.values + b_separators,
        )
        id_strings = _build_id_strings(max(len(self.a.sizes), len(self.b.sizes)))
        return _join_strings(
            id_strings, RaggedArray(codes, self.a.ids.offsets + self.b.ids.offsets)
        )

    @cached_property
    def _is_cut(self) -> np.ndarray:
        boundary_counts = np.zeros(self.a.bounds[-1] + 1, np.uint8)
        boundary_counts[self.a.bounds] = 1
        boundary_counts[self.b.bounds] += 1
        return boundary_counts == 2


@dataclass(frozen=True)
class _SegmentReader:
    """Deserializes segments using only the token byte lengths of the two vocabularies."""

    a_sizes: np.ndarray
    b_sizes: np.ndarray

    def documents_of(self, segment: pa.RecordBatch) -> Iterator[_AlignedBatch]:
        def read_tokens(name: str, sizes: np.ndarray) -> _TokenBatch:
            ids = RaggedArray.from_binary(segment[name], _id_dtype(sizes)).values
            return _TokenBatch(
                RaggedArray(
                    ids, lengths_to_offsets(segment[f"{name}_counts"].flatten())
                ),
                sizes,
            )

        def slice_tokens(tokens: _TokenBatch, doc_slice: slice) -> _TokenBatch:
            offsets = tokens.ids.offsets[doc_slice.start : doc_slice.stop + 1]
            ids = tokens.ids.values[offsets[0] : offsets[-1]].astype(np.int64)
            return _TokenBatch(RaggedArray(ids, offsets - offsets[0]), tokens.sizes)

        a = read_tokens("a", self.a_sizes)
        b = read_tokens("b", self.b_sizes)
        doc_ids = segment["doc_ids"].flatten()
        for doc_slice in batch_slices(a.ids.lengths + 1, _TOKENS_PER_BATCH):
            yield _AlignedBatch(
                doc_ids[doc_slice],
                slice_tokens(a, doc_slice),
                slice_tokens(b, doc_slice),
            )


class Alignment:
    """A corpus encoded by two tokenizers, A and B. Token ids are persisted and links are computed on demand."""

    def __init__(self, documents: DataFrame, a: Vocabulary, b: Vocabulary) -> None:
        if max(len(a.sizes), len(b.sizes)) > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << _ID_BITS} ids at most")

        def encode_chunk(chunk: pa.RecordBatch) -> Columns:
            prefixed = pc.binary_replace_slice(
                chunk["text"].cast(pa.large_binary()), 0, 0, b" "
            )
            a_ids = a.encode(prefixed)
            b_ids = b.encode(prefixed)
            is_lossless = pc.and_(
                *(
                    pc.equal(_join_strings(v.spellings, ids), prefixed)
                    for v, ids in ((a, a_ids), (b, b_ids))
                )
            )
            has_tokens = pc.and_(
                is_lossless, pc.greater(pc.binary_length(prefixed), 1)
            ).to_numpy(zero_copy_only=False)
            segment = {"doc_ids": [chunk["doc_id"].to_pylist()]}
            for name, ids, vocabulary in (("a", a_ids, a), ("b", b_ids, b)):
                valid_ids = ids.values[np.repeat(has_tokens, ids.lengths)].astype(
                    _id_dtype(vocabulary.sizes)
                )
                segment |= {
                    name: [valid_ids.tobytes()],
                    f"{name}_counts": [ids.lengths * has_tokens],
                }
            return segment

        self._reader = _SegmentReader(a.sizes, b.sizes)
        self._segments = write_scratch_table(
            map_chunks(
                select_hashed_texts(documents),
                encode_chunk,
                _SEGMENTS_SCHEMA,
                ENCODING_CHUNK_BYTES,
            ),
            "alignment",
        )

    def links(self) -> DataFrame:
        """Return one row per overlapping token pair: `doc_id`, each token's `_index` and `_id`, and `shared_bytes`."""
        return self._listed(
            _AlignedBatch.overlaps, f"{_LINKS_SCHEMA}, shared_bytes long"
        )

    def group_links(self) -> DataFrame:
        """Return one row per token pair within a group. An m-by-n group yields m * n rows, generated in blocks."""
        return self._listed(_AlignedBatch.shared_groups, _LINKS_SCHEMA)

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Document frequency (`n_documents`) per linked `a_id` and `b_id`; `is_best` flags the maximum per `a_id`."""
        reader = self._reader

        def count_pairs(segment: pa.RecordBatch) -> Iterator[Columns]:
            doc_pairs = []
            for batch in reader.documents_of(segment):
                doc_indices, pairs = batch.id_pairs()
                doc_pairs.append(
                    _value_counts(doc_indices << 2 * _ID_BITS | pairs)[0]
                    & (1 << 2 * _ID_BITS) - 1
                )
            pairs, counts = _value_counts(np.concatenate(doc_pairs))
            yield {
                "a_id": pairs >> _ID_BITS,
                "b_id": pairs & (1 << _ID_BITS) - 1,
                "n_documents": counts,
            }

        partial_counts = _map_segments(
            self._segments, count_pairs, "a_id long, b_id long, n_documents long"
        )
        counts = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("n_documents").alias("n_documents")
        )
        is_best = "n_documents = max(n_documents) OVER (PARTITION BY a_id) AS is_best"
        return write_scratch_table(counts.selectExpr("*", is_best), "pair-counts")

    def summaries(self) -> DataFrame:
        """Return alignment statistics for each document, including the corpus frequency of its links.

        The columns are `doc_id`; the token counts `n_a` and `n_b`; `n_groups`, `n_links` and `n_group_links`; `n_best`,
        the number of links that are a best pair for their A id; `count_sum`, the sum of the links' `pair_counts`; and
        `groups`, formatted as `a1,a2|b1;a3|b2,b3`, or empty if the document has no tokens.
        """
        reader, (segments, get_pair_stats) = self._reader, self._with_standings()

        def summarise(segment: pa.RecordBatch) -> Iterator[Columns]:
            pair_stats = get_pair_stats(segment)
            for batch in reader.documents_of(segment):
                (doc_indices, pairs), a = batch.id_pairs(), batch.a
                link_stats = pair_stats.to_numpy()[pair_stats.index.get_indexer(pairs)]
                link_offsets = np.searchsorted(doc_indices, np.arange(a.ids.size + 1))
                yield {
                    "doc_id": batch.doc_ids,
                    "n_a": a.ids.lengths,
                    "n_b": batch.b.ids.lengths,
                    "n_groups": a.per_document(batch.ends_group(a)),
                    "n_links": np.diff(link_offsets),
                    "n_group_links": batch.group_link_counts(),
                    "n_best": np.diff(lengths_to_offsets(link_stats & 1)[link_offsets]),
                    "count_sum": np.diff(
                        lengths_to_offsets(link_stats >> 1)[link_offsets]
                    ),
                    "groups": batch.groups_as_text(),
                }

        return _map_segments(
            segments,
            summarise,
            f"{' long, '.join(_SUMMARY_COLUMNS)} long, groups string",
        )

    def _with_standings(
        self,
    ) -> tuple[DataFrame, Callable[[pa.RecordBatch], pd.Series]]:
        """Return the segments and a function that gets a segment's pair stats, packed as `2 * count + is_best`."""
        reader = self._reader
        pair_expr = f"shiftleft(a_id, {_ID_BITS}) | b_id AS pair"
        pair_stats = self.pair_counts.selectExpr(
            pair_expr, "2 * n_documents + int(is_best) AS standing"
        )
        if pair_stats.count() <= MAX_BROADCAST_PAIRS:
            table = pair_stats.toArrow()
            broadcast_stats = pair_stats.sparkSession.sparkContext.broadcast(
                _index_by_pair(table["pair"], table["standing"])
            )
            return self._segments, lambda segment: broadcast_stats.value

        def get_distinct_pairs(segment: pa.RecordBatch) -> Iterator[Columns]:
            pairs, _ = _value_counts(
                np.concatenate(
                    [batch.id_pairs()[1] for batch in reader.documents_of(segment)]
                )
            )
            yield {
                "chunk": np.full(len(pairs), segment["chunk"][0].as_py()),
                "pair": pairs,
            }

        chunk_pairs = _map_segments(
            self._segments, get_distinct_pairs, "chunk long, pair long"
        ).join(spread(pair_stats), "pair")
        chunk_stats = chunk_pairs.groupBy("chunk").agg(
            F.collect_list(F.struct("pair", "standing")).alias("standings")
        )
        joined = self._segments.join(chunk_stats.hint("merge"), "chunk", "left")
        return joined, lambda segment: _index_by_pair(
            *segment["standings"].flatten().flatten()
        )

    def _listed(
        self, product: Callable[[_AlignedBatch], Iterator[SparseEntries]], schema: str
    ) -> DataFrame:
        reader = self._reader

        def generate_links(segment: pa.RecordBatch) -> Iterator[Columns]:
            return (
                batch.listed(block)
                for batch in reader.documents_of(segment)
                for block in product(batch)
            )

        return _map_segments(self._segments, generate_links, schema)


def _map_segments(
    segments: DataFrame,
    function: Callable[[pa.RecordBatch], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    def apply(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            columns
            for row in range(batch.num_rows)
            for columns in function(batch.slice(row, 1))
        )

    return map_batches(segments, apply, schema)


def _id_dtype(token_sizes: np.ndarray) -> str:
    return "<u2" if len(token_sizes) <= 1 << 16 else "<u4"


def _value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_offsets = find_run_offsets(sorted_values := np.sort(values))
    return sorted_values[run_offsets[:-1]], np.diff(run_offsets)


def _index_by_pair(pairs: pa.Array, pair_stats: pa.Array) -> pd.Series:
    return pd.Series(pair_stats.to_numpy(), pairs.to_numpy())


def _join_strings(strings: pa.Array, indices: RaggedArray) -> pa.Array:
    """Concatenate the strings selected by each list of indices."""
    data, offsets = RaggedArray.from_binary(strings.take(indices.values))
    return RaggedArray(data, offsets[indices.offsets]).to_binary()


@lru_cache(maxsize=1)
def _build_id_strings(count: int) -> pa.Array:
    """Build a lookup table of each decimal token id followed by each of the four possible separators."""
    return pa.array(
        [
            f"{token_id}{sep}"
            for token_id in range(count)
            for sep in (",", "|", ";", "")
        ],
        pa.large_binary(),
    )
