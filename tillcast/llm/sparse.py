"""Binary matrices in compressed sparse row (CSR) format, and sparse matrix multiplication."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillcast.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    batch_slices,
    find_run_offsets,
)


class SparseEntries(NamedTuple):
    """The non-zero entries of a matrix in coordinate (COO) format, sorted by row and then column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class IncidenceMatrix(NamedTuple):
    """A binary matrix where `ones.at(i)` holds the non-zero column indices of row `i`."""

    ones: RaggedArray
    width: int

    @classmethod
    def of_stretches(cls, offsets: np.ndarray) -> IncidenceMatrix:
        """Build a matrix whose row `i` covers columns `[offsets[i], offsets[i + 1])`, e.g. to map tokens to bytes."""
        return cls(RaggedArray(np.arange(offsets[-1]), offsets), int(offsets[-1]))

    @classmethod
    def of_members(cls, group_ids: np.ndarray, width: int) -> IncidenceMatrix:
        """Build a one-hot matrix whose row `i` has column `group_ids[i]` set, e.g. to map tokens to groups."""
        return cls(RaggedArray(group_ids, np.arange(len(group_ids) + 1)), width)

    def transposed(self) -> IncidenceMatrix:
        """Return the transpose of this matrix."""
        columns = self.ones.values
        rows = self.ones.owners()[np.argsort(columns, kind="stable")]
        return IncidenceMatrix(
            RaggedArray(
                rows, lengths_to_offsets(np.bincount(columns, minlength=self.width))
            ),
            self.ones.size,
        )

    def product_sums(self, other: IncidenceMatrix) -> np.ndarray:
        """Return the row sums of the product with `other`. Each sum is also the cost of computing that row."""
        return np.diff(
            lengths_to_offsets(other.ones.lengths[self.ones.values])[self.ones.offsets]
        )

    def product(
        self, other: IncidenceMatrix, max_work: int = 1 << 16
    ) -> Iterator[SparseEntries]:
        """Yield the product with `other` in row blocks of `max_work` operations; a costlier row gets its own block.

        Following Gustavson, "Two fast algorithms for sparse matrices", 1978, each output row is the sum of the rows of
        `other` selected by this row's non-zero columns. A whole block is accumulated at once by sorting those entries.
        """
        row_indices = self.ones.owners()
        for block in batch_slices(self.product_sums(other), max_work):
            entry_slice = slice(
                self.ones.offsets[block.start], self.ones.offsets[block.stop]
            )
            gathered = other.ones.take(self.ones.values[entry_slice])
            coords = np.sort(
                np.repeat(row_indices[entry_slice] << 32, gathered.lengths)
                | gathered.values,
                kind="stable",
            )
            run_offsets = find_run_offsets(coords)
            coords = coords[run_offsets[:-1]]
            yield SparseEntries(coords >> 32, coords & 0xFFFFFFFF, np.diff(run_offsets))
