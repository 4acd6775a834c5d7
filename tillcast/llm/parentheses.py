"""Balanced-parentheses encoding of ordered trees, at two bits per node, with rank and search queries for navigation.

A node is encoded as an opening parenthesis, its subtrees, and a closing one. The *excess* at a position is the number of
parentheses still open after it. See Navarro and Sadakane, "Fully functional static and dynamic succinct trees", 2014.
"""

from __future__ import annotations

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets

_BLOCK_BITS = 64
_SEARCH_BATCH_SIZE = 1 << 14


class RankIndex:
    """An index for rank queries on a bit vector, storing one cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, _BLOCK_BITS - len(bits) % _BLOCK_BITS)), bitorder="little"
        ).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        low_bits_mask = (np.uint64(1) << bit_offsets.astype(np.uint64)) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class BalancedParentheses:
    """A tree encoded as a bit vector whose set bits are opening parentheses. Nodes are numbered in preorder.

    Attributes:
        opens: Position of each node's opening parenthesis.
        nodes: Rank index over opening parentheses, used to find the node at a position and the size of a subtree.
        leaves: Rank index over "()" pairs.
    """

    def __init__(self, bits: np.ndarray) -> None:
        self.opens = np.flatnonzero(bits)
        self.nodes = RankIndex(bits)
        self.leaves = RankIndex(bits[:-1] & ~bits[1:])
        # Compute the excess relative to each block's start, then each block's extrema and a range-minimum tree.
        deltas = np.pad(
            2 * bits.astype(np.int8) - 1, (0, -len(bits) % _BLOCK_BITS)
        ).reshape(-1, _BLOCK_BITS)
        self._inside = np.cumsum(deltas, axis=1, dtype=np.int8)
        self._starts = lengths_to_offsets(self._inside[:, -1])[:-1]
        self._highest = self._starts + self._inside.max(axis=1)
        self._lowest = [self._starts + self._inside.min(axis=1)]
        while len(level := self._lowest[-1]) > 1:
            self._lowest.append(np.minimum.reduceat(level, np.arange(0, len(level), 2)))

    @staticmethod
    def of_depths(depths: np.ndarray) -> np.ndarray:
        """Encode a tree as a bit vector, given its node depths in preorder."""
        bits = np.zeros(2 * len(depths), bool)
        bits[2 * np.arange(len(depths)) - depths] = True
        return bits

    @property
    def height(self) -> int:
        """The depth of the deepest node."""
        return int(self._highest.max()) - 1

    def depth(self, open_positions: np.ndarray) -> np.ndarray:
        """Return the depth of the node opening at each position, which equals the excess before it."""
        return 2 * self.nodes.before(open_positions) - open_positions

    def find_close(self, open_positions: np.ndarray) -> np.ndarray:
        """Find each matching closing parenthesis: the next position where the excess returns to the node's depth."""
        batches = np.array_split(
            open_positions, len(open_positions) // _SEARCH_BATCH_SIZE + 1
        )
        return np.concatenate(
            [self._search_forward(batch, self.depth(batch)) for batch in batches]
        )

    def _search_forward(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        matches = self._reached(blocks, targets) & (
            np.arange(_BLOCK_BITS) > bit_offsets[:, None]
        )
        unmatched = np.flatnonzero(~matches.any(axis=1))
        blocks[unmatched] = self._next_block_reaching(
            blocks[unmatched] + 1, targets[unmatched]
        )
        matches[unmatched] = self._reached(blocks[unmatched], targets[unmatched])
        return blocks * _BLOCK_BITS + matches.argmax(axis=1)

    def _reached(self, blocks: np.ndarray, targets: np.ndarray) -> np.ndarray:
        return self._inside[blocks] <= (targets - self._starts[blocks])[:, None]

    def _next_block_reaching(
        self, blocks: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Ascend the range-minimum tree past ranges that stay above the target, then descend into the first that doesn't."""
        levels = list(enumerate(self._lowest))
        for ascending, (level, min_excess) in [
            *((True, entry) for entry in levels),
            *((False, entry) for entry in levels[::-1]),
        ]:
            range_indices = blocks >> level
            is_next_range = (range_indices << level == blocks) & (
                (range_indices % 2 == 1) | (not ascending)
            )
            blocks = blocks + (
                (is_next_range & (min_excess[range_indices] > targets)).astype(np.int64)
                << level
            )
        return blocks
