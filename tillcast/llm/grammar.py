"""Re-Pair compression of a sequence of ids (Larsson and Moffat, "Off-line dictionary-based compression", 2000)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import lengths_to_offsets, find_run_offsets
from tillcast.llm.encoding import ID_DTYPE

# A rule is stored as two symbols and a length, so replacing a less frequent pair would not save space.
_MIN_PAIR_COUNT = 5
# Maximum distinct pairs replaced per pass; the rest are deferred to the next pass. Ranks must fit in 15 bits.
_PAIRS_PER_PASS = 1 << 13
_TABLE_BITS = 17
# 2^64 divided by the golden ratio, the multiplier for Fibonacci hashing.
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence, where symbol `first_rule + r` expands to the two symbols `rules[r]`.

    Attributes:
        first_rule: The first nonterminal symbol. Smaller symbols are token ids.
        rules: The left and right symbol of each rule, both defined before the rule itself.
        rule_lengths: The number of ids that each rule expands to.
        sequence: The compressed sequence.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in `[start, stop)`, clamped to the sequence. Only rules overlapping it are expanded."""
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.rule_lengths]
        )
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, ID_DTYPE)
        first, last = np.searchsorted(offsets, [start, stop - 1], "right") - 1
        symbols = self.sequence[first : last + 1].astype(np.intp)
        positions = offsets[first : last + 1] - start
        left_symbols, right_symbols = self.rules.T.astype(np.intp)
        # Nonterminals are written too, then overwritten by their first id. Two padding slots take out-of-range writes.
        ids = np.empty(stop - start + 2, ID_DTYPE)
        while len(symbols):
            ids.put(positions + 1, symbols, mode="clip")
            nonterminal_indices = np.flatnonzero(symbols >= self.first_rule)
            symbols = symbols[nonterminal_indices]
            positions = positions[nonterminal_indices]
            overlaps_range = (positions < stop - start) & (
                positions + lengths[symbols] > 0
            )
            rule_indices = symbols[overlaps_range] - self.first_rule
            positions = positions[overlaps_range]
            left = left_symbols[rule_indices]
            symbols = np.concatenate([left, right_symbols[rule_indices]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[1:-1]


def compress(ids: np.ndarray) -> Grammar:
    """Replace the most frequent adjacent symbol pairs with new symbols until none occurs `_MIN_PAIR_COUNT` times.

    Each pass replaces many pairs instead of only the most frequent one. Where two overlap, the more frequent takes
    priority, as it would in sequential Re-Pair. Symbols use 16 bits if all ids and rules fit, otherwise 32.
    """
    first_rule = int(ids.max(initial=0)) + 1
    dtype = symbol_dtype(first_rule)
    sequence = ids.astype(dtype)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(first_rule, ID_DTYPE)
    keep_mask = np.ones(len(ids), bool)
    # Positions of candidate pairs. Rare pairs can be pruned: counts never rise, even when their symbols are merged.
    left_positions = np.arange(len(ids) - 1)
    right_positions = np.arange(1, len(ids))
    while True:
        pairs = sequence.take(right_positions).astype(
            f"<u{2 * dtype.itemsize}"
        ) << 8 * dtype.itemsize | sequence.take(left_positions)
        frequent_pairs = _select_frequent_pairs(pairs)
        if not len(frequent_pairs):
            return Grammar(
                first_rule, rules, lengths[first_rule:], sequence.compress(keep_mask)
            )
        selected_pairs = frequent_pairs[-_PAIRS_PER_PASS:]
        buckets = _hash_pairs(pairs)
        overlaps = np.pad(right_positions[:-1] == left_positions[1:], 1)
        occurrences, selected_indices = _find_pair_occurrences(
            pairs, buckets, overlaps, selected_pairs
        )
        is_used = np.bincount(selected_indices, minlength=len(selected_pairs)) > 0
        new_rules = selected_pairs[is_used].view(dtype).reshape(-1, 2)
        dtype = symbol_dtype(len(lengths) + len(new_rules))
        sequence = sequence.astype(dtype, copy=False)
        sequence[left_positions[occurrences]] = (
            len(lengths) + np.cumsum(is_used) - 1
        ).astype(dtype)[selected_indices]
        keep_mask[right_positions[occurrences]] = False
        overlapping_next = occurrences[overlaps[occurrences + 1]]
        left_positions[overlapping_next + 1] = left_positions[overlapping_next]
        is_frequent_bucket = np.zeros(1 << _TABLE_BITS, bool)
        is_frequent_bucket[_hash_pairs(frequent_pairs)] = True
        is_candidate = is_frequent_bucket.take(buckets)
        is_candidate[occurrences] = False
        left_positions = left_positions.compress(is_candidate)
        right_positions = right_positions.compress(is_candidate)
        rules = np.concatenate([rules, new_rules], dtype=dtype)
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=ID_DTYPE)]
        )


def symbol_dtype(num_symbols: int) -> np.dtype:
    """Return uint16 if it can represent `num_symbols` distinct symbols, otherwise uint32."""
    return np.dtype("<u2" if num_symbols <= 1 << 16 else "<u4")


def _select_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least `_MIN_PAIR_COUNT` times, in ascending order of frequency.

    Ties are broken by hash. Breaking them by id would let each pair in an ascending run be blocked by its neighbour.
    """
    sorted_pairs = np.sort(pairs)
    offsets = find_run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    frequent_runs = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    frequent_pairs = sorted_pairs[offsets[frequent_runs]]
    return frequent_pairs[
        np.argsort(
            counts[frequent_runs] << _TABLE_BITS | _hash_pairs(frequent_pairs),
            kind="stable",
        )
    ]


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    return (
        pairs * pairs.dtype.type(_GOLDEN_RATIO_MULTIPLIER >> (64 - bits))
        >> (bits - _TABLE_BITS)
    ).astype(np.intp)


def _find_pair_occurrences(
    pairs: np.ndarray,
    buckets: np.ndarray,
    overlaps: np.ndarray,
    selected_pairs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Find non-overlapping occurrences of the selected pairs and return their indices in `pairs` and `selected_pairs`.

    `overlaps[i]` is true if pair `i` overlaps the previous pair. The hash table holds one pair per bucket, so a pair
    displaced by a collision is deferred to the next pass.
    """
    bucket_keys = np.zeros(1 << _TABLE_BITS, pairs.dtype)
    ranks = np.zeros(1 << _TABLE_BITS, np.uint16)
    bucket_keys[_hash_pairs(selected_pairs)], ranks[_hash_pairs(selected_pairs)] = (
        selected_pairs,
        np.arange(1, len(selected_pairs) + 1),
    )
    matched_ranks = ranks.take(buckets) * (bucket_keys.take(buckets) == pairs)
    # All pairs in a run of one symbol have the same rank; the lowest bit breaks the tie so alternate pairs are chosen.
    priority = np.pad(matched_ranks << 1, 1)
    priority[1::2] |= 1
    neighbour_priority = np.maximum(
        priority[:-2] * overlaps[:-1], priority[2:] * overlaps[1:]
    )
    occurrences = np.flatnonzero(
        (matched_ranks > 0) & (priority[1:-1] > neighbour_priority)
    )
    return occurrences, matched_ranks[occurrences].astype(np.intp) - 1
