"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it.

See Moulton and Jiang, "Maximally consistent sampling and the Jaccard index of probability distributions", 2018, and
Ertl, "ProbMinHash", 2020. If no shingle repeats, probability Jaccard similarity equals standard Jaccard similarity.

A text's shingles are stored as a list of (47-bit hash, occurrence count) entries, sorted by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillcast.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    find_run_offsets,
)
from tillcast.llm.words import split_words

SHINGLE_DTYPE = np.dtype([("hash", np.int64), ("count", np.int32)])
_HASH_BITS = 47
# Approximate per-pair speedup of dense matrix multiplication over enumerating text pairs.
_DENSE_SPEEDUP = 500
_BATCH_SIZE = 1 << 20


def extract_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the shingle entries of each text, for at most 65,536 texts.

    A text with fewer than `shingle_words` words yields one shingle, or none if it has no words.
    """
    vocabulary, word_ids = split_words(texts)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
    )[word_ids.values]
    shingle_sizes = np.minimum(word_ids.lengths, shingle_words)
    shingle_counts = np.where(
        shingle_sizes > 0, word_ids.lengths - shingle_sizes + 1, 0
    )
    starts = concat_ranges(word_ids.offsets[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(word_ids.size), shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    widths = shingle_sizes[text_indices]
    for offset in range(shingle_words):
        hashes = _splitmix64(
            hashes + word_hashes.take(starts + offset, mode="clip") * (offset < widths)
        )
    keys = np.sort(
        text_indices << _HASH_BITS | (hashes >> (64 - _HASH_BITS)).view(np.int64)
    )
    run_offsets = find_run_offsets(keys)
    text_indices, hashes = np.divmod(keys[run_offsets[:-1]], 1 << _HASH_BITS)
    return RaggedArray(
        make_shingle_entries(hashes, np.diff(run_offsets)),
        lengths_to_offsets(np.bincount(text_indices, minlength=word_ids.size)),
    )


def make_shingle_entries(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Combine hashes and counts into a structured array of `SHINGLE_DTYPE`."""
    entries = np.empty(len(hashes), SHINGLE_DTYPE)
    entries["hash"], entries["count"] = hashes, counts
    return entries


def compute_shingle_weights(entries: np.ndarray) -> np.ndarray:
    """Return sublinear weights, 1 + ln(count), so repeats count but one frequent phrase can't dominate similarity."""
    return 1 + np.log(entries["count"])


def compute_signatures(shingles: RaggedArray, num_registers: int) -> np.ndarray:
    """Compute the ProbMinHash signature of each text as a row of registers.

    Two signatures match in a register with probability equal to the texts' probability Jaccard similarity.

    Each shingle generates a Poisson process with its weight as the rate. Each arrival goes to a random register, which
    keeps the earliest shingle. Random draws are seeded by the shingle alone. A shingle is dropped once its arrival time
    exceeds that of every register of its text, which for long texts takes a single arrival.
    """
    min_times = np.full(shingles.size * num_registers, np.inf)
    signatures = np.zeros(shingles.size * num_registers, np.uint64)
    seeds = (shingles.values["hash"] << 63 - _HASH_BITS).view(np.uint64)
    text_indices = shingles.owners()
    rates = compute_shingle_weights(shingles.values)
    last_times = np.zeros(len(seeds))
    num_draws = 0
    while len(seeds):
        # Short texts need many arrivals per shingle, so draw progressively larger batches.
        draw_indices = np.arange(
            num_draws, num_draws := num_draws + 1 + num_draws // 3, dtype=np.uint64
        )
        random_bits = _splitmix64(draw_indices[:, None] + seeds).view(np.int64)
        arrival_times = (
            last_times
            - np.cumsum(np.log(((random_bits >> 24) + (1 << 39) + 1) / 2.0**40), axis=0)
            / rates
        )
        register_indices = text_indices * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        )
        np.minimum.at(min_times, register_indices.ravel(), arrival_times.ravel())
        earliest_draws, earliest_shingles = np.nonzero(
            arrival_times == min_times[register_indices]
        )
        signatures[register_indices[earliest_draws, earliest_shingles]] = seeds[
            earliest_shingles
        ]
        active = np.flatnonzero(
            arrival_times[-1]
            < min_times.reshape(-1, num_registers).max(axis=1)[text_indices]
        )
        seeds = seeds[active]
        text_indices = text_indices[active]
        rates = rates[active]
        last_times = arrival_times[-1][active]
    return signatures.reshape(-1, num_registers)


def compute_band_keys(
    shingles: RaggedArray, num_bands: int, registers_per_band: int
) -> RaggedArray:
    """Hash each band of each text's signature into an LSH key. Texts without shingles get no keys."""
    signatures = compute_signatures(shingles, num_bands * registers_per_band).reshape(
        -1, num_bands, registers_per_band
    )
    keys = np.broadcast_to(np.arange(num_bands, dtype=np.uint64), signatures.shape[:2])
    for register in range(registers_per_band):
        keys = _splitmix64(keys + signatures[:, :, register])
    has_shingles = shingles.lengths > 0
    return RaggedArray(
        keys[has_shingles].ravel().view(np.int64),
        lengths_to_offsets(has_shingles * num_bands),
    )


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute exact probability Jaccard similarity: the sum over shared shingles i of 1 / sum_j max(x_j/x_i, y_j/y_i)."""
    x = compute_shingle_weights(left)
    y = compute_shingle_weights(right)
    _, left_indices, right_indices = np.intersect1d(
        left["hash"], right["hash"], True, return_indices=True
    )
    # After sorting by x/y, the maximum is the y ratio for j <= i and the x ratio for j > i.
    order = np.argsort(x[left_indices] / y[right_indices])
    shared_x = x[left_indices[order]]
    shared_y = y[right_indices[order]]
    x_suffix_sums = x.sum() - shared_x.cumsum()
    y_prefix_sums = y.sum() - shared_y.sum() + shared_y.cumsum()
    return float(np.sum(1 / (x_suffix_sums / shared_x + y_prefix_sums / shared_y)))


def similarity_upper_bounds(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return a matrix of similarity upper bounds for all (left, right) text pairs, exact if no shingle repeats.

    If shared shingles make up fractions a and b of the two texts' weights, similarity is at most 1 / (1/a + 1/b - 1).
    """
    a = _overlap_weight_fractions(left, right)
    b = _overlap_weight_fractions(right, left).T
    return a * b / np.maximum(a + b - a * b, np.finfo(a.dtype).tiny)


def _overlap_weight_fractions(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return, for each (left, right) text pair, the fraction of the left text's weight that is in shared shingles."""
    hashes, columns = np.unique(
        np.concatenate([left.values["hash"], right.values["hash"]]), return_inverse=True
    )

    def group_by_column(entry_columns: np.ndarray) -> RaggedArray:
        return RaggedArray(
            np.argsort(entry_columns),
            lengths_to_offsets(np.bincount(entry_columns, minlength=len(hashes))),
        )

    left_postings, right_postings = map(
        group_by_column, np.split(columns, [len(left.values)])
    )
    left_texts = left.owners()
    right_texts = right.owners()
    weights = compute_shingle_weights(left.values)
    weight_fractions = weights / np.bincount(left_texts, weights)[left_texts]
    pair_counts = left_postings.lengths * right_postings.lengths
    overlaps = np.zeros((left.size, right.size))
    is_dense = pair_counts * _DENSE_SPEEDUP >= overlaps.size
    dense_columns = np.flatnonzero(is_dense)
    for batch in np.array_split(
        dense_columns, len(dense_columns) * max(overlaps.shape) // _BATCH_SIZE + 1
    ):
        left_weights = np.zeros((left.size, len(batch)))
        right_indicators = np.zeros((len(batch), right.size))
        left_entries = left_postings.take(batch)
        right_entries = right_postings.take(batch)
        left_weights[left_texts[left_entries.values], left_entries.owners()] = (
            weight_fractions[left_entries.values]
        )
        right_indicators[right_entries.owners(), right_texts[right_entries.values]] = 1
        overlaps += left_weights @ right_indicators
    sparse_entries = left_postings.take(
        np.flatnonzero(~is_dense & (pair_counts > 0))
    ).values
    for batch in batch_slices(
        right_postings.lengths[columns[sparse_entries]], _BATCH_SIZE
    ):
        right_entries = right_postings.take(columns[sparse_entries[batch]])
        left_entries = sparse_entries[batch][right_entries.owners()]
        np.add.at(
            overlaps.ravel(),
            left_texts[left_entries] * right.size + right_texts[right_entries.values],
            weight_fractions[left_entries],
        )
    return overlaps


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output mixing function."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
