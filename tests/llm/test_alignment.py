"""Test token alignment against a byte-level reference that encodes whole texts with the tokenizer libraries."""

import itertools
import os
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tillcast.llm.alignment import Alignment
from tillcast.llm.arrays import RaggedArray, lengths_to_offsets
from tillcast.llm.queries import ALIGNED_TOKENIZERS
from tillcast.llm.sparse import IncidenceMatrix
from tillcast.llm.vocabularies import Vocabulary

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,!'é😀中\u00a0\u2003\x00",
    "  ",
    "the",
    "'s",
    "12",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "ﬁ",
    "\r\n",
]


@cache
def libraries():
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS
    )
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def plain_alignment(text):
    """Return the token ids for A and B, the byte overlap per position pair, and the token positions in each group."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    pieces = map(b_tokenizer.id_to_piece, b_ids)
    b_bytes = [
        (
            bytes.fromhex(p[3:5])
            if b_tokenizer.is_byte(b_id)
            else p.replace("▁", " ").encode()
        )
        for b_id, p in zip(b_ids, pieces)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return [], [], {}, []
    byte_to_token = (
        [pos for pos, token in enumerate(tokens) for _ in token]
        for tokens in (a_encoding.tokens, b_bytes)
    )
    links = Counter(zip(*byte_to_token, strict=True))
    groups = []
    for i, j in links:
        if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
            groups.append(({}, {}))
        groups[-1][0][i] = groups[-1][1][j] = None
    return a_encoding.ids, b_ids, links, groups


def reference_summaries(rows):
    def get_id_pairs(text):
        a_ids, b_ids, links, _ = plain_alignment(text)
        return [(a_ids[i], b_ids[j]) for i, j in links]

    counts = Counter(pair for _, text in rows for pair in set(get_id_pairs(text)))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, text in rows:
        (a_ids, b_ids, links, groups), pairs = plain_alignment(text), get_id_pairs(text)
        sizes = (
            len(a_ids),
            len(b_ids),
            len(groups),
            len(links),
            sum(len(left) * len(right) for left, right in groups),
        )
        frequency_stats = sum(
            counts[pair] == max_counts[pair[0]] for pair in pairs
        ), sum(map(counts.get, pairs))
        serialized_groups = (
            "|".join(
                ",".join(str(ids[pos]) for pos in positions)
                for ids, positions in zip((a_ids, b_ids), group)
            )
            for group in groups
        )
        yield doc_id, *sizes, *frequency_stats, ";".join(serialized_groups)


def build_alignment(spark, rows):
    return Alignment(
        documents(spark, rows), *map(Vocabulary.from_file, ALIGNED_TOKENIZERS)
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    edge_case_texts = (
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(300)
    )
    return list(
        enumerate(
            [
                *edge_case_texts,
                "a ▁ b",
                " ",
                *(generate_prose(n, 30) for n in range(20)),
            ]
        )
    )


@pytest.mark.parametrize("max_work", [1, 40, 10_000])
def test_sparse_product_matches_dense_for_any_block_size(max_work):
    def to_sparse(matrix):
        return IncidenceMatrix(
            RaggedArray(np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1))),
            matrix.shape[1],
        )

    left, right = (
        (np.random.default_rng(size).random((size, 30)) < 0.1).astype(int)
        for size in (25, 40)
    )
    actual = np.zeros((25, 40), int)
    for block in to_sparse(left).product(to_sparse(right).transposed(), max_work):
        actual[block.rows, block.columns] += block.values
    assert (actual == left @ right.T).all()
    assert (
        to_sparse(left).product_sums(to_sparse(right).transposed())
        == actual.sum(axis=1)
    ).all()


def test_summaries_match_reference_with_and_without_broadcast(spark, rows, monkeypatch):
    monkeypatch.setattr("tillcast.llm.alignment.ENCODING_CHUNK_BYTES", 20_000)
    alignment = build_alignment(spark, rows + EDGE_CASE_ROWS)
    expected = Counter(reference_summaries(rows + EDGE_CASE_ROWS))
    assert Counter(map(tuple, alignment.summaries().collect())) == expected
    monkeypatch.setattr("tillcast.llm.alignment.MAX_BROADCAST_PAIRS", 0)
    assert Counter(map(tuple, alignment.summaries().collect())) == expected


def test_links_pair_tokens_by_byte_overlap_or_group(spark, rows):
    alignment = build_alignment(spark, rows)
    expected_links = []
    expected_group_links = []
    for doc_id, text in rows:
        a_ids, b_ids, links, groups = plain_alignment(text)
        expected_links += [
            (doc_id, i, j, a_ids[i], b_ids[j], overlap)
            for (i, j), overlap in links.items()
        ]
        expected_group_links += [
            (doc_id, i, j, a_ids[i], b_ids[j])
            for group in groups
            for i, j in itertools.product(*group)
        ]
    assert sorted(map(tuple, alignment.links().collect())) == sorted(expected_links)
    assert sorted(map(tuple, alignment.group_links().collect())) == sorted(
        expected_group_links
    )


def test_summaries_are_zero_for_corpus_without_tokens(spark, monkeypatch):
    monkeypatch.setattr("tillcast.llm.alignment.MAX_BROADCAST_PAIRS", -1)
    actual = (
        build_alignment(spark, [(1, None), (2, ""), (3, "▁")]).summaries().collect()
    )
    assert sorted(map(tuple, actual)) == [
        (doc_id, *[0] * 7, "") for doc_id in (1, 2, 3)
    ]
