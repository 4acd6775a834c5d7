"""Test lossless round trips and random access for Re-Pair grammars and the token store."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.work import measured
from tillcast.llm.grammar import compress
from tillcast.llm.token_store import (
    TokenStore,
    _serialize_grammar,
    _deserialize_grammar,
)


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 2]), max_size=400),
    st.sampled_from([1, 30_000, 100_000]),
    st.data(),
)
@settings(max_examples=150, deadline=None, database=None)
def test_any_grammar_range_expands_to_original_ids(values, scale, data):
    ids = np.array(values, np.uint32) * scale
    grammar = compress(ids)
    start, stop = (data.draw(st.integers(-3, len(ids) + 3)) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert (
        grammar.expand(start, stop).tolist()
        == ids[max(start, 0) : max(stop, 0)].tolist()
    )


def test_nested_rules_have_correct_expanded_lengths():
    grammar = compress(np.tile(np.arange(1, 65, dtype=np.uint32), 1000))
    lengths = np.concatenate([np.ones(grammar.first_rule), grammar.rule_lengths])
    assert len(grammar.sequence) + 3 * len(grammar.rules) < 400
    assert (lengths[grammar.rules].sum(axis=1) == grammar.rule_lengths).all()
    assert lengths[grammar.sequence].sum() == 64_000


def test_compresses_repeated_sequence_among_unique_ids():
    ids = np.concatenate([np.arange(100, 40_000), np.tile(np.arange(64), 8)]).astype(
        np.uint32
    )
    grammar = compress(ids)
    assert len(grammar.sequence) < 39_900 + 24
    assert grammar.sequence.itemsize == 2
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


def test_symbol_dtype_widens_when_rule_ids_exceed_16_bits():
    ids = np.tile(np.arange(50_000, dtype=np.uint32), 6)
    grammar = compress(ids)
    assert len(grammar.sequence) < 100
    assert grammar.sequence.itemsize == grammar.rules.itemsize == 4
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize(("step", "symbol_bytes"), [(1, 4), (3, 2)])
def test_serialization_uses_smallest_sufficient_symbol_width(step, symbol_bytes):
    ids = np.tile(np.arange(0, 60_000, step, dtype=np.uint32), 6)
    shard = {
        name: value for name, (value,) in _serialize_grammar(compress(ids)).items()
    }
    assert shard["symbol_bytes"] == symbol_bytes
    assert np.array_equal(_deserialize_grammar(shard).expand(0, len(ids)), ids)


def test_replaces_most_frequent_overlapping_pair_first():
    separators = iter(range(10, 1000))
    phrases = [[1, 2, 3]] * 5 + [[2, 3]] * 20
    grammar = compress(
        np.array(
            [value for phrase in phrases for value in (*phrase, next(separators))],
            np.uint32,
        )
    )
    assert grammar.rules.tolist() == [[2, 3], [1, grammar.first_rule]]


@pytest.fixture(scope="module")
def rows():
    return [
        *EDGE_CASE_ROWS,
        *((100 - number, generate_prose(number % 7, 90)) for number in range(40)),
    ]


@pytest.fixture(scope="module")
def store(spark, rows, encoder, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("tokens"))
    TokenStore.write(documents(spark, rows), encoder, store_dir, shard_bytes=3000)
    return TokenStore(spark, store_dir)


def test_documents_round_trip_in_doc_id_order(store, rows, plain_ids):
    actual = store.documents().orderBy("start").collect()
    decoded = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual]
    assert sorted(decoded, key=str) == sorted(
        ((doc_id, plain_ids(text)) for doc_id, text in rows), key=str
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(ids) for _, ids in decoded])[:-1],
    ]
    assert all(4 * row.n_tokens == len(row.ids) for row in actual)


def test_reads_token_range_across_shards(store):
    corpus = b"".join(row.ids for row in store.documents().orderBy("start").collect())
    parts = store.tokens(333, 2500).orderBy("start").collect()
    assert len(parts) > 2 and parts[0].start == 333
    assert b"".join(part.ids for part in parts) == corpus[4 * 333 : 4 * 2500]
    assert store.tokens(5, 5).isEmpty()


def test_short_range_scans_only_matching_file(spark, encoder, out):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 4)
    try:
        store = TokenStore.write(
            documents(spark, [(n, generate_prose(n, 50)) for n in range(60)]),
            encoder,
            out,
            shard_bytes=1,
        )
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    tokens_df = store.tokens(3, 13)
    with measured(spark) as metrics:
        assert len(tokens_df.collect()[0].ids) == 40
    assert metrics.rows_read <= 4 + 4
