"""Test that piecewise encoding produces the same token ids as encoding whole texts with the tokenizer."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, generate_prose
from tillcast.llm.encoding import Encoder
from tillcast.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER

SPACES = " \n\t\r\x1f\x85\xa0\u1680\u2003\u2028\u205f\u3000"
FRAGMENTS = [*SPACES, *"aZ9.,!?:'s\x7féßΣİ\u0301😀—", "  ", "'re", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8
)


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids = encoder.encode(pa.array(["left out", *texts], pa.string())[1:])
    assert [ids.at(i).tolist() for i in range(ids.size)] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [STORAGE_TOKENIZER, PACKING_TOKENIZER])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    encoder = Encoder.from_file(name)
    tokenizer = Tokenizer.from_str(encoder.definition)

    @given(TEXTS)
    @settings(max_examples=400, deadline=None, database=None)
    def check(texts):
        assert_matches_tokenizer(encoder, tokenizer, texts)

    check()
    assert_matches_tokenizer(
        encoder, tokenizer, [text or "" for _, text in EDGE_CASE_ROWS]
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("tillcast.llm.encoding._MAX_REMEMBERED_BYTES", 100)
    encoder = Encoder.from_file(STORAGE_TOKENIZER)
    tokenizer = Tokenizer.from_str(encoder.definition)
    for seed in range(6):
        assert_matches_tokenizer(
            encoder, tokenizer, [generate_prose(seed, 200), generate_prose(0, 50)]
        )


def test_incompatible_tokenizer_falls_back_to_whole_text_encoding():
    definition = json.loads(Encoder.from_file(STORAGE_TOKENIZER).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    assert_matches_tokenizer(
        encoder, Tokenizer.from_str(encoder.definition), ["one, two.\nthree", ""]
    )
