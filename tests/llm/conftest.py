"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tillcast.llm.encoding import Encoder
from tillcast.llm.queries import STORAGE_TOKENIZER


@pytest.fixture
def odd(spark):
    return documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def encoder():
    return Encoder.from_file(STORAGE_TOKENIZER, end_id=0)


@pytest.fixture(scope="session")
def plain_ids(encoder):
    """Return a reference function that encodes a text directly with `tokenizers` and appends the EOS id."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
