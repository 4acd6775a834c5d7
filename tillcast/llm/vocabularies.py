"""A common interface to Hugging Face and SentencePiece tokenizers for encoding text and looking up token bytes."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tillcast.llm.arrays import RaggedArray, lengths_to_offsets
from tillcast.llm.encoding import (
    ID_DTYPE,
    CachingTokenizer,
    pre_tokenize,
    library_ids,
    load_tokenizer,
    supports_piecewise_encoding,
)

# SentencePiece's whitespace marker.
_SPACE_MARKER = "▁"
# A byte-level vocabulary maps these bytes to identical code points, and the rest to code points from U+0100 upward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Concatenated protobuf messages are merged. This sets normalizer_spec (field 3).add_dummy_prefix (field 3) to false.
_NO_DUMMY_PREFIX_PROTO = bytes([3 << 3 | 2, 2, 3 << 3, 0])
# A model that preserves this string neither normalizes characters nor collapses whitespace.
_NORMALISATION_PROBE = "ﬁ ①  Å\t\u00a0\x01 "


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level `tokenizers` tokenizer or SentencePiece model that can be serialized to executors.

    Both encode the text with a leading space. No special tokens are added, and special-token strings in the input are
    treated as ordinary text.
    """

    definition: bytes = field(repr=False)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load a `.json` or `.model` file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def encode(self, prefixed_texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Texts must already include the leading space."""
        return _build_piece_cache(self.definition).encode(prefixed_texts)

    @property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return _load_token_bytes(self.definition)

    @property
    def sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by token id."""
        return pc.binary_length(self.spellings).to_numpy()


@lru_cache(maxsize=2)
def _load_token_bytes(definition: bytes) -> pa.Array:
    if _is_json(definition):
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(non_printable)
        }
        id_to_token = {
            token_id: token
            for token, token_id in json.loads(definition)["model"]["vocab"].items()
        }
        if not all(char_to_byte.keys() >= set(token) for token in id_to_token.values()):
            raise ValueError("the tokenizer's vocabulary isn't byte-level")
        token_bytes = [
            bytes(map(char_to_byte.get, id_to_token.get(token_id, "")))
            for token_id in range(max(id_to_token) + 1)
        ]
    else:
        model = SentencePieceProcessor(model_proto=definition)
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(model.id_to_piece(list(range(len(model)))))
        ]
    return pa.array(token_bytes, pa.large_binary())


@lru_cache(maxsize=2)
def _build_piece_cache(definition: bytes) -> CachingTokenizer:
    if _is_json(definition):
        tokenizer = load_tokenizer(definition.decode())
        tokenizer.encode_special_tokens = True
        return CachingTokenizer(
            partial(library_ids, tokenizer),
            supports_piecewise_encoding(json.loads(definition)),
        )
    model = SentencePieceProcessor(model_proto=definition + _NO_DUMMY_PREFIX_PROTO)
    # A token can span a pre-tokenization boundary only if some vocabulary entry contains such a boundary.
    tokens = _load_token_bytes(definition)
    preserves_text = model.normalize(
        _NORMALISATION_PROBE
    ) == _NORMALISATION_PROBE.replace(" ", _SPACE_MARKER)
    return CachingTokenizer(
        partial(_encode_texts, model),
        preserves_text and len(pre_tokenize(tokens)[0]) == len(tokens),
    )


def _encode_texts(model: SentencePieceProcessor, texts: pa.Array) -> RaggedArray:
    token_ids = model.encode(texts.cast(pa.large_string()).to_pylist(), num_threads=1)
    return RaggedArray(
        np.fromiter(chain.from_iterable(token_ids), ID_DTYPE),
        lengths_to_offsets([*map(len, token_ids)]),
    )


def _is_json(definition: bytes) -> bool:
    return definition.startswith(b"{")
