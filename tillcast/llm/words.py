"""Split texts into words for matching: runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillcast.llm.arrays import RaggedArray

# Translation table that lower-cases word bytes and maps delimiter bytes to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as indices into a vocabulary of UTF-8 values."""

    vocabulary: pa.Array
    codes: RaggedArray


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split each text into words and dictionary-encode them."""
    text_bytes, text_offsets = RaggedArray.from_binary(texts)
    case_folded = np.frombuffer(
        text_bytes.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    is_word_byte = case_folded != 0
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[text_offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = case_folded[is_word_byte]
    words = (
        RaggedArray(
            word_bytes,
            np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
        )
        .to_binary()
        .dictionary_encode()
    )
    return Words(
        words.dictionary,
        RaggedArray(
            words.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        ),
    )
