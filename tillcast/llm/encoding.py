"""Encode full texts as token ids using the `tokenizers` library."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillcast.llm.arrays import RaggedArray, lengths_to_offsets, batch_slices

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_DTYPE = np.dtype("<u4")
# Every chunk scans the whole piece cache, so use larger chunks than usual to amortize the cost.
ENCODING_CHUNK_BYTES = 4 << 20

_MAX_REMEMBERED_BYTES = 16 << 20
_BYTES_PER_TOKENIZER_CALL = 8 << 10

# Tokenizer steps that give the same result on a text as on its pieces. Both pre-tokenizers split at every piece end.
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SAFE_PRE_TOKENIZERS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]

# Split between two bytes if the first byte's end flags share a bit with the second byte's start flags: before whitespace
# that follows a visible character, and before punctuation that follows an ASCII letter or digit.
_PIECE_END_FLAGS = bytes(
    3 if chr(byte) in string.ascii_letters + string.digits else byte > 0x20
    for byte in range(256)
)
_PIECE_START_FLAGS = bytes(
    2 if chr(byte) in ".,;:!?" else chr(byte) in " \n" for byte in range(256)
)
# Second-to-last UTF-8 byte of each non-ASCII whitespace character. A piece must not end after such a character.
_MULTIBYTE_SPACE_MASK = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized to the executors, so they don't need access to the tokenizer file.

    Attributes:
        definition: The tokenizer's JSON definition. Special tokens are never added; truncation and padding are off.
        end_id: Optional token id appended to every text.
    """

    definition: str = field(repr=False)
    end_id: int | None = None

    @classmethod
    def from_file(
        cls, filename: str, directory: str | None = None, end_id: int | None = None
    ) -> Encoder:
        """Load a tokenizer file from `directory`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        ids = _get_caching_tokenizer(self.definition).encode(texts)
        if self.end_id is None:
            return ids
        return RaggedArray(
            np.insert(ids.values, ids.offsets[1:], self.end_id),
            ids.offsets + np.arange(ids.size + 1),
        )


class CachingTokenizer:
    """Tokenizer wrapper that returns the same ids several times faster by caching them per distinct piece of text.

    Texts are split at the tokenizer's own word boundaries. If `piecewise` is false, meaning that splitting is not known
    to be safe, texts are encoded whole without caching.
    """

    def __init__(
        self, encode_fn: Callable[[pa.Array], RaggedArray], piecewise: bool
    ) -> None:
        self._ask_library = encode_fn
        self._piecewise = piecewise
        self._pieces = pa.array([], pa.large_binary())
        self._ids = RaggedArray(np.empty(0, ID_DTYPE), lengths_to_offsets([]))

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._piecewise:
            return self._ask_library(texts)
        pieces, piece_offsets = pre_tokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices.to_numpy())
        if self._pieces.nbytes > _MAX_REMEMBERED_BYTES + self._ids.offsets.nbytes:
            self._forget_later_half()
        return RaggedArray(ids.values, ids.offsets[piece_offsets])

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, then return the cache index of each piece."""
        input_indices = pc.index_in(self._pieces, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        new_pieces = pieces.take(miss_indices)
        cached_ids = self._ids
        new_ids = self._ask_library(new_pieces)
        offsets = np.concatenate(
            [cached_ids.offsets, cached_ids.offsets[-1] + new_ids.offsets[1:]]
        )
        ids = RaggedArray(np.concatenate([cached_ids.values, new_ids.values]), offsets)
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return cache_indices

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be cached first."""
        num_kept = len(self._pieces) // 2
        values, offsets = self._ids
        self._pieces, self._ids = self._pieces[:num_kept], RaggedArray(
            values[: offsets[num_kept]], offsets[: num_kept + 1]
        )


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_ids(tokenizer: Tokenizer, texts: pa.Array) -> RaggedArray:
    """Return the token ids of each text by calling the tokenizer directly, without caching."""
    texts = texts.cast(pa.large_string())
    values = [np.empty(0, ID_DTYPE)]
    lengths = []
    for batch_slice in batch_slices(
        pc.binary_length(texts).to_numpy(), _BYTES_PER_TOKENIZER_CALL
    ):
        encodings = tokenizer.encode_batch_fast(
            texts[batch_slice].to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        values.append(np.fromiter(chain.from_iterable(ids), ID_DTYPE))
        lengths.extend(map(len, ids))
    return RaggedArray(np.concatenate(values), lengths_to_offsets(lengths))


@lru_cache(maxsize=1)
def _get_caching_tokenizer(definition: str) -> CachingTokenizer:
    """Return this Python worker's caching tokenizer, which is reused across tasks."""
    return CachingTokenizer(
        partial(library_ids, load_tokenizer(definition)),
        supports_piecewise_encoding(json.loads(definition)),
    )


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, returning a flat array of pieces and each text's offsets into it."""
    content, text_offsets = RaggedArray.from_binary(texts)
    raw = content.tobytes()
    end_flags, start_flags = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (_PIECE_END_FLAGS, _PIECE_START_FLAGS)
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (end_flags[:-1] & start_flags[1:]) != 0
    after_multibyte = np.flatnonzero(is_boundary[1:] & (content > 0x7F)) + 1
    is_boundary[after_multibyte] = ~_MULTIBYTE_SPACE_MASK[content[after_multibyte - 2]]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(content, boundaries).to_binary(), np.searchsorted(
        boundaries, text_offsets
    )


def supports_piecewise_encoding(definition: dict) -> bool:
    """Return whether encoding a text piece by piece is guaranteed to give the same ids as encoding it whole."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    def matches_any(step: dict, allowlist: list[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in allowlist)

    first_step, *other_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    added_tokens = definition.get("added_tokens", [])
    return (
        matches_any(first_step, _SAFE_PRE_TOKENIZERS)
        and all(
            matches_any(step, _SAFE_NORMALIZERS)
            for step in get_steps("normalizer", "normalizers") + other_steps
        )
        and not definition["model"].get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        and len(
            pre_tokenize(
                pa.array([token["content"] for token in added_tokens], pa.string())
            )[0]
        )
        == len(added_tokens)
    )
