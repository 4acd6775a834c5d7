"""Store a tokenized corpus on disk with per-shard Re-Pair grammar compression and random access by token offset.

A store is a directory containing two Parquet tables:

- `shards`: one row per shard with its grammar (`first_rule`, `rules`, `rule_lengths`, `sequence`) and its document ids
  and lengths. Binary columns hold little-endian integers: `symbol_bytes` bytes per symbol and 4 bytes per length.
  Symbols are dictionary-encoded to reduce their width; `alphabet` is an MSB-first bitmap of the symbols in use.
- `manifest`: one row per shard with the global offset of its first token. This table is written last.

Null and empty texts encode to just the end-of-text token, and long texts are not truncated. Null document ids sort
first. Rows that share an id are all stored, including exact duplicates. Other columns are ignored. Empty input
produces an empty store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray, lengths_to_offsets
from tillcast.llm.corpus import Columns, map_batches, map_chunks, select_hashed_texts
from tillcast.llm.encoding import ENCODING_CHUNK_BYTES, ID_DTYPE, Encoder
from tillcast.llm.grammar import Grammar, compress, symbol_dtype
from tillcast.llm.ranking import with_prefix_sums
from tillcast.llm.workspace import write_table
from tillcast.session import prepare_lookup

_SHARD_SCHEMA = """chunk long, n_tokens long, doc_ids array<long>, doc_lengths array<long>,
    first_rule long, symbol_bytes int, rules binary, rule_lengths binary, sequence binary, alphabet binary"""
_MANIFEST_SCHEMA = "chunk long, start long, end long"


class TokenStore:
    """A sharded on-disk store for the token ids of a corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")
        self._manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        encoder: Encoder,
        folder: str,
        shard_bytes: int = ENCODING_CHUNK_BYTES,
    ) -> TokenStore:
        """Encode all documents into a new store, in ascending order of `doc_id`.

        Null ids sort first, and ties are broken by text hash. An empty or null text encodes to just the end-of-text
        token. A shard holds whole documents totalling at most `shard_bytes` of text, or a single larger document.
        """

        def encode_shard(chunk: pa.RecordBatch) -> Columns:
            token_ids = encoder.encode(chunk["text"])
            return {
                "n_tokens": [len(token_ids.values)],
                "doc_ids": [chunk["doc_id"].to_pylist()],
                "doc_lengths": [token_ids.lengths],
                **_serialize_grammar(compress(token_ids.values)),
            }

        sorted_docs = (
            select_hashed_texts(documents)
            .repartitionByRange("doc_id", "text_hash")
            .sortWithinPartitions("doc_id", "text_hash")
        )
        shards = write_table(
            map_chunks(sorted_docs, encode_shard, _SHARD_SCHEMA, shard_bytes),
            f"{folder}/shards",
        )
        shard_sizes = shards.select("chunk", "n_tokens")
        chunk_id = F.col("chunk")
        shard_offsets = with_prefix_sums(
            shard_sizes,
            F.shiftright(chunk_id, 32),
            chunk_id,
            {"start": F.col("n_tokens")},
        )
        write_table(
            shard_offsets.selectExpr("chunk", "start", "start + n_tokens AS end"),
            f"{folder}/manifest",
        )
        return cls(documents.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian 32-bit) per document."""

        def decode_documents(shard: dict, grammar: Grammar) -> Columns:
            token_ids = RaggedArray(
                grammar.expand(0, shard["n_tokens"]),
                lengths_to_offsets(shard["doc_lengths"]),
            )
            starts = shard["start"] + token_ids.offsets[:-1]
            return {
                "doc_id": shard["doc_ids"],
                "start": starts,
                "n_tokens": token_ids.lengths,
                "ids": token_ids.to_binary(),
            }

        return self._decode(
            self._shards,
            self._manifest,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the token ids in the range [`start`, `end`), as one (`start`, `ids`) row per overlapping shard."""

        def decode_range(shard: dict, grammar: Grammar) -> Columns:
            token_ids = grammar.expand(start - shard["start"], end - shard["start"])
            return {"start": [max(start, shard["start"])], "ids": [token_ids.tobytes()]}

        overlapping = self._manifest.filter(
            f"start < {end:d} AND end > {start:d} AND start < end AND {start < end}"
        )
        # Chunk ids increase with token offset, so Parquet min/max statistics prune all other shards.
        shards = self._shards.filter(
            F.col("chunk").between(
                *overlapping.agg(F.min("chunk"), F.max("chunk")).first()
            )
        )
        return self._decode(shards, overlapping, decode_range, "start long, ids binary")

    @staticmethod
    def _decode(
        shards: DataFrame,
        manifest: DataFrame,
        decode_shard: Callable[[dict, Grammar], Columns],
        schema: str,
    ) -> DataFrame:
        def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            for row_index in range(batch.num_rows):
                (shard,) = batch.slice(row_index, 1).to_pylist()
                yield decode_shard(shard, _deserialize_grammar(shard))

        return map_batches(
            shards.join(prepare_lookup(manifest), "chunk"), decode_batch, schema
        )


def _serialize_grammar(grammar: Grammar) -> Columns:
    used_mask = np.zeros(grammar.first_rule + len(grammar.rules), bool)
    used_mask[grammar.rules] = used_mask[grammar.sequence] = True
    codes = (np.cumsum(used_mask) - 1).astype(symbol_dtype(np.count_nonzero(used_mask)))
    return {
        "first_rule": [grammar.first_rule],
        "symbol_bytes": [codes.itemsize],
        "rules": [codes[grammar.rules].tobytes()],
        "rule_lengths": [grammar.rule_lengths.tobytes()],
        "sequence": [codes[grammar.sequence].tobytes()],
        "alphabet": [np.packbits(used_mask).tobytes()],
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    def decode_symbols(column: str) -> np.ndarray:
        codes = np.frombuffer(shard[column], f"<u{shard['symbol_bytes']}")
        # A store without an alphabet holds raw symbols rather than dictionary codes.
        if shard["alphabet"] is None:
            return codes
        return np.flatnonzero(
            np.unpackbits(np.frombuffer(shard["alphabet"], np.uint8))
        ).take(codes)

    return Grammar(
        first_rule=shard["first_rule"],
        rules=decode_symbols("rules").reshape(-1, 2),
        rule_lengths=np.frombuffer(shard["rule_lengths"], ID_DTYPE),
        sequence=decode_symbols("sequence"),
    )
