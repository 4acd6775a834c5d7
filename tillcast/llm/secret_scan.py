"""Regex-based credential detection and redaction, using a trigram index to limit the scan to candidate documents.

Each rule's regex is compiled to a Boolean query over trigrams. The index returns candidates for that query, and the
regex runs only on those. A rule with no required trigrams runs on every document, so the result always matches a full
scan. If such a rule has a prefilter (`screen`), the full scan stays in the JVM, and only texts that pass the prefilter
or are index candidates are sent to Python for span extraction.

Null and empty texts have no spans; long texts are indexed and searched in full. Every row gets its own result, even
with a null or duplicate id. Other columns do not affect the result. Empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray
from tillcast.llm.corpus import CHUNK_BYTES, Columns, make_arrow_udf, clean_text_column
from tillcast.llm.postings import InvertedIndex, Postings, Segment, build_posting_lists
from tillcast.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tillcast.llm.workspace import workspace
from tillcast.session import prepare_lookup, materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports leftmost non-overlapping matches whose `group` is at least `min_length` long.

    `pattern` is a Python regex. If it has no required trigrams, `screen` can supply a prefilter: a Java regex that must
    match every text that `pattern` matches. The two dialects differ, so it is never derived from the pattern.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    screen: str | None = None

    def may_match(self, text: Column) -> Column:
        """Return whether the text passes the prefilter; always true if the rule has none."""
        return F.lit(True) if self.screen is None else text.rlike(self.screen)

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        """Yield the kind, start and end of each full match."""
        for match in re.finditer(self.pattern, text):
            if len(match[self.group] or "") >= self.min_length:
                yield self.kind, *match.span()


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}", screen=r"[0-9a-f]{32}"),
)
# The base rules plus the published formats of some common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?a)(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?ai)\bauthorization: *bearer +[\w.~+/-]{16,}=*"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)

_FINDINGS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long>>, redacted string"
)


def build_trigram_index(
    documents: DataFrame, index_dir: str, segment_bytes: int = CHUNK_BYTES
) -> InvertedIndex:
    """Write an inverted index from trigrams to documents. It is independent of the rules, so it can be reused."""
    return InvertedIndex.build(
        documents, index_dir, _build_trigram_postings, segment_bytes
    )


def find_candidates(index: InvertedIndex, rules: Sequence[Rule]) -> DataFrame:
    """Return, per `doc_id` and `text_hash`, the indices of the `rules` whose trigram query matches the text."""
    queries = {
        rule_id: query
        for rule_id, query in enumerate(map(_rule_to_query, rules))
        if query != MATCH_ALL
    }
    trigrams = pa.array(
        sorted(set().union(*(query.trigrams() for query in queries.values()))),
        pa.binary(),
    )
    hits = index.search(
        trigrams,
        partial(_match_queries, queries),
        "doc_id long, text_hash long, rule int",
    )
    return hits.groupBy("doc_id", "text_hash").agg(F.collect_set("rule").alias("rules"))


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, secret `spans` and redacted `text`.

    A span has `kind`, `start` and `end` (exclusive), with offsets in code points. Spans are sorted by start and then by
    rule, and may overlap across rules. Each span, or group of overlapping spans, is replaced with one "[REDACTED]". A
    null text has no spans and stays null.

    Args:
        index: A trigram index that covers these documents. If omitted, a temporary one is built and then deleted.
    """
    scanned = _scan_documents(documents, rules, index)
    text = F.coalesce("findings.redacted", "document.text")
    return scanned.select(
        F.col("document.doc_id").cast("long").alias("doc_id"),
        "findings.spans",
        text.alias("text"),
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: InvertedIndex | None = None,
) -> DataFrame:
    """Redact `text` as in `find_secrets`, keeping all rows and columns. Update `n_chars`, if any, on redacted rows."""
    document = F.col("document")
    redacted = F.col("findings.redacted")
    document = document.withField("text", F.coalesce(redacted, document["text"]))
    if "n_chars" in documents.columns:
        n_chars = F.length(redacted).cast(documents.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(n_chars, document["n_chars"])
        )
    return (
        _scan_documents(documents, rules, index)
        .select(document.alias("document"))
        .select("document.*")
    )


def _scan_documents(
    documents: DataFrame, rules: Sequence[Rule], index: InvertedIndex | None
) -> DataFrame:
    """Return each input row as a `document` struct alongside its `findings`."""
    with workspace(documents.sparkSession, "secrets") as scratch:
        candidates = materialize(
            find_candidates(
                index or build_trigram_index(documents, scratch.path("index")), rules
            )
        )
    df = documents.select(
        F.struct("*").alias("document"), clean_text_column(documents).alias("text")
    )
    joined = df.join(
        prepare_lookup(candidates),
        F.expr("document.doc_id <=> doc_id AND xxhash64(text) = text_hash"),
        "left",
    )
    unindexed_rule_ids = [
        rule_id
        for rule_id, rule in enumerate(rules)
        if _rule_to_query(rule) == MATCH_ALL
    ]
    needs_scan = reduce(
        or_,
        (rules[i].may_match(F.col("text")) for i in unindexed_rule_ids),
        F.isnotnull("rules"),
    )

    def scan_text(text: str | None, candidate_rule_ids: list[int] | None) -> tuple:
        if text is None:
            return [], None
        matches = (
            span
            for i in sorted(unindexed_rule_ids + (candidate_rule_ids or []))
            for span in rules[i].spans(text)
        )
        spans = sorted(matches, key=lambda span: span[1])
        return spans, _redact(text, spans) if spans else None

    scan_udf = make_arrow_udf(documents.sparkSession, scan_text, _FINDINGS_SCHEMA)
    return joined.select(
        "document",
        scan_udf(F.when(needs_scan, F.col("text")), "rules").alias("findings"),
    )


def _rule_to_query(rule: Rule) -> Query:
    return build_trigram_query(re.compile(rule.pattern))


def _build_trigram_postings(texts: pa.Array) -> Postings:
    """Build trigram postings. A trigram spanning two texts is assigned to the first, which can only add candidates."""
    content = RaggedArray.from_binary(texts)
    lowercased = content.values.tobytes().lower() + bytes(4)
    codes = np.ndarray(len(content.values), ">u4", lowercased, strides=1) >> 8
    trigrams, posting_lists = build_posting_lists(codes, content.owners())
    terms = trigrams.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 1:]
    return Postings(
        RaggedArray(terms.ravel(), np.arange(len(terms) + 1) * 3).to_binary(),
        posting_lists,
        content.lengths,
    )


def _match_queries(queries: dict[int, Query], segment: Segment) -> Columns:
    terms, posting_lists, _ = segment.postings
    postings = {
        trigram: posting_lists.at(i) for i, trigram in enumerate(terms.to_pylist())
    }
    hits = [query.evaluate(postings) for query in queries.values()]
    ordinals = np.concatenate([np.empty(0, np.int64), *hits])
    return {
        "doc_id": segment.doc_ids.take(ordinals),
        "text_hash": segment.text_hashes.take(ordinals),
        "rule": [rule for rule, rule_hits in zip(queries, hits) for _ in rule_hits],
    }


def _redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], "[REDACTED]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
