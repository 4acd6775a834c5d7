"""Document quality filtering based on count heuristics and the share of text that a line classifier labels as content.

A conditional random field (CRF) labels each line as content or boilerplate. It combines the features of a line with the
labels of its neighbours, so a short line inside prose is content while the same line inside a menu is not.

Words are split on ASCII whitespace and lines on line feeds. Blank lines are not labelled.

Null and empty texts have no words and fail the filter; long texts are not truncated. Results depend only on the text,
so duplicates get the same result regardless of their ids and other columns. Empty input produces empty output.
"""

from __future__ import annotations

import operator
import re
import string
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import (
    sample_labelled_documents,
    make_arrow_udf,
    select_hashed_texts,
    clean_text_column,
)
from tillcast.llm.crf import ChainCrf
from tillcast.session import prepare_lookup, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5
# Maximum number of labelled documents to derive line labels from.
MAX_LABELLED_ROWS = 5_000
# Labelled documents are split into chains of up to CHAIN_LINES lines; at most MAX_CHAINS are used for training.
MAX_CHAINS, CHAIN_LINES = 5_000, 16

# Initial weight of each line feature, in `_extract_features` order. Positive weights favour boilerplate.
_UNTRAINED_WEIGHTS = {
    "constant": -1.0,
    "log of words": -0.3,
    "symbols per word": 10.0,
    "exclamation marks per word": 3.0,
    "share of capitals": 3.0,
    "share of digits": 3.0,
    "share of words seen before in the line": 1.0,
    "share of words equal to the one before": 6.0,
    "ends like a sentence": -1.0,
    "starts in lower case": 0.5,
    "legal or navigation phrase": 5.0,
    "equals an earlier line": 2.0,
    "first line": 0.0,
    "last line": 0.0,
    "length against the longest line": 0.0,
}
UNTRAINED_MODEL = ChainCrf(tuple(_UNTRAINED_WEIGHTS.values()), (0.5, -0.5, -0.5, 0.5))

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_DIGITS = string.digits.encode()
# Typical footer, banner and menu phrases. Only checked in lines of at most _NOTICE_WORDS words.
_NOTICE = re.compile(
    rb"licen[sc]e|copyright|rights reserved|cookies|privacy policy|terms of|sign in|log in|subscribe"
)
_NOTICE_WORDS = 25

_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    content_share double, boilerplate array<boolean>"""


def assess_quality(
    documents: DataFrame,
    model: ChainCrf = UNTRAINED_MODEL,
    min_content_share: float = MIN_CONTENT_SHARE,
) -> DataFrame:
    """Compute quality metrics, line labels and a keep flag per document in one pass. Null and empty texts fail.

    - `n_words`, `word_chars` (code points in words), `n_symbols` (characters among `#*$%&|<>`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words covered by a 5-gram that occurs more than once in the text;
    - `base_failed`: fewer than 10 words, or more than 20 percent of them in repeated 5-grams;
    - `boilerplate`: the label of each line, and `content`, the text with boilerplate lines removed;
    - `content_share`: the fraction of `word_chars` in content lines;
    - `kept`: not `base_failed`, and `content_share` is at least `min_content_share`.
    """
    assess_udf = make_arrow_udf(
        documents.sparkSession,
        lambda text: _assess_text(text, model),
        _ASSESSMENT_SCHEMA,
    )
    df = (
        select_hashed_texts(documents)
        .withColumn("found", assess_udf("text"))
        .select("doc_id", "text", "found.*")
    )
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    content = F.filter(
        F.split("text", "\n"), lambda _, i: ~F.col("boilerplate")[i].eqNullSafe(True)
    )
    passed = ~failed & (F.col("content_share") >= min_content_share)
    return df.withColumns(
        {"base_failed": failed, "kept": passed, "content": F.array_join(content, "\n")}
    ).drop("text")


def weak_line_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    min_template_texts: int = 5,
) -> DataFrame:
    """Build examples for `fit_line_model` from at most `max_rows` documents rated in `labels` (`doc_id`, `quality`).

    Every line of a low-quality document is labelled boilerplate. In a high-quality document, lines shared by at least
    `min_template_texts` distinct sampled texts are boilerplate, provided they make up less than half of its text;
    otherwise the document is just a duplicate and its lines count as content.
    """
    sample = (
        sample_labelled_documents(documents, labels, "quality", max_rows)
        .groupBy("text")
        .agg(F.min("label").alias("good"))
    )
    lines = materialize(sample).select(
        F.xxhash64("text").alias("key"), "good", F.posexplode(F.split("text", "\n"))
    )
    lines = lines.withColumn("line", F.xxhash64("col"))
    templates = lines.groupBy("line").agg(
        (F.count_distinct("key") >= min_template_texts).alias("shared")
    )
    flagged = lines.join(
        prepare_lookup(materialize(templates.filter("shared"))), "line", "left"
    ).fillna(False, "shared")
    grouped = flagged.groupBy("key", "good").agg(
        F.array_sort(F.collect_list(F.struct("pos", "col", "shared"))).alias("lines"),
        F.expr("2 * sum(if(shared, length(col), 0)) < sum(length(col)) AS mostly_own"),
    )
    boilerplate = F.expr(
        "transform(lines.shared, shared -> NOT good OR (shared AND mostly_own)) AS boilerplate"
    )
    return grouped.select(F.array_join("lines.col", "\n").alias("text"), boilerplate)


def fit_line_model(examples: DataFrame, max_chains: int = MAX_CHAINS) -> ChainCrf:
    """Fit the CRF on rows of `text` and `boilerplate` (one boolean per line), skipping unlabelled lines.

    At most `max_chains` chains are used, sampled by hash. Returns the untrained model if there are no examples.
    """

    def build_chains(text: str, boilerplate: list[bool | None] | None) -> list[tuple]:
        line_indices, features = _extract_features(text.encode().split(b"\n"))
        labels = dict(enumerate(boilerplate or []))
        lines = [
            (row, labels[i])
            for i, row in zip(line_indices, features.tolist())
            if labels.get(i) is not None
        ]
        return [
            tuple(map(list, zip(*lines[i : i + CHAIN_LINES])))
            for i in range(0, len(lines), CHAIN_LINES)
        ]

    chain_schema = (
        "array<struct<features: array<array<double>>, labels: array<boolean>>>"
    )
    chains = make_arrow_udf(examples.sparkSession, build_chains, chain_schema)(
        clean_text_column(examples), "boilerplate"
    )
    chains_df = examples.select(chains.alias("chains")).select(F.inline("chains"))
    sample = (
        chains_df.orderBy(F.xxhash64("features", "labels")).limit(max_chains).collect()
    )
    return UNTRAINED_MODEL.fitted(
        [np.array(row.features) for row in sample], [row.labels for row in sample]
    )


def _assess_text(text: str, model: ChainCrf) -> tuple:
    encoded = text.encode()
    lines = encoded.split(b"\n")
    words = encoded.split()
    line_indices, features = _extract_features(lines)
    labels = dict(zip(line_indices, model.decode(features)))
    char_counts = {
        i: len(lines[i].translate(None, string.whitespace.encode()).decode())
        for i in line_indices
    }
    word_chars = sum(char_counts.values())
    return (
        len(words),
        word_chars,
        _count_chars(_SYMBOLS, encoded),
        len(line_indices) - len({lines[i] for i in line_indices}),
        _count_repeated_words(words),
        sum(count for i, count in char_counts.items() if not labels[i])
        / max(word_chars, 1),
        [labels.get(i) for i in range(len(lines))],
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    n_repeated = 0
    prev_end = 0
    if len(counts) < len(ngrams):
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                n_repeated += start + REPEAT_WINDOW - max(start, prev_end)
                prev_end = start + REPEAT_WINDOW
    return n_repeated


def _extract_features(lines: list[bytes]) -> tuple[list[int], np.ndarray]:
    """Return the indices of the non-blank lines and a feature matrix with one row for each."""
    line_indices = [i for i, line in enumerate(lines) if line.strip()]
    seen = set()
    features = np.zeros((len(line_indices), len(_UNTRAINED_WEIGHTS)))
    max_length = max(map(len, lines))
    for row, line_index in enumerate(line_indices):
        line = lines[line_index]
        context_features = (
            line in seen,
            row == 0,
            line_index == line_indices[-1],
            len(line) / max_length,
        )
        features[row] = _line_features(line.strip()) + context_features
        seen.add(line)
    return line_indices, features


def _line_features(line: bytes) -> tuple[float, ...]:
    words = line.split()
    return (
        1.0,
        np.log(len(words)),
        min(_count_chars(_SYMBOLS, line) / len(words), 1),
        min(line.count(b"!") / len(words), 1),
        _count_chars(_CAPITALS, line) / len(line),
        _count_chars(_DIGITS, line) / len(line),
        1 - len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        line[-1] in b".?!\"'",
        line[:1].islower(),
        len(words) <= _NOTICE_WORDS and _NOTICE.search(line.lower()) is not None,
    )


def _count_chars(characters: bytes, encoded: bytes) -> int:
    return len(encoded) - len(encoded.translate(None, characters))
