"""Score documents for toxicity by fuzzy matching against a lexicon learned from labelled data.

Scoring uses a noisy-OR model in which each distinct term is an independent cause of toxicity. A term's probability is
the product of the reliability of its hit class (the term's grade and match type), its context score (low for
quotations) and its plausibility (low for a fuzzy match that resembles an ordinary word). A window's score is the
probability that at least one cause, including the base rate, is active. A document takes the maximum score over
fixed-length sliding windows, so surrounding harmless text never dilutes abusive content.

In languages with inflection or compounding, individual forms of an insult are too rare to learn. The lexicon
therefore also includes stems, which pool evidence across word forms and match forms absent from the labelled data.

Null and empty texts get the base rate, and long texts are not truncated. Scores depend only on the text, so duplicate
texts get the same score regardless of their ids and other columns. Ties between windows go to the first, and a score
equal to the threshold counts as toxic. Empty input produces empty output.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm.abusive_terms import (
    MIN_STEM_LETTERS,
    PLAUSIBLE,
    TRUSTED_GRADE,
    WORD_PATTERN,
    Hit,
    Lexicon,
    Term,
    is_stem,
)
from tillcast.llm.corpus import (
    sample_labelled_documents,
    make_arrow_udf,
    select_hashed_texts,
    clean_text_column,
)
from tillcast.llm.levenshtein import STEM_MARK
from tillcast.llm.spelling import CharNgramModel
from tillcast.llm.workspace import workspace
from tillcast.session import prepare_lookup, materialize

THRESHOLD = 0.3
# Maximum number of labelled documents used to fit the model.
MAX_LABELLED_ROWS = 20_000

# Minimum number of independent uses in toxic documents for a term to reach grade 0, 1 and so on.
_GRADE_THRESHOLDS = (2, 3, 4, 6, 10)
# Minimum (grade, length) for a term or stem to match at edit distance 1 and 2, respectively.
_EDIT_THRESHOLDS = (2, 4), (4, 9)
# Size in characters of the sliding window used to score long texts.
_WINDOW_CHARS = 4_000
# Minimum fraction of the documents containing a term that must be toxic.
_MIN_PRECISION = 0.9
# Maximum length of a learned stem, and minimum number of its word forms that must occur in toxic documents.
_MAX_STEM_LETTERS, _MIN_STEM_FORMS = 8, 3
# A stem match is `_ALONE` if the text has no other form of that stem, and `_IN_COMPANY` otherwise.
# A word obfuscated with digits or symbols cannot be a different word, so it counts as `_EXACT`.
_MATCH_TYPES = _EXACT, _MISSPELLED, _ALONE, _IN_COMPANY = range(4)
# Prior reliability of each hit class: one row per grade, one column per match type.
_PRIOR_RELIABILITY = (
    *(0.1, 0.0, 0.0, 0.0),
    *(0.3, 0.0, 0.05, 0.1),
    *(0.6, 0.4, 0.1, 0.3),
    *(0.9, 0.6, 0.2, 0.6),
    *(0.95, 0.8, 0.4, 0.9),
)
_PRIOR_BASE_RATE, _PRIOR_WEIGHT = 0.01, 2.0
# Cross-validation folds. Each is evaluated with a lexicon trained on the others; the final lexicon uses all folds.
_NUM_FOLDS = 3

_LABEL_CONDITIONS = {"toxic": "label", "clean": "NOT label"}
_HITS_SCHEMA = "array<struct<term string, grade int, edits int, start long, end long, context double, plausibility double>>"
_EVIDENCE_SCHEMA = "array<struct<kind: int, force: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR model with a lexicon, a reliability per hit class and a base toxicity rate for texts without hits."""

    lexicon: Lexicon
    reliability: tuple[float, ...] = _PRIOR_RELIABILITY
    base_rate: float = _PRIOR_BASE_RATE

    @classmethod
    def from_words(
        cls, abusive: Iterable[str], ordinary: Iterable[str] = ()
    ) -> ToxicityModel:
        """Build a model from curated abusive words and stems ("scum-") and an allowlist of similar ordinary words."""
        terms = frozenset(
            _make_term(word.lower(), _GRADE_THRESHOLDS[-1]) for word in abusive
        )
        return cls(Lexicon(terms, frozenset(word.lower() for word in ordinary)))

    def assess(self, text: str) -> tuple[float, list[Hit]]:
        """Return the probability that the text is toxic, along with the hits from all windows."""
        hits = self.lexicon.hits(text)
        return self._chance(self._strongest(hits, text)), hits

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        return self.assess(text)[0]

    def evidence(self, text: str) -> list[tuple[int, float]]:
        """Return the hit class and strength of each distinct term in the highest-scoring window."""
        return self._strongest(self.lexicon.hits(text), text)

    def _strongest(self, hits: list[Hit], text: str) -> list[tuple[int, float]]:
        return max(
            (
                _extract_evidence(window, text)
                for window in _iter_hit_windows(hits, text)
            ),
            key=self._chance,
            default=[],
        )

    def _chance(self, evidence: list[tuple[int, float]]) -> float:
        clean_prob = 1 - self.base_rate
        for hit_class, strength in evidence:
            clean_prob *= 1 - self.reliability[hit_class] * strength
        return 1 - clean_prob


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and lexicon `hits` per document. Empty and null texts get the base rate."""
    assess_udf = make_arrow_udf(
        documents.sparkSession, model.assess, f"score double, hits {_HITS_SCHEMA}"
    )
    return (
        select_hashed_texts(documents)
        .select("doc_id", assess_udf("text").alias("found"))
        .select("doc_id", "found.*")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below the threshold."""
    score_udf = make_arrow_udf(documents.sparkSession, model.score, "double")
    return documents.filter(score_udf(clean_text_column(documents)) < threshold)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> ToxicityModel:
    """Fit a model on at most `max_rows` documents that have a label in `labels` (`doc_id`, `toxic`).

    Rare words can correlate with toxicity by chance, so reliabilities are estimated on held-out documents.
    Without toxic examples the lexicon is empty and no text reaches the threshold.
    """
    spark = documents.sparkSession
    with workspace(spark, "toxicity") as scratch:
        normalize_udf = make_arrow_udf(
            spark, lambda text: " ".join(WORD_PATTERN.findall(text)).lower(), "string"
        )
        sample = sample_labelled_documents(documents, labels, "toxic", max_rows)
        sample = sample.select(
            "doc_id",
            "label",
            "text",
            F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)).alias("fold"),
        )
        sample = scratch.store(
            sample.withColumn("words", normalize_udf("text")), "sample"
        )
        vocabulary = scratch.store(_count_documents_by_word(sample), "vocabulary")
        *fold_lexicons, lexicon = _learn_lexicons(sample, vocabulary)
        evidence_udf = make_arrow_udf(
            spark,
            lambda fold, text: ToxicityModel(fold_lexicons[fold]).evidence(text),
            _EVIDENCE_SCHEMA,
        )
        examples = sample.select(
            "label", evidence_udf("fold", "text").alias("evidence")
        ).toArrow()
    return ToxicityModel(
        lexicon,
        *_fit_reliability(
            examples["label"].to_pylist(), examples["evidence"].to_pylist()
        ),
    )


def _make_term(word: str, use_count: float) -> Term:
    grade = bisect_right(_GRADE_THRESHOLDS, use_count) - 1
    allowed_edits = sum(
        grade >= min_grade and len(word.removesuffix(STEM_MARK)) >= min_length
        for min_grade, min_length in _EDIT_THRESHOLDS
    )
    return Term(word, allowed_edits, grade)


def _iter_hit_windows(hits: list[Hit], text: str) -> Iterator[list[Hit]]:
    """Yield the deduplicated hits that start in each sliding window of `_WINDOW_CHARS` characters.

    A window is skipped only if its hits are a subset of another window's, so a short text yields a single window.
    """
    dedup_keys = [(text[hit.start : hit.end].lower(), hit.context) for hit in hits]
    latest_hits: dict[tuple[str, float], Hit] = {}
    end = 0
    for key, first_hit in zip(dedup_keys, hits):
        prev_count = len(latest_hits)
        while end < len(hits) and hits[end].start < first_hit.start + _WINDOW_CHARS:
            latest_hits[dedup_keys[end]] = hits[end]
            end += 1
        if len(latest_hits) > prev_count:
            yield list(latest_hits.values())
        if latest_hits[key] is first_hit:
            del latest_hits[key]


def _extract_evidence(hits: list[Hit], text: str) -> list[tuple[int, float]]:
    """Return the hit class and strength of each distinct term or stem form. Repeated words count once.

    Strength is the maximum product of context score and plausibility over the term's hits.
    """
    words = [
        text[hit.start : hit.end].lower() if is_stem(hit.term) else hit.term
        for hit in hits
    ]
    form_counts = Counter(
        {
            word: hit.term
            for word, hit in zip(words, hits)
            if hit.plausibility >= PLAUSIBLE
        }.values()
    )
    max_strengths: dict[tuple[str, int], float] = {}
    for word, hit in zip(words, hits):
        if is_stem(hit.term):
            match_type = (
                _IN_COMPANY
                if form_counts[hit.term] > (hit.plausibility >= PLAUSIBLE)
                else _ALONE
            )
        else:
            match_type = (
                _MISSPELLED
                if hit.edits and text[hit.start : hit.end].isalpha()
                else _EXACT
            )
        key = word, len(_MATCH_TYPES) * hit.grade + match_type
        max_strengths[key] = max(
            hit.context * hit.plausibility, max_strengths.get(key, 0.0)
        )
    return [(hit_class, strength) for (_, hit_class), strength in max_strengths.items()]


def _explode_distinct_words() -> Column:
    return F.explode(F.array_distinct(F.split("words", " "))).alias("word")


def _count_documents_by_word(sample: DataFrame) -> DataFrame:
    """Count `toxic` and `clean` documents per `word`, in arrays by held-out fold; the last entry covers all folds."""
    occurrences = sample.select("label", "fold", _explode_distinct_words())
    count_exprs = {
        name: F.array(
            *(
                F.expr(f"count_if({condition} AND fold != {held_out})")
                for held_out in range(_NUM_FOLDS + 1)
            )
        )
        for name, condition in _LABEL_CONDITIONS.items()
    }
    return (
        occurrences.filter("word != ''")
        .groupBy("word")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )


def _learn_lexicons(sample: DataFrame, vocabulary: DataFrame) -> list[Lexicon]:
    """Learn one lexicon per held-out fold, followed by one trained on the full sample."""
    counts = vocabulary.select(
        "word", F.posexplode(F.arrays_zip("toxic", "clean")).alias("left_out", "counts")
    )
    counts = counts.select("word", "left_out", "counts.*")
    word_terms = counts.withColumnRenamed("word", "term")
    meets_precision = F.col("toxic") >= _MIN_PRECISION * (
        F.col("toxic") + F.col("clean")
    )
    candidates = word_terms.unionByName(
        _count_documents_by_stem(sample, counts)
    ).filter(meets_precision & (F.col("toxic") >= _GRADE_THRESHOLDS[0]))
    use_counts = _count_independent_uses(sample, materialize(candidates))
    # Safe to collect: the number of terms is bounded by the words in the size-limited sample.
    term_rows = use_counts.filter(F.col("uses") >= _GRADE_THRESHOLDS[0]).collect()
    terms_by_fold = [
        frozenset(
            _make_term(row.term, row.uses) for row in term_rows if row.left_out == fold
        )
        for fold in range(_NUM_FOLDS + 1)
    ]
    spelling_model = CharNgramModel.of_table(
        vocabulary.filter(f"clean[{_NUM_FOLDS}] > 0")
    )
    fuzzy_lexicon = Lexicon(
        frozenset(
            term for terms in terms_by_fold for term in terms if term.allowed_edits
        ),
        spelling=spelling_model,
    )
    fuzzy_match_udf = make_arrow_udf(
        sample.sparkSession, fuzzy_lexicon.resembles, "boolean"
    )
    fuzzy_matches = vocabulary.filter(fuzzy_match_udf("word")).collect()
    return [
        Lexicon(
            terms,
            frozenset(
                row.word
                for row in fuzzy_matches
                if 2 * row.clean[fold] > row.toxic[fold]
            ),
            spelling_model,
        )
        for fold, terms in enumerate(terms_by_fold)
    ]


def _candidate_stems(word_col: str) -> Column:
    stems = (
        F.when(
            F.length(word_col) >= length,
            F.concat(F.substring(word_col, 1, length), F.lit(STEM_MARK)),
        )
        for length in range(MIN_STEM_LETTERS, _MAX_STEM_LETTERS + 1)
    )
    return F.array_compact(F.array(*stems))


def _count_documents_by_stem(sample: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` documents with multiple forms of a stem (`term`), per held-out fold (`left_out`).

    A single form can occur by chance, as can several in a long text, so the forms must co-occur within one window.
    Only stems whose forms occur mostly in toxic documents are counted.
    """
    stem_forms = word_counts.withColumn("term", F.explode(_candidate_stems("word")))
    is_candidate = F.expr(
        f"sum(toxic) > sum(clean) AND count_if(toxic > 0) >= {_MIN_STEM_FORMS} AS promising"
    )
    stems = prepare_lookup(
        materialize(
            stem_forms.groupBy("term", "left_out").agg(is_candidate).filter("promising")
        )
    )
    stem_lookup = materialize(
        stem_forms.filter("left_out = 0")
        .join(stems, "term", "semi")
        .select("word", "term")
    )
    tokenized = sample.selectExpr(
        "doc_id",
        "label",
        "fold",
        "length(words) AS letters",
        "split(words, ' ') AS `all`",
    )
    over_clause = "OVER (PARTITION BY term, doc_id ORDER BY place)"
    return (
        tokenized.selectExpr(
            "doc_id",
            "label",
            "fold",
            f"{_WINDOW_CHARS} * size(all) / (letters + 1) AS reach",
            "all",
        )
        .selectExpr(
            "doc_id", "label", "fold", "reach", "posexplode(all) AS (place, word)"
        )
        .join(prepare_lookup(stem_lookup), "word")
        .withColumn(
            "in_company",
            F.expr(
                f"word != lag(word) {over_clause} AND place - lag(place) {over_clause} < reach"
            ),
        )
        .filter("in_company")
        .select("term", "doc_id", "label", "fold")
        .distinct()
        .join(stems, "term")
        .filter("fold != left_out")
        .groupBy("term", "left_out")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _LABEL_CONDITIONS.items()
            )
        )
    )


def _count_independent_uses(sample: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count the independent contexts of each candidate term in toxic documents, capped at one per document.

    A rare word in a heavily duplicated toxic text occurs in many toxic documents, but always with the same adjacent
    words. Occurrences with the same left and right neighbours therefore count once, and those with one neighbour in
    common split a single count. A stem's count is also capped at its number of distinct forms, so that a single
    frequent word cannot inflate its grade.
    """
    tokenized = sample.filter("label").selectExpr(
        "doc_id", "fold", "split(concat(' ', words, ' '), ' ') AS `all`"
    )
    neighbours = F.expr(
        "transform(slice(all, 2, size(all) - 2), (word, i) -> (word, all[i], all[i + 2]))"
    )
    occurrences = tokenized.select("doc_id", "fold", F.inline(neighbours)).toDF(
        "doc_id", "fold", "word", "left", "right"
    )
    contexts = (
        occurrences.withColumn(
            "term", F.explode(F.array_append(_candidate_stems("word"), F.col("word")))
        )
        .join(prepare_lookup(candidates), "term")
        .filter("fold != left_out")
        .groupBy("term", "left_out", "toxic", "left", "right")
        .agg(F.min("doc_id").alias("doc_id"), F.min("word").alias("word"))
    )
    neighbour_counts = [
        F.count("*").over(Window.partitionBy("term", "left_out", side))
        for side in ("left", "right")
    ]
    weighted = contexts.withColumn("weight", 1 / F.greatest(*neighbour_counts))
    form_count = F.when(F.col("term").endswith(STEM_MARK), F.count_distinct("word"))
    use_count = F.least(
        F.round(F.sum("weight"), 6),
        F.max("toxic"),
        F.count_distinct("doc_id"),
        form_count,
    )
    return weighted.groupBy("term", "left_out").agg(use_count.alias("uses"))


def _fit_reliability(
    labels: list[bool], evidence: list[list[dict]]
) -> tuple[tuple[float, ...], float]:
    """Compute MAP reliability estimates by expectation maximisation, treating the base rate as an extra hit class."""
    prior = np.array([*_PRIOR_RELIABILITY, _PRIOR_BASE_RATE])
    causes = [
        (doc_index, hit["kind"], hit["force"])
        for doc_index, hits in enumerate(evidence)
        for hit in hits
    ]
    causes += [(doc_index, len(prior) - 1, 1.0) for doc_index in range(len(labels))]
    doc_indices, hit_classes, strengths = np.array(causes).reshape(-1, 3).T
    doc_indices = doc_indices.astype(int)
    hit_classes = hit_classes.astype(int)
    reliability = prior
    is_toxic = np.array(labels, float)[doc_indices]
    for _ in range(200):
        probs = reliability[hit_classes] * strengths
        posteriors = (
            is_toxic
            * probs
            / -np.expm1(np.bincount(doc_indices, np.log1p(-probs)))[doc_indices]
        )
        # An active cause counts as a full trial regardless of its strength, which keeps every reliability below 1.
        trials = np.bincount(
            hit_classes,
            posteriors + (1 - posteriors) * (strengths - probs) / (1 - probs),
            len(prior),
        )
        reliability = (
            np.bincount(hit_classes, posteriors, len(prior)) + _PRIOR_WEIGHT * prior
        ) / (trials + _PRIOR_WEIGHT)
    # Low-grade terms may be spurious, so an unobserved low-grade class inherits the discount of the grade below it.
    for lower_class, hit_class in enumerate(
        range(len(_MATCH_TYPES), len(_MATCH_TYPES) * TRUSTED_GRADE)
    ):
        if not trials[hit_class] and reliability[lower_class] < prior[lower_class]:
            reliability[hit_class] *= reliability[lower_class] / prior[lower_class]
    return tuple(reliability[:-1].tolist()), float(reliability[-1])
