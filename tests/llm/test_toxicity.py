"""Test the Levenshtein automaton, context handling and accuracy on unseen texts. All abusive texts are synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tillcast.llm.abusive_terms import (
    SECOND_PERSON_WORDS,
    LEAST_PLAUSIBLE,
    REPORTED_SPEECH_WORDS,
    Hit,
    Lexicon,
)
from tillcast.llm.levenshtein import FuzzyLexicon
from tillcast.llm.spelling import CharNgramModel
from tillcast.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    _fit_reliability,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

WORD_LIST_MODEL = ToxicityModel.from_words(
    ["idiot", "loser", "worthless"], ordinary=["closer", "idiom"]
)
TERMS = st.dictionaries(
    st.from_regex("[abc]{1,6}-?", fullmatch=True), st.integers(0, 2)
)
LABELS_SCHEMA = "doc_id long, toxic int"


@cache
def distance(a, b):
    """Return the edit distance from word `a` to term `b`, or the minimum over prefixes of `a` if `b` is a stem."""
    if b.endswith("-"):
        return min(distance(a[:size], b[:-1]) for size in range(len(a) + 1))
    if not a or not b:
        return len(a) + len(b)
    transposition = (
        [distance(a[2:], b[2:]) + 1] if len(a) > 1 and a[1::-1] == b[:2] else []
    )
    return min(
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
        *transposition,
    )


def reference_assessment(model, text):
    """Return the score and hits by checking every term and window. Assumes the text has no quotation marks."""
    lexicon = model.lexicon
    words = list(re.finditer(r"[\w*]+", text.lower()))
    hits = []
    for index, word in enumerate(words):
        candidates = [
            (distance(word[0], term.word), term)
            for term in lexicon.terms
            if word[0] not in lexicon.ordinary
        ]
        for edits, term in (
            (edits, term.word)
            for edits, term in candidates
            if edits <= term.allowed_edits
        ):
            context_words = [
                w[0]
                for w in words[max(index - 8, 0) : index]
                if ". " not in text[w.start() : word.start()]
            ]
            cues = [
                cue in REPORTED_SPEECH_WORDS
                for cue in context_words
                if cue in REPORTED_SPEECH_WORDS | SECOND_PERSON_WORDS
            ]
            if (
                plausibility := lexicon.plausibility(word[0], term, edits)
            ) >= LEAST_PLAUSIBLE:
                hits.append(
                    Hit(
                        term,
                        4,
                        edits,
                        *word.span(),
                        0.2 if cues[-1:] == [True] else 1.0,
                        plausibility,
                    )
                )

    def score_window(start):
        window = [
            (text[hit.start : hit.end].lower(), hit)
            for hit in hits
            if start <= hit.start < start + 4000
        ]
        probabilities, (exact, misspelled, single_form, multi_form) = (
            Counter(),
            model.reliability[-4:],
        )
        for word, hit in window:
            is_typo = hit.edits > 0 and word.isalpha()
            evidence_key = (hit.term, is_typo)
            reliability = misspelled if is_typo else exact
            if hit.term.endswith("-"):
                forms = {
                    form
                    for form, other in window
                    if other.term == hit.term and other.plausibility >= 0.5
                }
                evidence_key = word
                reliability = multi_form if forms - {word} else single_form
            probabilities[evidence_key] = max(
                probabilities[evidence_key],
                reliability * hit.context * hit.plausibility,
            )
        return 1 - math.prod(
            1 - probability
            for probability in (model.base_rate, *probabilities.values())
        )

    return max(map(score_window, [0, *(hit.start for hit in hits)])), hits


@given(TERMS, st.lists(st.text("abcé", max_size=7)))
@settings(max_examples=200, deadline=None, database=None)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        matches = [
            (distance(word, term), term)
            for term, max_edits in terms.items()
            if distance(word, term) <= max_edits
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_automaton_cache_reset_does_not_change_results(monkeypatch):
    monkeypatch.setattr("tillcast.llm.levenshtein._MAX_TRANSITIONS", 3)
    lexicon = FuzzyLexicon({"idiot": 1})
    assert [lexicon.nearest(word) for word in ("idiot", "idot", "idol")] == [
        (0, "idiot"),
        (1, "idiot"),
        None,
    ]


@pytest.mark.parametrize(
    ("text", "is_toxic"),
    [
        ("What an IDIOT!!", True),
        ("what an id1ot", True),
        ("so w*rthl3ss", True),
        ("what an idoit", True),
        ("Nobody cares what he said. Shut up, idiot.", True),
        ("La palabra idiot viene del griego.", False),
        ("come closer", False),
        ("an idiom of the region", False),
        ('The sign read "idiot at work" in red.', False),
        ("Sie schrieb „idiot“ darunter.", False),
        ("The word idiot comes from Greek.", False),
        ("I said it before: you are a loser.", True),
        ('You are a "loser", nothing more.', True),
        ('"Fine", idiot, "fine".', True),
        ("It's the idiot's fault, isn't it", True),
    ],
)
def test_flags_misspellings_but_not_quotations(text, is_toxic):
    assert (WORD_LIST_MODEL.score(text) >= THRESHOLD) == is_toxic


def test_edge_case_rows_score_low_and_pass_filter_unchanged(spark):
    input_df = documents(spark, [*EDGE_CASE_ROWS, (905, "é loser")])
    scores = score_toxicity(input_df, WORD_LIST_MODEL).collect()
    assert Counter(row.doc_id for row in scores if 0 <= row.score < 0.05) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [(hit.term, hit.start, hit.end) for row in scores for hit in row.hits] == [
        ("loser", 2, 7)
    ]
    filtered_df = drop_toxic(input_df, WORD_LIST_MODEL)
    assert filtered_df.columns == input_df.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(EDGE_CASE_ROWS)


def test_learns_toxic_terms_but_not_rare_words_from_near_duplicates(spark):
    rng = random.Random(1)
    insults = ["zorblat", "snivex", "grulp"]
    toxic = [
        f"{generate_prose(n, 20)} {rng.choice(insults)} {generate_prose(-n, 20)}"
        for n in range(1, 70)
    ]
    near_duplicates = [
        f"my rare xylograph is here zorblat {generate_prose(n, 5)}" for n in range(30)
    ]
    clean = [f"{generate_prose(n, 40)} gulp" for n in range(100, 400)]
    rows = list(enumerate(toxic + near_duplicates + clean))
    labels = [
        *((n, int(n < 99)) for n, _ in rows),
        (0, 1),
        (398, 1),
        (901, 0),
        (-7, None),
        (None, 1),
        (5000, 1),
    ]
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )

    def is_toxic(words):
        return model.score(f"{generate_prose(999, 30)} {words}") >= THRESHOLD

    assert all(
        map(is_toxic, [*insults, "Z0rblat", f"{generate_prose(1, 60_000)} zorblat"])
    )
    assert not any(map(is_toxic, ["", "xylograph", "gulp", generate_prose(1, 60_000)]))


def test_stem_matches_word_forms_but_not_allowlisted_or_quoted_words():
    model = ToxicityModel.from_words(["scum-", "idiot"], ordinary=["scumble"])
    hits = model.assess("Scum, scumbags and an id1ot scumble the sc*mbags sc")[1]
    actual = [(hit.term, hit.edits, hit.start) for hit in hits]
    assert actual == [
        ("scum-", 0, 0),
        ("scum-", 0, 6),
        ("idiot", 1, 22),
        ("scum-", 1, 40),
    ]
    assert (
        model.score("scummy scumbags")
        > model.score("scummy Scummy")
        == model.score("scummy")
        >= THRESHOLD
    )
    assert model.score('The sign read "scummy" in red.') < THRESHOLD


@pytest.mark.parametrize(
    "abuse",
    [
        "you id1ot",
        "you scummy scumbags",
        f"you scummy {generate_prose(3, 500)} scumbags",
    ],
    ids=len,
)
def test_abusive_passage_score_is_independent_of_position(abuse):
    model = ToxicityModel.from_words(["scum-", "idiot"])
    filler = generate_prose(1, 6_000)
    for offset in (0, 1_995, 3_990, 15_000, len(filler)):
        assert (
            model.score(f"{filler[:offset]} {abuse} {filler[offset:]}")
            == model.score(abuse)
            >= THRESHOLD
        )


def test_weak_hits_accumulate_only_within_a_window():
    reported_speech = [
        f"The word {term} is rude." for term in ("idiot", "loser", "worthless")
    ]
    score, hits = WORD_LIST_MODEL.assess(
        f" {generate_prose(1, 1_000)} ".join(reported_speech)
    )
    assert len(hits) == 3
    assert (
        score
        == WORD_LIST_MODEL.score(reported_speech[0])
        < THRESHOLD
        <= WORD_LIST_MODEL.score(" ".join(reported_speech))
    )


def test_high_confidence_term_takes_precedence_over_its_stem():
    assert ToxicityModel.from_words(["idiot", "idio-"]).assess(
        "you idiot"
    ) == WORD_LIST_MODEL.assess("you idiot")


def make_prose_model(*abusive_terms, words=5_000):
    """Build a toxicity model for the given terms, with a spelling model trained on `generate_prose` output."""
    terms = ToxicityModel.from_words(abusive_terms).lexicon.terms
    return ToxicityModel(
        Lexicon(
            terms,
            frozenset(["idiom"]),
            CharNgramModel.of_words(set(split_words(generate_prose(1, words)))),
        )
    )


@pytest.mark.parametrize("words", [500, 50_000])
def test_fuzzy_matching_skips_ordinary_looking_words_for_any_sample_size(words):
    model = make_prose_model("badefiz", words=words)
    assert all(
        model.score(word) >= THRESHOLD
        for word in ("badefiz", "bdaefiz", "badeffiz", "bdefiz", "b4defiz")
    )
    assert model.assess("badefi") == model.assess("")


def test_char_ngram_counts_match_for_collection_and_dataframe(spark):
    words = {*split_words(generate_prose(1, 300)), "é😀", "x"}
    assert (
        CharNgramModel.of_table(spark.createDataFrame(zip(words), "word string")).counts
        == CharNgramModel.of_words(words).counts
    )


@pytest.mark.parametrize("is_toxic", [True, False])
def test_learns_fuzzy_match_reliability_from_labels(is_toxic):
    evidence = [
        {"kind": kind, "force": strength}
        for kind, strength in WORD_LIST_MODEL.evidence("you lozer")
    ]
    fitted_params = _fit_reliability(
        [is_toxic] * 20 + [False] * 200, [evidence] * 20 + [[]] * 200
    )
    model = ToxicityModel(WORD_LIST_MODEL.lexicon, *fitted_params)
    assert (model.score("you losr") >= THRESHOLD) == is_toxic
    assert model.score("you l0ser") >= THRESHOLD


def test_hits_and_scores_match_brute_force():
    rng = random.Random(2)
    model = make_prose_model("idiot", "worthless", "kalez-", "scum-")
    injected_words = "idiot Id1ot idoit idiom wrthlss kalezba kaelzba klezti kaleez scum scummy sc*m said you word".split()
    for seed in range(40):
        words = generate_prose(seed, rng.choice([5, 60, 1500])).split()
        for _ in range(rng.randrange(14)):
            words.insert(rng.randrange(len(words)), rng.choice(injected_words))
        score, hits = reference_assessment(model, " ".join(words))
        assert model.assess(" ".join(words)) == (pytest.approx(score), hits)


def test_ties_resolve_to_first_window_and_threshold_is_inclusive(spark):
    model = ToxicityModel(
        WORD_LIST_MODEL.lexicon, (0.5,) * len(WORD_LIST_MODEL.reliability), base_rate=0
    )
    assert (
        model.evidence(f"idot {generate_prose(1, 1_000)} idiot")
        == model.evidence("idot")
        != model.evidence("idiot")
    )
    assert [
        row.doc_id
        for row in drop_toxic(
            documents(spark, [(1, "idiot"), (2, "")]), model, 0.5
        ).collect()
    ] == [2]


@pytest.mark.parametrize("remembered", [0, 2, 100])
def test_word_cache_does_not_affect_later_hits(monkeypatch, remembered):
    monkeypatch.setattr("tillcast.llm.abusive_terms._REMEMBERED_WORDS", remembered)
    lexicon = ToxicityModel.from_words(["idiot"]).lexicon
    texts = "what an idiot", "what an id1ot", "what a day", "what an idiot"
    assert [[hit.edits for hit in lexicon.hits(text)] for text in texts] == [
        [0],
        [1],
        [],
        [0],
    ]


@pytest.mark.parametrize("filler", ["", " ba de fi go hu" * 2_000], ids=len)
def test_learns_stem_from_single_occurrence_forms_in_short_and_long_texts(
    spark, filler
):
    suffixes = [first + second for first in "bdfgklmn" for second in "aeiou"]
    toxic = [
        f"{generate_prose(n, 20)} snivex{suffix} {generate_prose(-n, 9)} snivex{suffix}s{filler}"
        for n, suffix in enumerate(suffixes, 1)
    ]
    duplicated_text = " ".join(
        f"quorz{suffix} {generate_prose(n, 3)}" for n, suffix in enumerate(suffixes)
    )
    rows = list(
        enumerate(
            [
                *toxic,
                *[duplicated_text] * 5,
                *(generate_prose(n, 40) for n in range(100, 300)),
            ]
        )
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < len(toxic) + 5)) for n, _ in rows], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, rows), labels_df)
    assert model.score(f"{generate_prose(999, 30)} snivexwurst snivexish") >= THRESHOLD
    assert model.score(f"{generate_prose(999, 30)} quorzba quorzwurst") < THRESHOLD


def test_reliabilities_stay_below_one_with_many_weak_toxic_hits():
    evidence = [[{"kind": 4, "force": strength}] for strength in [1.0] + [0.1] * 50] + [
        []
    ] * 500
    reliability, base_rate = _fit_reliability(
        [bool(hits) for hits in evidence], evidence
    )
    assert all(0 <= value < 1 for value in (*reliability, base_rate))


def test_model_fitted_without_labels_flags_nothing(spark, odd):
    model = fit_toxicity(odd, spark.createDataFrame([], LABELS_SCHEMA))
    assert model.score("idiot") < THRESHOLD
