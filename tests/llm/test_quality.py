"""Test Viterbi decoding and CRF training against brute-force enumeration, and quality counts against a reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tillcast.llm.crf import ChainCrf
from tillcast.llm.quality import (
    UNTRAINED_MODEL,
    assess_quality,
    fit_line_model,
    weak_line_labels,
)


def score_all_labellings(parameters, features):
    """Return the score of every possible label sequence for a chain."""
    return {
        labels: features[list(labels)].sum(axis=0) @ parameters[:-4]
        + sum(parameters[-4:][2 * a + b] for a, b in itertools.pairwise(labels))
        for labels in itertools.product([False, True], repeat=len(features))
    }


def test_viterbi_breaks_ties_in_favour_of_boilerplate():
    assert ChainCrf((1.0,), (0.0,) * 4).decode(np.array([[0.0], [1.0], [0.0]])) == [
        False,
        True,
        False,
    ]


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for length in [1, 2, 3, 7] * 10:
        parameters = rng.normal(size=7)
        features = rng.normal(size=(length, 3))
        scores = score_all_labellings(parameters, features)
        model = ChainCrf(tuple(parameters[:3]), tuple(parameters[3:].tolist()))
        assert tuple(model.decode(features)) == max(scores, key=scores.get)


def test_training_maximises_log_posterior():
    rng = np.random.default_rng(2)
    chains = [rng.normal(size=(length, 2)) for length in [1, 2, 5, 4] * 4]
    labels = [tuple(chain[:, 0] + rng.normal(size=len(chain)) > 0) for chain in chains]
    model = ChainCrf((0.0, 0.0), (0.0,) * 4).fitted(chains, labels)

    def log_posterior(parameters):
        chain_scores = [score_all_labellings(parameters, chain) for chain in chains]
        log_likelihood = sum(
            scores[observed] - np.logaddexp.reduce([*scores.values()])
            for scores, observed in zip(chain_scores, labels)
        )
        return log_likelihood - parameters @ parameters / 2

    fitted_params = np.array([*model.weights, *model.transitions])
    assert all(
        log_posterior(fitted_params + step) < log_posterior(fitted_params)
        for step in [*np.eye(6) / 100, *np.eye(6) / -100]
    )


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngram_counts = Counter(
        tuple(words[start : start + 5]) for start in range(len(words) - 4)
    )
    repeated_positions = {
        start + i
        for start in range(len(words))
        if ngram_counts[tuple(words[start : start + 5])] > 1
        for i in range(5)
    }
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_quality_counts_match_reference(spark):
    rng, parts = random.Random(3), [
        "a ",
        "a ",
        "b\n",
        "\n",
        "é😀\t",
        "#|",
        "\x0c",
        "\xa0",
        "\x1c",
        "a\r\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=rng.randrange(80)))) for n in range(300)),
    ]
    actual = assess_quality(documents(spark, rows)).collect()
    assert Counter((*row[:6], row.base_failed) for row in actual) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.content_share >= 0.5) for row in actual
    )


def test_same_line_is_content_in_prose_and_boilerplate_in_menu(spark):
    lines = [
        generate_prose(1, 30),
        "Contact",
        generate_prose(2, 30),
        "",
        "Home | News",
        "Contact",
        "Shop | Cart",
        "All rights reserved",
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, f"{generate_prose(1, 12)}\n" + " | ".join(generate_prose(3, 40).split())),
    ]
    page, menu = assess_quality(documents(spark, rows)).orderBy("doc_id").collect()
    assert page.boilerplate == [False, False, False, None, True, True, True, True]
    assert (page.kept, page.content) == (True, "\n".join(lines[:4]))
    assert (menu.base_failed, menu.kept) == (False, False)


def test_line_model_trained_on_weak_labels_generalises_to_unseen_documents(spark):
    def generate_text(seed):
        lines = "\n".join(generate_prose(100 * seed + line, 27) for line in range(3))
        return f"Welcome back.\n{lines}" if seed % 3 else lines.lower().replace(".", "")

    ratings = [*((n, min(n % 3, 1)) for n in range(90)), (-7, 1), (5, None)]
    ratings_df = spark.createDataFrame(ratings, "doc_id long, quality int")
    examples_df = weak_line_labels(
        documents(
            spark, [*EDGE_CASE_ROWS, *((n, generate_text(n)) for n in range(90))]
        ),
        ratings_df,
    )
    assert Counter(tuple(row.boilerplate) for row in examples_df.collect()) == {
        (True, False, False, False): 60,
        (True, True, True): 30,
        (False,): 1,
    }
    holdout_df = documents(spark, [(n, generate_text(n)) for n in range(300, 330)])
    assert all(row.kept for row in assess_quality(holdout_df).collect())
    assert all(
        row.kept == bool(row.doc_id % 3)
        for row in assess_quality(holdout_df, fit_line_model(examples_df)).collect()
    )


@pytest.mark.parametrize(
    "examples", [[], [(None, None), ("a\nb", [None]), (" ", [True])]]
)
def test_returns_untrained_model_without_usable_examples(spark, examples):
    assert (
        fit_line_model(
            spark.createDataFrame(examples, "text string, boilerplate array<boolean>")
        )
        == UNTRAINED_MODEL
    )
