"""Test signatures, similarities and clusters against all-pairs reference implementations."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tillcast.llm import near_duplicates
from tillcast.llm.components import connected_components
from tillcast.llm.near_duplicates import (
    MatchingConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tillcast.llm.probminhash import (
    extract_shingles,
    compute_signatures,
    probability_jaccard,
    similarity_upper_bounds,
)
from tillcast.llm.workspace import workspace


def plain_weights(text):
    words = split_words(text)
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_similarity(x, y):
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in pair_counts.items())
        for (a, b), n in pair_counts.items()
        if a and b
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def babble():
    """Texts from a two-word vocabulary with skewed shingle frequencies, plus texts shorter than one shingle."""
    rng = random.Random(1)
    return [
        "",
        "a b",
        "A, b!",
        "a",
        *(" ".join(rng.choices("ab", [1, n], k=20 * n)) for n in range(1, 9)),
    ]


def test_similarity_matches_reference_and_respects_upper_bound(babble):
    shingles = extract_shingles(pa.array(babble), 5)
    weights = list(map(plain_weights, babble))
    bounds = similarity_upper_bounds(shingles, shingles)
    for a, b in itertools.product(range(len(babble)), repeat=2):
        exact = probability_jaccard(shingles.at(a), shingles.at(b))
        assert exact == pytest.approx(reference_similarity(weights[a], weights[b]))
        assert exact <= bounds[a, b] + 1e-12


def test_bounds_are_exact_for_rare_and_common_shingles_without_repeats():
    texts = [
        f"{generate_prose(0, 20)} {generate_prose(1 + n // 2, 10)} {generate_prose(100 + n, 10)}"
        for n in range(90)
    ]
    shingles = extract_shingles(pa.array(texts), 5)
    exact = [
        [probability_jaccard(shingles.at(a), shingles.at(b)) for b in range(90)]
        for a in range(60)
    ]
    np.testing.assert_allclose(
        similarity_upper_bounds(shingles.take(np.arange(60)), shingles), exact
    )


def test_signature_match_rate_approximates_similarity(babble):
    texts = [
        *babble[1:],
        generate_prose(1, 3000),
        f"{generate_prose(1, 2000)} {generate_prose(2, 500)}",
    ]
    shingles = extract_shingles(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 3000)
    for a, b in itertools.combinations(range(len(texts)), 2):
        match_rate = np.mean(signatures[a] == signatures[b])
        assert match_rate == pytest.approx(
            probability_jaccard(shingles.at(a), shingles.at(b)), abs=0.035
        )
    assert (
        compute_signatures(shingles.take(np.array([5])), 3000) == signatures[5]
    ).all()


def test_connected_components_on_long_path_and_random_graph(spark):
    rng = random.Random(2)
    edges = [
        *itertools.pairwise(rng.sample(range(60), 60)),
        *(rng.choices(range(60, 300), k=2) for _ in range(170)),
    ]
    expected = {
        node: min(component)
        for node, component in reference_components(range(300), edges).items()
        if node != min(component)
    }
    with workspace(spark, "test") as scratch:
        assert (
            dict(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), scratch
                ).collect()
            )
            == expected
        )


def test_clusters_match_reference_components_with_small_blocks(spark):
    rng = random.Random(3)
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: apply_random_edits(text, rng, 2),
            initial=generate_prose(1, 120),
        )
    )
    single_base_variants = [
        apply_random_edits(generate_prose(2, 120), rng, rng.randrange(5))
        for _ in range(70)
    ]
    two_base_variants = [
        apply_random_edits(
            f"{generate_prose(3, 100)} {generate_prose(4 + n % 2, 18)}", rng, n % 3
        )
        for n in range(30)
    ]
    templated_texts = [
        f"{generate_prose(6, 100)} {generate_prose(100 + n, rng.randrange(8, 30))}"
        for n in range(40)
    ]
    threshold_pair = [
        " ".join(split_words(generate_prose(7, 54))[:size]) for size in (54, 44)
    ]
    texts = [
        *edit_chain,
        *single_base_variants,
        *two_base_variants,
        *templated_texts,
        *threshold_pair,
        "?",
        "?",
        "!",
    ]
    weights = list(map(plain_weights, texts))
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if texts[a] == texts[b]
        or reference_similarity(weights[a], weights[b]) > 0.8 - 1e-9
    ]
    expected = reference_components(range(len(texts)), edges)

    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), MatchingConfig(block_texts=8)
    )
    assert {row.doc_id: row[2:] for row in clusters_df.collect()} == {
        doc_id: (min(component), len(component), doc_id == min(component))
        for doc_id, component in expected.items()
    }


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr("tillcast.session.MAX_BROADCAST_ROWS", 0)
    input_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (950, f"{generate_prose(903, 60_000)} more"),
            (None, generate_prose(905, 30)),
        ],
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.dtypes == input_df.dtypes
    assert Counter(row[:2] for row in result_df.collect()) == Counter(
        set(EDGE_CASE_ROWS) - {(901, ""), (None, None)}
    )


def test_large_shingle_counts_are_not_capped():
    texts = [
        f"{'la ' * repeats}{generate_prose(1, 9)}" for repeats in (70_000, 200_000)
    ]
    shingles = extract_shingles(pa.array(texts), 5)
    assert probability_jaccard(shingles.at(0), shingles.at(1)) == pytest.approx(
        reference_similarity(*map(plain_weights, texts))
    )


def test_prunes_comparisons_of_boilerplate_pages_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(4)
    boilerplate = [generate_prose(n, 24) for n in range(60)]
    tile_row_counts = []
    texts = [
        " ".join([generate_prose(99, 130), *rng.sample(boilerplate, 3)])
        for _ in range(900)
    ]
    shingle_sets = [set(plain_weights(text)) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    expected = {
        doc_id: min(component)
        for doc_id, component in reference_components(range(len(texts)), edges).items()
    }

    def map_groups_spy(tiles_df, *args, original=near_duplicates.map_groups):
        tile_row_counts.append(tiles_df.count())
        return original(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), MatchingConfig(block_texts=40)
    )
    assert (
        edges and dict(clusters_df.select("doc_id", "class_id").collect()) == expected
    )
    # Comparing all pairs of blocks would replicate each text 900 / 40 times.
    assert tile_row_counts[0] < len(texts) * (900 / 40) / 3
