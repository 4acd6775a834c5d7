"""Test marginals against brute force, and extraction on held-out pages. All pages and comments are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import generate_prose
from tillcast.llm.arrays import RaggedArray
from tillcast.llm.main_text import (
    PageModel,
    extract_main_text,
    fit_page_model,
    weakly_label_pages,
)
from tillcast.llm.tree_model import (
    CONTENT,
    FRAME,
    Forest,
    content_marginals,
    likelihood_gradient,
    log_potentials,
)
from tillcast.sources.storage import create_local_df

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "landmarks": """<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>
        {first}<aside>{noise}</aside>{rest}<footer>{short}</footer><section id=comments>{comments}</section></article>
        <article><h2><a href=/>{short}</a></h2></article></main><form><p>{noise}</form><footer>{noise}</footer>""",
    "classes": """<div class="cookieNotice">{noise}</div><div class="page with-sidebar"><div id=menu>{menu}</div>
        <div class=post><h1>{title}</h1><div class=entry-content>{first}<div class="ad-slot">{noise}</div>{rest}</div>
        <div class=share>{short}</div></div><div class=comment-list>{comments}</div>
        <div id=sidebar>{noise}</div></div>""",
    "table": """<table><tr><td colspan=2>{short}<tr><td>{menu}<td><h1>{title}</h1>{first}{rest}<td>{short}</table>""",
    "flat": """{menu}<h1>{title}</h1>{first}{rest}<div class=footer>{noise}</div>""",
    "sections": """<form><div>{menu}</div><div><h1>{title}</h1><section>{first}</section><section>{rest}</section>
        {menu}</div><div role=contentinfo>{noise}</div></form>""",
    "nameless": """<div>{short}</div><div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div><div>{comments}</div>""",
}
# The model can only interpret this site's class names after training.
FOREIGN_LAYOUT = """<div class=inhalt><h1>{title}</h1>{first}<div class=werbung><p>{noise}</div><div class=kasten>{rest}</div>
    <div class=leserbriefe>{comments}</div></div>"""


def make_page(layout, seed):
    """Generate an HTML page and its expected main text."""
    rng = random.Random(seed)

    def generate_text(min_words, max_words):
        return generate_prose(rng.randrange(10**9), rng.randint(min_words, max_words))

    title, first, *rest = generate_text(3, 8), *(
        generate_text(15, 80) for _ in range(rng.randint(3, 7))
    )
    comments = (
        f"<div><b>{generate_text(1, 2)}</b><p>{generate_text(10, 60)}</p></div>"
        for _ in range(rng.randint(1, 9))
    )
    html = layout.format(
        title=title,
        first=f"<p>{first}",
        rest="".join(f"<p>{paragraph}</p>" for paragraph in rest),
        menu=f"<ul>{''.join(f'<li><a href=/>{generate_text(1, 2)}</a>' for _ in range(6))}</ul>",
        comments="".join(comments),
        noise=generate_text(10, 40),
        short=generate_text(2, 6),
    )
    return html, "\n".join([title, first, *rest])


def extraction_accuracy(model, layout, seeds):
    pages, expected_texts = zip(*(make_page(layout, seed) for seed in seeds))
    return np.mean(
        [
            actual == expected
            for actual, expected in zip(model.extract(pages)[0], expected_texts)
        ]
    )


@pytest.fixture
def small_forest():
    rng = np.random.default_rng(1)
    features = RaggedArray(rng.integers(0, 5, 14), np.arange(0, 15, 2))
    forest = Forest(
        np.array([-1, 0, 1, 1, 0, -1, 5]),
        np.array([0, 1, 2, 2, 1, 0, 1]),
        features,
        rng.random(7),
    )
    return forest, rng.normal(size=(5, 4))


def enumerate_assignments(forest, weights):
    """Return all state assignments and their probabilities."""
    (edge_potentials, node_potentials), node_ids = log_potentials(
        forest, weights
    ), np.arange(len(forest.parents))
    states = np.array(list(itertools.product(range(3), repeat=len(node_ids))))
    parent_states = np.where(forest.parents < 0, FRAME, states[:, forest.parents])
    scores = np.exp(
        (
            edge_potentials[node_ids, parent_states, states]
            + node_potentials[node_ids, states]
        ).sum(axis=1)
    )
    return states, scores / scores.sum()


def test_marginals_match_brute_force_enumeration(small_forest):
    states, probabilities = enumerate_assignments(*small_forest)
    np.testing.assert_allclose(
        content_marginals(*small_forest), probabilities @ (states == CONTENT)
    )


def test_gradient_matches_finite_differences(small_forest):
    (forest, weights), labels = small_forest, np.array([-1, -1, 1, 0, 0, -1, 1])

    def log_likelihood(perturbed_weights):
        states, probabilities = enumerate_assignments(forest, perturbed_weights)
        return np.log(
            probabilities[
                ((labels < 0) | (labels == (states == CONTENT))).all(axis=1)
            ].sum()
        )

    steps = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(
        likelihood_gradient(forest, labels, weights).ravel(),
        numerical_gradient,
        atol=1e-6,
    )


@pytest.mark.parametrize(
    ("body", "text"),
    [
        (
            "<p> a &amp;\n <b>b</b>c&nbsp;&#x1F600; &lt;p&gt; 1 < 2<p>&amp;amp;",
            "a & bc 😀 <p> 1 < 2\n&amp;",
        ),
        (
            "<P><B>one<br><P>two<br>lines<br> <br>three</b> more",
            "one\ntwo lines\nthree more",
        ),
        (
            "<p title='>'>a<script>if (1<2) '</p>'</SCRIPT >b<!-- <p>no --><style>p {}</style>c",
            "abc",
        ),
        (
            "<p>a <span class=ad>buy</span>b<button>go</button><svg><title/><text>x</text></svg><p hidden>c",
            "a b",
        ),
        (
            "<p>a<ul><li>b<ul><li>c</ul><li>d</ul><pre>x <i class=comment>y</i></pre>",
            "a\nb\nc\nd\nx y",
        ),
        (
            "<p>see <a href=/>this</a> for more<p><a href=/>next page</a></div></span>",
            "see this for more",
        ),
        (f"<p>&#{'9' * 5000};<p>cut <b class='off", "\ufffd\ncut"),
        ("", ""),
    ],
)
def test_extracted_text_matches_browser_rendering(body, text):
    html = f"<!DOCTYPE html><title>a <b> title</title><nav>menu</nav><footer>legal</footer><article>{body}"
    assert PageModel().extract([html])[0] == [text]


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href=/> </a> <li> <td> <h1> <nav> <svg> <br> < ' x".split()
        )
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_malformed_html_yields_trimmed_lines(fragments):
    (text,), (certainty,) = PageModel().extract([" ".join(fragments)])
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())
    assert 0.5 <= certainty <= 1 + 1e-9


def test_weakly_supervised_model_generalizes_to_other_layouts(spark):
    pages = [
        make_page(prefix + LAYOUTS["flat"], seed)
        for seed in range(20)
        for prefix in ("", "<nav>x</nav><main>")
    ]
    labelled_df = weakly_label_pages(
        create_local_df(
            spark, [(n, None, html) for n, (html, _) in enumerate(pages)], PAGES_SCHEMA
        )
    )
    assert set(map(tuple, labelled_df.collect())) == set(pages[1::2])
    model = fit_page_model(labelled_df)
    scores = {
        name: extraction_accuracy(model, layout, range(100, 200))
        for name, layout in LAYOUTS.items()
    }
    assert min(scores.values()) >= 0.95, scores


def test_model_learns_site_class_names_from_labelled_pages(spark):
    labelled_pages = [
        make_page(layout, seed)
        for seed in range(15)
        for layout in (FOREIGN_LAYOUT, *LAYOUTS.values())
    ]
    model = fit_page_model(
        create_local_df(
            spark,
            [*labelled_pages, (None, ""), ("<p>x", None)],
            "html string, text string",
        )
    )
    assert extraction_accuracy(PageModel(), FOREIGN_LAYOUT, range(100, 200)) == 0
    assert (
        min(
            extraction_accuracy(model, layout, range(100, 200))
            for layout in (FOREIGN_LAYOUT, *LAYOUTS.values())
        )
        >= 0.95
    )


def test_returns_one_row_per_page_for_edge_cases_and_empty_input(spark):
    long_text = generate_prose(1, 60_000)
    cases = [
        ((1, None, None), ""),
        ((2, "u", ""), ""),
        *[((None, "u", "plain words"), "plain words")] * 2,
        ((3, "u", f"<article><p>{long_text}"), long_text),
        ((3, "v", f"{'<div>' * 20_000}deep"), "deep"),
        ((4, "u", "<div><p>one</div><div><p>two</div>"), "one"),
    ]
    conflicting_columns = dict.fromkeys(
        ["text", "key", "main", "certainty"], F.lit("other")
    )
    pages_df = create_local_df(
        spark, [row for row, _ in cases], PAGES_SCHEMA
    ).withColumns(conflicting_columns)
    for input_df, expected in ((pages_df, cases), (pages_df.limit(0), [])):
        actual = extract_main_text(
            input_df, fit_page_model(weakly_label_pages(input_df))
        ).collect()
        assert Counter(row[:3] for row in actual) == Counter(
            (*row[:2], text) for row, text in expected
        )
