"""Extract the main text of web pages, removing menus, headers, footers, sidebars, adverts, forms and comments.

A page's elements and text runs are the nodes of a `tree_model`. A run is kept if its marginal probability of being
content is at least 0.5. The prior weights encode common page layout conventions; other signals, such as site-specific
class names, are learned from labelled pages.

Input pages have `page_id`, `url` and `html` columns; other columns are ignored. Null or empty HTML and pages without an
article yield empty text. Long or deeply nested pages are not truncated. Each input row produces one output row, even if
its id is null or duplicated, and empty input produces empty output. If elements tie on the amount of prose, the first
is chosen as the core element.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, compress, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.arrays import RaggedArray, lengths_to_offsets
from tillcast.llm.corpus import Columns, map_chunks, make_arrow_udf
from tillcast.llm.dom import Node, parse_page, join_text_runs
from tillcast.llm.page_features import BOILERPLATE_NAMES, PageLayout
from tillcast.llm.tree_model import (
    WEIGHTS_PER_FEATURE,
    Forest,
    content_marginals,
    fit_weights,
)
from tillcast.session import prepare_lookup, materialize

# Training limits: the maximum number of labelled pages to sample, and the node count above which a page is skipped.
MAX_LABELLED_PAGES = 500
MAX_LABELLED_NODES = 2_000

# Prior weights per feature, in order: the frame -> frame, frame -> content and content -> content transitions, and the
# node's unary potential.
_PRIOR = {
    "element": (-6, -6, 5, 0),
    "text": (-9, -4, 7, 0),
    "long": (0, 1, 0, 2),
    "fills parent": (10, 10, 10, 0),
    "article mark": (0, 1, 4, 0),
    "furniture": (0, -14, -15, 0),
    "mostly links": (0, -8, -12, 0),
    "holds core": (12, 0, 12, 0),
    "is core": (0, 30, 0, 0),
    "like core": (0, 9, 0, 0),
    "article of core": (0, 30, 0, 0),
    "holds title": (10, 0, 10, 0),
    "is title": (0, 15, 0, 0),
    "joins title and core": (0, 27, 0, 0),
}
# Number of additional feature hashing buckets, shared by tags and names.
_NUM_HASHED_FEATURES = 1 << 14
_LANDMARK_TAGS = frozenset("article aside footer form header main nav".split())
_EXAMPLES_SCHEMA = "key long, parents array<long>, depths array<long>, features array<array<long>>, shares array<double>"


def _prior_weights() -> np.ndarray:
    return np.vstack(
        [[*_PRIOR.values()], np.zeros((_NUM_HASHED_FEATURES, WEIGHTS_PER_FEATURE))]
    )


@dataclass(frozen=True)
class PageModel:
    """A main text extraction model. Its feature weights default to the untrained prior."""

    weights: np.ndarray = field(default_factory=_prior_weights, repr=False)

    def extract(self, pages: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each page's main text and its certainty: the lowest predicted-class probability of any text run."""
        trees = [parse_page(html, BOILERPLATE_NAMES) for html in pages]
        marginals = RaggedArray(
            content_marginals(_build_forest(trees), self.weights),
            lengths_to_offsets([*map(len, trees)]),
        )
        is_text = np.array([not node.tag for nodes in trees for node in nodes])
        is_content = RaggedArray(is_text & (marginals.values >= 0.5), marginals.offsets)
        certainty = np.where(
            is_text, np.maximum(marginals.values, 1 - marginals.values), 1
        )
        texts = [
            join_text_runs(compress(nodes, is_content.at(page_index)))
            for page_index, nodes in enumerate(trees)
        ]
        return texts, np.minimum.reduceat(certainty, marginals.offsets[:-1])


def extract_main_text(pages_df: DataFrame, model: PageModel) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (a line per block) and `certainty` (see `PageModel.extract`)."""

    def extract_chunk(chunk: pa.RecordBatch) -> Columns:
        texts, certainty = model.extract(chunk["text"].to_pylist())
        return {
            "page_id": chunk["page_id"],
            "url": chunk["url"],
            "text": texts,
            "certainty": certainty,
        }

    input_df = pages_df.select(
        pages_df["page_id"].cast("long"),
        pages_df["url"].cast("string"),
        _clean_html_column(pages_df).alias("text"),
    )
    return map_chunks(
        input_df,
        extract_chunk,
        "page_id long, url string, text string, certainty double",
    )


def weakly_label_pages(
    pages_df: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Return `html` and a weak `text` label for up to `max_pages` page ids with a single <article> or <main>."""
    ids_df = (
        pages_df.filter(_clean_html_column(pages_df).rlike(r"(?i)<(article|main)\b"))
        .select("page_id")
        .dropna()
        .distinct()
    )
    sampled_ids_df = prepare_lookup(
        materialize(ids_df.orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages)),
        max_pages,
    )
    sample_df = (
        pages_df.join(sampled_ids_df, "page_id", "semi")
        .groupBy("page_id")
        .agg(F.min(_clean_html_column(pages_df)).alias("html"))
    )
    return sample_df.select(
        "html",
        make_arrow_udf(pages_df.sparkSession, _extract_landmark_text, "string")(
            "html"
        ).alias("text"),
    ).dropna()


def fit_page_model(
    labelled_df: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> PageModel:
    """Fit a model on the `html` and main `text` of up to `max_pages` distinct pages, or use the prior if there are none.

    Each page is augmented with a copy stripped of names and landmark tags, to generalize to pages that lack them.
    """

    def build_examples(chunk: pa.RecordBatch) -> list[Columns]:
        pages = zip(*(chunk[name].to_pylist() for name in ("key", "text", "main")))
        parsed = [
            (key, parse_page(html, BOILERPLATE_NAMES), main_text)
            for key, html, main_text in pages
        ]
        labelled_trees = [
            (key, nodes, _label_nodes(nodes, main_text))
            for key, nodes, main_text in parsed
            if len(nodes) <= MAX_LABELLED_NODES
        ]
        return [
            _make_training_example(key, tree, labels)
            for key, nodes, labels in labelled_trees
            for tree in (nodes, _strip_semantic_markup(nodes))
        ]

    pages_df = labelled_df.filter(labelled_df["text"].isNotNull()).select(
        _clean_html_column(labelled_df), F.make_valid_utf8("text")
    )
    pages_df = materialize(
        pages_df.toDF("text", "main").withColumn("key", F.xxhash64("text", "main"))
    )
    sampled_keys_df = prepare_lookup(
        pages_df.select("key").distinct().orderBy("key").limit(max_pages), max_pages
    )
    sample_df = pages_df.join(sampled_keys_df, "key").dropDuplicates(["key"])
    examples = (
        map_chunks(sample_df, build_examples, f"{_EXAMPLES_SCHEMA}, labels array<long>")
        .toArrow()
        .sort_by("key")
        .combine_chunks()
    )
    if not examples.num_rows:
        return PageModel()
    parents, depths, shares, labels = (
        RaggedArray.from_arrays(examples[name])
        for name in ("parents", "depths", "shares", "labels")
    )
    features = RaggedArray.from_arrays(examples["features"].chunk(0).flatten())
    forest = Forest(
        _to_global_parent_indices(parents), depths.values, features, shares.values
    )
    return PageModel(fit_weights(forest, labels.values, _prior_weights()))


def _clean_html_column(pages_df: DataFrame) -> Column:
    return F.make_valid_utf8(F.coalesce(pages_df["html"].cast("string"), F.lit("")))


def _build_forest(trees: Sequence[Sequence[Node]]) -> Forest:
    features, shares = [], []
    for layout in map(PageLayout, trees):
        features += layout.features()
        shares += (
            0 if node.tag else num_chars / max(layout.chars[0], 1)
            for node, num_chars in zip(layout.nodes, layout.chars)
        )
    parents, depths = np.array([node[:2] for nodes in trees for node in nodes]).T
    feature_indices = np.fromiter(
        map(_feature_index, chain.from_iterable(features)), np.int64
    )
    parents = _to_global_parent_indices(
        RaggedArray(parents, lengths_to_offsets([*map(len, trees)]))
    )
    return Forest(
        parents,
        depths,
        RaggedArray(feature_indices, lengths_to_offsets([*map(len, features)])),
        np.array(shares, float),
    )


def _to_global_parent_indices(parents: RaggedArray) -> np.ndarray:
    return np.where(
        parents.values < 0, -1, parents.values + parents.offsets[parents.owners()]
    )


@lru_cache(maxsize=1 << 14)
def _feature_index(name: str) -> int:
    return (
        [*_PRIOR].index(name)
        if name in _PRIOR
        else len(_PRIOR) + zlib.crc32(name.encode()) % _NUM_HASHED_FEATURES
    )


def _make_training_example(
    key: int, nodes: Sequence[Node], labels: list[int]
) -> Columns:
    forest = _build_forest([nodes])
    columns = {
        **forest._asdict(),
        "features": forest.features.to_arrays().to_pylist(),
        "key": key,
        "labels": labels,
    }
    return {name: [value] for name, value in columns.items()}


def _label_nodes(nodes: Sequence[Node], main_text: str) -> list[int]:
    """Label text runs as content (1) if their block matches a line of `main_text`, otherwise as boilerplate (0).

    Elements, and the runs of an unmatched block that has several runs, are left unlabelled (-1).
    """
    lines = set(main_text.split("\n"))
    labels = [-1] * len(nodes)
    for _, block in groupby(
        (i for i, node in enumerate(nodes) if not node.tag), lambda i: nodes[i].block
    ):
        runs = {i: nodes[i] for i in block}
        is_content = join_text_runs(runs.values()) in lines
        if is_content or len(runs) == 1:
            for i in runs:
                labels[i] = int(is_content)
    return labels


def _strip_semantic_markup(nodes: Sequence[Node]) -> list[Node]:
    return [
        node._replace(tag="div" if node.tag in _LANDMARK_TAGS else node.tag, names=())
        for node in nodes
    ]


def _extract_landmark_text(html: str) -> str | None:
    layout = PageLayout(nodes := parse_page(html, BOILERPLATE_NAMES))
    for tag in ("article", "main"):
        landmarks = [
            i
            for i, node in enumerate(nodes)
            if node.tag == tag and not layout.in_furniture[i]
        ]
        if len(landmarks) == 1:
            in_landmark = layout.within(landmarks.__contains__)
            in_boilerplate = layout.within(
                lambda i: in_landmark[i]
                and (layout.in_furniture[i] or layout.is_mostly_links(i))
            )
            return (
                join_text_runs(
                    node
                    for i, node in enumerate(nodes)
                    if in_landmark[i] > in_boilerplate[i] and not node.tag
                )
                or None
            )
        if landmarks:
            break
    return None
