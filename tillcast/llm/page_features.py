"""Feature extraction for DOM nodes: names, link density, and position relative to the main content and title."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import cached_property

from tillcast.llm.dom import Node

# Tags and class, id or role keywords that commonly mark the boilerplate around an article.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs byline
    comment comments complementary consent contentinfo cookie cookies copyright dialog disqus footer form gdpr header
    hidden login masthead menu meta modal nav navbar navigation newsletter notice overlay pager pagination popup promo
    recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe tags toolbar topbar widget""".split()
)
# Tags and keywords that mark the article itself.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose text counts as prose of the enclosing element.
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# Score multiplier for prose inside an article marker, applied again if the scored element contains an h1.
_EMPHASIS = 4
_LONG_TEXT_THRESHOLD = 80


class PageLayout:
    """A page's DOM nodes and their subtree totals. The *core* is the element with the highest prose score."""

    def __init__(self, nodes: Sequence[Node]) -> None:
        self.nodes = nodes
        self.chars = self._below(len(node.text.strip()) for node in nodes)
        self._linked = self._below(node.linked for node in nodes)
        self._titles = self._below(node.tag == "h1" for node in nodes)
        self._in_article = self.within(self._has_article_mark)
        self._is_furniture = [*map(self._looks_like_furniture, range(len(nodes)))]
        self.in_furniture = self.within(self._is_furniture.__getitem__)

    def within(self, predicate: Callable[[int], bool]) -> list[bool]:
        """Return, for each node, whether it or any of its ancestors satisfies the predicate."""
        matches = [predicate(0)]
        for index in range(1, len(self.nodes)):
            matches.append(matches[self.nodes[index].parent] or predicate(index))
        return matches

    def is_mostly_links(self, index: int) -> bool:
        """Return whether an element's link density exceeds 2/3. Headings are exempt, as they often link to themselves."""
        tag = self.nodes[index].tag
        return (
            3 * self._linked[index] > 2 * self.chars[index]
            and bool(tag)
            and tag not in _HEADING_TAGS
        )

    def features(self) -> list[list[str]]:
        """Return the feature names for each node."""
        features = [
            (
                ["element", f"<{node.tag}>", *(f".{name}" for name in node.names)]
                if node.tag
                else ["text"]
            )
            for node in self.nodes
        ]
        for index, (node_features, node) in enumerate(zip(features, self.nodes)):
            if self._is_furniture[index]:
                node_features.append("furniture")
            elif node.tag and index and self.chars[index] == self.chars[node.parent]:
                node_features.append("fills parent")
            node_features += ["article mark"] * self._has_article_mark(index)
            node_features += ["mostly links"] * self.is_mostly_links(index)
            node_features += ["long"] * (
                self.chars[index] - self._linked[index] >= _LONG_TEXT_THRESHOLD
            )
        for name, indices in self._landmarks().items():
            for index in indices:
                features[index].append(name)
        return features

    def _landmarks(self) -> dict[str, list[int]]:
        if self._core is None:
            return {}
        nodes = self.nodes
        core_path = self._path(self._core)
        in_core = self.within(lambda i: i == core_path[0])
        titles = [
            i
            for i, node in enumerate(nodes)
            if node.tag == "h1" and not self.in_furniture[i]
        ]
        nearest_title = [i for i in titles if in_core[i]][:1] or [
            i for i in titles if i < core_path[0]
        ][-1:]
        title_path = self._path(nearest_title[0]) if nearest_title else []
        similar_to_core = [
            i
            for i, node in enumerate(nodes)
            if node[:4] == nodes[core_path[0]][:4] and i != core_path[0]
        ]
        return {
            "is core": core_path[:1],
            "holds core": core_path,
            "like core": (
                similar_to_core
                if nodes[core_path[0]].names or nodes[core_path[0]].tag == "section"
                else []
            ),
            "article of core": [i for i in core_path if nodes[i].tag == "article"][:1],
            "is title": title_path[:1],
            "holds title": title_path,
            "joins title and core": sorted({*core_path[:-1]}.intersection(title_path))[
                -1:
            ],
        }

    @cached_property
    def _core(self) -> int | None:
        nodes = self.nodes
        element_counts = self._below(bool(node.tag) for node in self.nodes)
        containers, prose_scores = [0], [0.0] * len(nodes)
        for index, node in enumerate(nodes[1:], 1):
            containers.append(
                index
                if node.tag and node.tag not in _PROSE_TAGS
                else containers[node.parent]
            )
            if not node.tag and not self.in_furniture[index]:
                weight = (
                    self.chars[index] - 0.99 * node.linked
                ) * _EMPHASIS ** self._in_article[index]
                prose_scores[containers[index]] += weight
                # Credit the parent too: a text-only element may be one of its paragraphs, and any other a section.
                if (parent := nodes[containers[index]].parent) > 0:
                    prose_scores[parent] += weight * (
                        0.9 if element_counts[containers[index]] == 1 else 0.5
                    )
        scores = [
            score * _EMPHASIS ** bool(title_count)
            for score, title_count in zip(prose_scores, self._titles)
        ]
        return scores.index(max_score) if (max_score := max(scores)) > 0 else None

    def _has_article_mark(self, index: int) -> bool:
        return self.nodes[index].tag in _CONTENT_NAMES or not _CONTENT_NAMES.isdisjoint(
            self.nodes[index].names
        )

    def _looks_like_furniture(self, index: int) -> bool:
        """Detect boilerplate, ignoring markers on an article's own header or on wrappers such as "page with-sidebar"."""
        node = self.nodes[index]
        markers = BOILERPLATE_NAMES.intersection((node.tag, *node.names))
        if not markers or node.tag in _HEADING_TAGS:
            return "hidden" in markers
        is_wrapper = node.tag in ("article", "main") or 2 * self.chars[index] > max(
            self.chars[0], 4 * _LONG_TEXT_THRESHOLD
        )
        return not (
            self._titles[index]
            and (is_wrapper or (markers == {"header"} and self._in_article[index]))
        )

    def _below(self, values: Iterable[int]) -> list[int]:
        totals = list(values)
        for index in range(len(totals) - 1, 0, -1):
            totals[self.nodes[index].parent] += totals[index]
        return totals

    def _path(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path
