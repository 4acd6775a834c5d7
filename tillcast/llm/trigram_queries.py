"""Derive the trigrams that a text must contain to match a regular expression.

Based on Cox, "Regular expression matching with a trigram index", 2012. A trigram is three UTF-8 bytes with A-Z
lower-cased. Patterns are parsed with Python's own regex parser so that their semantics match `re`.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _constants as opcodes
from re import _parser as parser
from typing import NamedTuple

import numpy as np

# Maximum number of exact strings to enumerate for a subexpression.
_MAX_EXACT_STRINGS = 12
# Outside ASCII mode these letters also match non-ASCII ones when case is ignored, such as the Kelvin sign.
_UNICODE_FOLDING_LETTERS = "iks"
_REPEAT_OPCODES = (opcodes.MAX_REPEAT, opcodes.MIN_REPEAT, opcodes.POSSESSIVE_REPEAT)
_ASSERTION_OPCODES = (opcodes.AT, opcodes.ASSERT, opcodes.ASSERT_NOT)


class Query(NamedTuple):
    """A boolean AND or OR over trigrams and subqueries."""

    needs_all: bool
    parts: frozenset[bytes | Query]

    def trigrams(self) -> set[bytes]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, bytes) else part.trigrams()
                for part in self.parts
            )
        )

    def evaluate(self, postings: Mapping[bytes, np.ndarray]) -> np.ndarray:
        """Return the matching documents, given each trigram's posting list. `MATCH_ALL` is not supported."""
        empty = np.empty(0, np.int64)
        posting_lists = [
            postings.get(p, empty) if isinstance(p, bytes) else p.evaluate(postings)
            for p in self.parts
        ]
        return reduce(
            np.intersect1d if self.needs_all else np.union1d,
            sorted(posting_lists, key=len),
        )


# The query for a pattern with no required trigrams.
MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a trigram query that is satisfied by every text containing a match for the pattern."""
    return _as_query(
        _analyze_sequence(parser.parse(pattern.pattern, pattern.flags), pattern.flags)
    )


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    queries = set(queries)
    if not needs_all and MATCH_ALL in queries:
        return MATCH_ALL
    queries.discard(MATCH_ALL)
    return queries.pop() if len(queries) == 1 else Query(needs_all, frozenset(queries))


def _as_query(known: set[bytes] | Query) -> Query:
    """Convert a subexpression's set of exact strings to a query, or return an existing query unchanged."""
    if isinstance(known, Query):
        return known
    return _combine_queries(
        False,
        (
            Query(True, frozenset(s[i : i + 3] for i in range(len(s) - 2)))
            for s in known
        ),
    )


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> set[bytes] | Query:
    """Concatenate the exact strings of consecutive nodes into maximal segments, then AND the segments together."""
    segments, exact_strings = [], {b""}
    for node in nodes:
        node_result = _analyze_node(*node, flags)
        if isinstance(node_result, Query):
            segments, exact_strings = [*segments, exact_strings, node_result], {b""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            segments, exact_strings = [*segments, exact_strings], node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _combine_queries(True, map(_as_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyze_node(opcode: int, argument, flags: int) -> set[bytes] | Query:
    if opcode is opcodes.LITERAL:
        return _analyze_char_class([(opcode, argument)], flags)
    if opcode is opcodes.IN:
        return _analyze_char_class(argument, flags)
    if opcode is opcodes.SUBPATTERN:
        _, added_flags, removed_flags, subpattern = argument
        inherited_flags = flags & ~re.ASCII if added_flags & re.UNICODE else flags
        return _analyze_sequence(
            subpattern, (inherited_flags | added_flags) & ~removed_flags
        )
    if opcode is opcodes.BRANCH:
        branches = [_analyze_sequence(branch, flags) for branch in argument[1]]
        if (
            all(isinstance(branch, set) for branch in branches)
            and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
        ):
            return set().union(*branches)
        return _combine_queries(False, map(_as_query, branches))
    if opcode in _REPEAT_OPCODES:
        min_repeats, max_repeats, subpattern = argument
        single_repeat = _analyze_sequence(subpattern, flags)
        if min_repeats == 0:
            return (
                single_repeat | {b""}
                if max_repeats == 1 and isinstance(single_repeat, set)
                else MATCH_ALL
            )
        required_prefix = _analyze_sequence(
            list(subpattern) * min(min_repeats, 3), flags
        )
        return (
            required_prefix
            if min_repeats == max_repeats <= 3
            else _as_query(required_prefix)
        )
    return {b""} if opcode in _ASSERTION_OPCODES else MATCH_ALL


def _analyze_char_class(members: Iterable[tuple], flags: int) -> set[bytes] | Query:
    code_points = []
    for opcode, argument in members:
        if opcode is opcodes.LITERAL:
            code_points.append(argument)
        elif opcode is opcodes.RANGE and argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            code_points.extend(range(argument[0], argument[1] + 1))
        else:
            return MATCH_ALL
    characters = set(map(chr, code_points))
    uses_unicode_folding = flags & re.IGNORECASE and not flags & re.ASCII
    if uses_unicode_folding and any(
        not c.isascii() or c.lower() in _UNICODE_FOLDING_LETTERS for c in characters
    ):
        return MATCH_ALL
    exact_strings = {
        character.encode(errors="surrogatepass").lower() for character in characters
    }
    return exact_strings if len(exact_strings) <= _MAX_EXACT_STRINGS else MATCH_ALL
