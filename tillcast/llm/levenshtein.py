"""Fuzzy lookup of misspelled words in a lexicon, using Levenshtein automata intersected with the lexicon's trie."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

# A term ending in this marker is a stem and matches as a prefix: "scum-" matches "scum", "scummy" and "scumbags".
STEM_MARK = "-"

# The DFA cache is reset when it exceeds this many transitions.
_MAX_TRANSITIONS = 300_000


class Match(NamedTuple):
    """A matched term and its edit distance (insertions, deletions, substitutions and adjacent transpositions)."""

    edits: int
    term: str


class _TrieNode:
    """A trie node. `allowed` is the edit limit of the term ending here; `most_allowed` is the maximum in its subtree.

    A stem terminates in the `ending` node of its last letter, which consumes any suffix at no edit cost.
    """

    __slots__ = ("allowed", "children", "ending", "most_allowed", "term")

    def __init__(self) -> None:
        self.children: dict[str, _TrieNode] = {}
        self.ending: _TrieNode | None = None
        self.term = ""
        self.allowed = self.most_allowed = -1


# (trie node, minimum edit count, character required next to complete a pending transposition or "" if there is none).
_NfaState = tuple[_TrieNode, int, str]


class _DfaState:
    """The set of NFA states reachable from the input consumed so far."""

    __slots__ = ("following", "matches", "reached")

    def __init__(self, nfa_states: frozenset[_NfaState]) -> None:
        self.reached = nfa_states
        self.following: dict[str, _DfaState] = {}
        self.matches = sorted(
            Match(edits, node.term)
            for node, edits, pending in nfa_states
            if edits <= node.allowed and not pending
        )


class FuzzyLexicon:
    """A lexicon for fuzzy matching, with a maximum edit distance per term.

    The product of the trie and the Levenshtein automaton is an NFA with a state per trie node and edit count. It is
    converted to a DFA lazily, so once the cache is warm a lookup costs one transition per character regardless of
    lexicon size. A lookup exits early as soon as no term can match.
    """

    def __init__(self, max_edits_by_term: Mapping[str, int]) -> None:
        self._root = _TrieNode()
        self._alphabet = set().union(*max_edits_by_term)
        for term, max_edits in max_edits_by_term.items():
            path = [self._root]
            for character in term.removesuffix(STEM_MARK):
                path.append(path[-1].children.setdefault(character, _TrieNode()))
            if term.endswith(STEM_MARK):
                path.append(_TrieNode())
                path[-2].ending = path[-1].ending = path[-1]
            for node in path:
                node.most_allowed = max(node.most_allowed, max_edits)
            path[-1].term, path[-1].allowed = term, max_edits
        self._restart()

    def matches(self, word: str) -> list[Match]:
        """Return the terms that match `word` within their edit limit, sorted by edit distance and then by term."""
        state = self._start
        for character in word:
            state = state.following.get(character) or self._extend(state, character)
            if not state.reached:
                break
        return state.matches

    def nearest(self, word: str) -> Match | None:
        """Return the closest match, or None if no term matches."""
        return next(iter(self.matches(word)), None)

    def _restart(self) -> None:
        self._states: dict[frozenset, _DfaState] = {}
        self._transitions = 0
        self._start = self._state_of([(self._root, 0, "")])

    def _extend(self, state: _DfaState, character: str) -> _DfaState:
        """Compute and cache a transition. All characters outside the lexicon's alphabet lead to the same state."""
        self._transitions += 1
        if self._transitions > _MAX_TRANSITIONS:
            self._restart()
        key = character if character in self._alphabet else ""
        if key not in state.following:
            state.following[key] = self._state_of(
                [
                    target
                    for source in state.reached
                    for target in _nfa_transitions(*source, key)
                ]
            )
        return state.following.setdefault(character, state.following[key])

    def _state_of(self, worklist: list[_NfaState]) -> _DfaState:
        """Return the DFA state for the epsilon closure (deletions and stem endings) of the given NFA states."""
        min_edits: dict[tuple[_TrieNode, str], int] = {}
        while worklist:
            node, edits, pending = worklist.pop()
            if edits < min_edits.get((node, pending), node.most_allowed + 1):
                min_edits[node, pending] = edits
                if not pending:
                    worklist += [
                        (child, edits + 1, "")
                        for child in node.children.values()
                        if edits < child.most_allowed
                    ]
                    worklist += [(node.ending, edits, "")] if node.ending else []
        nfa_states = frozenset(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )
        if nfa_states not in self._states:
            self._states[nfa_states] = _DfaState(nfa_states)
        return self._states[nfa_states]


def _nfa_transitions(
    node: _TrieNode, edits: int, pending: str, character: str
) -> Iterator[_NfaState]:
    if pending or node.ending is node:
        if pending in ("", character):
            yield node, edits, ""
    elif edits < node.most_allowed:
        yield node, edits + 1, ""
        for letter, child in node.children.items():
            yield child, edits + (letter != character), ""
            if character in child.children:
                yield child.children[character], edits + 1, letter
    elif character in node.children:
        yield node.children[character], edits, ""
