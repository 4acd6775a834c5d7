"""Match terms from an abuse lexicon in a single text and score each match by its surrounding context."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import islice
from typing import NamedTuple

from tillcast.llm.levenshtein import STEM_MARK, FuzzyLexicon
from tillcast.llm.spelling import CharNgramModel

# Letters and digits, plus symbols that mask a letter inside a word, as in "st*pid".
WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$!#]+[^\W_]+)*")
# Context window size, in words on each side of a term.
CONTEXT_WORDS = 8
MIN_STEM_LETTERS = 3
# Minimum grade at which a term is considered well attested.
TRUSTED_GRADE = 3

# Prior probability that a token is a specific misspelling of a term, and the probability of each specific extra edit.
_TYPO_CHANCE, _FURTHER_EDIT = 5e-10, 1e-5
# A fuzzy match counts as the term at or above PLAUSIBLE, and is discarded below LEAST_PLAUSIBLE.
PLAUSIBLE, LEAST_PLAUSIBLE = 0.5, 0.02
# Maximum entry count and word length for a lexicon's cache of non-matching words, which cap it at about 10 MB.
_REMEMBERED_WORDS = 100_000
_REMEMBERED_LETTERS = 24

# English, German, French and Spanish cue words indicating that a term is reported speech or is aimed at the reader.
REPORTED_SPEECH_WORDS = frozenset(
    """said says wrote writes called calling quoted quote word words term slur insult
    sagte sagt schrieb schreibt nannte zitiert zitat wort wörter begriff schimpfwort beleidigung
    dit disait écrit appelé cité citation mot mots terme injure insulte
    dijo dice escribió escribe llamó citó cita palabra palabras término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your youre yourself u ur bist dich dein deine tu toi vous êtes tú eres usted".split()
)
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)]*\s|\n""")
# Context scores for a term that is quoted, reported, or quoted but aimed at the reader.
_QUOTED = 0.1
_REPORTED = 0.2
_QUOTED_AT_READER = 0.6
# An opening (group 1) or closing quotation mark, distinguished by which side is adjacent to the quoted text.
_QUOTATION_MARK = re.compile(
    r"""([„«]|(?<![^\s(\[])["'“‘](?=\S))|[»”]|(?<=\S)["'“’](?!\w)"""
)


class Term(NamedTuple):
    """A lowercase abusive word or stem, its maximum edit distance, and its evidence grade (0 is the weakest)."""

    word: str
    allowed_edits: int
    grade: int


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms and the data needed to distinguish their misspellings from benign words.

    Attributes:
        ordinary: An allowlist of words that resemble a misspelling or form of a term, e.g. "closer" for "loser".
        spelling: A character n-gram model for estimating the probability of unseen benign words.
    """

    terms: frozenset[Term]
    ordinary: frozenset[str] = frozenset()
    spelling: CharNgramModel = CharNgramModel()

    def resembles(self, word: str) -> bool:
        """Check whether a lowercase word matches as a misspelling of a term or as a form of a stem."""
        return any(term != word for term, _, _ in self._readings(word))

    def plausibility(self, word: str, term: str, edits: int) -> float:
        """Return the probability that a fuzzy match is a misspelling of the term rather than a benign word.

        Benign words are assumed to contain no digits or symbols. For a stem, only the word's prefix is scored.
        """
        scored_text = f"{word} "[: len(term) if is_stem(term) else None]
        if not edits or not scored_text.rstrip().isalpha():
            return 1.0
        typo_prob = _TYPO_CHANCE * _FURTHER_EDIT ** (edits - 1)
        return typo_prob / (typo_prob + self.spelling.chance_of(scored_text))

    def hits(self, text: str) -> list[Hit]:
        """Return a hit for every word in the text that is an exact or fuzzy match for a term or stem."""
        uncached_words = set(WORD_PATTERN.findall(text)) - self._harmless
        matches = {
            word: match
            for word in uncached_words
            if (match := self._match(word.lower()))
        }
        benign_words = (
            word
            for word in uncached_words
            if len(word) <= _REMEMBERED_LETTERS and word not in matches
        )
        self._harmless.update(
            islice(benign_words, max(_REMEMBERED_WORDS - len(self._harmless), 0))
        )
        words = list(WORD_PATTERN.finditer(text)) if matches else []
        return [
            Hit(*match[:3], *word.span(), _context_score(text, words, index), match[3])
            for index, word in enumerate(words)
            if (match := matches.get(word[0]))
        ]

    def _match(self, word: str) -> tuple[str, int, int, float] | None:
        """Return the term, grade, edit distance and plausibility of the best match for a lowercase word, or None.

        Plausible candidates rank first, and among those, trusted whole-word terms. Ties are broken by fewer edits,
        higher grade, stems before whole-word terms, higher plausibility, and finally alphabetical order.
        """

        def sort_key(candidate: tuple[str, int, float]) -> tuple:
            term, edits, plausibility = candidate
            grade = self._grades[term]
            is_whole_word = not is_stem(term)
            is_trusted = is_whole_word and grade >= TRUSTED_GRADE
            return (
                -min(plausibility, PLAUSIBLE),
                not is_trusted,
                edits,
                -grade,
                is_whole_word,
                -plausibility,
                term,
            )

        if not (candidates := self._readings(word)):
            return None
        term, edits, plausibility = min(candidates, key=sort_key)
        term = self._roots.get(term, term)
        return term, self._grades[term], edits, plausibility

    def _readings(self, word: str) -> list[tuple[str, int, float]]:
        return [
            (term, edits, plausibility)
            for edits, term in self._automaton.matches(word)
            if word == term or word not in self.ordinary
            if (plausibility := self.plausibility(word, term, edits)) >= LEAST_PLAUSIBLE
        ]

    @cached_property
    def _harmless(self) -> set[str]:
        """Cache of the first non-matching words seen. Frequent words appear early, so they bypass the automaton."""
        return set()

    @cached_property
    def _roots(self) -> dict[str, str]:
        """Map each stem to its highest-graded prefix stem, under which all of its forms are reported."""

        def find_root(stem: str) -> str:
            prefixes = (stem[:length] + STEM_MARK for length in range(1, len(stem)))
            return max(prefixes, key=lambda prefix: self._grades.get(prefix, -1))

        return {term: find_root(term) for term in self._grades if is_stem(term)}

    @cached_property
    def _automaton(self) -> FuzzyLexicon:
        return _get_automaton(self.terms)

    @cached_property
    def _grades(self) -> dict[str, int]:
        return {term.word: term.grade for term in self.terms}

    def __reduce__(self) -> tuple:
        return Lexicon, (self.terms, self.ordinary, self.spelling)


class Hit(NamedTuple):
    """A term matched at code point offsets [`start`, `end`). The `context` score is 1 for direct abuse.

    `plausibility` drops below 1 the more likely it is that a fuzzy match is actually a benign word.
    """

    term: str
    grade: int
    edits: int
    start: int
    end: int
    context: float
    plausibility: float


def is_stem(term: str) -> bool:
    """Check whether a term is a stem, which matches any word that starts with it."""
    return term.endswith(STEM_MARK)


@lru_cache(maxsize=2)
def _get_automaton(terms: frozenset[Term]) -> FuzzyLexicon:
    """Return the automaton for the terms, cached so that a Python worker reuses its states across tasks."""
    return FuzzyLexicon({term.word: term.allowed_edits for term in terms})


def _context_score(text: str, words: list[re.Match], index: int) -> float:
    """Score how strongly a word's context window suggests direct abuse rather than quotation or reported speech."""
    first = max(index - CONTEXT_WORDS, 0)
    last = index + CONTEXT_WORDS
    window_start = words[first - 1].end() if first else 0
    window_end = words[last + 1].start() + 1 if last + 1 < len(words) else len(text)
    term_start = words[index].start()
    quote_marks = list(_QUOTATION_MARK.finditer(text, window_start, window_end))
    prev_mark = next(
        (mark for mark in reversed(quote_marks) if mark.start() < term_start), None
    )
    next_mark = next((mark for mark in quote_marks if mark.start() > term_start), None)
    is_quoted = prev_mark and next_mark and prev_mark[1] and not next_mark[1]
    # Use the nearest preceding cue word in the same sentence, ignoring any inside the quotation around the term.
    cue_end = prev_mark.start() if is_quoted else term_start
    cue_start = max(
        (stop.end() for stop in _SENTENCE_END.finditer(text, window_start, cue_end)),
        default=window_start,
    )
    tokens = [
        word[0].lower()
        for word in words[first:index]
        if cue_start <= word.start() < cue_end
    ]
    cue = next(
        (
            tok
            for tok in reversed(tokens)
            if tok in REPORTED_SPEECH_WORDS or tok in SECOND_PERSON_WORDS
        ),
        None,
    )
    if is_quoted:
        return _QUOTED_AT_READER if cue in SECOND_PERSON_WORDS else _QUOTED
    return _REPORTED if cue in REPORTED_SPEECH_WORDS else 1.0
