"""A character n-gram language model that estimates the likelihood of a string as an ordinary word."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of preceding characters used to predict the next one. A space marks the start and end of a word.
_CONTEXT_CHARS = 4
# Pseudo-count for smoothing towards the next shorter context, and alphabet size for the empty context's uniform prior.
_SMOOTHING, _LETTERS = 4, 30
# N-grams rarer than this fraction of the total letter count are pruned as uninformative, which bounds the model size.
_MIN_FREQUENCY = 2e-6


@dataclass(frozen=True, eq=False)
class CharNgramModel:
    """Holds `counts` of n-grams of up to five characters in distinct words. The empty n-gram counts all characters."""

    counts: Mapping[str, int] = field(default_factory=dict, repr=False)

    @classmethod
    def of_words(cls, words: Iterable[str]) -> CharNgramModel:
        """Build the model from a small in-memory word list."""
        ngram_counts = Counter(
            padded[start : start + size]
            for padded in map(" {} ".format, words)
            for size in range(_CONTEXT_CHARS + 2)
            for start in range(len(padded) - max(size, 1) + 1)
        )
        return cls(dict(ngram_counts))

    @classmethod
    def of_table(cls, words: DataFrame) -> CharNgramModel:
        """Build the model from a materialized DataFrame with a `word` column."""
        window_pattern = F.lit(f"(?=(.{{1,{_CONTEXT_CHARS + 1}}})).")
        windows = F.regexp_extract_all(
            F.concat(F.lit(" "), "word", F.lit(" ")), window_pattern
        )
        window_counts = (
            words.select(F.explode(windows).alias("longest")).groupBy("longest").count()
        )
        prefixes = F.expr(
            "explode(transform(sequence(0, length(longest)), size -> left(longest, size))) AS run"
        )
        ngram_counts = (
            window_counts.select(prefixes, "count")
            .groupBy("run")
            .agg(F.sum("count").alias("count"))
        )
        (total_chars,) = words.agg(F.sum(F.length("word"))).first()
        return cls(
            dict(
                ngram_counts.filter(
                    F.col("count") >= _MIN_FREQUENCY * (total_chars or 0)
                ).collect()
            )
        )

    def chance_of(self, prefix: str) -> float:
        """Return the probability of a word prefix, or of a whole word if it ends in a space; 0 for an empty model."""
        padded = f" {prefix}"
        probability = float(bool(self.counts))
        for end in range(1, len(padded)):
            char_probability = 1 / _LETTERS
            for start in range(end, max(end - _CONTEXT_CHARS, 0) - 1, -1):
                count = self.counts.get(padded[start : end + 1], 0)
                context_count = self.counts.get(padded[start:end], 0)
                char_probability = (count + _SMOOTHING * char_probability) / (
                    context_count + _SMOOTHING
                )
            probability *= char_probability
        return probability
