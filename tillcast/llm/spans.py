"""Find and replace text spans using built-in Spark functions, row by row and without a shuffle.

A span is a struct with `start` and `end` (exclusive) offsets in code points.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appending to an array copies it, so long arrays are scanned in blocks of this size.
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark otherwise recomputes it at every use, even in a lambda."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive scan of non-negative integers with an associative function, such as sum or max."""

    def scan(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(_last(acc), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(values, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        def scan_from(prefixes: Column) -> Column:
            return F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(scan(block, prefixes[i]), 2, _BLOCK_SIZE),
                )
            )

        return let(
            scan(
                F.transform(
                    blocks, lambda block: F.aggregate(block, F.lit(0), combine)
                ),
                F.lit(0),
            ),
            scan_from,
        )

    return let(let(values, split_into_blocks), scan_blocks)


def matches(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as spans with a `value`. `pattern` must not produce empty matches."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            values, prefix_scan(end_deltas, lambda acc, delta: acc + delta), _make_span
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def drop_contained_spans(spans: Column) -> Column:
    """Drop spans that are fully contained in an earlier span. The input must be sorted by start."""

    def filter_spans(spans: Column) -> Column:
        max_ends = F.array_prepend(
            prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end)), 0
        )
        return let(
            max_ends,
            lambda prev_max_ends: F.filter(
                spans, lambda span, i: span["end"] > prev_max_ends[i]
            ),
        )

    return let(spans, filter_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Starts and ends must be ascending, as after `drop_contained_spans`."""

    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips one byte order mark, so prepend one to preserve any that belongs to the text.
            part = F.substring(
                inputs["wide"], 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

        ends = F.array_prepend(inputs["spans"]["end"], 0)
        starts = F.array_append(inputs["spans"]["start"], F.length(text))
        gaps = F.zip_with(ends, starts, slice_text)
        return F.array_join(
            F.zip_with(
                gaps, inputs["spans"]["replacement"], lambda a, b: F.concat_ws("", a, b)
            ),
            "",
        )

    # UTF-32 uses four bytes per code point, so substrings can be located by offset without scanning the text.
    return let(
        F.struct(F.encode(text, "UTF-32").alias("wide"), spans.alias("spans")),
        rebuild_text,
    )


def _last(values: Column) -> Column:
    return F.element_at(values, -1)


def _make_span(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
