"""Test the positional index against a brute-force sliding window search."""

import random
from collections import Counter

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose, split_words
from tillcast.llm.decontamination import (
    build_word_index,
    contamination_report,
    drop_contaminated,
    find_matching_passages,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_contamination(text, items, window_words, slop):
    """Compute `n_words, n_hit, n_near, item_ids, contaminated` for one text by brute force."""
    words = split_words(text)
    hit_positions = set()
    near_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(window_words, len(item))
        for window in {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }:
            for start in (i for i, word in enumerate(words) if word == window[0]):
                candidates = iter(
                    enumerate(words[start : start + size + slop], start + 1)
                )
                ends = [
                    next((end for end, word in candidates if word == target), 0)
                    for target in window
                ]
                near_positions.update(range(start, ends[-1]))
                if ends[-1] == start + size:
                    hit_positions.update(range(start, start + size))
                    item_ids.add(item_id)
    sorted_ids = tuple(sorted(map(str, item_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        len(near_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 10**6), (2, 300)])
def test_report_matches_brute_force_on_small_vocabulary(spark, out, slop, block_bytes):
    rng = random.Random(slop)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "B", "b", "É", "é", "9"]) + rng.choice(" -\n")
            for _ in range(num_words)
        )[:-1]

    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng.randrange(60))) for doc_id in range(120)),
    ]
    items = [(i % 12, generate_text(rng.randrange(3, 9))) for i in range(14)]
    items += [
        (None, "a a b"),
        (20, None),
        (21, " ?"),
        (22, generate_prose(904, 30)),
        (22, generate_prose(904, 30)),
        (23, "x" * 30_000),
    ]
    index = build_word_index(documents(spark, rows), out, segment_bytes=8000)
    benchmark_df = spark.createDataFrame(
        items[: -1 if slop else None], BENCHMARK_SCHEMA
    )
    report_df = contamination_report(
        index, find_matching_passages(index, benchmark_df, slop, 4, block_bytes)
    ).drop("text_hash")
    assert Counter(
        (*row[:4], tuple(row[4]), row[5]) for row in report_df.collect()
    ) == Counter(
        (doc_id, *reference_contamination(text, items[: -1 if slop else None], 4, slop))
        for doc_id, text in rows
    )


def test_locates_passages_and_distinguishes_exact_from_near_matches(spark, out):
    item = generate_prose(1, 20).split()
    with_insertion = [*item[:10], "oh", *item[10:]]
    with_substitution = [*item[:10], "oh", *item[11:]]
    rows = [
        (1, f"One two: {' '.join(item).upper()} three"),
        (2, " ".join(with_insertion)),
        (3, " ".join(with_substitution)),
    ]
    index = build_word_index(documents(spark, rows), out)
    passages_df = find_matching_passages(
        index, spark.createDataFrame([(7, " ".join(item))], BENCHMARK_SCHEMA)
    )
    assert collect_sorted_rows(
        passages_df, "doc_id", "item_id", "exact", "start", "end"
    ) == [
        (1, "7", True, 2, 22),
        (2, "7", False, 0, 21),
    ]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    item = generate_prose(1, 13)
    clean_rows = [*EDGE_CASE_ROWS, (1, f"{item} {generate_prose(2, 248)}")]
    contaminated_rows = [
        (1, f"{item} {generate_prose(2, 247)}"),
        (None, item),
        (905, item),
    ]
    input_df = documents(spark, clean_rows + contaminated_rows)
    result_df = drop_contaminated(
        input_df, spark.createDataFrame([(7, item)], BENCHMARK_SCHEMA)
    )
    assert result_df.columns == input_df.columns
    assert Counter(row[:2] for row in result_df.collect()) == Counter(clean_rows)
