"""Small test corpora. All texts, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score hits spans text_hash key row rank lane shard slot length piece ids chunk segment rules findings
    document node kept label fold found term count listed_id""".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into the normalized words used for matching."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda m: m[0].lower(), text or ""),
    )


# Null, empty, blank and very long texts; a duplicate row; one id with two texts; null and extreme ids; unusual Unicode.
EDGE_CASE_ROWS = [
    (-7, None),
    (901, ""),
    (902, " \n\t\x0b\r\n"),
    (903, generate_prose(903, 60_000)),
    (904, generate_prose(904, 30)),
    (904, generate_prose(904, 30)),
    (905, generate_prose(905, 30)),
    (905, generate_prose(906, 30)),
    (None, generate_prose(907, 30)),
    (None, None),
    (
        2**63 - 1,
        "\ufeffİstanbul ΟΔΟΣ \u212a e\u0301 😀\u00a0 \u2003 x\x00y <|endoftext|> it's 12,5!",
    ),
    (908, "x" * 30_000),
]


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition DataFrame of `doc_id` and `text`, plus columns that collide with internal names."""
    table = pa.table(
        [[row[i] for row in rows] for i in (0, 1)],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("other")))
    )
