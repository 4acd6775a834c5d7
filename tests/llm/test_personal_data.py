"""Test PII spans against reference regexes and disclosure scores against term counts. All personal data is synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.work import measured
from tillcast.llm.personal_data import sanitise
from tillcast.session import get_shared_dir

CARD_NUMBER = "4111 1111-1111 1111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit << index % 2, 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_ENTITY_TYPES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_entity_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_ENTITY_TYPES.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    )


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(5)
    parts = [
        *"a_.-+@ (😀é\n",
        "1",
        "255",
        "256",
        "007",
        ".1.2",
        "b.c",
        "x@y.z",
        "+1 (555) 010",
        CARD_NUMBER,
        "1.2.3.4",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(800)),
    ]
    rows += [
        (1001, "1 " * 20_000),
        (1002, "a@b" + ".c" * 20_000),
        (1003, "é😀 u@v.w " * 1500),
        (None, "u@v.w"),
    ]
    actual = sanitise(documents(spark, rows), max_disclosure=math.inf).collect()
    assert Counter(
        (row.doc_id, tuple(span[:3] for span in row.spans)) for row in actual
    ) == Counter((doc_id, reference_entity_spans(text)) for doc_id, text in rows)
    assert {
        span.kind for row in actual for span in row.spans
    } == REFERENCE_ENTITY_TYPES.keys()
    assert [row.text for row in actual if row.doc_id == 1003] == ["é😀 [EMAIL] " * 1500]


@pytest.fixture(scope="module")
def corpus():
    pii_texts = [
        f"Ask Quorra at the Zelmar clinic {generate_prose(n, 4)} q.z@example.org"
        for n in range(4)
    ]
    clean_texts = [
        f"Ask at the clinic, example.org {generate_prose(n, 40)}" for n in range(10, 70)
    ]
    return [
        *pii_texts,
        *clean_texts,
        "Zelmar is a town, q z",
        f"\ufeffé +{CARD_NUMBER[:9]}0 10.0.0.1{CARD_NUMBER} \ufeff{CARD_NUMBER}",
    ]


def test_disclosing_terms_match_cooccurrence_counts(spark, corpus):
    terms = [set(re.findall(r"\w+", text.lower())) for text in corpus]

    def compute_disclosure(term):
        joint_count = sum(term in doc_terms for doc_terms in terms[:4])
        prior = 4 / len(corpus)
        return (
            (joint_count >= 3)
            * math.log(
                joint_count / sum(term in doc_terms for doc_terms in terms) / prior
            )
            / -math.log(prior)
        )

    texts = {
        row.doc_id: row.text
        for row in sanitise(documents(spark, list(enumerate(corpus)))).collect()
    }
    disclosing_terms = {term for term in terms[0] if compute_disclosure(term) > 0.9}
    assert disclosing_terms == {"quorra", "zelmar", "q", "z"}
    assert (
        texts[0]
        == f"Ask [REMOVED] at the [REMOVED] clinic {generate_prose(0, 4)} [EMAIL]"
    )
    assert [texts[doc_id] for doc_id in range(4, 65)] == corpus[4:65]
    # The other numbers are not entities, but are redacted because they occur only near the card number.
    assert texts[65] == re.sub(
        "[0-9]+",
        "[REMOVED]",
        "\ufeffé +4111 11110 10.0.0.14111 1111-1111 1111 \ufeff[CARD]",
    )


def test_generalises_term_unless_broader_term_also_discloses(spark, corpus, capsys):
    taxonomy_df = spark.createDataFrame(
        [("zelmar", "town"), ("quorra", "zelmar")], "term string, broader string"
    )
    sanitised_df = sanitise(
        documents(spark, list(enumerate(corpus))), taxonomy=taxonomy_df
    )
    assert (
        sanitised_df.where("doc_id = 0").first().text
        == f"Ask [REMOVED] at the town clinic {generate_prose(0, 4)} [EMAIL]"
    )
    sanitised_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_redacts_rare_names_near_entities_without_minimum_support(spark):
    filler = "and so on " * 3
    cases = {
        f"Xylograph {filler}ask Vexley at v1@example.org": f"Xylograph {filler}ask [REMOVED] at [EMAIL]",
        "ask Ombrith at 10.1.2.3": "ask [REMOVED] at [IP]",
        "10.1.2.3 and so OMBRITH": "[IP] and so [REMOVED]",
        f"Yarrowby {filler}yarrowby@example.org": f"[REMOVED] {filler}[EMAIL]",
        "ask Pellwick at desk@example.org": "ask [REMOVED] at [EMAIL]",
        "ask at desk@example.org": "ask at [EMAIL]",
        "desk@example.org and so on": "[EMAIL] and so on",
        f"10.9.9.9 {filler}Ninth Eighth {'so ' * 7}+1 555 010 0199 {'on ' * 7}Achte Neunte": (
            f"[IP] {filler}Ninth [REMOVED] {'so ' * 7}[PHONE] {'on ' * 7}[REMOVED] Neunte"
        ),
    }
    rows = list(enumerate([*cases, *["ask at example.org and so on"] * 40]))
    actual = {
        row.doc_id: row.text for row in sanitise(documents(spark, rows)).collect()
    }
    assert [actual[doc_id] for doc_id, _ in rows] == [
        cases.get(text, text) for _, text in rows
    ]


def test_redacts_all_disclosing_terms_in_long_duplicated_text(spark):
    text = "u@v.w " + " ".join(f"the name{number}" for number in range(10_000))
    rows = [*[(1, text)] * 3, *((doc_id, "the end") for doc_id in range(2, 20))]
    sanitised_df = sanitise(documents(spark, rows)).where("doc_id = 1")
    assert [row.text for row in sanitised_df.select("text").collect()] == [
        "[EMAIL]" + " the [REMOVED]" * 10_000
    ] * 3


def reference_term_spans(texts, near_words, max_disclosure):
    """Yield the spans of disclosing words outside the entities of each text by checking every entity-term pair."""
    words = [list(re.finditer(r"[^\W_]+", text.lower())) for text in texts]
    mentions = [
        [
            (text[start:end].lower(), start, end)
            for _, start, end in reference_entity_spans(text)
        ]
        for text in texts
    ]
    entity_counts = Counter()
    term_counts = Counter()
    joint_counts = Counter()
    nearby_counts = Counter()
    for doc_words, doc_mentions in zip(words, mentions):
        entities = {name for name, _, _ in doc_mentions}
        terms = {word[0] for word in doc_words}
        nearby_pairs = set()
        for name, start, end in doc_mentions:
            entity_indices = [
                i for i, word in enumerate(doc_words) if start <= word.start() < end
            ]
            nearby_pairs |= {
                (name, word[0])
                for word in doc_words[
                    max(entity_indices[0] - near_words, 0) : entity_indices[-1]
                    + 1
                    + near_words
                ]
            }
        for counts, keys in zip(
            (entity_counts, term_counts, joint_counts, nearby_counts),
            (entities, terms, product(entities, terms), nearby_pairs),
        ):
            counts.update(keys)

    def is_disclosing(entity, term):
        support = (
            joint_counts[entity, term]
            if joint_counts[entity, term] >= 3
            else nearby_counts[entity, term]
        )
        return support / term_counts[term] > (entity_counts[entity] / len(texts)) ** (
            1 - max_disclosure
        )

    for doc_words, doc_mentions in zip(words, mentions):
        non_entity_words = (
            word
            for word in doc_words
            if not any(start <= word.start() < end for _, start, end in doc_mentions)
        )
        yield [
            word.span()
            for word in non_entity_words
            if any(is_disclosing(name, word[0]) for name, _, _ in doc_mentions)
        ]


def test_term_spans_match_brute_force_and_no_raw_text_remains_on_disk(spark):
    def generate_text(topic):
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(20)]
        words += [f"t{topic}x{n}" for n in range(6) if rng.random() < 0.6]
        words += [
            f"u{n}@example.org"
            for n in (topic, rng.randrange(40))
            if rng.random() < 0.7
        ]
        return " ".join(rng.sample(words, len(words)))

    rng = random.Random(7)
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    texts = [generate_text(int(rng.expovariate(0.1))) for _ in range(200)]
    existing_files = set(shared_dir.rglob("*.parquet"))
    sanitised_df = sanitise(
        documents(spark, list(enumerate(texts))), max_disclosure=0.87, near_words=2
    ).sort("doc_id")
    spans = [
        [(span.start, span.end) for span in row.spans if span.kind == "term"]
        for row in sanitised_df.collect()
    ]
    assert spans == list(reference_term_spans(texts, 2, 0.87))
    persisted_data = [
        str(pq.read_table(file).to_pylist())
        for file in set(shared_dir.rglob("*.parquet")) - existing_files
    ]
    assert (
        any(spans)
        and "[EMAIL]" in str(persisted_data)
        and "@example" not in str(persisted_data)
    )


def test_shuffled_rows_scale_linearly_with_address_count(spark):
    def count_shuffled_rows(size):
        rng = random.Random(size)
        entries = [f"name{n} {'and ' * 9}u{n}@example.org" for n in range(2 * size)]
        with measured(spark) as metrics:
            sanitise(
                documents(
                    spark,
                    [(n, " or ".join(rng.sample(entries, size))) for n in range(30)],
                )
            )
        return metrics.rows_shuffled

    assert count_shuffled_rows(200) < 2.3 * count_shuffled_rows(100)


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    assert (
        sanitise(documents(spark, [(1, "ask Vexley at u@v.w")])).first().text
        == "ask Vexley at [EMAIL]"
    )
