"""Redact personal data and the terms that could re-identify it, using only built-in Spark functions.

Masking an address is not enough if a nearby word, such as a rare surname, appears almost nowhere else in the corpus.
The disclosure risk of a term t for a protected entity e follows Sánchez and Batet, "C-sanitized", 2016:

    disclosure(e, t) = PMI(e, t) / IC(e) = log(P(e | t) / P(e)) / -log P(e)

Probabilities are computed over all documents. The score is 0 if the term is independent of the entity and 1 if it
implies the entity. Wherever an entity is masked, terms that score above the threshold are generalised or removed.

All entities are scored, including those found in a single document. Because any rare word co-occurs with its document's
entities by chance, a co-occurrence only counts if the term is near the entity or the pair recurs across documents. An
entity found in every document (e.g. in a single-row table) has zero information content, so no term discloses it.

A term is redacted if it discloses any entity in its text, so not every entity-term pair needs scoring. Terms too
frequent to disclose anything are pruned. Most others are resolved by a nearby entity or by one with the same document
set. Only the remaining terms are joined with the recurring entities of their texts.

Null and empty texts have no spans, and long texts are not truncated. Each input row counts as a document and yields one
output row, even if its id or text is null or duplicated. Other columns are ignored. Empty input gives empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import select_hashed_texts
from tillcast.llm.spans import let, matches, replace_spans, drop_contained_spans
from tillcast.llm.workspace import Workspace, write_scratch_table, workspace
from tillcast.session import prepare_lookup, spread

# Span kind for disclosing terms.
TERM_KIND = "term"
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# A term and an entity that co-occur in at least this many documents are scored regardless of their distance.
_RECURRENCE_THRESHOLD = 3
# Prevents rounding errors in a bound from pruning a pair that the exact check would keep.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EntityType:
    """A type of protected entity and the rules for detecting it.

    Attributes:
        name: The span kind. Matches are replaced with this name in upper case and square brackets.
        pattern: A Java regular expression. Each distinct match, ignoring case, is an entity.
        needs: Pre-filter characters in character class syntax. Every match must contain at least one of them.
        is_valid: Predicate that validates a match.
    """

    name: str
    pattern: str
    needs: str = r"\s\S"
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def to_luhn_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(value)), ""), to_luhn_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


# The lookbehinds and possessive quantifiers don't change what matches. Without them, Java takes quadratic time on long
# runs of letters or digits, and overflows the stack when a group repeats many times.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "0-9", _is_ip_address
    ),
    EntityType("card", r"[0-9](?:[ -]?[0-9])++", "0-9", _is_card_number),
    EntityType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(8, 15),
    ),
)


def sanitise(
    documents: DataFrame,
    entity_types: Sequence[EntityType] = ENTITY_TYPES,
    max_disclosure: float = 0.9,
    near_words: int = 8,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return `doc_id`, `spans` and the sanitised `text` for each document. Null texts become empty strings.

    Each span has a `kind`, `start` and `end` (code point offsets, end exclusive) and a `replacement`. Spans are ordered
    by kind, with terms last, then by start. Spans of different kinds may overlap. Documents without a protected entity
    have no spans and their text is unchanged.

    Args:
        entity_types: The entity types to redact.
        max_disclosure: Terms that disclose more than this fraction of an entity's information content are redacted.
        near_words: Context window size, in words on each side of an entity. The window includes the entity's own words,
            and terms in it are scored even if they co-occur with the entity in only one document.
        taxonomy: Pairs of a lower-case `term` and a `broader` term. A term is replaced with the first broader term that
            discloses none of the document's entities, or removed if there is none.
    """
    entity_spans = F.concat(
        *(
            _find_entity_spans(entity_type, F.col("text"))
            for entity_type in entity_types
        )
    )
    corpus = select_hashed_texts(documents).withColumn(
        "spans",
        F.when(
            _may_contain_entities(entity_types, F.col("text")), entity_spans
        ).otherwise(F.array()),
    )
    with workspace(documents.sparkSession, "personal-data") as work:
        pii_docs = work.store(
            corpus.filter(F.size("spans") > 0).withColumn(
                "text_id", F.unhex(F.md5("text"))
            ),
            "holders",
        )
        distinct_texts = work.store(_deduplicate_texts(pii_docs, entity_types), "texts")
        disclosing_terms = _find_disclosing_terms(
            corpus,
            distinct_texts,
            _count_cooccurrences(distinct_texts, entity_types, near_words),
            max_disclosure,
            taxonomy,
            work,
        )
        annotated = pii_docs.join(
            spread(_build_replacement_maps(disclosing_terms)), "text_id", "left"
        ).withColumn("entities", F.col("spans"))
        annotated = annotated.withColumn(
            "replaced",
            drop_contained_spans(_sort_spans(F.concat("entities", _term_spans()))),
        )
        spans = F.concat(
            "entities", F.filter("replaced", lambda span: span["kind"] == TERM_KIND)
        )
        sanitised_text = replace_spans(F.col("text"), F.col("replaced"))
        # Only sanitised texts persist after the workspace is cleaned up.
        sanitised_docs = write_scratch_table(
            annotated.select(
                "doc_id", spans.alias("spans"), sanitised_text.alias("text")
            ),
            "sanitised",
        )
    return sanitised_docs.unionByName(
        corpus.filter(F.size("spans") == 0).select("doc_id", "spans", "text")
    )


def _label_span(span: Column, kind: str, replacement: Column) -> Column:
    fields = F.lit(kind), span["start"], span["end"], replacement
    return F.struct(
        *(
            field.alias(name)
            for field, name in zip(fields, ("kind", "start", "end", "replacement"))
        )
    )


def _may_contain_entities(entity_types: Sequence[EntityType], text: Column) -> Column:
    """Build a cheap pre-filter that lets most texts skip the full regex search."""
    return text.rlike(
        f"[{''.join(dict.fromkeys(entity_type.needs for entity_type in entity_types))}]"
    )


def _find_entity_spans(entity_type: EntityType, text: Column) -> Column:
    valid_matches = F.filter(
        matches(text, entity_type.pattern),
        lambda span: entity_type.is_valid(span["value"]),
    )
    spans = F.transform(
        valid_matches,
        lambda span: _label_span(
            span, entity_type.name, F.lit(f"[{entity_type.name.upper()}]")
        ),
    )
    return F.when(_may_contain_entities([entity_type], text), spans).otherwise(
        F.array()
    )


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    )


def _entity_name(entity_type: EntityType, value: Column) -> Column:
    return F.concat(F.lit(f"{entity_type.name}:"), F.lower(value))


def _deduplicate_texts(
    pii_docs: DataFrame, entity_types: Sequence[EntityType]
) -> DataFrame:
    """Return one row per `text_id` with its `text`, number of `copies` and distinct `entities`."""

    def extract_entities(entity_type: EntityType) -> Column:
        values = F.filter(
            F.regexp_extract_all("text", F.lit(entity_type.pattern), 0),
            lambda value: entity_type.is_valid(value),
        )
        return F.transform(values, lambda value: _entity_name(entity_type, value))

    distinct_texts = pii_docs.groupBy("text_id").agg(
        F.count("*").alias("copies"), F.any_value("text").alias("text")
    )
    return distinct_texts.withColumn(
        "entities", F.array_distinct(F.concat(*map(extract_entities, entity_types)))
    )


def _count_cooccurrences(
    distinct_texts: DataFrame, entity_types: Sequence[EntityType], near_words: int
) -> DataFrame:
    """Count, as `together`, the documents in which each `term` is in the context window of each entity `name`."""

    def make_marker(position: Column, word_count: Column, name: Column) -> Column:
        return F.struct(
            position.alias("at"), word_count.alias("size"), name.alias("name")
        )

    def find_mentions(entity_type: EntityType) -> Column:
        def to_marker(span: Column) -> Column:
            return make_marker(
                span["start"],
                F.regexp_count(span["value"], F.lit(_WORD_PATTERN)),
                _entity_name(entity_type, span["value"]),
            )

        valid_matches = F.filter(
            matches(F.col("text"), entity_type.pattern),
            lambda span: entity_type.is_valid(span["value"]),
        )
        return F.transform(valid_matches, to_marker)

    def extract_context_windows(words: Column) -> Column:
        def slice_window(mention: Column, mention_index: Column) -> Column:
            words_before = mention["at"] - mention_index
            start = F.greatest(words_before - near_words, F.lit(0))
            end = words_before + mention["size"] + near_words
            return F.struct(
                mention["name"], F.slice(words, start + 1, end - start)["value"]
            )

        # Sort mentions together with word ends, so the number of preceding words follows from a mention's index.
        word_ends = F.transform(
            words,
            lambda word: make_marker(word["end"], F.lit(0), F.lit(None).cast("string")),
        )
        markers = F.sort_array(F.concat(word_ends, *map(find_mentions, entity_types)))
        indexed_markers = F.transform(
            markers,
            lambda marker, index: make_marker(index, marker["size"], marker["name"]),
        )
        return F.transform(
            F.filter(indexed_markers, lambda marker: marker["name"].isNotNull()),
            slice_window,
        )

    mentions = distinct_texts.select(
        "text_id",
        "copies",
        F.inline(let(matches(F.col("text"), _WORD_PATTERN), extract_context_windows)),
    )
    words = mentions.toDF("text_id", "copies", "name", "words").withColumn(
        "word", F.explode("words")
    )
    nearby_terms = words.select(
        "text_id", "copies", "name", F.lower("word").alias("term")
    ).distinct()
    return nearby_terms.groupBy("name", "term").agg(F.sum("copies").alias("together"))


def _find_disclosing_terms(
    corpus: DataFrame,
    distinct_texts: DataFrame,
    cooccurrences: DataFrame,
    max_disclosure: float,
    taxonomy: DataFrame | None,
    work: Workspace,
) -> DataFrame:
    """Return, per `text_id`, each `term` exceeding `max_disclosure` for an entity in the text, and its `replacement`."""
    text_entities = distinct_texts.select(
        "text_id", "copies", F.explode("entities").alias("name")
    )
    entities = work.store(_assign_entity_ids(text_entities), "entities")
    profiles = work.store(_build_entity_profiles(text_entities, entities), "profiles")
    profile_entities = work.store(
        profiles.select("profile", F.inline("entities")).distinct(), "members"
    )
    profiled_texts = distinct_texts.join(
        prepare_lookup(profiles.drop("entities")), "text_id"
    )
    text_terms = profiled_texts.select(
        "text_id",
        "profile",
        "copies",
        F.explode(_extract_terms(F.col("text"))).alias("term"),
    )
    term_aggs = F.sum("copies").alias("copies"), F.bit_xor(F.xxhash64("text_id")).alias(
        "texts"
    )
    profile_terms = work.store(
        text_terms.groupBy("profile", "term").agg(*term_aggs), "terms"
    )

    discloses = partial(_exceeds_max_disclosure, corpus.count(), max_disclosure)
    informative_terms = work.store(
        _term_counts(corpus, profile_terms).filter(
            discloses("held", "held", _TOLERANCE)
        ),
        "telling",
    )
    replacement_options = profile_terms.select(
        "profile", "term", F.lit(None).cast("string").alias("broader")
    )
    if taxonomy is not None:
        replacement_options = replacement_options.unionByName(
            replacement_options.drop("broader").join(
                taxonomy.select("term", "broader"), "term"
            )
        )
    candidates = replacement_options.select(
        "profile", F.coalesce("broader", "term").alias("term")
    ).join(spread(informative_terms), "term")
    candidates = work.store(candidates, "asked")

    same_docs_pairs = informative_terms.selectExpr(
        "texts AS entity",
        "held AS entity_documents",
        "term",
        "held AS together",
        "count",
    )
    cooccurrences = (
        cooccurrences.join(spread(entities), "name")
        .join(spread(informative_terms), "term")
        .select(same_docs_pairs.columns)
    )
    disclosing_pairs = cooccurrences.union(
        same_docs_pairs.filter(F.col("together") >= _RECURRENCE_THRESHOLD)
    ).filter(discloses("together", "entity_documents"))
    resolved = work.store(
        _filter_disclosing_profile_terms(
            candidates, disclosing_pairs, profile_entities
        ),
        "settled",
    )
    unresolved = candidates.filter(F.col("held") >= _RECURRENCE_THRESHOLD).join(
        resolved, ["profile", "term"], "anti"
    )
    unresolved = work.store(
        _filter_candidate_terms(unresolved, profile_entities, discloses), "unsettled"
    )
    recurring_pairs = _find_recurring_pairs(
        unresolved, profile_terms, profile_entities, discloses
    )
    disclosing_terms = work.store(
        resolved.union(
            _filter_disclosing_profile_terms(
                unresolved, recurring_pairs, profile_entities
            )
        ),
        "revealing",
    )

    terms_to_replace = replacement_options.join(
        disclosing_terms, ["profile", "term"], "semi"
    )
    safe_options = terms_to_replace.join(
        disclosing_terms.toDF("profile", "broader"), ["profile", "broader"], "anti"
    )
    replacements = safe_options.groupBy("profile", "term").agg(
        F.coalesce(F.min("broader"), F.lit("[REMOVED]")).alias("replacement")
    )
    return text_terms.join(
        spread(work.store(replacements, "chosen")), ["profile", "term"]
    )


def _assign_entity_ids(text_entities: DataFrame) -> DataFrame:
    """Return an `entity` id and `entity_documents` count per `name`. Names found in the same set of texts share an id."""
    return text_entities.groupBy("name").agg(
        F.bit_xor(F.xxhash64("text_id")).alias("entity"),
        F.sum("copies").alias("entity_documents"),
    )


def _build_entity_profiles(text_entities: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the `entities` of each `text_id`, and their hash as `profile`.

    Terms are aggregated by profile before being joined with entities. Entities found in the same set of texts have
    identical statistics and share an id. As a result, a thousand versions of a directory with a thousand addresses
    produce only one joined row per term.
    """
    entity_set = F.sort_array(
        F.collect_set(F.struct("entity", "entity_documents"))
    ).alias("entities")
    per_text = (
        text_entities.join(spread(entities), "name").groupBy("text_id").agg(entity_set)
    )
    return per_text.withColumn("profile", F.xxhash64("entities"))


def _term_counts(corpus: DataFrame, profile_terms: DataFrame) -> DataFrame:
    """Return the document frequency of each `term` in the corpus (`count`) and in documents with an entity (`held`).

    `texts` is a fingerprint of the latter documents. It equals the id of an entity found in exactly those documents.
    """
    doc_frequencies = (
        corpus.select(F.explode(_extract_terms(F.col("text"))).alias("term"))
        .groupBy("term")
        .count()
    )
    pii_doc_frequencies = profile_terms.groupBy("term").agg(
        F.sum("copies").alias("held"), F.bit_xor("texts").alias("texts")
    )
    return pii_doc_frequencies.join(doc_frequencies, "term")


def _exceeds_max_disclosure(
    total: int,
    max_disclosure: float,
    together: str,
    entity_documents: str,
    slack: float = 0,
) -> Column:
    """Check whether a term with document frequency `count` exceeds the disclosure threshold for an entity.

    `together` and `entity_documents` are SQL expressions. A term's disclosure is highest for an entity found in all of
    the term's `held` documents and no others.
    """
    prior = F.expr(entity_documents) / float(max(total, 1))
    posterior = F.expr(together) / F.col("count")
    return (
        F.try_divide(F.log(posterior / prior), -F.log(prior)) > max_disclosure - slack
    )


def _filter_disclosing_profile_terms(
    candidates: DataFrame, disclosing_pairs: DataFrame, profile_entities: DataFrame
) -> DataFrame:
    """Return the distinct (`profile`, `term`) candidates whose term discloses an entity in the profile.

    A disclosing pair co-occurs in a large fraction of the term's documents, so joining on the term alone is cheap.
    """
    joined = candidates.select("profile", "term").join(
        spread(disclosing_pairs.select("entity", "term").distinct()), "term"
    )
    return (
        joined.join(profile_entities, ["profile", "entity"], "semi")
        .select("profile", "term")
        .distinct()
    )


def _filter_candidate_terms(
    terms: DataFrame, profile_entities: DataFrame, discloses: Callable[..., Column]
) -> DataFrame:
    """Keep terms that could disclose a recurring entity in their profile, given its min and max entity frequencies."""
    min_max_aggs = F.min("entity_documents").alias("fewest"), F.max(
        "entity_documents"
    ).alias("most")
    frequency_ranges = (
        profile_entities.filter(F.col("entity_documents") >= _RECURRENCE_THRESHOLD)
        .groupBy("profile")
        .agg(*min_max_aggs)
    )
    may_disclose = discloses(
        "least(held, most)", "greatest(least(held, most), fewest)", _TOLERANCE
    )
    return (
        terms.join(spread(frequency_ranges), "profile")
        .filter(may_disclose)
        .select(terms.columns)
    )


def _find_recurring_pairs(
    unresolved: DataFrame,
    profile_terms: DataFrame,
    profile_entities: DataFrame,
    discloses: Callable[..., Column],
) -> DataFrame:
    """Find disclosing entity-term pairs that co-occur in at least `_RECURRENCE_THRESHOLD` documents."""
    occurrences = profile_terms.join(
        spread(unresolved.select("term", "held", "count").distinct()), "term"
    )
    cooccurrences = occurrences.join(
        prepare_lookup(
            profile_entities.filter(F.col("entity_documents") >= _RECURRENCE_THRESHOLD)
        ),
        "profile",
    )
    candidates = cooccurrences.filter(
        discloses("least(held, entity_documents)", "entity_documents", _TOLERANCE)
    )
    pairs = candidates.groupBy("entity", "entity_documents", "term", "count").agg(
        F.sum("copies").alias("together")
    )
    return pairs.filter(
        (F.col("together") >= _RECURRENCE_THRESHOLD)
        & discloses("together", "entity_documents")
    )


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(256))


def _build_replacement_maps(disclosing_terms: DataFrame) -> DataFrame:
    """Build a `replacements` map per `text_id`, keyed by bucket and then term because Spark map lookups are linear."""

    def collect_map(key: str, value: str) -> Column:
        return F.map_from_entries(F.collect_list(F.struct(key, value))).alias(
            "replacements"
        )

    buckets = disclosing_terms.groupBy(
        "text_id", _term_bucket(F.col("term")).alias("bucket")
    ).agg(collect_map("term", "replacement"))
    return buckets.groupBy("text_id").agg(collect_map("bucket", "replacements"))


def _term_spans() -> Column:
    """Return the spans of the words in `text` that have an entry in `replacements`."""

    def label_term(span: Column) -> Column:
        term = F.lower(span["value"])
        return _label_span(
            span, TERM_KIND, F.col("replacements")[_term_bucket(term)][term]
        )

    spans = F.transform(matches(F.col("text"), _WORD_PATTERN), label_term)
    spans_to_replace = F.filter(spans, lambda span: span["replacement"].isNotNull())
    return F.when(F.col("replacements").isNotNull(), spans_to_replace).otherwise(
        F.array()
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start, then by descending length. The sort is stable."""
    keyed = F.transform(
        spans,
        lambda span, i: F.struct(span["start"], -span["end"], i, span.alias("span")),
    )
    return F.sort_array(keyed)["span"]
