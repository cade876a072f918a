"""PII detection and redaction, using regex patterns and corpus-level disclosure scores.

Masking an address is not enough if a name in the same document only ever occurs with that
address. To catch such quasi-identifiers, terms are scored against the protected entities they
co-occur with. A term's disclosure score is its pointwise mutual information (PMI) with the
entity, normalised by the entity's information content (IC):

    disclosure = PMI(entity; term) / IC(entity) = 1 - log p(entity | term) / log p(entity)

The score is 0 for an unrelated term and 1 for a term that identifies the entity. Across all
documents, terms that reach the generalisation threshold are replaced with a class placeholder,
and terms that reach the removal threshold are deleted.

This module uses only built-in DataFrame functions, so all processing runs in the JVM.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from returnscope.llm.components import label_components
from returnscope.llm.corpus import TEXT, store, unique_column_name, text_or_empty
from returnscope.llm.expressions import (
    TERM,
    let,
    extract_matches,
    array_indices,
    prefix_scan,
    extract_terms,
)
from returnscope.operators.skew import join_lookup, prefilter

# Span kind for terms that reveal a protected entity.
REVEALING_TERM = "term"

_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,replacement:string>>"
# At a bigram Jaccard similarity of 0.5, about 1 in 10,000 text pairs collides in no LSH band.
_MINHASH_BANDS = 32


@dataclass(frozen=True)
class EntityKind:
    """A type of protected entity, defined by the matches of ``pattern`` that pass ``is_valid``.

    Every match must contain the substring ``marker``, so texts without it skip the regex search.
    """

    name: str
    pattern: str
    marker: str = ""
    is_valid: Callable[[Column], Column] = lambda _: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return extract_matches(value, "[0-9]")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_values = F.transform(F.reverse(_extract_digits(value)), luhn_value)
    checksum = F.aggregate(luhn_values, F.lit(0), lambda acc, digit: acc + digit)
    return F.size(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return F.size(_extract_digits(value)).between(9, 15)


# The possessive quantifiers and lookbehinds do not change what matches. They keep matching linear
# and avoid stack overflows on long runs of letters or digits.
STANDARD_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    EntityKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", is_valid=_is_ipv4_address
    ),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", is_valid=_is_card_number),
    EntityKind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", marker="+", is_valid=_is_phone_number
    ),
)


def entity_kind_from_phrases(name: str, phrases: Iterable[str]) -> EntityKind:
    """Build an entity kind that matches whole words or phrases (e.g. diagnoses), ignoring case."""
    alternation = (
        "|".join(map(re.escape, sorted(phrases, key=len, reverse=True))) or "(?!)"
    )
    return EntityKind(
        name, rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alternation})(?![\p{{L}}\p{{N}}])"
    )


@dataclass(frozen=True)
class PrivacyPolicy:
    """The entity kinds to protect and the disclosure thresholds for related terms.

    A term co-occurs with an entity if both appear in the same document. To be scored, it must
    co-occur, outside protected values, in at least ``min_contexts`` distinct documents, because
    duplicates add no evidence and a single co-occurrence makes any rare term look identifying.
    Documents count as duplicates if the Jaccard similarity of their term bigrams is at least
    ``copies_from``.
    """

    kinds: Sequence[EntityKind] = STANDARD_KINDS
    copies_from: float = 0.5
    min_contexts: int = 3
    generalise_from: float = 0.9
    remove_from: float = 0.98


def term_disclosures(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return the maximum ``disclosure`` of each ``term`` that co-occurs with a protected entity."""
    texts = documents.select(text_or_empty().alias(TEXT))
    contexts = _entity_contexts(texts, policy)
    cooccurrences = store(
        contexts.select("entity", "wording", "documents", F.inline("terms"))
        .groupBy("entity", "term", "wording")
        .agg(
            F.sum("documents").alias("documents"),
            F.max("is_exposed").alias("is_exposed"),
        )
        .groupBy("entity", "term")
        .agg(
            F.count("*").alias("together"),
            F.sum("documents").alias("near"),
            F.count_if("is_exposed").alias("exposed"),
        )
        .where(F.col("exposed") >= policy.min_contexts)
    )
    terms = texts.select(
        F.explode(F.array_distinct(extract_terms(F.col(TEXT)))).alias("term")
    )
    doc_freqs = (
        prefilter(terms, cooccurrences, "term")
        .groupBy("term")
        .agg(F.count("*").alias("all"))
    )
    mentions = contexts.groupBy("entity").agg(
        F.count_distinct("wording").alias("mentions")
    )
    counts = join_lookup(
        join_lookup(cooccurrences, store(doc_freqs), "term"), mentions, "entity"
    )

    docs_without_entity = F.greatest(F.col("all") - F.col("near"), F.lit(0))
    posterior = F.col("together") / (F.col("together") + docs_without_entity)
    prior = F.col("mentions") / (texts.count() + 1)
    disclosure = 1 - F.log(posterior) / F.log(prior)
    return counts.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def with_private_spans(
    documents: DataFrame,
    policy: PrivacyPolicy = PrivacyPolicy(),
    output_col: str = "spans",
) -> DataFrame:
    """Add ``output_col``, an array of the spans to redact.

    Each span has a ``kind``, ``start``, ``end`` and ``replacement``. Offsets are zero-based code
    point positions, and ``end`` is exclusive. Spans are ordered by kind (in policy order, with
    revealing terms last), then by start. Spans of different kinds may overlap. Null and empty
    texts have no spans, and duplicate rows get identical spans.
    """
    disclosures = term_disclosures(documents, policy)
    revealing_terms = store(
        disclosures.where(F.col("disclosure") >= policy.generalise_from)
    )
    join_key = unique_column_name(documents, "_content")
    scores_col = unique_column_name(documents, "_revealing")
    text = text_or_empty()
    keyed_docs = documents.withColumn(join_key, F.xxhash64(text))
    terms = keyed_docs.select(
        join_key, F.explode(F.array_distinct(extract_terms(text))).alias("term")
    )
    entries = F.collect_set(F.struct("term", "disclosure"))
    matches = join_lookup(terms, revealing_terms, "term", how="inner").groupBy(join_key)
    matches = store(matches.agg(F.map_from_entries(entries).alias(scores_col)))
    spans = F.concat(
        *(_entity_spans(text, kind) for kind in policy.kinds),
        _term_spans(text, F.col(scores_col), policy),
    )
    return (
        join_lookup(keyed_docs, matches, join_key)
        .withColumn(output_col, spans)
        .drop(join_key, scores_col)
    )


def sanitise(
    documents: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Redact the private spans in each document. Null texts and texts without spans are unchanged."""
    spans_col = unique_column_name(documents, "_spans")
    annotated = with_private_spans(documents, policy, spans_col)
    return annotated.withColumn(
        TEXT, replace_spans(F.col(TEXT), F.col(spans_col))
    ).drop(spans_col)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text``. Overlapping spans merge and use the first replacement."""

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            prefix = slice_text(prev_end, span["start"])
            return F.when(
                span["start"] >= prev_end, F.concat(prefix, span["replacement"])
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat_ws("", F.transform(sorted_spans, build_segment), suffix)

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("minus_end"),
            span["replacement"].alias("replacement"),
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(
            F.transform(sorted_spans, lambda span: -span["minus_end"]), F.greatest
        )
        replaced = let(
            F.split(text, ""),
            lambda chars: let(
                max_ends, lambda ends: rebuild_text(chars, sorted_spans, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, replaced).otherwise(text)

    return let(F.sort_array(F.transform(spans, to_sort_key)), apply_replacements)


def _map_valid_matches(
    text: Column, kind: EntityKind, map_fn: Callable[[Column, Column, Column], Column]
) -> Column:
    """Return ``map_fn(valid_indices, matches, gaps)``, or null if the text has no valid match.

    The text equals ``gaps[0] + matches[0] + gaps[1] + ...``, and ``valid_indices`` holds the
    indices of the matches that pass validation.
    """

    def process_matches(matches: Column) -> Column:
        def apply_map_fn(valid_indices: Column) -> Column:
            result = let(
                F.split(text, kind.pattern),
                lambda gaps: map_fn(valid_indices, matches, gaps),
            )
            return F.when(F.size(valid_indices) > 0, result)

        return let(
            F.filter(array_indices(matches), lambda i: kind.is_valid(matches[i])),
            apply_map_fn,
        )

    return F.when(
        text.contains(kind.marker),
        let(extract_matches(text, kind.pattern), process_matches),
    )


def _find_spans(
    text: Column, kind: EntityKind, replace_fn: Callable[[Column], Column]
) -> Column:
    def locate_matches(valid_indices: Column, matches: Column, gaps: Column) -> Column:
        def build_span(value: Column, end: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                replace_fn(value).alias("replacement"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            prefix_scan(segment_lengths, add),
            lambda ends: F.transform(
                valid_indices, lambda i: build_span(matches[i], ends[i])
            ),
        )

    return F.coalesce(
        _map_valid_matches(text, kind, locate_matches), F.array().cast(_SPANS_TYPE)
    )


def _entity_spans(text: Column, kind: EntityKind) -> Column:
    return _find_spans(text, kind, lambda _: F.lit(f"[{kind.name}]"))


def _term_spans(text: Column, disclosures: Column, policy: PrivacyPolicy) -> Column:
    """Return spans for the terms in ``disclosures``, a nullable map from term to score."""

    def get_disclosure(term: Column) -> Column:
        return F.try_element_at(disclosures, F.lower(term))

    def get_replacement(term: Column) -> Column:
        return (
            F.when(get_disclosure(term) >= policy.remove_from, "")
            .when(term.rlike(r"\p{N}"), "[number]")
            .when(term.rlike(r"^\p{Lu}"), "[name]")
            .otherwise("[word]")
        )

    kind = EntityKind(
        REVEALING_TERM, TERM, is_valid=lambda term: get_disclosure(term).isNotNull()
    )
    return _find_spans(
        F.when(disclosures.isNotNull(), text).otherwise(""), kind, get_replacement
    )


def _entity_contexts(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return one row per ``entity`` and distinct text that contains it.

    ``wording`` is the text's near-duplicate cluster ID, and ``documents`` counts its exact copies.
    ``terms`` lists each ``term``, with ``is_exposed`` set if it occurs outside protected values.
    Entities that appear in fewer than ``policy.min_contexts`` distinct texts are dropped.
    """
    text = F.col(TEXT)
    keyed_texts = texts.withColumn("node", F.xxhash64(text))
    mentions = keyed_texts.select(
        "node", F.explode(_extract_entities(text, policy)).alias("entity")
    )
    mentions = store(
        mentions.groupBy("node", "entity").agg(F.count("*").alias("documents"))
    )
    frequent_entities = (
        mentions.groupBy("entity").count().where(F.col("count") >= policy.min_contexts)
    )
    text_entities = join_lookup(
        mentions, store(frequent_entities.select("entity")), "entity", how="inner"
    )
    entries = F.collect_list(F.struct("entity", "documents")).alias("entities")
    text_entities = store(text_entities.groupBy("node").agg(entries))
    matched_texts = store(
        join_lookup(
            keyed_texts, text_entities.select("node"), "node", how="inner"
        ).distinct()
    )

    def flag_terms(terms: Column, is_exposed: bool) -> Column:
        flag = F.lit(is_exposed).alias("is_exposed")
        return F.transform(terms, lambda term: F.struct(term.alias("term"), flag))

    spans = F.concat(
        *(_find_spans(text, kind, lambda _: F.lit(" ")) for kind in policy.kinds)
    )
    tokenized = matched_texts.select(
        "node",
        extract_terms(text).alias("all"),
        extract_terms(replace_spans(text, spans)).alias("exposed"),
    )
    exposed = F.array_intersect("all", "exposed")
    masked = F.array_except("all", "exposed")
    text_terms = tokenized.select(
        "node",
        F.concat(flag_terms(exposed, True), flag_terms(masked, False)).alias("terms"),
    )
    contexts = store(
        text_terms.join(text_entities, "node").join(
            _cluster_similar_texts(matched_texts, policy), "node"
        )
    )
    return contexts.select("wording", "terms", F.inline("entities"))


def _extract_entities(text: Column, policy: PrivacyPolicy) -> Column:
    """Return the distinct, lowercased protected values in ``text``."""

    def extract_valid_matches(kind: EntityKind) -> Column:
        matches = F.filter(
            extract_matches(text, kind.pattern), lambda value: kind.is_valid(value)
        )
        return F.when(text.contains(kind.marker), matches).otherwise(F.array())

    entities = F.concat(*map(extract_valid_matches, policy.kinds))
    return F.array_distinct(F.transform(entities, lambda value: F.lower(value)))


def _cluster_similar_texts(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Map each distinct text's ``node`` to a near-duplicate cluster ID, ``wording``.

    Uses MinHash LSH. In each band, a text is compared only with the smallest node in its bucket,
    so large clusters are connected without enumerating all pairs.
    """

    def hash_bigrams(words: Column) -> Column:
        return F.transform(
            words, lambda word, index: F.xxhash64(word, F.get(words, index + 1))
        )

    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return F.array_min(
                F.transform("pairs", lambda x: F.xxhash64(x, band, F.lit(row)))
            )

        return F.xxhash64(minhash(0), minhash(1))

    bigrams = F.array_distinct(let(extract_terms(F.col(TEXT)), hash_bigrams))
    shingled = store(texts.select("node", bigrams.alias("pairs")))
    buckets = F.transform(F.sequence(F.lit(1), F.lit(_MINHASH_BANDS)), hash_band)
    members = store(shingled.select("node", F.explode(buckets).alias("bucket")))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    collisions = join_lookup(
        members, store(bucket_stats.where("size > 1")), "bucket", how="inner"
    )
    candidates = store(
        collisions.where("node != first").select("node", "first").distinct()
    )
    candidate_shingles = join_lookup(
        candidates, shingled.toDF("first", "others"), "first"
    )
    intersection_size = F.size(F.array_intersect("pairs", "others"))
    is_duplicate = intersection_size >= policy.copies_from * F.size(
        F.array_union("pairs", "others")
    )
    edges = (
        candidate_shingles.join(shingled, "node")
        .where(is_duplicate)
        .select("node", "first")
    )
    components = label_components(
        shingled.select("node", F.col("node").alias("first_id")), edges
    )
    return components.select("node", F.col("component_id").alias("wording"))
