"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only native Spark expressions.

Masking an identifier such as an address is not enough if another term can re-identify the person.
Corpus statistics are used to estimate how much a term t reveals about a protected entity c. Sample
a random distinct (text, term) pair, and let c be the event that the text mentions the entity. Then

    disclosure(t, c) = PMI(t; c) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

is the fraction of the entity's information content that the term discloses. It is 1 if the term
only occurs in texts that mention the entity.

p(c | t) is the fraction of texts containing the term that also mention the entity, with a discount
of 0.5 subtracted from both counts. This barely affects well-supported estimates, but penalises
chance co-occurrences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from kickabout.llm.corpus import (
    TERM_PATTERN,
    TERM_CHARACTERS,
    accumulate,
    let,
    terms,
    text_or_empty,
)
from kickabout.llm.identifiers import (
    IDENTIFIERS,
    EntityType,
    running_max_end,
    find_mentions,
    replace_spans,
    span,
)
from kickabout.operators.aggregates import total, union_all
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_count,
    materialize_measured,
)

_WILDCARD = "*"
_DISCOUNT = 0.5

# Caps the size of the broadcast bucket set that lets unaffected texts skip a shuffle.
_KEY_BUCKETS = 1 << 22


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configures which entity types are protected and how revealing terms are redacted.

    A term reveals an entity if its disclosure is at least ``threshold``. It is then generalised to
    its first ``stem_letters`` letters plus ``*``, or removed if it has at most ``stem_letters``
    letters or its stem also reveals an entity. This applies to all documents, whether or not they
    mention an entity.
    """

    kinds: Sequence[EntityType] = IDENTIFIERS
    threshold: float = 0.95
    stem_letters: int = 3


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return (doc_id, spans) for each row of (doc_id, text).

    Spans are sorted and have the fields ``start``, ``end``, ``kind`` and ``replacement``.
    Identifier spans use their entity type as the kind and may overlap. Revealing terms have the
    kind ``term``. Null or empty text has no spans.
    """
    return _with_spans(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans"
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Redact personal data in ``docs``, preserving all rows and columns.

    Text without spans, including null, is unchanged. If an ``n_chars`` column is present, it is
    recomputed for redacted rows.
    """
    annotated = _with_spans(docs, policy)
    is_changed = (size("spans") > 0).alias("changed")
    text = replace_spans(col("row.text"), col("spans")).alias("text")
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("changed"), length).otherwise(row["n_chars"])
        )
    return (
        annotated.select("row", is_changed, text)
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return distinct ``text`` values, shuffling only those in hash buckets with duplicates."""
    texts = docs.select(_text_key(), text_or_empty().alias("text"))
    duplicate_keys = materialize(texts.groupBy("key").count().filter(col("count") > 1))
    candidates, unique_texts = _split_by_hash_bucket(texts, duplicate_keys)
    return union_all(
        [candidates.select("text").distinct(), unique_texts.select("text")]
    )


def extract_entity_contexts(
    texts: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return (key, entities, context) for each text that mentions an entity.

    ``context`` contains all of the text's terms and stems.
    """
    entities = array_distinct(find_mentions(text_or_empty(), policy.kinds)["entity"])
    # The explode blocks predicate pushdown, which would rerun the entity search in each scan.
    with_entities = texts.select("text", explode(array(entities)).alias("entities"))
    matched_texts = with_entities.filter(size("entities") > 0)
    return matched_texts.select(
        _text_key(), "entities", _terms_and_stems(policy).alias("context")
    )


def compute_disclosures(
    texts: DataFrame,
    contexts: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Return (entity, term, disclosure, elsewhere) for each entity's co-occurring terms and stems.

    Duplicates add no evidence, so this expects the outputs of ``deduplicate_texts`` and
    ``extract_entity_contexts``. Entities that occur in exactly the same texts have identical
    scores, so only the smallest is kept as their representative. ``elsewhere`` counts the texts
    that contain the term but not the entity.
    """
    exploded_terms = texts.select(explode(_terms_and_stems(policy)).alias("term"))
    doc_frequencies, corpus_stats = materialize_measured(
        exploded_terms.groupBy("term").agg(count("*").alias("frequency")),
        size=total(when(~col("term").endswith(_WILDCARD), col("frequency"))),
    )

    term_count = size(
        F.filter("context", lambda term: ~term.endswith(_WILDCARD))
    ).alias("size")
    mentions = contexts.select("key", term_count, "entities").select(
        "key", "size", explode("entities").alias("entity")
    )
    entity_term_counts = materialize(
        mentions.groupBy("entity")
        .agg(bit_xor("key").alias("texts"), F.sum("size").alias("extent"))
        .groupBy("texts", "extent")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    representative_mentions = join_skewed(
        mentions.drop("size"), entity_term_counts, "entity", "inner"
    )
    cooccurrences = (
        join_skewed(representative_mentions, contexts.drop("entities"), "key", "inner")
        .select("entity", "extent", explode("context").alias("term"))
        .groupBy("entity", "extent", "term")
        .agg(count("*").alias("together"))
    )
    posterior = (col("together") - _DISCOUNT) / (col("frequency") - _DISCOUNT)
    count_without_entity = (col("frequency") - col("together")).alias("elsewhere")
    information_content = log(lit(corpus_stats["size"]) / col("extent"))
    # An entity mentioned in every text has zero information content, so its disclosure is 0.
    disclosure = zeroifnull(1 + try_divide(log(posterior), information_content)).alias(
        "disclosure"
    )
    pair_stats = join_skewed(cooccurrences, doc_frequencies, "term", "inner")
    return pair_stats.select("entity", "term", disclosure, count_without_entity)


def find_revealing_terms(
    texts: DataFrame,
    contexts: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Return (term, replacement, strays) for each term that reveals at least one entity.

    Only terms with ``strays`` set to true can occur in texts without an entity mention.
    """
    term = col("term")
    revealing = materialize(
        compute_disclosures(texts, contexts, policy)
        .filter(col("disclosure") >= policy.threshold)
        .groupBy("term")
        .agg((F.min("elsewhere") > 0).alias("strays"))
    )
    is_stem = term.endswith(_WILDCARD)
    revealing_stems = revealing.filter(is_stem).select(
        term.alias("stem"), lit(True).alias("stem_reveals")
    )
    stemmed = revealing.filter(~is_stem).withColumn("stem", _stem(term, policy))
    is_stem_safe = col("stem_reveals").isNull() & (F.length(term) > policy.stem_letters)
    replacement = when(is_stem_safe, col("stem")).otherwise("").alias("replacement")
    return join_skewed(stemmed, revealing_stems, "stem").select(
        "term", replacement, "strays"
    )


def _with_spans(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with its ``spans``."""
    keyed_docs = docs.select(_text_key(), struct("*").alias("row"))
    text = coalesce(col("row.text"), lit(""))
    term_rank = len(policy.kinds)
    term_spans = _term_spans(text, col("replacements"), term_rank)
    all_spans = sort_array(
        concat(find_mentions(text, policy.kinds)["span"], term_spans)
    )

    def drop_terms_inside_identifiers(spans: Column) -> Column:
        def should_keep(candidate: Column, max_end: Column) -> Column:
            return (candidate["rank"] < term_rank) | (candidate["end"] > max_end)

        return let(
            running_max_end(spans),
            lambda ends: F.filter(spans, lambda s, i: should_keep(s, ends[i])),
        )

    spans = let(all_spans, drop_terms_inside_identifiers).alias("spans")
    return _join_replacements(keyed_docs, _build_replacements(docs, policy)).select(
        "row", spans
    )


def _join_replacements(df: DataFrame, replacements: DataFrame) -> DataFrame:
    """Left-join on ``key``, shuffling only the rows in hash buckets that have replacements."""
    candidates, unaffected = _split_by_hash_bucket(df, replacements)
    return union_all([join_skewed(candidates, replacements, "key"), unaffected])


def _split_by_hash_bucket(
    df: DataFrame, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` shares a hash bucket with any lookup key, and the rest."""
    bucket = pmod(F.hash("key"), lit(_KEY_BUCKETS)).alias("slot")
    bucketed = df.select("*", bucket)
    lookup_buckets = broadcast(lookup_keys.select(bucket).distinct())
    return bucketed.join(lookup_buckets, "slot", "left_semi"), bucketed.join(
        lookup_buckets, "slot", "left_anti"
    )


def _build_replacements(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return (key, replacements): a term-to-replacement map for each text with revealing terms."""
    texts = deduplicate_texts(docs)
    contexts = materialize(extract_entity_contexts(texts, policy))
    revealing_terms = materialize(find_revealing_terms(texts, contexts, policy))
    occurrences = join_skewed(
        contexts.select("key", explode("context").alias("term")),
        revealing_terms,
        "term",
        "inner",
    )
    out_of_context_terms, num_out_of_context = materialize_and_count(
        revealing_terms.filter("strays")
    )
    if num_out_of_context:
        exploded_term = explode(array_distinct(terms(text_or_empty()))).alias("term")
        corpus_terms = texts.select(_text_key(), "text").select("key", exploded_term)
        occurrences = occurrences.unionByName(
            join_skewed(corpus_terms, out_of_context_terms, "term", "inner")
        )
    replacement_map = map_from_entries(collect_set(struct("term", "replacement")))
    replacements = materialize(
        occurrences.groupBy("key").agg(replacement_map.alias("replacements"))
    )
    for intermediate in (contexts, revealing_terms, out_of_context_terms):
        drop_materialized(intermediate)
    return replacements


def _term_spans(text: Column, replacements: Column, rank: int) -> Column:
    def build_span_if_revealing(term: Column, end: Column) -> Column:
        replacement = try_element_at(replacements, lower(term))
        term_span = span(end - F.length(term), end, rank, "term", replacement)
        return when(replacement.isNotNull(), term_span)

    segments = regexp_extract_all(
        text, lit(rf"\G[^{TERM_CHARACTERS}]*+{TERM_PATTERN}"), 0
    )
    ends = accumulate(transform(segments, lambda segment: F.length(segment)), add)
    spans = zip_with(
        regexp_extract_all(text, lit(TERM_PATTERN), 0), ends, build_span_if_revealing
    )
    return when(replacements.isNotNull(), array_compact(spans)).otherwise(array())


def _text_key() -> Column:
    return xxhash64(text_or_empty()).alias("key")


def _terms_and_stems(policy: SanitisationPolicy) -> Column:
    """Return an array of the distinct terms and stems in the ``text`` column."""
    return let(
        array_distinct(terms(text_or_empty())),
        lambda doc_terms: concat(
            doc_terms, array_distinct(transform(doc_terms, lambda t: _stem(t, policy)))
        ),
    )


def _stem(term: Column, policy: SanitisationPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_letters), lit(_WILDCARD))
