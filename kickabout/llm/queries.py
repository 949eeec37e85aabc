"""Queries that run each operator with production settings on a full table in a source directory.

Every query takes ``(spark, source)``. Two DuckDB reference queries are stored alongside this
module: ``quality_signals`` defines the leading columns of ``quality_verdicts``, and
``exact_neighbours`` gives the ground truth for ``nearest_neighbours``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from kickabout.llm import (
    licenses,
    mixing,
    neighbours,
    packing,
    quality,
    quotations,
    sanitisation,
    simhash,
    token_files,
    toxicity,
)
from kickabout.llm.corpus import read_table
from kickabout.llm.identifiers import IDENTIFIERS
from kickabout.llm.tokens import default_tokenizer_file, id_count
from kickabout.sources.scratch import new_scratch_path

# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)

# One in every QUERY_SAMPLE_INTERVAL vectors is used to query for NUM_NEIGHBOURS neighbours.
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20

# Number of document folds. The first fold is held out for classifier evaluation.
NUM_FOLDS = 5


def stored_token_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write documents to Simple-8b token files in ``target``, then read back and checksum each."""
    output_dir = target or new_scratch_path(spark, "tokens")
    docs = read_table(spark, source, "documents")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file or default_tokenizer_file()
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        id_count(col("ids")).alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's identifiers, and list the spans of identifiers and revealing terms."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    kinds = [kind.name for kind in IDENTIFIERS]
    return sanitisation.find_personal_data(
        read_table(spark, source, "documents")
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Index all embeddings and run a maximum inner product search for a sample of them."""
    embeddings = read_table(spark, source, "embeddings")
    query_vectors = embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return neighbours.search(
        neighbours.build_index(embeddings), query_vectors, NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, source, "documents"))
    fingerprint_hex = lower(
        lpad(F.hex("fingerprint"), simhash.FINGERPRINT_BITS // 4, "0")
    )
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def reply_ordered_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each conversation's reply order and strip quoted text from its messages."""
    return quotations.thread_conversations(read_table(spark, source, "conversations"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train and calibrate a classifier without the held-out labels, then score every document."""
    is_held_out = (crc32(col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    classifier = toxicity.train_classifier(docs, labels.filter(~is_held_out))
    return toxicity.classify_toxicity(docs, classifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's quality signals and apply the cutoffs calibrated for its language."""
    docs, labels = (read_table(spark, source, name) for name in ("documents", "labels"))
    signal_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = quality.evaluate_quality(docs, labels)
    return results.select(
        "doc_id", *signal_columns, "base_failed", "kept", "failed_rule"
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Detect each document's licenses and format the matches as license:first_word:end_word."""
    findings = licenses.find_licenses(read_table(spark, source, "documents"))
    formatted_matches = transform(
        "matches",
        lambda m: concat_ws(":", m["license"], m["first_word"], m["end_word"]),
    )
    return findings.select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        array_max("matches.containment").alias("containment"),
        array_join(formatted_matches, ",").alias("matches"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return each chunk's sequence and position."""
    docs = read_table(spark, source, "documents")
    return packing.pack_documents(
        docs, tokenizer_file or default_tokenizer_file(), with_ids=False
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix sources by ``SOURCE_WEIGHTS`` and return the word count each document contributes."""
    docs = read_table(spark, source, "documents")
    return mixing.summarize_mix(
        mixing.build_fair_queue(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )
