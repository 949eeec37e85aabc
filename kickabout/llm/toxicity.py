"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

Feature hashing, sampling, full-text scoring and threshold calibration all run in Spark. Only the
bounded training sample and the network weights pass through the driver, and no text is shuffled.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from kickabout.llm.convnet import NUM_BUCKETS, ConvNet, train
from kickabout.llm.corpus import (
    null_safe_skew_join,
    get_valid_labels,
    terms,
    text_or_empty,
)
from kickabout.operators.aggregates import total
from kickabout.operators.joins import semi_join_all, anti_join
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import drop_materialized, materialize

DEFAULT_THRESHOLD = 0.5

# A word's vector is the sum of its own embedding and its prefix's, which inflected forms share.
STEM_LETTERS = 5

# Thresholds are multiples of 1 / _THRESHOLD_STEPS. Each 0.1 from the default costs one error.
_THRESHOLD_STEPS = 100
_ERRORS_PER_UNIT = 10

_SAMPLE_HASH_RANGE = 1 << 52

# Labelled documents are prefiltered with a broadcast set of at most this many id hash buckets.
_ID_BUCKETS = 1 << 22


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for the training sample. Texts are never truncated.

    One in ``calibration_every`` labelled rows is held out, so calibration data remains even when
    all rows would fit within the limits.
    """

    max_rows: int = 12_000
    max_words: int = 10_000_000
    calibration_every: int = 8
    seed: int = 0


class Classifier(NamedTuple):
    """A trained network and its calibrated (lang, threshold) table."""

    network: ConvNet
    thresholds: DataFrame


def hash_terms(text: Column) -> Column:
    """Hash each term to an int64: stem bucket in the high 32 bits, term bucket in the low 32."""

    def pack_buckets(term: Column) -> Column:
        stem_hash = xxhash64(lit(STEM_LETTERS), substring(term, 1, STEM_LETTERS))
        term_bucket, stem_bucket = (
            h.bitwiseAND(NUM_BUCKETS - 1) for h in (xxhash64(term), stem_hash)
        )
        return shiftleft(stem_bucket, 32).bitwiseOR(term_bucket)

    return transform(terms(text), pack_buckets)


def sample_training_rows(
    docs: DataFrame, labels: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Sample up to ``config.max_rows`` (doc_id, label) rows that have a matching document."""
    sample_hash = xxhash64(lit(config.seed), "doc_id")
    eligible = labels.filter(pmod(sample_hash, lit(config.calibration_every)) != 0)
    matched = semi_join_all(eligible, "doc_id", [docs.select("doc_id")])
    return materialize(matched.orderBy(sample_hash, "doc_id").limit(config.max_rows))


def fit_network(
    docs: DataFrame, train_labels: DataFrame, config: SamplingConfig = SamplingConfig()
) -> ConvNet:
    """Train on the texts chosen by ``sample_training_rows``, deduplicated and capped by ``config``."""
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(train_labels.limit(config.max_rows)), "doc_id")
        .select("label", hash_terms(text_or_empty()).alias("words"))
        .distinct()
        .withColumn("draw", pmod(xxhash64("words", "label"), lit(_SAMPLE_HASH_RANGE)))
    )
    table = _apply_sample_limits(examples, config).toArrow()
    drop_materialized(examples)
    documents = [
        document
        for chunk in table["words"].chunks
        for document in _to_document_arrays(chunk)
    ]
    order = table["draw"].to_numpy().argsort()
    return train(
        [documents[i] for i in order], table["label"].to_numpy()[order], config.seed
    )


def toxicity_score(spark: SparkSession, network: ConvNet) -> Column:
    """Return a toxicity score from 0 to 1, based only on the ``text`` column."""
    # The broadcast size is bounded: at most one row index and one embedding per bucket.
    weights = spark.sparkContext.broadcast(tuple(network))

    @arrow_udf("double")
    def score(words: pa.Array) -> pa.Array:
        return pa.array(
            map(ConvNet(*weights.value).probability, _to_document_arrays(words)),
            pa.float64(),
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the score.
    return score.asNondeterministic()(hash_terms(text_or_empty())).alias("score")


def calibrate_thresholds(holdout: DataFrame) -> DataFrame:
    """Return the (lang, threshold) rows that minimize errors on a (lang, score, label) holdout set.

    Distance from the default is penalized, so languages with few labels stay close to it.
    """
    histogram = holdout.groupBy(
        "lang", "label", floor(col("score") * _THRESHOLD_STEPS).alias("step")
    )
    cutoffs = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    is_misclassified = (col("step") >= col("cut")) != (col("label") == 1)
    threshold = col("cut") / _THRESHOLD_STEPS
    cost = col("mistakes") + _ERRORS_PER_UNIT * F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        histogram.count()
        .withColumn("cut", cutoffs)
        .groupBy("lang", "cut")
        .agg(total(when(is_misclassified, col("count"))).alias("mistakes"))
        .groupBy("lang")
        .agg(min_by(threshold, struct(cost, "cut")).alias("threshold"))
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: SamplingConfig = SamplingConfig()
) -> Classifier:
    """Train on (doc_id, text, lang) and (doc_id, toxic), ignoring null and conflicting labels.

    Thresholds are calibrated on all labelled rows outside the training sample.
    """
    valid_labels = materialize(get_valid_labels(labels, "toxic"))
    train_labels = sample_training_rows(docs, valid_labels, config)
    network = fit_network(docs, train_labels, config)

    holdout_labels = anti_join(valid_labels, "doc_id", train_labels.select("doc_id"))
    id_bucket = pmod(F.hash(col("doc_id").cast("string")), lit(_ID_BUCKETS)).alias(
        "slot"
    )
    scores = (
        docs.select("doc_id", "text", "lang", id_bucket)
        .join(
            broadcast(holdout_labels.select(id_bucket).distinct()), "slot", "left_semi"
        )
        .select("doc_id", "lang", toxicity_score(docs.sparkSession, network))
    )
    holdout = join_skewed(scores, holdout_labels, "doc_id", "inner")
    return Classifier(network, materialize(calibrate_thresholds(holdout)))


def classify_toxicity(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return (doc_id, lang, score, threshold, rejected) for each row of (doc_id, text, lang).

    An empty text is scored as a text with no words. Languages with no labels use the default
    threshold, and a classifier trained without any labels rejects nothing.
    """
    predictions = _with_predictions(docs, col("doc_id"), classifier)
    return predictions.select("doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Drop the rows that ``classify_toxicity`` rejects, preserving all input columns."""
    predictions = _with_predictions(docs, struct("*").alias("row"), classifier)
    return predictions.filter(~col("rejected")).select("row.*")


def _apply_sample_limits(examples: DataFrame, config: SamplingConfig) -> DataFrame:
    """Take examples in sample hash order until the next would exceed the row or word limit."""
    eligible = examples.filter(size("words") <= config.max_words)
    candidates = (
        eligible.select("draw", size("words")).orderBy("draw").limit(config.max_rows)
    )
    hashes, sizes = (column.to_numpy() for column in candidates.toArrow().columns)
    max_hash = hashes[sizes.cumsum(dtype=np.int64) <= config.max_words].max(initial=-1)
    return eligible.filter(col("draw") <= int(max_hash))


def _with_predictions(
    docs: DataFrame, passthrough: Column, classifier: Classifier
) -> DataFrame:
    scores = docs.select(
        passthrough, "lang", toxicity_score(docs.sparkSession, classifier.network)
    )
    return (
        null_safe_skew_join(scores, classifier.thresholds, "lang")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .withColumn("rejected", col("score") >= col("threshold"))
    )


def _to_document_arrays(words: pa.Array) -> list[np.ndarray]:
    bucket_pairs = words.values.to_numpy().view(np.int32).reshape(-1, 2)
    return [
        bucket_pairs[start:stop] for start, stop in pairwise(words.offsets.to_pylist())
    ]
