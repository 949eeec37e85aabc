"""Predict the probability that a booking is cancelled.

The logistic regression uses only features available at request time: the booking lead time and the
player's cancellation rate for earlier matches.
"""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
    try_divide,
)

from kickabout.functions import is_true
from kickabout.functions.clock import (
    SECONDS_PER_DAY,
    timestamp_ntz_literal,
    seconds_between,
)
from kickabout.models.features import (
    DECIMALS,
    as_vector,
    aggregate_labels,
    with_target_encoding,
    with_dummy_examples,
)
from kickabout.operators.aggregates import total
from kickabout.operators.bookings import (
    BOOKING_KEYS,
    deduplicate_booking_requests,
    is_cancel,
    with_match,
)
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Bookings for matches starting at or after this cutoff are scored; earlier ones are training data.
SCORING_START = datetime(2024, 7, 15)

_MODEL_TABLE = "cancellation_model"
_PLAYER_STATS_TABLE = "cancellations_by_player"
_FEATURE_COUNT = 3


def cancellation_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    scored_from: datetime = SCORING_START,
) -> DataFrame:
    """Train on bookings for matches before ``scored_from`` and score those for later matches.

    Writes the ROC AUC, mean risk and observed cancellation rate to ``cancellation_quality``.
    """
    inputs = Warehouse(spark, source)
    db = inputs.branch(target)
    bookings = materialize(
        _build_labelled_requests(
            inputs.read("booking_requests"), inputs.read("match_offer")
        )
    )
    is_train = col("start_time") < timestamp_ntz_literal(scored_from)
    train_risk_model(db, bookings.filter(is_train))

    scores = db.write(
        score_risk(db, bookings.filter(~is_train)).select("seq", "cancelled", "risk")
    )
    metrics = evaluate_risk_scores(db.read(scores))
    db.commit(replace={"cancellation_risk": scores, "cancellation_quality": metrics})
    log.info("cancellation risk: %s", db.read("cancellation_quality").first())
    return db.read("cancellation_risk")


def train_risk_model(db: Warehouse, bookings: DataFrame) -> None:
    """Fit the model to requests with ``start_time`` and ``cancelled``, and save it."""
    examples = bookings.withColumn("label", col("cancelled").cast("long"))
    (base_rate,) = examples.agg((total("label") + 1) / (count("*") + 2)).first()
    player_stats = db.write(aggregate_labels(examples, ["player_id"]))
    features = _build_features(
        examples, db.read(player_stats), base_rate, training=True
    )
    train_data = materialize(with_dummy_examples(features, _FEATURE_COUNT, labels=2))
    path = db.new_folder()
    LogisticRegression(family="binomial", regParam=0.001, tol=1e-5).fit(
        train_data
    ).save(path)
    db.commit(
        replace={_PLAYER_STATS_TABLE: player_stats},
        marks={_MODEL_TABLE: {"path": path, "share": base_rate}},
    )


def score_risk(db: Warehouse, bookings: DataFrame) -> DataFrame:
    """Add ``risk`` to requests with ``start_time``, using the model saved in the warehouse."""
    metadata = db.mark(_MODEL_TABLE)
    features = _build_features(
        bookings, db.read(_PLAYER_STATS_TABLE), metadata["share"], training=False
    )
    scored = LogisticRegressionModel.load(metadata["path"]).transform(features)
    risk = F.round(vector_to_array(col("probability"))[1], DECIMALS)
    return scored.select(*bookings.columns, risk.alias("risk"))


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Return the request count, exact ROC AUC (ties count half), mean risk and cancellation rate.

    Risks are rounded to a fixed precision, which bounds the row count in the unpartitioned window.
    """
    positives = col("hits")
    negatives = col("misses")
    row_count = col("hits") + col("misses")
    negatives_below = F.sum(negatives).over(Window.orderBy("risk")) - negatives / 2
    return (
        scores.groupBy("risk")
        .agg(
            count_if("cancelled").alias("hits"),
            count_if(~col("cancelled")).alias("misses"),
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            total(row_count).alias("requests"),
            try_divide(
                try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("auc"),
            try_divide(F.sum(row_count * col("risk")), F.sum(row_count)).alias(
                "mean_risk"
            ),
            try_divide(F.sum(positives), F.sum(row_count)).alias("cancelled_share"),
        )
    )


def _build_labelled_requests(requests: DataFrame, offers: DataFrame) -> DataFrame:
    last_cancels = (
        requests.filter(is_cancel())
        .groupBy(*BOOKING_KEYS)
        .agg(F.max("seq").alias("last_cancel"))
    )
    bookings = deduplicate_booking_requests(
        requests.filter(isnotnull("requested_at")), "requested_at"
    )
    cancelled = is_true(col("last_cancel") > col("seq")).alias("cancelled")
    return with_match(join_skewed(bookings, last_cancels, BOOKING_KEYS), offers).select(
        "seq", *BOOKING_KEYS, "requested_at", "start_time", cancelled
    )


def _build_features(
    bookings: DataFrame, player_stats: DataFrame, base_rate: float, *, training: bool
) -> DataFrame:
    encoded = with_target_encoding(
        bookings, player_stats, "habit", lit(base_rate), weight=8, training=training
    )
    lead_days = (
        greatest(seconds_between("requested_at", "start_time"), lit(0))
        / SECONDS_PER_DAY
    )
    return encoded.select(
        "*", as_vector(log1p(lead_days), exp(-lead_days), col("habit") - base_rate)
    )
