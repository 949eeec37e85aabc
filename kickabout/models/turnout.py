"""Forecasting the number of bookings per match.

Turnout is target-encoded at increasingly fine levels: stadium capacity, stadium, and weekly slot
at that stadium. Each level is smoothed towards its parent where history is sparse. A linear
regression then combines the encodings. The target is log-transformed to limit the effect of
outliers on the averages.
"""

import logging
from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    rint,
    weekday,
)

from kickabout.functions.clock import timestamp_ntz_literal, is_weekend, second_of_day
from kickabout.models.features import (
    DECIMALS,
    as_vector,
    aggregate_labels,
    with_target_encoding,
    with_dummy_examples,
)
from kickabout.operators.bookings import occupancy
from kickabout.settings import HOLDOUT, current_time
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Stored, Warehouse

log = logging.getLogger(__name__)

_MODEL_TABLE = "turnout_model"
_SLOT_SECONDS = 900
_ENCODING_LEVELS = {
    "turnout_by_size": ["capacity"],
    "turnout_by_hour": ["weekend", "hour"],
    "turnout_by_stadium": ["stadium_id"],
    "turnout_by_slot": ["stadium_id", "weekday", "slot"],
}
_FEATURES = ["by_size", "by_stadium", "by_stadium_and_hour", "by_slot"]


def match_turnout_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    holdout: timedelta = HOLDOUT,
) -> DataFrame:
    """Train on older matches and return predicted and actual turnout for the ``holdout`` period.

    Also writes the mean absolute error of the model and of a mean baseline to ``turnout_quality``.
    """
    now = now or current_time()
    inputs = Warehouse(spark, source)
    db = inputs.branch(target)
    past_offers = inputs.read("match_offer").filter(
        col("start_time") <= timestamp_ntz_literal(now)
    )
    matches = materialize(
        occupancy(past_offers, inputs.read("stadiums"), inputs.read("matches_players"))
    )
    is_train = col("start_time") < timestamp_ntz_literal(now - holdout)
    train_turnout_model(db, matches.filter(is_train))

    forecast = predict_turnout(db, matches.filter(~is_train))
    forecast = db.write(
        forecast.select("match_id", col("booked").alias("actual"), "predicted")
    )
    (mean_turnout,) = matches.filter(is_train).agg(avg("booked")).first()
    actual = col("actual")
    metrics = db.read(forecast).agg(
        count("*").alias("matches"),
        avg(F.abs(actual - col("predicted"))).alias("model_error"),
        avg(F.abs(actual - lit(mean_turnout))).alias("baseline_error"),
    )
    db.commit(replace={"turnout_forecast": forecast, "turnout_quality": metrics})
    log.info("turnout forecast: %s", db.read("turnout_quality").first())
    return db.read("turnout_forecast")


def train_turnout_model(db: Warehouse, matches: DataFrame) -> None:
    """Fit the model to matches with ``capacity`` and ``booked``, and save it in the warehouse."""
    label = log1p("booked").cast("decimal(10,8)")
    examples = _with_calendar_features(matches).withColumn("label", label)
    global_mean = float(examples.agg(avg("label")).first()[0] or 0)
    encodings = db.write_all(
        {
            name: aggregate_labels(examples, keys)
            for name, keys in _ENCODING_LEVELS.items()
        }
    )
    features = _build_features(db, examples, encodings, global_mean, training=True)
    regression = LinearRegression(solver="normal", regParam=0.001)
    model = regression.fit(
        materialize(with_dummy_examples(features, len(_FEATURES), labels=1))
    )
    path = db.new_folder()
    model.save(path)
    db.commit(
        replace=encodings, marks={_MODEL_TABLE: {"path": path, "mean": global_mean}}
    )


def predict_turnout(db: Warehouse, matches: DataFrame) -> DataFrame:
    """Add ``predicted`` to matches with ``capacity``, using the model saved in the warehouse."""
    metadata = db.mark(_MODEL_TABLE)
    encodings = {name: db.stored(name) for name in _ENCODING_LEVELS}
    features = _build_features(
        db,
        _with_calendar_features(matches),
        encodings,
        metadata["mean"],
        training=False,
    )
    predicted = F.round(expm1(greatest("prediction", lit(0.0))), DECIMALS)
    scored = LinearRegressionModel.load(metadata["path"]).transform(features)
    return scored.select(*matches.columns, predicted.alias("predicted"))


def _with_calendar_features(matches: DataFrame) -> DataFrame:
    return matches.withColumns(
        {
            "weekday": weekday("start_time"),
            "weekend": is_weekend("start_time"),
            "hour": hour("start_time"),
            "slot": rint(second_of_day("start_time") / _SLOT_SECONDS).cast("int"),
        }
    )


def _build_features(
    db: Warehouse,
    df: DataFrame,
    encodings: dict[str, Stored],
    global_mean: float,
    *,
    training: bool,
) -> DataFrame:
    stadium_hour_estimate = col("by_stadium") * col("by_hour") / (global_mean or 1.0)
    for name, prior, prior_weight in [
        ("by_size", lit(global_mean), 3),
        ("by_hour", lit(global_mean), 20),
        ("by_stadium", col("by_size"), 3),
        ("by_slot", stadium_hour_estimate, 3),
    ]:
        label_stats = db.read(encodings[f"turnout_{name}"])
        df = with_target_encoding(
            df, label_stats, name, prior, prior_weight, training=training
        )
    return df.withColumn("by_stadium_and_hour", stadium_hour_estimate).select(
        "*", as_vector(*_FEATURES)
    )
