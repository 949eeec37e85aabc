"""Target encoding for keys whose cardinality is too high for one-hot encoding.

Label statistics are stored in tables and joined, so they scale with the data. They are tracked per
fold, with folds assigned by match. Training rows use only out-of-fold statistics, which prevents
target leakage and the resulting overfitting.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    struct,
    when,
)

from kickabout.operators.aggregates import total

NUM_FOLDS = 5

# Floating-point sums vary in their low-order bits with task completion order.
# Predictions are rounded to this many decimals to keep the output deterministic.
DECIMALS = 6


def aggregate_labels(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows and sum ``label`` (an exact numeric type) per key, both overall and per fold."""

    def aggregate_where(condition: Column) -> Column:
        label_sum = total(when(condition, col("label")))
        return struct(count_if(condition).alias("rows"), label_sum.alias("labels"))

    by_fold = array(*(aggregate_where(_fold() == fold) for fold in range(NUM_FOLDS)))
    return examples.groupBy(*keys).agg(
        aggregate_where(lit(True)).alias("sums"), by_fold.alias("by_fold")
    )


def with_target_encoding(
    df: DataFrame,
    label_stats: DataFrame,
    output_col: str,
    prior: Column,
    weight: float,
    *,
    training: bool
) -> DataFrame:
    """Add the mean label of each row's key, smoothed toward ``prior`` by pseudocount ``weight``."""

    def get_stat(field: str) -> Column:
        in_fold = col("by_fold")[_fold()][field] if training else lit(0)
        return coalesce(col("sums")[field] - in_fold, lit(0))

    smoothed_mean = (get_stat("labels") + weight * prior) / (get_stat("rows") + weight)
    join_keys = label_stats.drop("sums", "by_fold").columns
    return df.join(label_stats, join_keys, "left").select(
        *df.columns, smoothed_mean.alias(output_col)
    )


def as_vector(*features: Column | str) -> Column:
    return array_to_vector(array(*features).cast("array<double>")).alias("features")


def with_dummy_examples(
    examples: DataFrame, num_features: int, labels: int
) -> DataFrame:
    """Add an all-zero example per label in ``range(labels)`` so fitting works on empty input."""
    dummy_rows = examples.sparkSession.range(labels, numPartitions=1)
    return examples.select("label", "features").union(
        dummy_rows.select("id", as_vector(*[lit(0)] * num_features))
    )


def _fold() -> Column:
    return pmod(F.hash("match_id"), lit(NUM_FOLDS))
