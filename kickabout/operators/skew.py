"""Data skew utilities: detect hot keys and enable Spark's skew join optimization."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    least,
    row_number,
    struct,
)

from kickabout.operators.aggregates import total
from kickabout.sources.scratch import drop_materialized, materialize_measured

# Approximate maximum number of rows that a single task should sort or group.
TASK_ROWS = 1_000_000

# Sampling this many rows of a key estimates its row count to within about 5%.
_SAMPLED_ROWS = 500


def hide_partitioning(df: DataFrame, *keys: str) -> DataFrame:
    """Hide the partitioning on ``keys`` from the query planner without changing any values."""
    return df.withColumns({key: least(key, key) for key in keys})


def join_skewed(
    rows: DataFrame, other: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join on a potentially skewed key, keeping the plan eligible for AQE skew join optimization.

    Spark broadcasts ``other`` if its measured size is small. Otherwise it splits a skewed partition
    only if both sides come directly from a shuffle and no downstream operator relies on the output
    being partitioned by the join key. Aggregating on that key before or after a plain join would
    prevent the split.
    """
    keys = [on] if isinstance(on, str) else on
    return hide_partitioning(
        rows.join(hide_partitioning(other, *keys), keys, how), *keys
    )


def spread(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition unskewed data by ``keys``, sizing partitions by the estimated row count ``rows``.

    By default Spark sizes tasks by compressed bytes, which underestimates the work for narrow rows.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(rows / TASK_ROWS)), *keys)


def split_by_key(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint keys, ready for grouping or joining on ``keys``.

    Regular keys are repartitioned with ``spread``. Hot keys, which would each fill a task, keep
    their partitioning so that Spark can aggregate them map-side or split them in a join. They are
    detected by sampling, which affects only the plan, not the result. ``weight`` is the number of
    rows that each input row will expand to, and defaults to one.
    """
    sample, threshold = _sample(df, TASK_ROWS)
    key = struct(*keys)
    is_hot = col("_rows") >= threshold
    row_count = count("*") if weight is None else F.sum(weight)
    key_counts, metrics = materialize_measured(
        sample.groupBy(key.alias("_hot")).agg(row_count.alias("_rows")),
        rows=total("_rows"),
        hot=count_if(is_hot),
    )
    num_rows = metrics["rows"] * TASK_ROWS // threshold
    if not metrics["hot"]:
        drop_materialized(key_counts)
        return [
            (
                spread(df, keys, num_rows)
                if num_rows > TASK_ROWS or weight is not None
                else df
            )
        ]
    hot_keys = broadcast(key_counts.filter(is_hot))
    condition = key == col("_hot")
    return [
        spread(df.join(hot_keys, condition, "left_anti"), keys, num_rows),
        df.join(hot_keys, condition, "left_semi"),
    ]


def has_hot_key(df: DataFrame, keys: Sequence[str], rows: int) -> bool:
    """Estimate by sampling whether any column in ``keys`` has a value in at least ``rows`` rows."""
    sample, threshold = _sample(df, rows)
    key_counts = sample.groupingSets([[key] for key in keys], *keys).count()
    return not key_counts.filter(col("count") >= threshold).isEmpty()


def find_hot_keys(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Return the values of ``key`` estimated by sampling to occur in at least ``rows`` rows."""
    sample, threshold = _sample(df, rows)
    return sample.groupBy(key).count().filter(col("count") >= threshold).select(key)


def estimate_split_points(
    df: DataFrame, keys: Sequence[str], order: str, rows: int
) -> list[int]:
    """Estimate the ``order`` values at which any group's row count reaches a multiple of ``rows``.

    Returns at most one split point for every ``rows`` rows of ``df``.
    """
    sample, threshold = _sample(df, rows)
    position = row_number().over(Window.partitionBy(*keys).orderBy(order))
    boundaries = sample.withColumn("_position", position).filter(
        col("_position") % threshold == 0
    )
    return sorted({point for (point,) in boundaries.select(order).collect()})


def _sample(df: DataFrame, rows: int) -> tuple[DataFrame, int]:
    threshold = min(rows, _SAMPLED_ROWS)
    return df.sample(fraction=threshold / rows, seed=0), threshold
