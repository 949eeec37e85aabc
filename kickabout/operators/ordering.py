"""Numbering, ranking and running aggregates that never sort a table or a hot key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from kickabout.functions import ColumnOrName, column, is_true
from kickabout.operators.skew import hide_partitioning
from kickabout.sources.scratch import materialize

# Largest k for which each partition's top k rows are merged in a single task.
SMALL_RANK_LIMIT = 1_000

# Range of integer order values that `add_running_aggregate` handles in one window partition.
RUNNING_BUCKET_WIDTH = 1 << 20


def add_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers. ``order_by`` must have no ties.

    Rows are range-partitioned, sorted and materialized with their offset in the partition, which
    keeps the numbers stable across task retries. Only per-partition summaries are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_slice")
    ]
    return sorted_df.select(*df.columns, (col("_serial") + offset).alias(output_col))


def rank_by_count(
    df: DataFrame, count_col: str, output_col: str = "position"
) -> DataFrame:
    """Rank rows by descending ``count_col``. Ties share a rank and leave gaps, as in SQL RANK.

    Ranks are computed on a histogram of the counts. Counts that sum to n have at most sqrt(2n)
    distinct values (1.4 million for a trillion rows), which bounds the size of both the window
    and the broadcast.
    """
    histogram = df.groupBy(count_col).agg(count("*").alias("_rows"))
    cumulative_rows = F.sum("_rows").over(Window.orderBy(desc(count_col)))
    ranks = histogram.select(
        count_col, (cumulative_rows - col("_rows") + 1).alias(output_col)
    )
    return df.join(broadcast(ranks), count_col).select(*df.columns, output_col)


def top(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows with their row numbers. ``order_by`` must have no ties."""
    if k > SMALL_RANK_LIMIT:
        return add_global_row_number(df, order_by, output_col).filter(
            col(output_col) <= k
        )
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows per key with their row numbers.

    For a small ``k``, Spark itself limits each key to ``k`` rows per task before the shuffle.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if k > int(threshold):
        return rank_up_to(df, keys, order_by, lit(k), output_col).filter(
            col(output_col).isNotNull()
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= k)


def rank_up_to(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: Column,
    output_col: str,
) -> DataFrame:
    """Add row numbers for the first ``limit`` rows per key, and null for the remaining rows.

    ``limit`` may differ between keys. Rows are first ranked within salted shards of their key.
    Only rows within the limit in their shard can qualify overall, so only those are ranked together.
    """
    num_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def rank_within(partition_col: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*keys, partition_col).orderBy(*order_by)
        )

    return (
        hide_partitioning(df, *keys)
        .withColumn("_shard", pmod(xxhash64(*df.columns), lit(num_shards)))
        .withColumn("_out_in_shard", when(rank_within("_shard") > limit, col("_shard")))
        .withColumn(
            "_rank", when(col("_out_in_shard").isNull(), rank_within("_out_in_shard"))
        )
        .select(
            *df.columns, when(col("_rank") <= limit, col("_rank")).alias(output_col)
        )
    )


def add_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    agg_func: Callable[[ColumnOrName], Column],
    output_col: str,
    *,
    backwards: bool = False,
    stretch: Column | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Add the running sum, minimum or maximum of ``value`` per key, including tied rows.

    Each key is bucketed by ``stretch``, which defaults to ``order_col`` ranges of
    ``RUNNING_BUCKET_WIDTH`` integers. Bucket aggregates are accumulated first, and each bucket is
    then seeded with a carry-in row. A window partition therefore holds either one bucket of a key
    or one row per bucket. If ``hot_keys`` is false, a plain window is used instead.
    """

    def build_sort_key(col_name: str) -> Column:
        return desc_nulls_first(col_name) if backwards else asc_nulls_first(col_name)

    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy(build_sort_key(order_col))
        return df.withColumn(output_col, agg_func(value).over(key_window))

    stretch = (
        floor(col(order_col) / RUNNING_BUCKET_WIDTH) if stretch is None else stretch
    )
    bucketed = df.withColumns(
        {"_stretch": stretch, "_value": value, "_real": lit(True)}
    )
    bucketed = hide_partitioning(bucketed, *keys)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(build_sort_key("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in = (
        bucketed.groupBy(*keys, "_stretch")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(preceding_window))
        .filter(col("_value").isNotNull())
    )
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy(
        build_sort_key(order_col)
    )
    return (
        bucketed.unionByName(carry_in, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(bucket_window))
        .filter("_real")
        .select(*df.columns, output_col)
    )


def sentinel_last(value: ColumnOrName, sentinel: object = 0) -> list[Column]:
    """Return ascending sort keys that put nulls first and ``sentinel`` values last."""
    return [is_true(column(value) == sentinel), column(value).asc_nulls_first()]
