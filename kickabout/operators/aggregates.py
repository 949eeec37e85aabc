"""Helpers for counts, unions and date spines."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, lit, when

from kickabout.functions import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def frequency(df: DataFrame, *keys: ColumnOrName, name: str) -> DataFrame:
    """Count rows per key; null keys form their own group."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def total(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with each DataFrame's row count in a column named after its key."""
    tags = union_all(
        df.select(lit(i).alias("tag")) for i, df in enumerate(dfs.values())
    )
    return tags.agg(
        *(count_if(col("tag") == i).alias(name) for i, name in enumerate(dfs))
    )


def segment_counts(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    segments: Mapping[str, Column],
) -> DataFrame:
    """Return one row with the number of facts whose dimension row meets each segment's condition.

    Facts are pre-aggregated by join key, so a hot key contributes only one row to the join.
    """
    fact_counts = frequency(facts, join_key, name="_facts").join(dimension, join_key)
    return fact_counts.agg(
        *(
            total(when(condition, col("_facts"))).alias(name)
            for name, condition in segments.items()
        )
    )


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per ``day`` from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(date_add(lit(start_date), col("id").cast("int")).alias("day"))
