"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of an iterative job, and gives
the optimizer accurate size statistics for downstream joins.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from kickabout.sources.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kickabout-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scope, or the application's shared directory."""
    app_id = spark.sparkContext.applicationId
    parent_dir = _scope.get() or f"{get_checkpoint_dir(spark)}/kickabout-{app_id}"
    return f"{parent_dir}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new directory that is deleted on exit."""
    scope_dir = new_scratch_path(spark, "steps")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        Location(spark, scope_dir).remove()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using the ``spark`` session if given."""
    spark = spark or df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_measured(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the named aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [column.alias(name) for name, column in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows, or those matching ``where``, in the same pass."""
    count_expr = count("*") if where is None else count_if(where)
    materialized_df, metrics = materialize_measured(df, rows=count_expr)
    return materialized_df, metrics["rows"]


@contextmanager
def pinned(partitioned: DataFrame, key: str) -> Iterator[DataFrame]:
    """Sort and cache a DataFrame partitioned by ``key``, so joins need not shuffle or sort it.

    The input should derive from data on disk, from which Spark recomputes any lost partitions.
    """
    cached_df = partitioned.sortWithinPartitions(key).persist()
    try:
        # The planner only sees the cache's partitioning once it is populated.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union any number of ``materialize`` results with the same schema in a single scan."""
    reader = dfs[0].sparkSession.read.schema(dfs[0].schema)
    return reader.parquet(*(_materialized_paths[df] for df in dfs))


def drop_materialized(df: DataFrame) -> None:
    """Delete the files of an obsolete ``materialize`` result. No-op for any other DataFrame."""
    path = _materialized_paths.pop(df, None)
    if path:
        Location(df.sparkSession, path).remove()
