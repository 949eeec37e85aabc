"""File source and exactly-once sink shared by all streaming jobs."""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kickabout.sources.schema import Table
from kickabout.sources.scratch import materialize, scratch_scope
from kickabout.sources.warehouse import PARTITION_COLUMN, Partitions, Rows, Warehouse

Trigger = Mapping[str, Any] | None

# State never expires, so keep it off-heap and avoid uploading a full snapshot after every batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchChanges(NamedTuple):
    """A micro-batch's rows to append and replace, keyed by table, and any progress markers."""

    append: Mapping[str, Rows] | None = None
    replace: Mapping[str, Rows] | None = None
    marks: Mapping[str, Any] | None = None


def upsert(
    db: Warehouse,
    table: str,
    df: DataFrame,
    key: list[str],
    partition_expr: Column,
    partition_ids: Collection[int],
) -> Partitions:
    """Return the partitions ``partition_ids`` of ``table`` with ``df`` upserted on ``key``."""
    if db.has(table):
        existing = db.read(db.stored(table).partitions(partition_ids))
        df = df.unionByName(existing.join(df, key, "left_anti"))
    return Partitions(df.withColumn(PARTITION_COLUMN, partition_expr), partition_ids)


def read_stream(
    spark: SparkSession, path: str, table: Table, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, oldest first, with a declared schema."""
    reader = spark.readStream.schema(table.schema).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame,
    db: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], BatchChanges],
    trigger: Trigger = None,
    *,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that commits ``process_batch(batch)`` together with each micro-batch's ID.

    Spark replays a batch if the job stopped before checkpointing its progress. The committed batch
    ID makes such replays idempotent. ``trigger`` holds the arguments for Spark's ``trigger``.
    A ``stateful`` stream runs in update mode, with its state on the executors' disks.
    """
    last_batch_marker = f"{name}.last_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(db.spark):
            if stateful:
                # State advances only if the batch is fully consumed, even on a replay. Reading it
                # back in the main session also restores adaptive query execution downstream.
                batch = materialize(batch, db.spark)
            if db.mark(last_batch_marker) == [str(db.root), batch_id]:
                return
            changes = process_batch(batch)
            markers = {
                **(changes.marks or {}),
                last_batch_marker: [str(db.root), batch_id],
            }
            db.commit(append=changes.append, replace=changes.replace, marks=markers)

    writer = (
        stream.writeStream.outputMode("update" if stateful else "append")
        .option("checkpointLocation", f"{db.root}/_streams/{name}")
        .foreachBatch(commit_batch)
    )
    with _state_store_defaults(stream.sparkSession) if stateful else nullcontext():
        return (writer.trigger(**trigger) if trigger else writer).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings; a query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
