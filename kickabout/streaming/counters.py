"""Streaming counts that do not depend on the order in which rows arrive.

Late rows must never be dropped, so these jobs set no watermark and their state never expires.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    lit,
    pmod,
)
from pyspark.sql.streaming import StreamingQuery

from kickabout.functions.clock import epoch_day
from kickabout.operators.bookings import as_matches, is_book, is_cancel
from kickabout.operators.friends import USER_PAIR_KEYS, as_user_pairs, get_friendships
from kickabout.sources.scratch import materialize, materialize_measured
from kickabout.sources.warehouse import PARTITION_COLUMN, Partitions, Warehouse
from kickabout.streaming.runner import BatchChanges, Trigger, start, upsert

# Number of hash partitions used to store friend pairs.
_FRIEND_PARTITIONS = 16


def count_friend_messages(
    messages: DataFrame, db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert each friend pair's message count and latest timestamp into ``friend_message_counts``.

    Messages are aggregated before the join with friendships, so a hot pair joins as a single row.
    """
    table = "friend_message_counts"
    friendships = materialize(get_friendships(db.read("friend_requests")))
    totals = (
        as_user_pairs(messages, "from_user_id", "to_user_id")
        .groupBy(*USER_PAIR_KEYS)
        .agg(
            count("*").alias("total_messages"),
            F.max("created_at").alias("last_message_at"),
        )
    )

    def process_batch(updated_totals: DataFrame) -> BatchChanges:
        partition_expr = pmod(F.hash(*USER_PAIR_KEYS), lit(_FRIEND_PARTITIONS))
        updates, metrics = materialize_measured(
            updated_totals.join(friendships, USER_PAIR_KEYS),
            parts=collect_set(partition_expr),
        )
        return BatchChanges(
            replace={
                table: upsert(
                    db, table, updates, USER_PAIR_KEYS, partition_expr, metrics["parts"]
                )
            }
        )

    return start(totals, db, table, process_batch, trigger, stateful=True)


def count_daily_demand(
    requests: DataFrame, db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Upsert book and cancel request counts per stadium and request date into ``daily_demand``.

    Every request is kept in streaming state, so it is counted once however late it is redelivered.
    Deduplication aggregates the first and last batch time of each request. Unlike
    ``dropDuplicates``, this combines large numbers of duplicates before the shuffle. The table is
    partitioned by day, and a micro-batch reads and overwrites only the affected partitions.
    """
    group_keys = ["stadium_id", "day"]
    first_deliveries = (
        requests.filter(is_book() | is_cancel())
        .withColumn("batch_time", current_timestamp())
        .groupBy("seq", "op", "match_id", col("requested_at").cast("date").alias("day"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )

    def process_batch(batch: DataFrame) -> BatchChanges:
        counts, metrics = materialize_measured(
            batch.groupBy("match_id", "day")
            .agg(
                count_if(is_book()).alias("books"),
                count_if(is_cancel()).alias("cancels"),
            )
            .join(as_matches(db.read("match_offer")), "match_id")
            .select(*group_keys, "books", "cancels"),
            days=collect_set(epoch_day("day")),
        )
        if db.has("daily_demand"):
            counts = counts.union(
                db.read(db.stored("daily_demand").partitions(metrics["days"]))
            )
        totals = counts.groupBy(*group_keys).agg(
            *(F.sum(op).alias(op) for op in ("books", "cancels"))
        )
        partitions = Partitions(
            totals.withColumn(PARTITION_COLUMN, epoch_day("day")), metrics["days"]
        )
        return BatchChanges(replace={"daily_demand": partitions})

    return start(
        first_deliveries, db, "daily_demand", process_batch, trigger, stateful=True
    )
