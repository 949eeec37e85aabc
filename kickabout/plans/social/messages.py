"""Maintenance jobs and reports for the messages table."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.functions.routines import register_hello
from kickabout.operators.aggregates import frequency
from kickabout.operators.graph import page_rank
from kickabout.operators.joins import decode
from kickabout.operators.rewrite import cast_by_position, delete_where, keep_latest
from kickabout.operators.sketches import find_heavy_hitters
from kickabout.settings import current_time
from kickabout.sources.warehouse import Warehouse


def purge_future_messages(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> DataFrame:
    """Delete messages created after 00:00 today, and return the updated table."""
    now = now or current_time()
    db = Warehouse(spark, source).branch(target)
    is_after_cutoff = col("created_at") > timestamp_ntz_literal(
        datetime.combine(now.date(), time.min)
    )
    return db.save("messages", delete_where(db.read("messages"), is_after_cutoff))


def keep_latest_messages_per_user(
    spark: SparkSession, source: str, target: str | None = None, *, keep: int = 5
) -> DataFrame:
    """Retain the latest ``keep`` messages per recipient, and return the updated table."""
    db = Warehouse(spark, source).branch(target)
    latest_df = keep_latest(
        db.read("messages"), "created_at", "id", keep, per=["to_user_id"]
    )
    return db.save("messages", latest_df)


def rebuild_message_totals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``message_counts`` from sent, then received counts, and return per-user totals."""
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    sent_df, received_df = (
        frequency(
            source_db.read("messages").filter(isnotnull(user_col)),
            user_col,
            name="messages",
        )
        for user_col in ("from_user_id", "to_user_id")
    )
    staged_df = db.save("message_counts", sent_df.toDF("user_id", "total_messages"))
    db.commit(
        append={"message_counts": cast_by_position(received_df, staged_df.schema)}
    )
    return (
        db.read("message_counts")
        .groupBy("user_id")
        .agg(
            count("*").alias("staged_rows"),
            F.sum("total_messages").alias("total_messages"),
        )
    )


def day_part_greeting(spark: SparkSession, source: str) -> DataFrame:
    """Return a time-of-day greeting for each message, using the SQL function ``hello``."""
    register_hello(spark)
    messages_df = Warehouse(spark, source).read("messages")
    return messages_df.selectExpr("id", "hello(created_at) AS greeting")


def decode_both_endpoints(spark: SparkSession, source: str) -> DataFrame:
    """Look up the last names of each message's sender and recipient."""
    db = Warehouse(spark, source)
    column_mapping = {"from_user_id": "from_name", "to_user_id": "to_name"}
    enriched_df = decode(
        db.read("messages"), db.read("players"), "id", "lastname", column_mapping
    )
    return enriched_df.select("id", *column_mapping.values())


def message_influence_rank(
    spark: SparkSession, source: str, *, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute each user's PageRank in the message graph, normalized to a mean of 1."""
    messages_df = Warehouse(spark, source).read("messages")
    non_self_messages_df = messages_df.filter(col("from_user_id") != col("to_user_id"))
    edges_df = frequency(
        non_self_messages_df, "from_user_id", "to_user_id", name="messages"
    )
    return page_rank(edges_df, damping, tolerance).toDF("user_id", "score")


def approx_heavy_recipients(
    spark: SparkSession, source: str, *, share: float = 0.002
) -> DataFrame:
    """Return users who receive at least ``share`` of all messages, with approximate counts."""
    heavy_hitters_df = find_heavy_hitters(
        Warehouse(spark, source).read("messages"), "to_user_id", share
    )
    return heavy_hitters_df.toDF("user_id", "approx_messages", "all_messages")
