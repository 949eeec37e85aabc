"""Friendship graph analysis and message counts between friends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when

from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.friends import (
    USER_PAIR_KEYS,
    count_friend_messages,
    get_friendships,
    is_approved,
)
from kickabout.operators.graph import connected_components, hop_distances
from kickabout.operators.joins import semi_join_all, semi_join_any
from kickabout.operators.ordering import rank_by_count, top_k_per_key
from kickabout.settings import CHIEF_ORGANISER_ID
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse


def top_correspondent(
    spark: SparkSession, source: str, *, user: int = CHIEF_ORGANISER_ID, k: int = 1
) -> DataFrame:
    """Return a user's top ``k`` friends by messages exchanged, breaking ties by lowest id."""
    db = Warehouse(spark, source)

    def read_user_rows(table: str, from_column: str, to_column: str) -> DataFrame:
        return db.read(table).filter(
            (col(from_column) == user) | (col(to_column) == user)
        )

    message_counts = count_friend_messages(
        read_user_rows("messages", "from_user_id", "to_user_id"),
        read_user_rows("friend_requests", "initiator_user_id", "target_user_id"),
    )
    friends = message_counts.filter(col("friend_id") == user).select(
        "user_id", "total_messages"
    )
    return friends.orderBy(desc("total_messages"), "user_id").limit(k)


def top_correspondent_for_all(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's top friend by messages exchanged."""
    db = Warehouse(spark, source)
    message_counts = count_friend_messages(
        db.read("messages"), db.read("friend_requests")
    )
    top_friends = top_k_per_key(
        message_counts, ["user_id"], [desc("total_messages"), "friend_id"], 1
    )
    return top_friends.drop("position")


def top_correspondent_legacy(
    spark: SparkSession, source: str, *, user: int = CHIEF_ORGANISER_ID
) -> DataFrame:
    """Rank a user's friends using the legacy logic, for reconciliation with ``top_correspondent``.

    For friends the user invited, only messages exchanged with the user are counted, as intended.
    For friends who invited the user, messages exchanged with anyone are counted.
    """
    db = Warehouse(spark, source)
    approved = db.read("friend_requests").filter(is_approved())
    invitees = approved.filter(col("initiator_user_id") == user).select(
        "target_user_id"
    )
    inviters = approved.filter(col("target_user_id") == user).select(
        "initiator_user_id"
    )
    participants = union_all(
        db.read("messages").select(
            col(src).alias("user_id"), when(col(dst) == user, col(src)).alias("contact")
        )
        for src, dst in [("from_user_id", "to_user_id"), ("to_user_id", "from_user_id")]
    )
    message_counts = frequency(participants, "user_id", "contact", name="messages")
    eligible_counts = semi_join_any(
        message_counts, {"user_id": inviters, "contact": invitees}
    )
    totals = eligible_counts.groupBy("user_id").agg(
        F.sum("messages").alias("total_messages")
    )
    return rank_by_count(totals, "total_messages")


def friend_components(spark: SparkSession, source: str) -> DataFrame:
    """Find the friendship graph's connected components, each identified by its lowest player id."""
    db = Warehouse(spark, source)
    players = db.read("players").select(col("id").alias("node"))
    edges = get_friendships(db.read("friend_requests"))
    for endpoint in USER_PAIR_KEYS:
        edges = semi_join_all(edges, endpoint, [players])
    return players.join(
        connected_components(materialize(edges)), "node", "left"
    ).select(
        col("node").alias("player_id"),
        coalesce("group", "node").alias("network_id"),
        coalesce("size", lit(1)).alias("network_size"),
    )


def friend_distance(
    spark: SparkSession, source: str, *, user: int = CHIEF_ORGANISER_ID
) -> DataFrame:
    """Return the hop distance from ``user`` to every reachable user in the friendship graph."""
    edges = get_friendships(Warehouse(spark, source).read("friend_requests"))
    return hop_distances(edges, user).toDF("user_id", "hops")
