"""Friendships and message counts between friends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, lit, stack

USER_PAIR_KEYS = ["user_a", "user_b"]


def is_approved() -> Column:
    return col("status") == "approved"


def as_user_pairs(df: DataFrame, from_col: str, to_col: str) -> DataFrame:
    """Keep rows between different users, adding the lower id as ``user_a`` and higher as ``user_b``."""
    return df.filter(col(from_col) != col(to_col)).withColumns(
        {"user_a": least(from_col, to_col), "user_b": greatest(from_col, to_col)}
    )


def get_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct (user_a, user_b) pairs with a request in either direction."""
    pairs = as_user_pairs(requests, "initiator_user_id", "target_user_id")
    return pairs.select(*USER_PAIR_KEYS).distinct()


def get_friendships(requests: DataFrame) -> DataFrame:
    """Return the distinct (user_a, user_b) pairs with an approved request."""
    return get_requested_pairs(requests.filter(is_approved()))


def count_friend_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Return (user_id, friend_id, sent, received, total_messages), with one row per direction.

    Messages are aggregated per user pair before the join with friendships.
    """
    is_a_to_b = col("from_user_id") == col("user_a")
    both_directions = stack(
        lit(2), "user_a", "user_b", "up", "down", "user_b", "user_a", "down", "up"
    )
    return (
        as_user_pairs(messages, "from_user_id", "to_user_id")
        .groupBy(*USER_PAIR_KEYS)
        .agg(count_if(is_a_to_b).alias("up"), count_if(~is_a_to_b).alias("down"))
        .join(get_friendships(requests), USER_PAIR_KEYS)
        .select(both_directions.alias("user_id", "friend_id", "sent", "received"))
        .withColumn("total_messages", col("sent") + col("received"))
    )
