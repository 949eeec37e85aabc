"""Denormalized player activity mart for analytics."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, struct, when

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.aggregates import frequency
from kickabout.operators.bookings import as_matches
from kickabout.operators.friends import USER_PAIR_KEYS, get_friendships
from kickabout.operators.skew import join_skewed
from kickabout.operators.tariffs import summarize_bands
from kickabout.settings import current_time
from kickabout.sources.warehouse import Warehouse


def player_activity_mart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> DataFrame:
    """Write per-player metrics for matches, spending, usual stadium, friends, messages and likes.

    Spending sums the lowest applicable price of each booking up to ``now``. Each table is
    aggregated per player before the final joins, so highly active players do not skew them.
    """
    now = now or current_time()
    db = Warehouse(spark, source)
    friends = get_friendships(db.read("friend_requests")).select(
        explode(array(*USER_PAIR_KEYS))
    )
    senders = db.read("messages").select(col("from_user_id").alias("player_id"))
    owners = db.read("media").select("id", "user_id").toDF("media_id", "player_id")
    like_counts = frequency(db.read("likes"), "media_id", name="likes").join(
        owners, "media_id"
    )
    player_dfs = [
        db.read("players").select(col("id").alias("player_id")),
        db.read("player_profiles").select("player_id", "homeland"),
        _aggregate_booking_stats(db, now),
        frequency(friends.toDF("player_id"), "player_id", name="friends"),
        frequency(senders, "player_id", name="messages_sent"),
        like_counts.groupBy("player_id").agg(F.sum("likes").alias("likes_received")),
    ]
    joined = reduce(lambda acc, df: acc.join(df, "player_id", "left"), player_dfs)
    metric_columns = [
        "played",
        "upcoming",
        "spent",
        "friends",
        "messages_sent",
        "likes_received",
    ]
    return db.branch(target).save("player_activity", joined.fillna(0, metric_columns))


def _aggregate_booking_stats(db: Warehouse, now: datetime) -> DataFrame:
    match_prices = summarize_bands(
        as_matches(db.read("match_offer")), db.read("tariffs")
    )
    is_past = col("start_time") <= timestamp_ntz_literal(now)
    played = col("played")
    has_played_at_stadium = isnotnull("stadium_id") & (played > 0)
    most_played = F.min(when(has_played_at_stadium, struct(-played, "stadium_id")))
    return (
        join_skewed(db.read("matches_players"), match_prices, "match_id", "inner")
        .groupBy("player_id", "stadium_id")
        .agg(
            count_if(is_past).alias("played"),
            count_if(~is_past).alias("upcoming"),
            F.max(when(is_past, col("start_time"))).alias("last_played"),
            F.sum(when(is_past, col("lowest_price"))).alias("spent"),
        )
        .groupBy("player_id")
        .agg(
            F.sum(played).alias("played"),
            F.sum("upcoming").alias("upcoming"),
            F.max("last_played").alias("last_played"),
            most_played["stadium_id"].alias("usual_stadium"),
            F.sum("spent").cast("decimal(18,2)").alias("spent"),
        )
    )
