"""Partner analysis and community detection based on shared matches."""

import math
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    negate,
    struct,
    when,
)

from kickabout.functions.clock import timestamp_ntz_literal, is_within_window
from kickabout.operators.aggregates import frequency
from kickabout.operators.bookings import as_matches, with_match
from kickabout.operators.friends import get_requested_pairs
from kickabout.operators.graph import propagate_labels
from kickabout.operators.skew import join_skewed
from kickabout.operators.teammates import (
    shared_matches,
    find_similar_players,
    find_top_partners,
)
from kickabout.settings import PARTNER_WINDOW, current_time
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse


def co_participants_for_all(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    window: timedelta = PARTNER_WINDOW,
    k: int = 10,
) -> DataFrame:
    """Return each player's top ``k`` partners by shared match count in the trailing ``window``."""
    now = now or current_time()
    db = Warehouse(spark, source)
    recent = as_matches(db.read("match_offer")).filter(
        is_within_window("start_time", now, before=window)
    )
    return find_top_partners(db.read("matches_players"), k, matches=recent)


def teammate_friend_suggestions(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    min_shared: int = 3,
) -> DataFrame:
    """Suggest friendships between frequent teammates with no friend request in either direction."""
    now = now or current_time()
    db = Warehouse(spark, source)
    played = as_matches(db.read("match_offer")).filter(
        col("start_time") <= timestamp_ntz_literal(now)
    )
    teammates = shared_matches(db.read("matches_players"), min_shared, matches=played)
    requested_pairs = get_requested_pairs(db.read("friend_requests")).toDF(
        "player_a", "player_b"
    )
    return teammates.join(requested_pairs, requested_pairs.columns, "left_anti")


def regular_partners(
    spark: SparkSession,
    source: str,
    *,
    min_matches: int = 5,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Find the pairs of players who play most of their matches together.

    Uses the Jaccard similarity of the players' match sets. Rosters are small, so exact counting
    is as cheap as an approximate sketch and has no false negatives.
    """
    bookings = Warehouse(spark, source).read("matches_players")
    threshold = Fraction(str(min_similarity))
    min_shared = max(1, math.ceil(2 * min_matches * threshold / (1 + threshold)))
    return (
        find_similar_players(bookings, min_shared, min_similarity)
        .filter(least("matches_a", "matches_b") >= min_matches)
        .select("player_a", "player_b", "shared_matches", "similarity")
    )


def playing_communities(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    min_shared: int = 3,
    min_similarity: float = 0.05,
    min_lift: float = 2.0,
) -> DataFrame:
    """Detect communities by label propagation and return one row per player with a booking.

    An edge requires at least ``min_shared`` shared matches, a Jaccard similarity of at least
    ``min_similarity``, and at least ``min_lift`` times the overlap expected by chance. These
    thresholds filter out hub accounts. Communities are densely connected groups, identified by
    their lowest player id. Each includes its most-booked stadium and its share of bookings there.
    A player with no edges forms a singleton community. ``community_summary`` records the number
    of communities, players and iterations to convergence.
    """
    db = Warehouse(spark, source)
    offers = db.read("match_offer")
    bookings = db.read("matches_players")
    expected_shared = col("matches_a") / max(offers.count(), 1) * col("matches_b")
    edges = (
        find_similar_players(
            bookings, min_shared, min_similarity, matches=as_matches(offers)
        )
        .filter(col("shared_matches") >= min_lift * expected_shared)
        .select("player_a", "player_b")
    )
    communities, iterations = propagate_labels(edges)
    nodes = bookings.select(col("player_id").alias("node")).distinct()
    members = materialize(
        nodes.join(communities, "node", "left")
        .select("node", coalesce("group", "node"), coalesce("size", lit(1)))
        .toDF("player_id", "community_id", "community_size")
    )

    member_bookings = join_skewed(
        with_match(bookings, offers), members, "player_id", "inner"
    )
    booking_counts = frequency(member_bookings, "community_id", "stadium_id", name="n")
    sort_key = when(
        col("stadium_id").isNotNull(), struct(negate("n"), "stadium_id", "n")
    )
    home_stadiums = booking_counts.groupBy("community_id").agg(
        F.min(sort_key)["stadium_id"].alias("home_stadium_id"),
        (F.min(sort_key)["n"] / F.sum("n")).alias("home_share"),
    )
    enriched_members = join_skewed(members, home_stadiums, "community_id").select(
        *members.columns, "home_stadium_id", "home_share"
    )
    summary = members.agg(
        count_if(col("player_id") == col("community_id")).alias("communities"),
        count("*").alias("players"),
        lit(iterations).alias("passes"),
    )
    target_db = db.branch(target)
    target_db.commit(
        replace={"playing_communities": enriched_members, "community_summary": summary}
    )
    return target_db.read("playing_communities")
