"""Stadium recommendations using item-based collaborative filtering.

Any two stadiums visited by the same player co-occur. Each co-occurrence is weighted (``votes``) by
the candidate stadium's share of the player's visits, so very active accounts do not dominate.

Each anchor stadium (``ground``) gets a ranking (``chart``) of its co-occurring stadiums. Every
stadium a player has visited acts as an anchor. A candidate's score is the maximum, over those
anchors, of its share of the anchor's votes times the anchor's share of the player's visits.

Every player also has a null anchor with a very small weight. It ranks stadiums by overall
popularity and is the fallback when a player's other rankings yield too few candidates.

High-degree players (``roamers``), such as walk-in accounts, visit too many stadiums to enumerate
the pairs, but contribute the same votes to each anchor. Anchors with the same high-degree players
therefore form a group (``circuit``) that shares one ranking of those players' votes. An anchor's
own ranking holds the co-occurrences from other players, with the high-degree votes added. The
higher of a stadium's two entries is then its full count.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    ceil,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.aggregates import row_counts, union_all
from kickabout.operators.bookings import with_match
from kickabout.operators.joins import semi_join_all
from kickabout.operators.ordering import add_global_row_number, top_k_per_key
from kickabout.operators.skew import join_skewed
from kickabout.settings import HOLDOUT, current_time
from kickabout.sources.scratch import materialize, materialize_and_count
from kickabout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

POPULARITY_WEIGHT = 0.001

# Players with more stadiums than this are high-degree. Affects the query plan, not the results.
ROAMER_STADIUMS = 100

# Weights are scaled to integers so that their sums do not depend on row order.
_VOTES_PER_PLAYER = 1_000_000

_VISIT_KEYS = ["player_id", "stadium_id"]


def stadium_recommendations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    holdout: timedelta = HOLDOUT,
    k: int = 3,
) -> DataFrame:
    """Recommend to each player ``k`` stadiums that they had not visited before the holdout.

    Also writes ``recommendation_quality``: the number of players who visited a new stadium during
    the holdout, and how many of them got a hit from the model and from the popularity baseline.
    """
    now = now or current_time()
    inputs = Warehouse(spark, source)
    db = inputs.branch(target)
    start = col("start_time")
    known_stadiums = inputs.read("stadiums").select("id")
    offers = semi_join_all(inputs.read("match_offer"), "stadium_id", [known_stadiums])
    visit_counts = materialize(
        with_match(
            inputs.read("matches_players"), offers, start <= timestamp_ntz_literal(now)
        )
        .groupBy(*_VISIT_KEYS)
        .agg(count_if(start < timestamp_ntz_literal(now - holdout)).alias("visits"))
    )
    train_visits = visit_counts.filter(col("visits") > 0)
    candidates = materialize(_score_candidates(train_visits, k))
    recommendations = db.write(_top_k_recommendations(candidates, k))

    test_visits = semi_join_all(
        visit_counts.filter(col("visits") == 0),
        "player_id",
        [train_visits.select("player_id")],
    )
    baseline = _top_k_recommendations(candidates.filter(col("ground").isNull()), k)
    visits_by_metric = {
        "test_players": test_visits,
        "model_hits": test_visits.join(
            db.read(recommendations), _VISIT_KEYS, "left_semi"
        ),
        "baseline_hits": test_visits.join(baseline, _VISIT_KEYS, "left_semi"),
    }
    metrics = row_counts(
        {
            name: df.select("player_id").distinct()
            for name, df in visits_by_metric.items()
        }
    )
    db.commit(
        replace={
            "stadium_recommendations": recommendations,
            "recommendation_quality": metrics,
        }
    )
    log.info("stadium recommendations: %s", db.read("recommendation_quality").first())
    return db.read("stadium_recommendations")


def _top_k_recommendations(candidates: DataFrame, k: int) -> DataFrame:
    scored = candidates.groupBy(*_VISIT_KEYS).agg(F.max("score").alias("score"))
    top_k = top_k_per_key(scored, ["player_id"], [desc("score"), "stadium_id"], k)
    return top_k.select("player_id", "position", "stadium_id", "score")


def _score_candidates(visits: DataFrame, k: int) -> DataFrame:
    """Score enough candidates to cover the top ``k`` unvisited stadiums per player and ranking.

    Each ranking only needs to be read to a depth of ``k`` plus the player's visited stadium count.
    """
    player_totals = visits.groupBy("player_id").agg(
        F.sum("visits").alias("all_visits"), F.count("*").alias("stadiums")
    )
    interactions, num_interactions = materialize_and_count(
        join_skewed(visits, player_totals, "player_id", "inner")
        .withColumn("weight", col("visits") / col("all_visits"))
        .withColumn("votes", ceil(col("weight") * _VOTES_PER_PLAYER))
    )
    anchors = materialize(_get_anchor_stadiums(interactions))
    ranking_rows, ranking_bounds = _build_rankings(interactions, anchors)

    anchor_key = _ranking_key(col("ground"))
    shared_key = _ranking_key(col("circuit"), shared=True)
    ranking_keys = array_compact(
        array(anchor_key, when(col("circuit").isNotNull(), shared_key))
    )
    anchor_weights = (
        join_skewed(
            interactions.withColumnRenamed("stadium_id", "ground"),
            anchors,
            "ground",
            "inner",
        )
        .withColumn("chart", explode(ranking_keys))
        .groupBy("player_id", "stadiums", "chart")
        .agg(F.max(col("weight") / col("all_votes")).alias("per_vote"))
    )
    weight_per_visitor = lit(POPULARITY_WEIGHT / max(num_interactions, 1)).alias(
        "per_vote"
    )
    fallback_weights = player_totals.select(
        "player_id", "stadiums", _ranking_key(lit(None)), weight_per_visitor
    )
    max_row_number = least("last_line", col("first_line") + col("stadiums") + k - 1)
    lookups = join_skewed(
        union_all([anchor_weights, fallback_weights]), ranking_bounds, "chart", "inner"
    ).select(
        "player_id",
        "per_vote",
        explode(sequence("first_line", max_row_number)).alias("line"),
    )
    score = (col("per_vote") * col("votes")).alias("score")
    return (
        join_skewed(lookups, ranking_rows, "line", "inner")
        .select("player_id", "chart.ground", "stadium_id", score)
        .join(visits, _VISIT_KEYS, "left_anti")
    )


def _ranking_key(anchor: Column, shared: bool = False) -> Column:
    """Build a ranking's join key as a struct, so that the null anchor also matches in joins."""
    key = struct(anchor.cast("long").alias("ground"), lit(shared).alias("shared"))
    return key.alias("chart")


def _visits_many_stadiums() -> Column:
    return col("stadiums") > ROAMER_STADIUMS


def _get_anchor_stadiums(interactions: DataFrame) -> DataFrame:
    """Return (ground, all_votes, circuit) for stadiums that co-occur with another stadium.

    ``circuit`` is the lowest anchor id with the same high-degree players, or null if it has none.
    """
    player_votes = interactions.groupBy("player_id").agg(F.sum("votes").alias("ballot"))
    anchors = (
        join_skewed(interactions, player_votes, "player_id", "inner")
        .groupBy(col("stadium_id").alias("ground"))
        .agg(
            F.sum(col("ballot") - col("votes")).alias("all_votes"),
            bit_xor(when(_visits_many_stadiums(), xxhash64("player_id"))).alias(
                "roamers"
            ),
        )
        .filter(col("all_votes") > 0)
    )
    shared_anchors = anchors.filter(col("roamers").isNotNull())
    anchor_groups = shared_anchors.groupBy("roamers").agg(
        F.min("ground").alias("circuit")
    )
    return join_skewed(anchors, anchor_groups, "roamers").drop("roamers")


def _aggregate_votes(interactions: DataFrame, player_anchors: DataFrame) -> DataFrame:
    """Sum ``votes`` per (ground, stadium_id) over the given (player_id, ground) pairs."""
    pairs = join_skewed(interactions, player_anchors, "player_id", "inner")
    return pairs.groupBy("ground", "stadium_id").agg(F.sum("votes").alias("votes"))


def _build_rankings(
    interactions: DataFrame, anchors: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the globally numbered rows of all rankings, and each ranking's row number range."""
    anchor = col("ground")
    anchor_group = col("circuit")
    player_anchor_cols = ["player_id", col("stadium_id").alias("ground")]
    high_degree = interactions.filter(_visits_many_stadiums())
    low_degree = interactions.filter(~_visits_many_stadiums())
    representatives = anchors.filter(anchor == anchor_group).select("ground")
    player_groups = high_degree.select(*player_anchor_cols).join(
        representatives, "ground", "left_semi"
    )
    shared_votes = materialize(
        _aggregate_votes(high_degree, player_groups).toDF(
            "circuit", "stadium_id", "roaming"
        )
    )

    cooccurrences = _aggregate_votes(
        low_degree, low_degree.select(*player_anchor_cols)
    ).filter(anchor != col("stadium_id"))
    anchor_votes = join_skewed(
        join_skewed(cooccurrences, anchors, "ground"),
        shared_votes,
        ["circuit", "stadium_id"],
    )
    votes = union_all(
        df.select(ranking_key, "stadium_id", count.alias("votes"))
        for df, ranking_key, count in [
            (anchor_votes, _ranking_key(anchor), col("votes") + zeroifnull("roaming")),
            (shared_votes, _ranking_key(anchor_group, shared=True), col("roaming")),
            (
                interactions.groupBy("stadium_id").count(),
                _ranking_key(lit(None)),
                col("count"),
            ),
        ]
    )
    ranking_rows = add_global_row_number(
        materialize(votes), ["chart", desc("votes"), "stadium_id"], "line"
    )
    return ranking_rows, ranking_rows.groupBy("chart").agg(
        F.min("line").alias("first_line"), F.max("line").alias("last_line")
    )
