"""Player booking activity over time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from kickabout.functions.clock import timestamp_ntz_literal, is_within_window
from kickabout.operators.aggregates import frequency
from kickabout.operators.availability import find_earliest_bookable
from kickabout.operators.bookings import occupancy, with_match
from kickabout.operators.joins import self_join_within_gap
from kickabout.settings import CLASH_GAP, SCHEDULE_HORIZON, current_time
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse


def rolling_participation(
    spark: SparkSession, source: str, *, days: int = 14
) -> DataFrame:
    """Count bookings per player and match day, with a rolling total over the last ``days`` days.

    Bookings are pre-aggregated by day, so each window partition has at most one row per day.
    """
    db = Warehouse(spark, source)
    bookings = with_match(db.read("matches_players"), db.read("match_offer"))
    day = col("start_time").cast("date").alias("day")
    window = (
        Window.partitionBy("player_id")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    daily_counts = frequency(bookings, "player_id", day, name="bookings")
    return daily_counts.withColumn(f"bookings_{days}d", F.sum("bookings").over(window))


def booking_clash_pairs(
    spark: SparkSession, source: str, *, gap: timedelta = CLASH_GAP
) -> DataFrame:
    """Count each player's pairs of booked matches that start at most ``gap`` apart.

    ``match_pairs`` is computed from match counts per start time, which avoids enumerating the
    individual pairs.
    """
    db = Warehouse(spark, source)
    bookings = with_match(db.read("matches_players").distinct(), db.read("match_offer"))
    match_counts = frequency(bookings, "player_id", "start_time", name="matches")
    first = col("first.matches")
    second = col("second.matches")
    same_time = col("first.start_time") == col("second.start_time")
    pair_count = when(same_time, shiftright(first * (first - 1), 1)).otherwise(
        first * second
    )
    return (
        self_join_within_gap(match_counts, "player_id", "start_time", gap)
        .select(
            "player_id",
            col("first.start_time").alias("first_start"),
            col("second.start_time").alias("second_start"),
            pair_count.alias("match_pairs"),
        )
        .filter(col("match_pairs") > 0)
    )


def next_bookable_offer(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    ahead: timedelta = SCHEDULE_HORIZON,
    gap: timedelta = CLASH_GAP,
) -> DataFrame:
    """Find each player's next open, non-clashing match at a stadium they have already booked."""
    now = now or current_time()
    db = Warehouse(spark, source)
    offers = db.read("match_offer")
    bookings = db.read("matches_players")
    upcoming_offers = offers.filter(is_within_window("start_time", now, after=ahead))
    open_matches = materialize(
        occupancy(upcoming_offers, db.read("stadiums"), bookings).filter(
            col("places_left") > 0
        )
    )
    booked_matches = with_match(bookings, offers)
    return (
        find_earliest_bookable(booked_matches, open_matches, now, now + ahead, gap)
        .join(open_matches, "match_id")
        .select("player_id", "match_id", "stadium_id", "start_time", "places_left")
    )


def player_retention_cohorts(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each player's first match.

    Weeks start on Monday and run through the week of ``now``, including weeks with no activity.
    Bookings are first deduplicated by player and week to bound the window partition size.
    """
    now = now or current_time()
    db = Warehouse(spark, source)
    start = col("start_time")
    played = with_match(
        db.read("matches_players"),
        db.read("match_offer"),
        start <= timestamp_ntz_literal(now),
    )
    weeks = played.select(
        "player_id", trunc(start.cast("date"), "week").alias("week")
    ).distinct()

    def week_offset(day: Column) -> Column:
        return (datediff(day, "cohort_week") / 7).cast("int")

    cohorts = weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("player_id"))
    )
    weeks_since = week_offset(col("week")).alias("weeks_since")
    players_by_week = map_from_entries(collect_list(struct("weeks_since", "players")))
    cohort_size = col("by_week")[0]
    active = zeroifnull(col("by_week")[col("weeks_since")])
    return (
        frequency(cohorts, "cohort_week", weeks_since, name="players")
        .groupBy("cohort_week")
        .agg(players_by_week.alias("by_week"))
        .withColumn(
            "weeks_since", explode(sequence(lit(0), week_offset(lit(now.date()))))
        )
        .select("cohort_week", "weeks_since", cohort_size, active, active / cohort_size)
        .toDF(
            "cohort_week", "weeks_since", "cohort_size", "active_players", "retention"
        )
    )
