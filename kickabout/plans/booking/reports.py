"""Build the five standard booking reports individually or publish them together."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from kickabout.functions.clock import (
    timestamp_ntz_literal,
    format_kickoff_time,
    is_within_window,
)
from kickabout.operators.aggregates import frequency, row_counts
from kickabout.operators.bookings import as_matches, with_match
from kickabout.operators.joins import enrich, semi_join_all
from kickabout.operators.ordering import rank_by_count, top
from kickabout.operators.skew import join_skewed
from kickabout.operators.tariffs import join_tariff_bands
from kickabout.settings import (
    PARTICIPATION_WINDOW,
    PARTNER_WINDOW,
    SCHEDULE_HORIZON,
    WALK_IN_PLAYER_ID,
    current_time,
)
from kickabout.sources.views import define_view
from kickabout.sources.warehouse import Warehouse

TOP_PLAYERS = 10


def priced_schedule(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    ahead: timedelta = SCHEDULE_HORIZON,
) -> DataFrame:
    """Create the ``schedule`` view of upcoming matches with address, start time, price and places.

    A match appears once for each tariff band that covers its start time, or once with a null price
    if none does.
    """
    now = now or current_time()
    return define_view(
        _build_schedule(Warehouse(spark, source), now, ahead), "schedule"
    )


def upcoming_rosters(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Create the ``squads`` view of upcoming bookings with start time, address and player name."""
    now = now or current_time()
    return define_view(_build_rosters(Warehouse(spark, source), now), "squads")


def players_by_homeland(spark: SparkSession, source: str) -> DataFrame:
    """Rank countries by number of player profiles, without normalizing country names."""
    return _rank_homelands(Warehouse(spark, source))


def participation_frequency(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    window: timedelta = PARTICIPATION_WINDOW,
) -> DataFrame:
    """Rank players by number of bookings for recent matches."""
    now = now or current_time()
    return _rank_participation(Warehouse(spark, source), now, window)


def co_participants(
    spark: SparkSession,
    source: str,
    *,
    player: int = WALK_IN_PLAYER_ID,
    now: datetime | None = None,
    window: timedelta = PARTNER_WINDOW,
    k: int = TOP_PLAYERS,
) -> DataFrame:
    """Return the top ``k`` players by bookings in a player's recent matches, including that player."""
    now = now or current_time()
    return _find_top_co_participants(Warehouse(spark, source), player, now, window, k)


def publish_booking_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    player: int = WALK_IN_PLAYER_ID,
) -> DataFrame:
    """Write all five reports from a single snapshot of the tables, and return their row counts.

    The reports are replaced in a single commit, so readers never see a mix of old and new.
    """
    now = now or current_time()
    source_db = Warehouse(spark, source)
    reports = {
        "schedule": _build_schedule(source_db, now, SCHEDULE_HORIZON),
        "squads": _build_rosters(source_db, now),
        "homelands": _rank_homelands(source_db),
        "participation": _rank_participation(source_db, now, PARTICIPATION_WINDOW),
        "co_participants": _find_top_co_participants(
            source_db, player, now, PARTNER_WINDOW, TOP_PLAYERS
        ),
    }
    db = source_db.branch(target)
    db.commit(replace=reports)
    counts = row_counts({name: db.read(name) for name in reports})
    return counts.unpivot([], list(reports), "report", "n_rows")


def _read_stadium_addresses(db: Warehouse) -> DataFrame:
    return db.read("stadiums").select(col("id").alias("stadium_id"), "address")


def _read_player_names(db: Warehouse) -> DataFrame:
    return db.read("players").select(
        col("id").alias("player_id"), "firstname", "lastname"
    )


def _build_schedule(db: Warehouse, now: datetime, ahead: timedelta) -> DataFrame:
    upcoming = db.read("match_offer").filter(
        is_within_window("start_time", now, after=ahead)
    )
    return join_tariff_bands(
        enrich(upcoming, {"stadium_id": _read_stadium_addresses(db)}),
        db.read("tariffs"),
    ).select(
        "address",
        format_kickoff_time("start_time").alias("beginning_time"),
        "price",
        col("places").cast("int").alias("places_left"),
    )


def _build_rosters(db: Warehouse, now: datetime) -> DataFrame:
    upcoming = as_matches(db.read("match_offer")).filter(
        col("start_time") > timestamp_ntz_literal(now)
    )
    upcoming = enrich(upcoming, {"stadium_id": _read_stadium_addresses(db)})
    bookings = join_skewed(db.read("matches_players"), upcoming, "match_id", "inner")
    rosters = enrich(bookings, {"player_id": _read_player_names(db)})
    return rosters.select("start_time", "address", "firstname", "lastname")


def _rank_homelands(db: Warehouse) -> DataFrame:
    return rank_by_count(
        frequency(db.read("player_profiles"), "homeland", name="total"), "total"
    )


def _read_recent_bookings(db: Warehouse, now: datetime, window: timedelta) -> DataFrame:
    is_recent = is_within_window("start_time", now, before=window)
    return with_match(db.read("matches_players"), db.read("match_offer"), is_recent)


def _rank_participation(db: Warehouse, now: datetime, window: timedelta) -> DataFrame:
    counts = frequency(
        _read_recent_bookings(db, now, window), "player_id", name="times"
    )
    ranked_players = enrich(
        rank_by_count(counts, "times"), {"player_id": _read_player_names(db)}
    )
    return ranked_players.select("player_id", "lastname", "times", "position")


def _find_top_co_participants(
    db: Warehouse, player: int, now: datetime, window: timedelta, k: int
) -> DataFrame:
    bookings = db.read("matches_players")
    recent_match_ids = (
        db.read("match_offer")
        .filter(is_within_window("start_time", now, before=window))
        .select("id")
    )
    player_match_ids = semi_join_all(
        recent_match_ids,
        "id",
        [bookings.filter(col("player_id") == player).select("match_id")],
    )
    counts = frequency(
        semi_join_all(bookings, "match_id", [player_match_ids]),
        "player_id",
        name="times",
    )
    return top(counts, [desc("times"), "player_id"], k)
