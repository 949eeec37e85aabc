"""Sync bookings and remaining capacity with the request feed, without applying admission rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from kickabout.operators.bookings import (
    after_changes,
    deduplicate_requests,
    net_changes,
    occupancy,
    recount_places,
    touched_counts,
    trace_changes,
    with_booked,
    with_capacity,
)
from kickabout.operators.joins import semi_join_all, anti_join
from kickabout.plans.booking.feed import get_unprocessed_requests
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse

UNCOUNTED_MATCHES_TABLE = "uncounted_matches"


def remaining_capacity(spark: SparkSession, source: str) -> DataFrame:
    """Return remaining capacity per match: negative if overbooked, null if the stadium is unknown."""
    db = Warehouse(spark, source)
    matches = occupancy(
        db.read("match_offer"), db.read("stadiums"), db.read("matches_players")
    )
    return matches.select("match_id", "capacity", "booked", "places_left")


def stale_free_places(spark: SparkSession, source: str) -> DataFrame:
    """Find offers whose stored ``places`` value differs from capacity minus bookings.

    A null ``places`` defaults to the stadium's capacity, so a single booking makes it stale.
    """
    db = Warehouse(spark, source)
    offers = db.read("match_offer").withColumnRenamed("id", "match_id")
    matches = with_booked(
        with_capacity(offers, db.read("stadiums")), db.read("matches_players")
    )
    expected_places = col("capacity") - col("booked")
    return matches.filter(coalesce("places", "capacity") != expected_places).select(
        "match_id",
        col("places").alias("stored_places"),
        expected_places.alias("counted_places"),
    )


def apply_booking_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the feed's bookings and cancellations into the bookings table, and return it.

    Affected matches are recorded in ``uncounted_matches`` for ``refresh_capacity``.
    """
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    feed, progress_markers = get_unprocessed_requests(
        source_db.read("booking_requests"), db
    )
    if progress_markers:
        change_trace = _trace_requests(db, deduplicate_requests(feed))
        db.commit(
            replace=_build_updated_bookings(db, change_trace),
            append={
                UNCOUNTED_MATCHES_TABLE: touched_counts(change_trace).select("match_id")
            },
            marks=progress_markers,
        )
    return db.read("matches_players")


def refresh_capacity(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Apply the feed and recompute ``places`` for the affected offers.

    This includes offers affected by ``apply_booking_changes`` since the last refresh. Recomputing
    overwrites manually entered values. A cancellation with no matching booking is a no-op.
    """
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    feed, progress_markers = get_unprocessed_requests(
        source_db.read("booking_requests"), db
    )
    bookings = db.read("matches_players")
    offers = db.read("match_offer")
    flagged_offers = offers.withColumn("touched", lit(False))
    if progress_markers or db.has(UNCOUNTED_MATCHES_TABLE):
        change_trace = _trace_requests(db, deduplicate_requests(feed))
        counts = touched_counts(change_trace)
        if db.has(UNCOUNTED_MATCHES_TABLE):
            pending_matches = anti_join(
                db.read(UNCOUNTED_MATCHES_TABLE).distinct(),
                "match_id",
                counts.select("match_id"),
            )
            counts = counts.union(with_booked(pending_matches, bookings))
        updated_tables = (
            _build_updated_bookings(db, change_trace) if progress_markers else {}
        )
        staged_tables = db.write_all(
            updated_tables
            | {"match_offer": recount_places(offers, db.read("stadiums"), counts)}
        )
        flagged_offers = db.read(staged_tables["match_offer"])
        staged_tables["match_offer"] = staged_tables["match_offer"].select(
            *offers.columns
        )
        db.commit(
            replace=staged_tables,
            drop=[UNCOUNTED_MATCHES_TABLE],
            marks=progress_markers,
        )
    return flagged_offers.select(col("id").alias("match_id"), "touched", "places")


def _build_updated_bookings(
    db: Warehouse, change_trace: DataFrame
) -> dict[str, DataFrame]:
    return {
        "matches_players": after_changes(
            db.read("matches_players"), net_changes(change_trace)
        )
    }


def _trace_requests(db: Warehouse, requests: DataFrame) -> DataFrame:
    """Materialize the requests' change trace, using only bookings for the requested matches."""
    relevant_bookings = semi_join_all(
        db.read("matches_players"), "match_id", [requests.select("match_id")]
    )
    return materialize(trace_changes(relevant_bookings, requests))
