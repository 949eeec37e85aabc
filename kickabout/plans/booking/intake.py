"""Accept or reject booking requests based on schedule conflicts and capacity."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from kickabout.operators import admission
from kickabout.operators.admission import filter_known_matches, reject_unknown_matches
from kickabout.operators.aggregates import union_all
from kickabout.operators.bookings import (
    BOOKING_KEYS,
    after_changes,
    as_matches,
    deduplicate_booking_requests,
    deduplicate_requests,
    recount_places,
    with_capacity,
)
from kickabout.operators.leases import AdmissionRules
from kickabout.operators.rewrite import update_from
from kickabout.operators.skew import join_skewed
from kickabout.plans.booking.feed import get_unprocessed_requests, load_request_context
from kickabout.settings import CLASH_GAP
from kickabout.sources.warehouse import Warehouse

VIOLATION_FLAGS = ("unknown_match", "clashing", "over_capacity")


def admit_without_conflict(
    spark: SparkSession, source: str, *, gap: timedelta = CLASH_GAP
) -> DataFrame:
    """Reject requests whose match starts within ``gap`` of one the player has already booked.

    Evaluates booking requests for known matches in seq order. Ignores cancellations and capacity.
    """
    db = Warehouse(spark, source)
    requests, existing_bookings = load_request_context(
        deduplicate_booking_requests(db.read("booking_requests")), db, gap
    )
    decisions = admission.admit_without_clash(
        filter_known_matches(requests), existing_bookings, gap
    )
    return decisions.select("seq", "player_id", "match_id", "accepted")


def admit_within_capacity(spark: SparkSession, source: str) -> DataFrame:
    """Accept bookings in arrival order until a match reaches its stadium's capacity.

    Evaluates booking requests for known matches. Ignores cancellations and schedule conflicts.
    """
    db = Warehouse(spark, source)
    matches = with_capacity(as_matches(db.read("match_offer")), db.read("stadiums"))
    requests = deduplicate_booking_requests(db.read("booking_requests"))
    requests = join_skewed(
        requests, matches.select("match_id", "capacity"), "match_id", "inner"
    )
    decisions = admission.admit_within_capacity(requests, db.read("matches_players"))
    return decisions.select("seq", *BOOKING_KEYS, "accepted")


def booking_intake(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    gap: timedelta = CLASH_GAP,
) -> DataFrame:
    """Validate booking requests, store the accepted ones and update remaining capacity.

    Three checks run in sequence, each on the requests that passed the previous one: the match must
    exist, must not conflict and must have capacity. A request rejected as 'full' therefore still
    blocks its time slot. ``booking_serial_replay`` is slower but avoids this, and should be used
    when cancellations matter: this job skips them, and jobs that apply cancellations then fail on
    its target. Returns all outcomes so far.
    """
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    feed, progress_markers = get_unprocessed_requests(
        source_db.read("booking_requests"), db, skips_cancels=True
    )
    requests, existing_bookings = load_request_context(
        deduplicate_booking_requests(feed), db, gap
    )

    conflict_checked = admission.admit_without_clash(
        filter_known_matches(requests), existing_bookings, gap
    )
    conflict_checked = conflict_checked.withColumnRenamed("accepted", "in_time")
    is_conflict_free = col("in_time")
    capacity_checked = admission.admit_within_capacity(
        conflict_checked, db.read("matches_players"), eligible=is_conflict_free
    )
    outcome = (
        when(~is_conflict_free, "clash")
        .when(col("accepted"), "accepted")
        .otherwise("full")
    )
    decisions = capacity_checked.select(
        "seq", *BOOKING_KEYS, outcome.alias("outcome"), "places_left"
    )
    outcomes = union_all([decisions, reject_unknown_matches(requests)])

    accepted, rejected = db.write_split(outcomes, col("outcome") == "accepted")
    remaining_places = (
        db.read(accepted)
        .groupBy("match_id")
        .agg(F.min("places_left"))
        .toDF("id", "places")
    )
    db.commit(
        append={
            "matches_players": accepted.select(*BOOKING_KEYS),
            "accepted_requests": accepted,
            "refused_requests": rejected,
        },
        replace={
            "match_offer": update_from(
                db.read("match_offer"), remaining_places, "id"
            ).drop("updated")
        },
        marks=progress_markers,
    )
    return db.read("accepted_requests").union(db.read("refused_requests"))


def booking_serial_replay(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    gap: timedelta = CLASH_GAP,
) -> DataFrame:
    """Process all bookings and cancellations as if they were serial database transactions.

    Both rules are evaluated together: a 'full' request blocks no time slot, and a 'clash' uses no
    capacity. Writes the final bookings and updated offers, and returns all outcomes so far.
    """
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    replay_requests(db, source_db.read("booking_requests"), gap)
    return db.read("request_outcomes")


def replay_requests(db: Warehouse, feed: DataFrame, gap: timedelta = CLASH_GAP) -> None:
    """Replay unprocessed requests, and commit bookings, remaining capacity and outcomes to ``db``."""
    feed, progress_markers = get_unprocessed_requests(feed, db)
    if not progress_markers and db.has("request_outcomes"):
        return
    requests, existing_bookings = load_request_context(
        deduplicate_requests(feed), db, gap
    )
    existing_bookings = existing_bookings.withColumn("places", lit(1))
    replay = admission.RequestReplay(
        filter_known_matches(requests),
        existing_bookings,
        AdmissionRules(gap, capacity=True),
    )
    offers = recount_places(
        db.read("match_offer"), db.read("stadiums"), replay.touched_counts()
    )
    db.commit(
        replace={
            "matches_players": after_changes(
                db.read("matches_players"), replay.net_changes()
            ),
            "match_offer": offers.drop("touched"),
        },
        append={
            "request_outcomes": replay.outcomes().union(
                reject_unknown_matches(requests)
            )
        },
        marks=progress_markers,
    )


class BatchResult(NamedTuple):
    """A batch's valid and invalid rows with their violation flags, and whether it was committed."""

    clean: DataFrame
    offenders: DataFrame
    committed: bool


def insert_batch(
    db: Warehouse, batch: DataFrame, gap: timedelta = CLASH_GAP
) -> BatchResult:
    """Append a batch of (seq, match_id, player_id) only if every row passes validation.

    ``batch_offenders`` is always overwritten with the invalid rows.
    """
    batch, existing_bookings = load_request_context(
        batch.select("seq", *BOOKING_KEYS), db, gap
    )
    flagged_batch = admission.flag_batch_violations(
        batch, existing_bookings, db.read("matches_players"), gap
    )
    valid_rows, invalid_rows = db.write_split(
        flagged_batch, ~greatest(*VIOLATION_FLAGS)
    )
    committed = db.read(invalid_rows).isEmpty()
    db.commit(
        replace={"batch_offenders": invalid_rows},
        append=(
            {"matches_players": valid_rows.select(*BOOKING_KEYS)} if committed else None
        ),
    )
    return BatchResult(db.read(valid_rows), db.read(invalid_rows), committed)


def booking_batch_all_or_nothing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    gap: timedelta = CLASH_GAP,
) -> DataFrame:
    """Submit all booking requests as one atomic batch, then resubmit without the invalid rows.

    Each attempt uses a fresh copy of the tables under ``target``. Returns a summary row per attempt.
    """
    source_db = Warehouse(spark, source)
    batch = deduplicate_booking_requests(source_db.read("booking_requests"))
    attempt_summaries = []
    for attempt in (1, 2):
        db = source_db.branch(target and f"{target}/attempt-{attempt}", afresh=True)
        batch, invalid_rows, committed = insert_batch(db, batch, gap)
        stored_bookings = db.read("matches_players").select(lit(True).alias("stored"))
        attempt_summaries.append(
            union_all([batch, invalid_rows, stored_bookings]).agg(
                lit(attempt).alias("attempt"),
                count("seq").alias("batch_rows"),
                *(
                    count_if(violation).alias(violation)
                    for violation in VIOLATION_FLAGS
                ),
                lit(committed).alias("committed"),
                count("stored").alias("table_rows"),
            )
        )
    return union_all(attempt_summaries)
