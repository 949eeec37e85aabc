"""Streaming jobs that apply the booking rules to the request feed using the batch operators.

Each job writes accepted bookings to ``matches_players`` and recomputes their offers' open places.
The jobs are alternatives: each request is applied once, by whichever job processes it first.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kickabout.operators.admission import RequestReplay
from kickabout.operators.bookings import (
    BOOKING_KEYS,
    net_changes,
    touched_counts,
    trace_changes,
)
from kickabout.operators.leases import AdmissionRules
from kickabout.settings import CLASH_GAP
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse
from kickabout.streaming.feed import BatchInput, BatchEffects, start_feed_query
from kickabout.streaming.runner import Trigger


def admit_bookings(
    feed: DataFrame, db: Warehouse, trigger: Trigger = None, gap: timedelta = CLASH_GAP
) -> StreamingQuery:
    """Enforce both the schedule conflict and capacity rules.

    Appends to ``admission_outcomes`` and upserts into ``admitted_capacity``. This is the streaming
    equivalent of ``booking_serial_replay`` and produces the same outcomes.
    """

    def process_batch(batch: BatchInput) -> BatchEffects:
        replay = RequestReplay(
            batch.requests,
            batch.held_by(*BOOKING_KEYS),
            AdmissionRules(gap, capacity=True),
        )
        return _build_effects(
            replay, admission_outcomes=replay.outcomes().union(batch.unknown)
        )

    return start_feed_query(
        feed,
        db,
        "admission",
        process_batch,
        trigger,
        reach=gap,
        counts_table="admitted_capacity",
    )


def track_capacity(
    feed: DataFrame, db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Apply every request, and upsert the changed matches into ``live_capacity``."""

    def process_batch(batch: BatchInput) -> BatchEffects:
        changes_df = materialize(
            trace_changes(batch.held_by("match_id").drop("places"), batch.requests)
        )
        return BatchEffects(net_changes(changes_df), touched_counts(changes_df), {})

    return start_feed_query(
        feed, db, "live_capacity", process_batch, trigger, counts_table="live_capacity"
    )


def guard_against_clashes(
    feed: DataFrame, db: Warehouse, trigger: Trigger = None, gap: timedelta = CLASH_GAP
) -> StreamingQuery:
    """Check bookings for player schedule conflicts, appending results to ``clash_decisions``."""

    def process_batch(batch: BatchInput) -> BatchEffects:
        replay = RequestReplay(
            batch.requests,
            batch.held_by("player_id"),
            AdmissionRules(gap, capacity=False),
        )
        decisions_df = replay.decisions().select(
            "seq", "player_id", "match_id", "accepted"
        )
        return _build_effects(replay, clash_decisions=decisions_df)

    return start_feed_query(feed, db, "clash_guard", process_batch, trigger, reach=gap)


def guard_capacity(
    feed: DataFrame, db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Enforce match capacity, appending decisions and booked counts to ``capacity_decisions``."""

    def process_batch(batch: BatchInput) -> BatchEffects:
        replay = RequestReplay(
            batch.requests,
            batch.held_by("match_id"),
            AdmissionRules(gap=None, capacity=True),
        )
        return _build_effects(replay, capacity_decisions=replay.decisions_with_taken())

    return start_feed_query(feed, db, "capacity_guard", process_batch, trigger)


def _build_effects(replay: RequestReplay, **decisions: DataFrame) -> BatchEffects:
    return BatchEffects(replay.net_changes(), replay.touched_counts(), decisions)
