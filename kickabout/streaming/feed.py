"""Apply the request feed to the live bookings and offers tables in seq order.

Booking state is as large as the bookings table and has hot keys, so the table itself serves as the
state instead of one state value per player or match. A stream first partitions bookings and offers
by match week. Each micro-batch then reads and overwrites only the affected weeks, regardless of
history size, and accepted requests appear in the schedule and the squads immediately.

A request cannot be applied unless its seq exceeds the last applied seq. If it has been seen before,
it is a harmless duplicate and goes to ``redelivered_requests``. Otherwise the feed was out of
order: the request goes to ``late_requests``, and a warning is logged.
"""

import logging
import math
from collections.abc import Callable, Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, unix_date, when
from pyspark.sql.streaming import StreamingQuery

from kickabout.functions.clock import epoch_day
from kickabout.operators.admission import filter_known_matches, reject_unknown_matches
from kickabout.operators.bookings import (
    BOOKING_KEYS,
    after_changes,
    as_matches,
    deduplicate_requests,
    recount_places,
    with_capacity,
    with_match,
)
from kickabout.operators.joins import flag_members, semi_join_all, semi_join_any
from kickabout.operators.skew import join_skewed
from kickabout.plans.booking.feed import (
    COMPLETE_THROUGH_MARKER,
    LAST_APPLIED_MARKER,
    LOADED_AT_MARKER,
    require_all_cancels_applied,
)
from kickabout.sources.scratch import materialize_measured
from kickabout.sources.warehouse import PARTITION_COLUMN, Partitions, Rows, Warehouse
from kickabout.streaming.runner import BatchChanges, Trigger, start, upsert

log = logging.getLogger(__name__)

_SEEN_REQUESTS_TABLE = "seen_requests"
_DAYS_PER_PARTITION = 7


class BatchInput(NamedTuple):
    """A micro-batch's new requests for known and unknown matches, plus bookings in nearby weeks."""

    requests: DataFrame
    unknown: DataFrame
    bookings: DataFrame

    def held_by(self, *keys: str) -> DataFrame:
        """Return the bookings that match a request on any of ``keys``."""
        bookings = self.bookings.withColumn("places", lit(1))
        if len(keys) == 1:
            return semi_join_all(bookings, *keys, [self.requests.select(*keys)])
        return semi_join_any(bookings, {key: self.requests.select(key) for key in keys})


class BatchEffects(NamedTuple):
    """Added and removed bookings, new (match_id, booked) counts, and rows to append by table."""

    changes: DataFrame
    counts: DataFrame
    decisions: Mapping[str, Rows]


def start_feed_query(
    feed: DataFrame,
    db: Warehouse,
    name: str,
    process_requests: Callable[[BatchInput], BatchEffects],
    trigger: Trigger = None,
    *,
    reach: timedelta = timedelta(0),
    counts_table: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_requests`` on each micro-batch and commits the result.

    The callback receives the bookings within ``reach`` of the requested matches. If
    ``counts_table`` is given, the counts of the changed matches are also upserted into it.
    """
    require_all_cancels_applied(db)
    _partition_by_week(db)
    margin_days = math.ceil(reach / timedelta(days=1))

    def process_batch(batch: DataFrame) -> BatchChanges:
        last_applied_seq = db.mark(LAST_APPLIED_MARKER)
        seq = col("seq")
        is_new = lit(True) if last_applied_seq is None else seq > last_applied_seq
        incoming, metrics = materialize_measured(
            join_skewed(
                deduplicate_requests(batch),
                _lookup_batch_matches(db, batch),
                "match_id",
            ),
            last=F.max(when(is_new, seq)),
            oldest=F.min(when(~is_new, seq)),
            days=collect_set(when(is_new, unix_date(col("start_time").cast("date")))),
        )
        audit_rows = {_SEEN_REQUESTS_TABLE: incoming.select("seq")}
        if metrics["oldest"] is not None:
            audit_rows |= _classify_stale_requests(
                db, incoming.filter(~is_new), metrics["oldest"]
            )

        requests = incoming.filter(is_new)
        weeks = _week_partitions_for_days(metrics["days"], 0)
        nearby_bookings = _read_bookings_for_weeks(
            db, _week_partitions_for_days(metrics["days"], margin_days)
        )
        effects = process_requests(
            BatchInput(
                filter_known_matches(requests),
                reject_unknown_matches(requests),
                nearby_bookings,
            )
        )
        progress = (
            {} if metrics["last"] is None else {LAST_APPLIED_MARKER: metrics["last"]}
        )
        updated_partitions = _build_updated_partitions(db, weeks, effects, counts_table)
        return BatchChanges(
            {**effects.decisions, **audit_rows}, updated_partitions, progress
        )

    return start(
        feed, db, f"{name}-{db.mark(LOADED_AT_MARKER) or 0}", process_batch, trigger
    )


def _partition_by_week(db: Warehouse) -> None:
    if (
        db.stored("matches_players").is_partitioned()
        and db.stored("match_offer").is_partitioned()
    ):
        return
    offers = db.read("match_offer")
    bookings = join_skewed(db.read("matches_players"), as_matches(offers), "match_id")
    db.commit(
        replace={
            "matches_players": Partitions(
                bookings.select(*BOOKING_KEYS, _week_partition())
            ),
            "match_offer": Partitions(offers.select("*", _week_partition())),
        }
    )


def _lookup_batch_matches(db: Warehouse, batch: DataFrame) -> DataFrame:
    """Look up a batch's matches. IDs rise over time, so a lower bound skips older Parquet files."""
    (min_match_id,) = batch.agg(F.min("match_id")).first()
    recent_offers = db.read("match_offer").filter(col("id") >= min_match_id)
    offers = semi_join_all(recent_offers, "id", [batch.select("match_id")])
    return with_capacity(as_matches(offers), db.read("stadiums")).drop("stadium_id")


def _build_updated_partitions(
    db: Warehouse, weeks: set[int], effects: BatchEffects, counts_table: str | None
) -> dict[str, Partitions]:
    bookings = after_changes(_read_bookings_for_weeks(db, weeks), effects.changes)
    offers = db.read(db.stored("match_offer").partitions(weeks))
    updated_offers = recount_places(offers, db.read("stadiums"), effects.counts)
    updated_partitions = {
        "matches_players": Partitions(
            bookings.select(*BOOKING_KEYS, _week_partition()), weeks
        ),
        "match_offer": Partitions(
            updated_offers.select(*offers.columns, _week_partition()), weeks
        ),
    }
    if counts_table:
        changed_matches = as_matches(offers).join(effects.counts, "match_id")
        places_left = (col("capacity") - col("booked")).alias("places_left")
        updates = with_capacity(changed_matches, db.read("stadiums"))
        updates = updates.select("match_id", "booked", places_left, "start_time")
        updated_partitions[counts_table] = upsert(
            db, counts_table, updates, ["match_id"], _week_partition(), weeks
        )
    return updated_partitions


def _classify_stale_requests(
    db: Warehouse, stale_requests: DataFrame, min_seq: int
) -> dict[str, Rows]:
    """Split stale requests into redelivered duplicates and late arrivals."""
    seq = col("seq")
    seen_requests = (
        db.read(_SEEN_REQUESTS_TABLE).filter(seq >= min_seq)
        if db.has(_SEEN_REQUESTS_TABLE)
        else stale_requests.select(seq).limit(0)
    )
    flagged = flag_members(
        stale_requests.select("seq", "op", *BOOKING_KEYS), "seq", seen_requests, "seen"
    )
    redelivered, late = db.write_split(
        flagged, col("seen") | (seq <= db.mark(COMPLETE_THROUGH_MARKER))
    )
    if late_count := db.read(late).count():
        log.warning(
            "%d requests came after later ones and were not applied", late_count
        )
    return {"redelivered_requests": redelivered, "late_requests": late}


def _read_bookings_for_weeks(db: Warehouse, weeks: set[int]) -> DataFrame:
    tables = (
        db.stored(name).partitions(weeks) for name in ("matches_players", "match_offer")
    )
    return with_match(*map(db.read, tables)).drop("stadium_id")


def _week_partition() -> Column:
    return floor(epoch_day("start_time") / _DAYS_PER_PARTITION).alias(PARTITION_COLUMN)


def _week_partitions_for_days(days: list[int], margin_days: int) -> set[int]:
    return {
        (day + offset) // _DAYS_PER_PARTITION
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
