"""Read the request feed incrementally, applying each request to a warehouse exactly once.

``seq`` is the arrival order, so a single high-water mark, committed together with the tables, tracks
a warehouse's progress. Rerunning a job on the same or an extended feed processes only new requests.
"""

from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from kickabout.errors import SkippedCancellationsError
from kickabout.operators.bookings import (
    as_matches,
    is_cancel,
    with_capacity,
    with_match,
)
from kickabout.operators.joins import filter_bloom_candidates
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize_measured
from kickabout.sources.warehouse import Warehouse

LAST_APPLIED_MARKER = "last_applied_seq"

# A batch job has read the complete feed up to this seq, so no request in that range can arrive late.
COMPLETE_THROUGH_MARKER = "feed_complete_through"

_CANCELS_SKIPPED_MARKER = "cancels_skipped"

FEED_MARKERS = (LAST_APPLIED_MARKER, COMPLETE_THROUGH_MARKER, _CANCELS_SKIPPED_MARKER)

# Commit version of the latest table load. Streams replay the feed from the start after each load.
LOADED_AT_MARKER = "loaded_at_commit"


def get_unprocessed_requests(
    feed: DataFrame, db: Warehouse, *, skips_cancels: bool = False
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the requests ``db`` has not processed, and the progress markers to commit with them.

    The markers are empty if there are no new requests.
    """
    if not skips_cancels:
        require_all_cancels_applied(db)
    if (last_applied_seq := db.mark(LAST_APPLIED_MARKER)) is not None:
        feed = feed.filter(col("seq") > last_applied_seq)
    max_seq, has_cancels = feed.agg(F.max("seq"), bool_or(is_cancel())).first()
    progress_markers = (
        {}
        if max_seq is None
        else {LAST_APPLIED_MARKER: max_seq, COMPLETE_THROUGH_MARKER: max_seq}
    )
    return feed, progress_markers | (
        {_CANCELS_SKIPPED_MARKER: True} if skips_cancels and has_cancels else {}
    )


def require_all_cancels_applied(db: Warehouse) -> None:
    """Raise if an earlier job skipped cancellations, since they cannot be applied out of order."""
    if db.mark(_CANCELS_SKIPPED_MARKER):
        raise SkippedCancellationsError(
            f"booking_intake has passed over cancels in {db.root}; load the tables again, or use "
            "another target, for a job that applies them"
        )


def load_request_context(
    requests: DataFrame, db: Warehouse, gap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return requests enriched with start time and capacity, and potentially conflicting bookings.

    Requests for unknown matches have a null start time. Bookings are limited to those starting
    within ``gap`` of the requested matches' time range, and also include their start time.
    """
    offers = db.read("match_offer")
    matches = with_capacity(as_matches(offers), db.read("stadiums")).drop("stadium_id")
    requests, time_range = materialize_measured(
        join_skewed(requests, matches, "match_id"),
        first=F.min("start_time").cast("string"),
        last=F.max("start_time").cast("string"),
    )
    min_start, max_start = (
        lit(time_range[bound]).cast("timestamp_ntz") for bound in ("first", "last")
    )
    is_in_range = col("start_time").between(min_start - gap, max_start + gap)
    candidate_match_ids = as_matches(offers.filter(is_in_range)).select("match_id")
    bookings = filter_bloom_candidates(db.read("matches_players"), candidate_match_ids)
    return requests, with_match(bookings, offers, is_in_range).drop("stadium_id")
