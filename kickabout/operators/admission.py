"""Admission rules that reject bookings with a time conflict or beyond a match's capacity.

Requests must be deduplicated. Both requests and existing bookings carry their match's
``start_time``. Where capacity is checked, requests also carry ``capacity``, null for no limit.
A request for an unknown match has a null ``start_time``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    negate,
    posexplode,
    struct,
    when,
)

from kickabout.functions import is_true
from kickabout.functions.clock import time_slot
from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.bookings import BOOKING_KEYS, is_cancel, touched_counts
from kickabout.operators.joins import flag_members
from kickabout.operators.leases import (
    AdmissionRules,
    decide_leases,
    is_accepted,
    get_requested_leases,
    get_existing_leases,
)
from kickabout.operators.ordering import rank_up_to, add_running_aggregate
from kickabout.operators.skew import has_hot_key, join_skewed
from kickabout.session import run_concurrently
from kickabout.sources.scratch import materialize

HOT_KEY_THRESHOLD = 20_000

_MIN_SEQ = -(1 << 63)


def filter_known_matches(requests: DataFrame) -> DataFrame:
    return requests.filter(isnotnull("start_time"))


def reject_unknown_matches(requests: DataFrame) -> DataFrame:
    """Return (seq, match_id, player_id, outcome) for the requests whose match does not exist."""
    unmatched = requests.filter(isnull("start_time"))
    return unmatched.select("seq", *BOOKING_KEYS, lit("unknown_match").alias("outcome"))


def admit_without_clash(
    requests: DataFrame,
    existing_bookings: DataFrame,
    gap: timedelta,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Add ``accepted`` in seq order, rejecting requests within ``gap`` of the player's bookings.

    Rejected requests do not block later ones. Without cancellations, only a player's first request
    for a start time can be accepted. If any player reaches ``hot_key_threshold`` requests, the
    input is deduplicated to those first requests before sorting.
    """
    rules = AdmissionRules(gap, capacity=False)
    no_expiry = lit(None).cast("long").alias("until")
    existing_leases = existing_bookings.select(
        *BOOKING_KEYS, "start_time", lit(1).alias("places"), no_expiry
    )
    if not has_hot_key(requests, ["player_id"], hot_key_threshold):
        decisions = decide_leases(
            requests.select("*", no_expiry), existing_leases, rules, hot_keys=False
        )
        return decisions.select(*requests.columns, is_accepted().alias("accepted"))

    first_requests = requests.groupBy("player_id", "start_time").agg(
        F.min("seq").alias("seq"),
        min_by("match_id", "seq").alias("match_id"),
        no_expiry,
    )
    accepted = decide_leases(
        first_requests, existing_leases, rules, hot_keys=True
    ).filter(is_accepted())
    accepted_flags = accepted.select("seq", lit(True).alias("accepted"))
    return requests.join(accepted_flags, "seq", "left").fillna({"accepted": False})


def admit_within_capacity(
    requests: DataFrame, bookings: DataFrame, eligible: Column | None = None
) -> DataFrame:
    """Add ``accepted``, first come first served, and the ``places_left`` just after acceptance.

    A request that is not ``eligible`` is rejected and does not count towards capacity.
    """
    with_counts = join_skewed(
        requests, frequency(bookings, "match_id", name="_booked"), "match_id"
    )
    flagged = with_counts.withColumn(
        "_eligible", lit(True) if eligible is None else eligible
    )
    free_places = when(col("_eligible"), col("capacity") - coalesce("_booked", lit(0)))
    limit = coalesce(free_places, lit(0))
    accepted = col("_eligible") & (col("capacity").isNull() | col("_place").isNotNull())
    return rank_up_to(
        flagged, ["match_id", "_eligible"], ["seq"], limit, "_place"
    ).select(
        *requests.columns,
        accepted.alias("accepted"),
        (free_places - col("_place")).alias("places_left"),
    )


def flag_batch_violations(
    batch: DataFrame, existing_bookings: DataFrame, bookings: DataFrame, gap: timedelta
) -> DataFrame:
    """Add ``unknown_match``, ``clashing`` and ``over_capacity``, as if the whole batch were applied.

    Request order is ignored: if two requests conflict with each other, both are flagged.
    """
    booking_counts = frequency(union_all([bookings, batch]), "match_id", name="_rows")
    joined = join_skewed(
        _flag_time_conflicts(batch, existing_bookings, gap), booking_counts, "match_id"
    )
    return joined.select(
        *batch.columns,
        isnull("start_time").alias("unknown_match"),
        "clashing",
        is_true(col("_rows") > col("capacity")).alias("over_capacity"),
    )


def _flag_time_conflicts(
    batch: DataFrame, existing_bookings: DataFrame, gap: timedelta
) -> DataFrame:
    """Add ``clashing`` by bucketing each player's start times into slots of width ``gap``.

    Any two times in one slot conflict. In an adjacent slot, only the nearest time needs checking.
    """
    start = col("start_time")
    slot = time_slot("start_time", gap)
    slot_offset = col("pos") - 1
    slot_stats = (
        union_all([existing_bookings, filter_known_matches(batch)])
        .select("player_id", start, posexplode(array(slot - 1, slot, slot + 1)))
        .groupBy("player_id", col("col").alias("_slot"))
        .agg(
            F.min(when(slot_offset < 0, start)).alias("_next"),
            count_if(slot_offset == 0).alias("_in_slot"),
            F.max(when(slot_offset > 0, start)).alias("_previous"),
        )
    )
    has_conflict = (
        (col("_in_slot") > 1)
        | (col("_previous") >= start - gap)
        | (col("_next") <= start + gap)
    )
    joined = join_skewed(
        batch.withColumn("_slot", slot), slot_stats, ["player_id", "_slot"]
    )
    return joined.select(*batch.columns, is_true(has_conflict).alias("clashing"))


class RequestReplay:
    """Replay booking and cancellation requests in seq order under the given admission rules.

    ``requests`` must be for known matches. Summing ``places`` in ``existing_bookings`` gives the
    initial state of each (match_id, player_id). A rejected request has no effect and is not retried.
    """

    def __init__(
        self, requests: DataFrame, existing_bookings: DataFrame, rules: AdmissionRules
    ):
        self._cancels = requests.filter(is_cancel()).select("seq", *BOOKING_KEYS)
        self._hot_keys = rules.has_hot_key(requests)
        pairs = requests.select(struct(*BOOKING_KEYS).alias("pair"))
        has_hot_pairs = self._hot_keys and has_hot_key(
            pairs, ["pair"], rules.group_rows
        )
        requested_leases, self._standing = run_concurrently(
            requests.sparkSession,
            lambda: materialize(get_requested_leases(requests, has_hot_pairs)),
            lambda: materialize(get_existing_leases(existing_bookings, requests)),
        )
        self._books = materialize(
            decide_leases(requested_leases, self._standing, rules, self._hot_keys)
        )

    def decisions(self) -> DataFrame:
        """Return (seq, match_id, player_id, accepted) for the booking requests."""
        return self._books.select("seq", *BOOKING_KEYS, is_accepted().alias("accepted"))

    def decisions_with_taken(self) -> DataFrame:
        """Return the decisions with ``taken``, the match's running total of booked places."""
        events = union_all(
            [
                self._standing.select("match_id", lit(_MIN_SEQ).alias("seq"), "places"),
                self.decisions().withColumn("places", col("accepted").cast("long")),
                self._ended().select(
                    "match_id",
                    col("until").alias("seq"),
                    negate("places").alias("places"),
                ),
            ]
        )
        running_totals = add_running_aggregate(
            events,
            ["match_id"],
            "seq",
            col("places"),
            F.sum,
            "taken",
            hot_keys=self._hot_keys,
        )
        return running_totals.dropna(subset="accepted").select(
            "seq", *BOOKING_KEYS, "accepted", "taken"
        )

    def outcomes(self) -> DataFrame:
        """Return (seq, match_id, player_id, outcome) for all requests.

        A booking's outcome is 'clash', 'full' or 'accepted', in that order of precedence. A
        cancellation's is 'cancelled', or 'not_held' if there was no booking to cancel.
        """
        booking_outcome = (
            when(col("clash"), "clash").when(col("full"), "full").otherwise("accepted")
        )
        cancel_outcome = when(col("_held"), "cancelled").otherwise("not_held")
        cancels = flag_members(
            self._cancels, "seq", self._ended().select("until"), "_held"
        )
        return self._books.select(
            "seq", *BOOKING_KEYS, booking_outcome.alias("outcome")
        ).union(cancels.select("seq", *BOOKING_KEYS, cancel_outcome))

    def net_changes(self) -> DataFrame:
        """Return the ``places`` deltas that take the existing bookings to their final state."""
        added = self._books.filter(is_accepted() & col("until").isNull())
        removed = self._standing.dropna(subset="until").withColumn(
            "places", negate("places")
        )
        return union_all(
            df.select(*BOOKING_KEYS, "start_time", "places") for df in (added, removed)
        )

    def touched_counts(self) -> DataFrame:
        """Return the final (match_id, booked) for matches with any booking added or removed."""
        added = col("seq").isNotNull()
        removed = col("until").isNotNull()
        history = self._leases().withColumns({"added": added, "removed": removed})
        return touched_counts(history, col("places"))

    def _leases(self) -> DataFrame:
        return union_all([self._standing, self._books.filter(is_accepted())])

    def _ended(self) -> DataFrame:
        return self._leases().dropna(subset="until")
