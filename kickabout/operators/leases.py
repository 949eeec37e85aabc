"""Evaluate booking requests in parallel, with the same results as sequential processing.

Each booking is modeled as a lease from its ``seq`` to ``until``, the seq of the next cancellation
for the same booking key (null if there is none). Cancellations therefore need no separate
handling, and the problem reduces to computing two flags per request: ``clash`` and ``full``.
A null flag is unresolved.

1. Joins resolve the order-independent cases: clashes with bookings that are never cancelled,
   matches that stay full, and matches with enough capacity for every request.
2. The remaining requests are scanned in seq order, partitioned first by player and then by match.
   Each scan uses the other's results, so they alternate on a shrinking set of unresolved requests.
3. If a player or match has too many unresolved requests for one task, the input is processed in
   chunks. Leases accepted in one chunk let step 1 reject most later requests for that key. With
   only one rule enabled, keys are independent, so only the hot keys are chunked.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from kickabout.functions import is_true
from kickabout.operators.aggregates import total, union_all
from kickabout.operators.bookings import BOOKING_KEYS, is_book, is_cancel
from kickabout.operators.joins import (
    flag_within_gap,
    semi_join_all,
    semi_join_any,
    anti_join,
)
from kickabout.operators.ordering import add_running_aggregate
from kickabout.operators.scans import resolve_flags
from kickabout.operators.skew import (
    has_hot_key,
    find_hot_keys,
    join_skewed,
    estimate_split_points,
)
from kickabout.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_count,
    union_materialized,
)


@dataclass(frozen=True)
class AdmissionRules:
    """Enabled admission rules and per-task row limits for ordered scans.

    ``group_rows`` is the approximate maximum number of unresolved requests per player or match in
    one scan. Once at most ``finish_rows`` relevant rows remain, a final scan applies both rules,
    which avoids running a Spark job for each step in a long chain of dependent requests.
    """

    gap: timedelta | None
    capacity: bool
    group_rows: int = 200_000
    finish_rows: int = 50_000

    def has_hot_key(self, requests: DataFrame) -> bool:
        return has_hot_key(requests, list(_get_scan_filters(self)), self.group_rows)


def is_accepted() -> Column:
    return ~col("clash") & ~col("full")


def get_requested_leases(requests: DataFrame, hot_keys: bool) -> DataFrame:
    """Return the book requests with an ``until`` column. The input must be deduplicated."""
    cancel_seq = when(is_cancel(), col("seq"))
    rows = add_running_aggregate(
        requests,
        BOOKING_KEYS,
        "seq",
        cancel_seq,
        F.min,
        "until",
        backwards=True,
        hot_keys=hot_keys,
    )
    return rows.filter(is_book()).drop("op")


def get_existing_leases(bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Sum existing ``places`` per booking key and set ``until`` to its first cancellation's seq."""
    cancellations = requests.filter(is_cancel()).select(
        *BOOKING_KEYS, "start_time", col("seq").alias("until")
    )
    return (
        union_all([bookings, cancellations])
        .groupBy(*BOOKING_KEYS, "start_time")
        .agg(F.sum("places").alias("places"), F.min("until").alias("until"))
        .filter(col("places") > 0)
    )


def decide_leases(
    requested: DataFrame, existing: DataFrame, rules: AdmissionRules, hot_keys: bool
) -> DataFrame:
    """Return the requested leases with their ``clash`` and ``full`` flags.

    ``requested`` has the columns seq, until, match_id, player_id, start_time and, for the capacity
    rule, capacity. ``existing`` has match_id, player_id, start_time, places and until. ``full`` is
    undefined when ``clash`` is true. If ``hot_keys`` is false, the requests are not chunked.
    """
    if not hot_keys:
        return _resolve_flags(
            materialize(_precheck_requests(requested, existing, rules)), rules
        )
    key, *other_keys = _get_scan_filters(rules)
    if other_keys:
        return _decide_in_chunks(requested, existing, rules)
    hot_keys_df = materialize(
        find_hot_keys(_get_scan_events(requested, existing, key), key, rules.group_rows)
    )
    non_hot_decisions = decide_leases(
        anti_join(requested, key, hot_keys_df),
        anti_join(existing, key, hot_keys_df),
        rules,
        False,
    )
    hot_inputs = semi_join_all(requested, key, [hot_keys_df]), materialize(
        semi_join_all(existing, key, [hot_keys_df])
    )
    return union_all([non_hot_decisions, _decide_in_chunks(*hot_inputs, rules)])


def _decide_in_chunks(
    requested: DataFrame, existing: DataFrame, rules: AdmissionRules
) -> DataFrame:
    """Process consecutive seq ranges in order, at a cost linear in the number of requests.

    Ranges are precomputed so that no key exceeds the per-task row limit within one range. A chunk
    combines as many ranges as fit the limit after the precheck: the count doubles after each
    success and halves after each failure. Accepted leases are read from the materialized chunks.
    """
    requested, seq = materialize(requested.orderBy("seq")), col("seq")
    keys = list(_get_scan_filters(rules))
    events = union_all(_get_scan_events(requested, existing, key) for key in keys)
    upper_bounds = [*estimate_split_points(events, keys, "seq", rules.group_rows), None]
    resolved_chunks = []
    active_leases = existing
    num_ranges = 1
    while upper_bounds:
        num_ranges = min(num_ranges, len(upper_bounds))
        max_seq = upper_bounds[num_ranges - 1]
        chunk = requested if max_seq is None else requested.filter(seq <= max_seq)
        rows = materialize(_precheck_requests(chunk, active_leases, rules, max_seq))
        if num_ranges > 1 and _exceeds_task_limit(rows, rules):
            num_ranges //= 2
        else:
            resolved_chunks.append(materialize(_resolve_flags(rows, rules)))
            accepted_leases = (
                union_materialized(resolved_chunks)
                .filter(is_accepted())
                .select(*existing.columns)
            )
            active_leases = existing.union(accepted_leases).filter(
                isnull("until") | (col("until") > max_seq)
            )
            requested, upper_bounds = (
                requested.filter(seq > max_seq),
                upper_bounds[num_ranges:],
            )
            num_ranges *= 2
        drop_materialized(rows)
    return union_materialized(resolved_chunks)


def _get_scan_events(requested: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return (key, seq) for every potential scan event: requests and existing lease expirations."""
    return requested.select(key, "seq").union(existing.select(key, "until").dropna())


def _ends_by(max_seq: int | None) -> Column:
    until = col("until")
    return until.isNotNull() if max_seq is None else is_true(until <= max_seq)


def _is_eligible() -> Column:
    return ~is_true("clash")


def _needs_capacity_check() -> Column:
    return _is_eligible() & col("room").isNotNull()


def _precheck_requests(
    requested: DataFrame,
    existing: DataFrame,
    rules: AdmissionRules,
    max_seq: int | None = None,
) -> DataFrame:
    """Set the flags that can be determined from leases that stay active through ``max_seq``.

    Existing leases that expire by then are appended as accepted rows with a null seq. ``room`` is
    the capacity left after subtracting non-expiring leases, and is set only for oversubscribed
    matches that still have places available.
    """
    expires = _ends_by(max_seq)
    rows = requested.withColumn("places", lit(1).cast("long"))
    if rules.gap:
        rows = flag_within_gap(
            rows,
            existing.filter(~expires),
            "player_id",
            "start_time",
            rules.gap,
            "clash",
        )
        rows = rows.withColumn("clash", when(col("clash"), True))
    else:
        rows = rows.withColumn("clash", lit(False))
    rows = union_all([rows, existing.filter(expires).withColumn("clash", lit(False))])
    if not rules.capacity:
        return rows.withColumns({"room": lit(None).cast("long"), "full": lit(False)})

    demand = union_all(
        [
            existing.select(
                "match_id", "places", when(~expires, col("places")).alias("lasting")
            ),
            requested.select("match_id", lit(1).alias("places"), "capacity"),
        ]
    )
    capacity = F.max("capacity")
    non_expiring_places = total("lasting")
    oversubscribed_matches = (
        demand.groupBy("match_id")
        .agg(
            (capacity - non_expiring_places).alias("room"),
            (F.sum("places") > capacity).alias("_scarce"),
        )
        .filter("_scarce")
        .drop("_scarce")
    )
    remaining_capacity = col("room")
    is_full = when(col("seq").isNull() | remaining_capacity.isNull(), False).when(
        remaining_capacity <= 0, True
    )
    return join_skewed(rows, oversubscribed_matches, "match_id").withColumns(
        {"full": is_full, "room": when(remaining_capacity > 0, remaining_capacity)}
    )


def _get_scan_filters(rules: AdmissionRules) -> dict[str, Column]:
    """Map each enabled rule's partition key to a filter for the rows its scan needs."""
    player_filter = {"player_id": _is_eligible()} if rules.gap else {}
    return player_filter | (
        {"match_id": _needs_capacity_check()} if rules.capacity else {}
    )


def _exceeds_task_limit(rows: DataFrame, rules: AdmissionRules) -> bool:
    return any(
        has_hot_key(rows.filter(scan_filter), [key], rules.group_rows)
        for key, scan_filter in _get_scan_filters(rules).items()
    )


def _scan(rows: DataFrame, rules: AdmissionRules, key: str | None) -> DataFrame:
    """Apply the rule for ``key`` in seq order, or both rules in one task if ``key`` is None."""
    if key:
        sorted_rows = rows.repartition(key).sortWithinPartitions(key, "seq")
    else:
        sorted_rows = rows.repartition(1).sortWithinPartitions("seq")
    gap_micros = None if key == "match_id" else rules.gap // timedelta(microseconds=1)
    resolve_partition = partial(
        resolve_flags, gap=gap_micros, capacity=key != "player_id", key=key
    )
    return sorted_rows.mapInArrow(resolve_partition, rows.schema)


def _scan_relevant_rows(rows: DataFrame, rules: AdmissionRules, key: str) -> DataFrame:
    """Scan the materialized rows that match the filter for ``key``; the rest stay in the JVM."""
    scan_filter = _get_scan_filters(rules)[key]
    return _scan(rows.filter(scan_filter), rules, key).union(rows.filter(~scan_filter))


def _resolve_flags(rows: DataFrame, rules: AdmissionRules) -> DataFrame:
    """Scan materialized rows until every request is resolved.

    Each iteration resolves at least the earliest unresolved request.
    """
    if not (rules.gap and rules.capacity):
        return _scan_relevant_rows(rows, rules, *_get_scan_filters(rules)).filter(
            col("seq").isNotNull()
        )

    clash_unresolved = col("clash").isNull()
    full_unresolved = col("full").isNull() & _is_eligible()
    is_unresolved = clash_unresolved | full_unresolved
    should_emit = col("_wanted")
    rows = rows.withColumn("_wanted", col("seq").isNotNull())
    resolved_dfs = []
    while True:
        gap_checked = materialize(_scan_relevant_rows(rows, rules, "player_id"))
        rows, unresolved_count = materialize_and_count(
            _scan_relevant_rows(gap_checked, rules, "match_id"), is_unresolved
        )
        drop_materialized(gap_checked)
        resolved_dfs.append(rows.filter(should_emit & ~is_unresolved))
        if not unresolved_count:
            break
        unresolved_keys = {
            "player_id": rows.filter(clash_unresolved).select("player_id"),
            "match_id": rows.filter(full_unresolved).select("match_id"),
        }
        relevant_rows = semi_join_any(
            rows.filter(is_unresolved | is_accepted()), unresolved_keys
        )
        rows, row_count = materialize_and_count(
            relevant_rows.withColumn("_wanted", is_unresolved)
        )
        if row_count <= rules.finish_rows:
            resolved_dfs.append(_scan(rows, rules, None).filter(should_emit))
            break
    return union_all(resolved_dfs).drop("_wanted")
