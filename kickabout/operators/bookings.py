"""Operators for bookings, match occupancy and the booking request feed.

A booking is a (match_id, player_id) row, and duplicate rows each take a place. A request has a
``seq``, its arrival order, and an ``op``: 'book' adds a row, 'cancel' removes all rows for the key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from kickabout.functions import is_true
from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.joins import flag_bloom_candidates
from kickabout.operators.rewrite import update_from
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize

BOOK = "book"
CANCEL = "cancel"
BOOKING_KEYS = ["match_id", "player_id"]


def is_book() -> Column:
    return col("op") == BOOK


def is_cancel() -> Column:
    return col("op") == CANCEL


def deduplicate_requests(feed: DataFrame) -> DataFrame:
    """Deduplicate booking and cancellation requests. Rows with the same seq are assumed identical."""
    return (
        feed.filter(is_book() | is_cancel())
        .select("seq", "op", *BOOKING_KEYS)
        .distinct()
    )


def deduplicate_booking_requests(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct booking requests as (seq, match_id, player_id) plus ``extra_cols``."""
    return feed.filter(is_book()).select("seq", *BOOKING_KEYS, *extra_cols).distinct()


def as_matches(offers: DataFrame) -> DataFrame:
    """Return (match_id, stadium_id, start_time), renaming ``id`` to the join key used by bookings."""
    return offers.select(col("id").alias("match_id"), "stadium_id", "start_time")


def with_match(
    df: DataFrame, offers: DataFrame, condition: Column | None = None
) -> DataFrame:
    """Add stadium and start time, keeping the rows whose match is known and meets ``condition``."""
    filtered_offers = offers if condition is None else offers.filter(condition)
    return join_skewed(df, as_matches(filtered_offers), "match_id", "inner")


def with_capacity(df: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Add the stadium's ``capacity``, which is null (no limit) for a null or unknown stadium."""
    capacities = stadiums.select(
        col("id").alias("stadium_id"), col("max_players").cast("int").alias("capacity")
    )
    return join_skewed(df, capacities, "stadium_id").select(*df.columns, "capacity")


def with_booked(matches: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``booked``, the match's booking count. Bookings are aggregated before the join."""
    counts = frequency(bookings, "match_id", name="booked")
    return matches.join(counts, "match_id", "left").fillna({"booked": 0})


def occupancy(offers: DataFrame, stadiums: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the matches with ``capacity``, ``booked`` and their difference, ``places_left``."""
    matches = with_booked(with_capacity(as_matches(offers), stadiums), bookings)
    return matches.withColumn("places_left", col("capacity") - col("booked"))


def fill_default_places(offers: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Fill null ``places`` with the capacity of the offer's stadium."""
    capacity = col("capacity").cast(offers.schema["places"].dataType)
    filled = with_capacity(offers, stadiums).withColumn(
        "places", coalesce("places", capacity)
    )
    return filled.drop("capacity")


def recount_places(
    offers: DataFrame, stadiums: DataFrame, counts: DataFrame
) -> DataFrame:
    """Set ``places`` to capacity minus bookings for the matches in ``counts`` (match_id, booked).

    Updated offers are flagged as ``touched``. An overbooked match gets a negative number.
    """
    updates = with_capacity(
        as_matches(offers).join(counts, "match_id"), stadiums
    ).select(
        col("match_id").alias("id"), (col("capacity") - col("booked")).alias("places")
    )
    return update_from(offers, updates, "id", "touched")


def trace_changes(bookings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every row that exists at some point while deduplicated requests are applied in order.

    ``added`` flags rows inserted by a request and ``removed`` flags rows deleted by one. No sort
    is needed: a row is retained if and only if its key has no later cancellation.
    """
    last_cancels = (
        requests.filter(is_cancel())
        .groupBy(*BOOKING_KEYS)
        .agg(F.max("seq").alias("_cancel"))
    )
    all_bookings = union_all(
        [bookings, requests.filter(is_book()).select(*bookings.columns, "seq")]
    )
    added = col("seq").isNotNull()
    removed = col("_cancel").isNotNull() & ~is_true(col("seq") > col("_cancel"))
    return join_skewed(all_bookings, last_cancels, BOOKING_KEYS).select(
        *bookings.columns, added.alias("added"), removed.alias("removed")
    )


def net_changes(history: DataFrame) -> DataFrame:
    """Return the net inserts (``places`` = 1) and deletes (``places`` = -1) in a change history."""
    changes = history.filter(col("added") != col("removed"))
    return changes.withColumn("places", when(col("added"), 1).otherwise(-1))


def after_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Delete all bookings for keys with a negative ``places`` delta, then append the inserts.

    A Bloom filter limits the shuffle to bookings that may match a deleted key.
    """
    deleted_keys = materialize(
        changes.filter(col("places") < 0).select(*BOOKING_KEYS).distinct()
    )
    flagged = flag_bloom_candidates(bookings, deleted_keys, "_at_risk")
    is_candidate = col("_at_risk")
    false_positives = join_skewed(
        flagged.filter(is_candidate), deleted_keys, BOOKING_KEYS, "left_anti"
    )
    retained = union_all([flagged.filter(~is_candidate), false_positives]).select(
        *bookings.columns
    )
    return retained.union(changes.filter(col("places") > 0).select(*bookings.columns))


def touched_counts(history: DataFrame, places: Column | None = None) -> DataFrame:
    """Return (match_id, booked) for the matches with a row added or removed in ``history``.

    ``places`` is the number of bookings each row represents, and defaults to one.
    """
    places = lit(1) if places is None else places
    return (
        history.groupBy("match_id")
        .agg(
            F.sum(when(col("removed"), 0).otherwise(places)).alias("booked"),
            bool_or(col("added") | col("removed")).alias("_touched"),
        )
        .filter("_touched")
        .drop("_touched")
    )
