"""Finding each player's earliest open match without cross-joining players and matches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    sort_array,
    struct,
    when,
)

from kickabout.functions.clock import timestamp_ntz_literal, time_slot
from kickabout.operators.aggregates import union_all
from kickabout.operators.ordering import add_running_aggregate
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize

_TIME_RESOLUTION = timedelta(microseconds=1)
_TIME_BUCKET_WIDTH = timedelta(hours=6)


def find_earliest_bookable(
    bookings: DataFrame,
    open_matches: DataFrame,
    range_start: datetime,
    range_end: datetime,
    gap: timedelta,
) -> DataFrame:
    """Return (player_id, match_id) for each player's earliest open match with no time conflict.

    The match must start between ``range_start`` and ``range_end``, more than ``gap`` from all of
    the player's ``bookings``, and at a stadium that hosts one of them. Ties go to the lower match id.

    A player's bookings leave only a few free intervals in that range. For each interval and booked
    stadium, one as-of lookup finds the stadium's next open match, so the work does not grow with
    players times matches at a popular stadium.
    """
    full_range = array(
        struct(
            timestamp_ntz_literal(range_start).alias("since"),
            timestamp_ntz_literal(range_end).alias("until"),
        )
    )
    player_stadiums = (
        bookings.filter(isnotnull("stadium_id"))
        .select("player_id", "stadium_id")
        .distinct()
    )
    free_intervals = join_skewed(
        player_stadiums,
        _find_free_intervals(bookings, range_start, range_end, gap),
        "player_id",
    )
    probes = materialize(
        free_intervals.select(
            *player_stadiums.columns, inline(coalesce("spells", full_range))
        )
    )

    join_keys = ["stadium_id", "since"]
    match_starts = open_matches.select(
        "stadium_id", col("start_time").alias("since"), "match_id"
    )
    timeline = union_all([probes.select(*join_keys), match_starts]).groupBy(*join_keys)
    match = struct(col("since").alias("start_time"), "match_id")
    next_matches = add_running_aggregate(
        timeline.agg(F.min("match_id").alias("match_id")),
        ["stadium_id"],
        "since",
        when(col("match_id").isNotNull(), match),
        F.min,
        "next",
        backwards=True,
        stretch=time_slot("since", _TIME_BUCKET_WIDTH),
    )
    return (
        join_skewed(probes, next_matches.select(*join_keys, "next"), join_keys, "inner")
        .filter(col("next.start_time") <= col("until"))
        .groupBy("player_id")
        .agg(F.min("next")["match_id"].alias("match_id"))
    )


def _find_free_intervals(
    bookings: DataFrame, range_start: datetime, range_end: datetime, gap: timedelta
) -> DataFrame:
    """List each player's free (since, until) intervals, at most one per ``gap`` in the range.

    Players with no booking within ``gap`` of the range are omitted.
    """
    start = col("start_time")
    busy_intervals = (
        bookings.filter(
            start.between(
                timestamp_ntz_literal(range_start - gap),
                timestamp_ntz_literal(range_end + gap),
            )
        )
        .groupBy("player_id", time_slot(start, gap))
        .agg(
            (F.min(start) - (gap + _TIME_RESOLUTION)).alias("free_until"),
            (F.max(start) + (gap + _TIME_RESOLUTION)).alias("free_since"),
        )
    )
    bounds = busy_intervals.groupBy("player_id").agg(
        array_prepend(
            sort_array(collect_list("free_since")), timestamp_ntz_literal(range_start)
        ).alias("since"),
        array_append(
            sort_array(collect_list("free_until")), timestamp_ntz_literal(range_end)
        ).alias("until"),
    )
    free_intervals = F.filter(
        arrays_zip("since", "until"), lambda interval: interval.since <= interval.until
    )
    return bounds.select("player_id", free_intervals.alias("spells"))
