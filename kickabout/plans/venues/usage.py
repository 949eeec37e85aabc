"""Stadium utilization reports: occupancy, daily activity, distinct players and lead times."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    percentile_approx,
    sequence,
    weekday,
)

from kickabout.functions.clock import (
    day_part,
    timestamp_ntz_literal,
    month_start,
    seconds_between,
)
from kickabout.operators.bookings import (
    as_matches,
    deduplicate_booking_requests,
    occupancy,
    with_booked,
    with_match,
)
from kickabout.settings import current_time
from kickabout.sources.warehouse import Warehouse

LEAD_QUANTILES = {"lead_p50": 0.5, "lead_p90": 0.9, "lead_p99": 0.99}


def occupancy_by_weekday_and_day_part(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Compute the occupancy rate of past matches by weekday (Monday is 0) and day part."""
    now = now or current_time()
    db = Warehouse(spark, source)
    past_offers_df = db.read("match_offer").filter(
        col("start_time") <= timestamp_ntz_literal(now)
    )
    return (
        occupancy(past_offers_df, db.read("stadiums"), db.read("matches_players"))
        .filter(col("capacity") > 0)
        .groupBy(
            weekday("start_time").alias("weekday"),
            day_part("start_time").alias("day_part"),
        )
        .agg(
            count("*").alias("offers"),
            F.sum("booked").alias("booked"),
            F.sum("capacity").alias("capacity"),
            count_if(col("places_left") <= 0).alias("full_offers"),
        )
        .withColumn("occupancy", col("booked") / col("capacity"))
    )


def stadium_daily_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return daily counts from each stadium's first match to its last, zero-filling date gaps.

    Each match day is exploded into the dates up to the next one, avoiding a calendar table join.
    """
    db = Warehouse(spark, source)
    daily_counts_df = (
        with_booked(as_matches(db.read("match_offer")), db.read("matches_players"))
        .groupBy("stadium_id", col("start_time").cast("date").alias("busy_day"))
        .agg(count("*").alias("offers"), F.sum("booked").alias("bookings"))
    )
    next_match_day = lead("busy_day").over(
        Window.partitionBy("stadium_id").orderBy("busy_day")
    )
    match_day_flag = (col("day") == col("busy_day")).cast("int")
    return (
        daily_counts_df.join(
            db.read("stadiums"), col("stadium_id") == col("id"), "left_semi"
        )
        .withColumn("last_day", coalesce(date_sub(next_match_day, 1), "busy_day"))
        .withColumn("day", explode(sequence("busy_day", "last_day")))
        .select(
            "stadium_id",
            "day",
            (col("offers") * match_day_flag).alias("offers"),
            (col("bookings") * match_day_flag).alias("bookings"),
            match_day_flag.alias("day_matched"),
        )
    )


def approx_distinct_players(
    spark: SparkSession, source: str, *, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct players per stadium, by month and overall (null month).

    HyperLogLog sketches avoid shuffling all (stadium, player) pairs, and the overall estimate
    merges the monthly sketches. With 13 bits, the standard error is about 1.2%.
    """
    db = Warehouse(spark, source)
    has_stadium = col("stadium_id").isNotNull()
    monthly_sketches_df = (
        with_match(db.read("matches_players"), db.read("match_offer"), has_stadium)
        .groupBy("stadium_id", month_start("start_time").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("player_id", sketch_bits).alias("sketch"),
        )
    )
    group_keys = ["stadium_id", "month"]
    return monthly_sketches_df.groupingSets(
        [group_keys, ["stadium_id"]], *group_keys
    ).agg(
        F.sum("rows").alias("bookings"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_players"),
    )


def approx_booking_lead_quantiles(
    spark: SparkSession, source: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the p50, p90 and p99 booking lead time per stadium, in seconds.

    Mergeable quantile summaries avoid sorting all of a high-volume stadium's requests in one task.
    """
    db = Warehouse(spark, source)
    requests_df = db.read("booking_requests").filter(isnotnull("requested_at"))
    lead_time = seconds_between("requested_at", "start_time")
    quantiles = percentile_approx(
        lead_time, list(LEAD_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        with_match(
            deduplicate_booking_requests(requests_df, "requested_at"),
            db.read("match_offer"),
        )
        .groupBy("stadium_id")
        .agg(
            count("*").alias("requests"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(LEAD_QUANTILES)
            ),
        )
    )
