"""Match pricing, tariff coverage and revenue reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, second, when

from kickabout.errors import RuleViolationError
from kickabout.functions.clock import SECONDS_PER_DAY, month_start, is_within_window
from kickabout.operators.aggregates import frequency, total
from kickabout.operators.bookings import as_matches, with_booked
from kickabout.operators.tariffs import (
    compute_tariff_coverage,
    join_tariff_bands,
    summarize_bands,
)
from kickabout.settings import SCHEDULE_HORIZON, current_time
from kickabout.sources.warehouse import Warehouse


def single_price_lookup(
    spark: SparkSession, source: str, *, strict: bool = False
) -> DataFrame:
    """Look up each offer's price, reporting 'no_band' or 'ambiguous' for zero or multiple bands.

    With ``strict``, an ambiguous lookup raises instead.
    """
    db = Warehouse(spark, source)
    priced_df = summarize_bands(as_matches(db.read("match_offer")), db.read("tariffs"))
    band_count = col("bands")
    if strict and (offer := priced_df.filter(band_count > 1).first()):
        raise RuleViolationError(
            f"{offer.bands} tariff bands cover offer {offer.match_id}"
        )
    status = (
        when(band_count == 0, "no_band")
        .when(band_count == 1, "priced")
        .otherwise("ambiguous")
    )
    price = when(band_count == 1, col("lowest_price"))
    return priced_df.select(
        "match_id", "bands", status.alias("status"), price.alias("price")
    )


def schedule_price_legacy(
    spark: SparkSession,
    source: str,
    *,
    now: datetime | None = None,
    ahead: timedelta = SCHEDULE_HORIZON,
) -> DataFrame:
    """Price the schedule with the legacy logic, to reconcile old figures with ``priced_schedule``.

    The legacy logic uses the start time's seconds in place of its minutes, so 18:30 is priced as
    18:00, and it never matches a band that crosses midnight.
    """
    now = now or current_time()
    db = Warehouse(spark, source)
    upcoming_df = as_matches(db.read("match_offer")).filter(
        is_within_window("start_time", now, after=ahead)
    )
    seconds = second("start_time")
    legacy_second_of_day = hour("start_time") * 3600 + seconds * 60 + seconds
    priced_df = join_tariff_bands(
        upcoming_df, db.read("tariffs"), second=legacy_second_of_day, wrap=False
    )
    return priced_df.select("match_id", "start_time", "price")


def tariff_coverage_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report tariff gaps and overlaps per stadium, in seconds of the day and offers affected."""
    db = Warehouse(spark, source)
    tariffs_df = db.read("tariffs")
    return (
        db.read("stadiums")
        .select(col("id").alias("stadium_id"))
        .join(frequency(tariffs_df, "stadium_id", name="bands"), "stadium_id", "left")
        .join(
            compute_tariff_coverage(tariffs_df, db.read("match_offer")),
            "stadium_id",
            "left",
        )
        .fillna({"uncovered_seconds": SECONDS_PER_DAY})
        .fillna(0)
    )


def stadium_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sum revenue by stadium and month, pricing each booking at its lowest matching tariff."""
    db = Warehouse(spark, source)
    priced_df = summarize_bands(as_matches(db.read("match_offer")), db.read("tariffs"))
    booking_count = col("booked")
    price = col("lowest_price")
    return (
        with_booked(priced_df, db.read("matches_players"))
        .groupBy("stadium_id", month_start("start_time").alias("month"))
        .agg(
            count("*").alias("offers"),
            F.sum(booking_count).alias("bookings"),
            total(when(price.isNull(), booking_count)).alias("unpriced_bookings"),
            total(booking_count * price).cast("decimal(18,2)").alias("revenue"),
        )
    )
