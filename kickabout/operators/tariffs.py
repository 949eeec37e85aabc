"""Price lookups by time-of-day tariff band.

A tariff row covers the seconds of the day from ``tarif_starts`` to ``tarif_ends`` inclusive, and
wraps past midnight if it starts after it ends. Bands may overlap, be duplicated or leave gaps.

Joining on stadium alone would compare every offer of a busy stadium with every one of its bands.
Instead, the range join splits bands into 30-minute buckets and uses (stadium, bucket) as the join
key. A band is then compared with non-matching offers only in its first and last buckets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from kickabout.functions.clock import SECONDS_PER_DAY, second_of_day
from kickabout.operators.aggregates import total, union_all
from kickabout.operators.skew import join_skewed

_BUCKET_SECONDS = 1_800
_LAST_SECOND = SECONDS_PER_DAY - 1


def join_tariff_bands(
    offers: DataFrame,
    tariffs: DataFrame,
    *,
    second: Column | None = None,
    wrap: bool = True,
) -> DataFrame:
    """Add ``price``, with one row per offer and matching band. Unmatched offers get a null price.

    ``second`` is the second of the day to price, and defaults to that of ``start_time``. If
    ``wrap`` is false, bands that wrap past midnight are ignored.
    """
    second = second_of_day("start_time") if second is None else second
    joined = _join_buckets(
        offers.withColumn("_second", second), _explode_to_buckets(tariffs, wrap)
    )
    return joined.select(*offers.columns, "price")


def summarize_bands(offers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the count of matching ``bands`` and their ``lowest_price`` without duplicating offers."""
    buckets = (
        _explode_to_buckets(tariffs, wrap=True)
        .groupBy("_stadium", "_cell", "_first", "_last")
        .agg(count("*").alias("_bands"), F.min("price").alias("price"))
    )
    offer_times = offers.withColumn("_second", second_of_day("start_time"))
    summaries = (
        _join_buckets(
            offer_times.select("stadium_id", "_second").distinct(), buckets, "inner"
        )
        .groupBy("stadium_id", "_second")
        .agg(F.sum("_bands").alias("bands"), F.min("price").alias("lowest_price"))
    )
    return join_skewed(offer_times, summaries, ["stadium_id", "_second"]).select(
        *offers.columns, coalesce("bands", lit(0)).alias("bands"), "lowest_price"
    )


def compute_tariff_coverage(tariffs: DataFrame, offers: DataFrame) -> DataFrame:
    """Count, per stadium, the seconds of the day and the offers with no band or multiple bands.

    Uses a sweep line over band start and end events. Events are pre-aggregated per second, so each
    stadium's window partition has at most 86,401 rows.
    """
    band_events = _bands_to_ranges(tariffs, wrap=True).select(
        "stadium_id",
        stack(lit(2), "_first", lit(1), col("_last") + 1, lit(-1)).alias("at", "step"),
    )
    offer_events = offers.select(
        "stadium_id", second_of_day("start_time").alias("at"), lit(1).alias("offers")
    )
    stadium_window = Window.partitionBy("stadium_id").orderBy("at")
    active_bands = col("depth")
    seconds = col("seconds")
    offer_count = col("offers")
    return (
        union_all([band_events, offer_events])
        .groupBy("stadium_id", "at")
        .agg(total("step").alias("step"), total("offers").alias("offers"))
        .withColumn("depth", F.sum("step").over(stadium_window))
        .withColumn("seconds", lead("at").over(stadium_window) - col("at"))
        .groupBy("stadium_id")
        .agg(
            (SECONDS_PER_DAY - total(when(active_bands > 0, seconds))).alias(
                "uncovered_seconds"
            ),
            total(when(active_bands > 1, seconds)).alias("overlap_seconds"),
            total(when(active_bands == 0, offer_count)).alias("unpriced_offers"),
            total(when(active_bands > 1, offer_count)).alias("ambiguous_offers"),
        )
    )


def _bands_to_ranges(tariffs: DataFrame, wrap: bool) -> DataFrame:
    """Convert bands to ranges within a single day, splitting those that wrap past midnight."""
    start = col("tarif_starts")
    end = col("tarif_ends")
    wraps = (start > end) & lit(wrap)
    before_midnight = (start, when(wraps, _LAST_SECOND).otherwise(end))
    after_midnight = (lit(0), when(wraps, end).otherwise(-1))
    ranges = stack(lit(2), *before_midnight, *after_midnight).alias("_first", "_last")
    return (
        tariffs.filter(isnotnull("stadium_id"))
        .select("stadium_id", "price", ranges)
        .withColumn("_first", greatest("_first", lit(0)))
        .withColumn("_last", least("_last", lit(_LAST_SECOND)))
        .filter(col("_first") <= col("_last"))
    )


def _time_bucket(second: str) -> Column:
    return (col(second) / _BUCKET_SECONDS).cast("int")


def _explode_to_buckets(tariffs: DataFrame, wrap: bool) -> DataFrame:
    bucket_start = col("_cell") * _BUCKET_SECONDS
    return (
        _bands_to_ranges(tariffs, wrap)
        .withColumn(
            "_cell", explode(sequence(_time_bucket("_first"), _time_bucket("_last")))
        )
        .withColumn("_first", greatest("_first", bucket_start))
        .withColumn("_last", least("_last", bucket_start + _BUCKET_SECONDS - 1))
        .withColumnRenamed("stadium_id", "_stadium")
    )


def _join_buckets(
    offer_times: DataFrame, buckets: DataFrame, how: str = "left"
) -> DataFrame:
    join_conditions = [
        col("stadium_id") == col("_stadium"),
        _time_bucket("_second") == col("_cell"),
        col("_second").between(col("_first"), col("_last")),
    ]
    return offer_times.join(buckets, join_conditions, how)
