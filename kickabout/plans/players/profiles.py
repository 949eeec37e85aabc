"""Reports and maintenance jobs for player names and profiles."""

from calendar import monthrange
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    isnotnull,
    lit,
    lower,
    negate,
    struct,
)

from kickabout.functions.clock import is_younger_than
from kickabout.functions.text import fold_case_and_accents
from kickabout.operators.aggregates import build_date_spine, frequency, union_all
from kickabout.operators.ordering import add_global_row_number
from kickabout.operators.rewrite import keep_latest, update
from kickabout.operators.skew import join_skewed
from kickabout.settings import ADULT_AGE, current_time
from kickabout.sources.scratch import materialize
from kickabout.sources.views import define_view
from kickabout.sources.warehouse import Warehouse

FIRST_FULL_MONTH = date(2018, 8, 1)


def distinct_first_names(spark: SparkSession, source: str) -> DataFrame:
    """Number the distinct first names in descending code point order, nulls last."""
    names = Warehouse(spark, source).read("players").select("firstname").distinct()
    return add_global_row_number(names, [desc_nulls_last("firstname")], "position")


def names_and_emails_ignoring_case(spark: SparkSession, source: str) -> DataFrame:
    """List distinct names and emails and flag duplicate emails, comparing case-insensitively.

    Each column's values are numbered in descending code point order, nulls last.
    """
    players = Warehouse(spark, source).read("players")
    groups = (
        players.unpivot(
            "id", ["firstname", "lastname", "email"], "column_name", "spelling"
        )
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("n"), F.min("id").alias("id"))
        .groupBy("column_name", lower("spelling").alias("value"))
        .agg(F.sum("n"), F.min("id"), count("spelling"))
        .toDF("column_name", "value", "n_players", "first_id", "spellings")
    )
    numbered = add_global_row_number(
        groups, ["column_name", desc_nulls_last("value")], "line"
    )
    offsets = numbered.groupBy("column_name").agg((F.min("line") - 1).alias("before"))
    is_email = (col("column_name") == "email") & isnotnull("value")
    return join_skewed(numbered, materialize(offsets), "column_name").select(
        "column_name",
        (col("line") - col("before")).alias("position"),
        *groups.columns[1:],
        (is_email & (col("n_players") > 1)).alias("breaks_unique"),
    )


def homelands_ignoring_case_and_accents(spark: SparkSession, source: str) -> DataFrame:
    """Count profiles per country, ignoring case and accents and using the most common spelling."""
    spellings = frequency(
        Warehouse(spark, source).read("player_profiles"), "homeland", name="n"
    )
    most_common_spelling = F.min(struct(negate("n"), "homeland"))["homeland"]
    return (
        spellings.groupBy(fold_case_and_accents("homeland").alias("folded"))
        .agg(
            most_common_spelling.alias("homeland"),
            F.sum("n").alias("total"),
            count("homeland").alias("spellings"),
        )
        .drop("folded")
    )


def calendar_presence(
    spark: SparkSession,
    source: str,
    *,
    month: date = FIRST_FULL_MONTH,
    once_per_day: bool = False
) -> DataFrame:
    """Create the ``overview`` view, flagging whether a profile was created on each day of a month.

    Days with profiles have one row per profile unless ``once_per_day`` is set. Only the missing
    days come from a join, which avoids shuffling the profile rows by day.
    """
    month_start = month.replace(day=1)
    month_end = month.replace(day=monthrange(month.year, month.month)[1])
    day = col("created_at").cast("date")
    profiles = Warehouse(spark, source).read("player_profiles")
    present = profiles.filter(day.between(month_start, month_end)).select(
        day.alias("day")
    )
    missing = build_date_spine(spark, month_start, month_end).join(
        present.distinct(), "day", "left_anti"
    )
    days = union_all(
        df.withColumn("flag", lit(flag))
        for flag, df in enumerate(
            [missing, present.distinct() if once_per_day else present]
        )
    )
    return define_view(days, "overview", ["day", "day_matched"])


def flag_minors(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> DataFrame:
    """Set ``is_active`` to 1 for players under 18 and return the updated profiles table."""
    now = now or current_time()
    db = Warehouse(spark, source).branch(target)
    is_minor = is_younger_than("birthday", ADULT_AGE, now.date())
    flagged = update(db.read("player_profiles"), {"is_active": lit(1)}, where=is_minor)
    return db.save("player_profiles", flagged)


def keep_latest_profiles(
    spark: SparkSession, source: str, target: str | None = None, *, keep: int = 5
) -> DataFrame:
    """Delete all but the latest ``keep`` profiles (highest id breaks ties) and return the table."""
    db = Warehouse(spark, source).branch(target)
    latest_profiles = keep_latest(
        db.read("player_profiles"), "created_at", "player_id", keep
    )
    return db.save("player_profiles", latest_profiles)
