"""Like counts by liker and media owner demographics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kickabout.functions.clock import is_younger_than
from kickabout.operators.aggregates import frequency, segment_counts, total
from kickabout.operators.joins import semi_join_all, find_reachable_keys
from kickabout.settings import ADULT_AGE, CHILD_AGE, current_time
from kickabout.sources.warehouse import Warehouse

FEMALE, MALE = "f", "m"


def likes_on_children_media(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Count the likes on media whose owners are under ten."""
    now = now or current_time()
    db = Warehouse(spark, source)
    children = db.read("player_profiles").filter(
        is_younger_than("birthday", CHILD_AGE, now.date())
    )
    media_ids = find_reachable_keys(
        children.select("player_id"), [db.read("media").select("user_id", "id")]
    )
    like_counts = frequency(db.read("likes"), "media_id", name="likes")
    return semi_join_all(like_counts, "media_id", [media_ids]).agg(
        total("likes").alias("total_likes")
    )


def likes_by_gender(spark: SparkSession, source: str) -> DataFrame:
    """Count the likes given by women and by men."""
    db = Warehouse(spark, source)
    segments = {
        "female_likes": col("gender") == FEMALE,
        "male_likes": col("gender") == MALE,
    }
    return segment_counts(db.read("likes"), _read_profiles(db), "user_id", segments)


def likes_by_owner_age_and_liker_gender(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Aggregate likes by media owner age group and liker gender."""
    now = now or current_time()
    db = Warehouse(spark, source)
    age_group = (
        when(is_younger_than("birthday", CHILD_AGE, now.date()), f"under_{CHILD_AGE}")
        .when(is_younger_than("birthday", ADULT_AGE, now.date()), f"under_{ADULT_AGE}")
        .when(col("birthday").isNotNull(), "adult")
    )
    owners = (
        db.read("media").join(_read_profiles(db), "user_id").select("id", age_group)
    )
    likes = db.read("likes").join(
        owners.toDF("media_id", "owner_age"), "media_id", "left"
    )
    gender = when(col("gender").isin(FEMALE, MALE), col("gender")).otherwise("other")
    return (
        frequency(
            likes.fillna({"owner_age": "unknown"}), "owner_age", "user_id", name="likes"
        )
        .join(_read_profiles(db), "user_id", "left")
        .groupBy("owner_age", gender.alias("liker_gender"))
        .agg(F.sum("likes").alias("total_likes"), count("user_id").alias("likers"))
    )


def _read_profiles(db: Warehouse) -> DataFrame:
    user_id = col("player_id").alias("user_id")
    return db.read("player_profiles").select(user_id, "birthday", "gender")
