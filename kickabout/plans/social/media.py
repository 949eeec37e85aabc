"""Maintenance jobs for the media table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.functions.text import normalize_filename
from kickabout.operators.integrity import all_missing, flag, is_valid, require_valid
from kickabout.operators.rewrite import fill_nulls, get_update_timestamps, update
from kickabout.settings import current_time
from kickabout.sources.catalog import MEDIA
from kickabout.sources.warehouse import Warehouse


def backfill_timestamps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> DataFrame:
    """Fill null ``created_at`` and ``updated_at`` with ``now``, and return both for every row."""
    now = now or current_time()
    db = Warehouse(spark, source).branch(target)
    timestamp_cols = ["created_at", "updated_at"]
    return db.save(
        "media",
        fill_nulls(db.read("media"), timestamp_cols, timestamp_ntz_literal(now)),
    ).select("id", *timestamp_cols)


def touch_updated_at(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> DataFrame:
    """Normalize all file names, setting ``updated_at`` only on rows whose name changed."""
    now = now or current_time()
    db = Warehouse(spark, source).branch(target)
    normalized_df = update(
        db.read("media"),
        {"filename": normalize_filename("filename")},
        stamps=get_update_timestamps(MEDIA, now),
    )
    return db.save("media", normalized_df).select("id", "filename", "updated_at")


def require_name_or_description(
    spark: SparkSession, source: str, target: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Write the rows that have a file name or a caption, and quarantine those with neither.

    An empty string counts as a value. With ``strict``, any invalid row raises before anything is
    written. Returns whether each row was accepted.
    """
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    flagged_df = flag(source_db.read("media"), [all_missing("filename", "body")])
    if strict:
        require_valid(flagged_df)
    accepted, rejected = db.write_split(flagged_df, is_valid())
    db.commit(
        replace={
            "accepted_media": accepted.select(*MEDIA.columns),
            "refused_media": rejected,
        }
    )
    return db.read(accepted.followed_by(rejected)).select(
        "id", is_valid().alias("accepted")
    )
