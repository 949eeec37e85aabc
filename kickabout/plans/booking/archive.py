"""Archive expired matches from the live tables to a denormalized, append-only history table.

A run has two steps. The first writes the history of the expired matches to a staging table. The
second, in a single commit, appends it to ``match_history`` and deletes those matches and their
bookings. A booking is therefore always in exactly one of the live and history tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.aggregates import row_counts, union_all
from kickabout.operators.bookings import as_matches
from kickabout.operators.joins import enrich, flag_members, anti_join
from kickabout.operators.skew import join_skewed
from kickabout.settings import RETENTION, current_time
from kickabout.sources.warehouse import Warehouse

HISTORY_TABLE = "match_history"
ARCHIVED_OFFERS_TABLE = "last_archived_offers"
BLOCKED_OFFERS_TABLE = "blocked_offers"

_STAGED_HISTORY_TABLE = "unattached_history"


def archive_and_purge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Archive and delete matches older than ``retention``, and return the history table.

    Offers referenced by ``media`` are neither deleted nor archived; they are written to
    ``blocked_offers``. To update a directory in place, pass it as both source and target.
    """
    now = now or current_time()
    db = Warehouse(spark, source).branch(target)
    stage_history(db, now - retention)
    _purge_archived(db)
    return db.read(HISTORY_TABLE)


def archive_weekly_with_restart(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    weeks: int = 4,
    interrupted_run: int = 2,
) -> DataFrame:
    """Simulate weekly archive runs up to ``now`` to test recovery; return row counts per run.

    Run number ``interrupted_run`` is aborted after staging and then restarted using only the
    state persisted in the target directory.
    """
    now = now or current_time()
    target = str(Warehouse(spark, source).branch(target).root)
    run_summaries = []
    for run in range(1, weeks + 1):
        run_at = now - timedelta(weeks=weeks - run)
        if run == interrupted_run:
            stage_history(Warehouse(spark, source).branch(target), run_at - RETENTION)
        history = archive_and_purge(spark, source, target, now=run_at)
        db = Warehouse(spark, target)
        counts = row_counts(
            {
                "offers_archived": db.read(ARCHIVED_OFFERS_TABLE),
                "offers_blocked": db.read(BLOCKED_OFFERS_TABLE),
                "history_rows": history,
                "offers_left": db.read("match_offer"),
                "bookings_left": db.read("matches_players"),
            }
        )
        run_summaries.append(
            counts.select(timestamp_ntz_literal(run_at).alias("run_at"), "*")
        )
    return union_all(run_summaries)


def stage_history(db: Warehouse, cutoff: datetime) -> None:
    """Stage history rows for matches that start before ``cutoff``, without deleting anything.

    Data staged by an interrupted run is reused if the cutoff matches and nothing has been committed
    since. Otherwise it is rebuilt, so bookings made in the meantime are not lost.
    """
    if db.mark(_STAGED_HISTORY_TABLE) == [cutoff.isoformat(), str(db.root), db.version]:
        return
    expired = as_matches(db.read("match_offer")).filter(
        col("start_time") < timestamp_ntz_literal(cutoff)
    )
    expired = flag_members(
        expired, "match_id", db.read("media").select("match_id"), "has_media"
    )
    blocked, archived = db.write_split(expired, col("has_media"))

    addresses = db.read("stadiums").select(col("id").alias("stadium_id"), "address")
    players = db.read("players").select(col("id").alias("player_id"), "firstname", "id")
    matches = enrich(db.read(archived), {"stadium_id": addresses})
    bookings = join_skewed(db.read("matches_players"), matches, "match_id", "inner")
    history = enrich(bookings, {"player_id": players}).select(
        col("start_time").alias("match_time"),
        col("address").alias("stad_addr"),
        col("firstname").alias("player_name"),
        col("id").alias("player_id"),
    )
    db.commit(
        replace={
            _STAGED_HISTORY_TABLE: history,
            ARCHIVED_OFFERS_TABLE: archived,
            BLOCKED_OFFERS_TABLE: blocked,
        },
        marks={
            _STAGED_HISTORY_TABLE: [cutoff.isoformat(), str(db.root), db.version + 1]
        },
    )


def _purge_archived(db: Warehouse) -> None:
    archived_ids = db.read(ARCHIVED_OFFERS_TABLE).select("match_id")
    remaining = {
        "match_offer": anti_join(db.read("match_offer"), "id", archived_ids),
        "matches_players": anti_join(
            db.read("matches_players"), "match_id", archived_ids
        ),
    }
    db.commit(
        append={HISTORY_TABLE: db.stored(_STAGED_HISTORY_TABLE)},
        drop=[_STAGED_HISTORY_TABLE],
        replace=None if archived_ids.isEmpty() else remaining,
    )
