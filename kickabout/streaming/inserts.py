"""Stateless streaming jobs that log and validate inserted rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import localtimestamp, when
from pyspark.sql.streaming import StreamingQuery

from kickabout.operators.audit import player_log_entries, shop_log_entries
from kickabout.operators.integrity import (
    all_missing,
    violates_rule,
    flag,
    flag_orphans,
    is_valid,
)
from kickabout.operators.joins import semi_join_all
from kickabout.sources.warehouse import Warehouse
from kickabout.streaming.runner import BatchChanges, Trigger, start


def log_shop_inserts(
    inserted: Mapping[str, DataFrame], db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Append an entry to ``shop_log`` for each row in the input streams, keyed by table name."""
    entries = shop_log_entries(inserted, localtimestamp())
    return start(
        entries,
        db,
        "shop_log",
        lambda batch: BatchChanges({"shop_log": batch}),
        trigger,
    )


def log_new_players(
    players: DataFrame, db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Append each sign-up to ``arrived_players`` and its log entry to ``arrival_log``."""

    def process_batch(batch: DataFrame) -> BatchChanges:
        entries = player_log_entries(batch, localtimestamp())
        return BatchChanges({"arrived_players": batch, "arrival_log": entries})

    return start(players, db, "arrival_log", process_batch, trigger)


def take_in_media(
    media: DataFrame, db: Warehouse, trigger: Trigger = None
) -> StreamingQuery:
    """Append valid uploads to ``stored_media`` and invalid ones to ``quarantined_media``.

    A quarantined row's outcome is 'unknown_match' for a foreign key violation, or otherwise
    'no_text' if it has neither a file name nor a caption.
    """
    outcome = when(violates_rule("foreign_key"), "unknown_match").when(
        ~is_valid(), "no_text"
    )

    def process_batch(batch: DataFrame) -> BatchChanges:
        referenced_offers = semi_join_all(
            db.read("match_offer").select("id"), "id", [batch.select("match_id")]
        )
        flagged = flag(batch, [all_missing("filename", "body")])
        flagged = flag_orphans(flagged, "match_id", referenced_offers).withColumn(
            "outcome", outcome
        )
        valid, invalid = db.write_split(flagged, is_valid())
        return BatchChanges(
            {"stored_media": valid.select(*batch.columns), "quarantined_media": invalid}
        )

    return start(media, db, "media_intake", process_batch, trigger)
