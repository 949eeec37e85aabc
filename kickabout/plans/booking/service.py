"""The user-facing booking service: validated inserts into a single set of live tables.

Each insert is validated against the existing data, and commits the accepted rows together with the
rejected rows and their violations. Rows whose id has already been processed are skipped, so
inserts are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, lower

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.audit import player_log_entries
from kickabout.operators.bookings import fill_default_places, recount_places
from kickabout.operators.integrity import (
    VIOLATIONS,
    domain_checks,
    flag,
    flag_orphans,
    is_valid,
)
from kickabout.operators.joins import (
    enrich,
    flag_members,
    semi_join_all,
    anti_join,
    filter_bloom_candidates,
)
from kickabout.operators.registration import find_unique_conflicts, drop_existing_values
from kickabout.operators.rewrite import assign_keys
from kickabout.plans.booking.intake import replay_requests
from kickabout.plans.booking.reports import priced_schedule, upcoming_rosters
from kickabout.session import run_concurrently
from kickabout.settings import current_time
from kickabout.sources.catalog import MATCH_OFFER, MATCHES_PLAYERS, PLAYERS
from kickabout.sources.schema import Table
from kickabout.sources.scratch import materialize, materialize_and_count
from kickabout.sources.warehouse import Rows, Stored, Warehouse


def live_booking_service(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Ingest sign-ups, offers and requests into the live tables, and return upcoming lineups.

    A new ``target`` starts with the source's stadiums and tariffs and no players; later sources
    append to it. Bookings loaded with their offers bypass the admission rules. Requests are then
    processed as in ``booking_serial_replay``. The ``schedule`` and ``squads`` views use the live tables.

    Returns (match_id, player_id, lastname, places_left) for each booking of a match after ``now``.
    An upcoming match with no bookings appears once, with null player columns.
    """
    now = now or current_time()
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    if str(db.root) == str(source_db.root):
        raise ValueError("the live tables need a folder of their own")
    if not db.version:
        live_tables = (PLAYERS, MATCH_OFFER, MATCHES_PLAYERS)
        db.commit(
            replace={table.name: Stored(table.schema, ()) for table in live_tables}
        )

    # Rows with a null id cannot be deduplicated across runs, so ingest them only once per source.
    ingested_marker = f"entered_from {source_db.root}"
    should_ingest = isnotnull("id") if db.mark(ingested_marker) else lit(True)
    player_appends, offer_appends = run_concurrently(
        spark,
        lambda: validate_signups(
            db, source_db.read("players").filter(should_ingest), now
        ),
        lambda: validate_offers(
            db,
            source_db.read("match_offer").filter(should_ingest),
            source_db.read("matches_players"),
        ),
    )
    db.commit(append=player_appends | offer_appends, marks={ingested_marker: True})
    replay_requests(db, source_db.read("booking_requests"))

    for define_view in (priced_schedule, upcoming_rosters):
        define_view(spark, str(db.root), now=now)
    return _build_lineups(db, now)


def validate_signups(
    db: Warehouse, signups: DataFrame, now: datetime
) -> dict[str, Rows]:
    """Return the rows to append to ``players``, ``players_rejected`` and ``player_log``.

    Sign-ups are accepted in id order, unless they violate a column constraint or duplicate an
    accepted player's phone or email. Emails are compared case-insensitively.
    """
    new_signups = flag(
        _get_unprocessed_rows(db, PLAYERS, signups), domain_checks(PLAYERS)
    )

    def select_unique_keys(players: DataFrame) -> DataFrame:
        return players.select("id", lower("email").alias("email"), "phone")

    valid_keys = select_unique_keys(new_signups.filter(is_valid()))
    candidates = materialize(
        drop_existing_values(
            valid_keys, select_unique_keys(db.read("players")), PLAYERS.unique
        )
    )
    accepted_ids = anti_join(
        candidates.select("id"),
        "id",
        find_unique_conflicts(candidates, "id", PLAYERS.unique),
    )
    uniqueness_check = (",".join(PLAYERS.unique), "unique", is_valid() & ~col("first"))
    flagged_signups = flag(
        flag_members(new_signups, "id", accepted_ids, "first"), [uniqueness_check]
    )
    accepted, rejected = db.write_split(
        flagged_signups.select(*PLAYERS.columns, VIOLATIONS), is_valid()
    )
    return {
        "players": accepted.select(*PLAYERS.columns),
        "players_rejected": rejected,
        "player_log": player_log_entries(db.read(accepted), timestamp_ntz_literal(now)),
    }


def validate_offers(
    db: Warehouse, offers: DataFrame, bookings: DataFrame
) -> dict[str, Rows]:
    """Return the rows to append to ``match_offer``, ``matches_players`` and their reject tables.

    A valid offer has a known or null stadium and ``places`` in range (default: stadium capacity).
    Its ``bookings`` are accepted or rejected with it, and ``places`` is recomputed if it has any.
    """
    stadiums = db.read("stadiums")
    new_offers = _get_unprocessed_rows(db, MATCH_OFFER, offers)
    flagged_offers = flag(
        fill_default_places(new_offers, stadiums), domain_checks(MATCH_OFFER)
    )
    flagged_offers = flag_orphans(flagged_offers, "stadium_id", stadiums.select("id"))
    accepted, rejected = db.write_split(
        flagged_offers.select(*MATCH_OFFER.columns, VIOLATIONS), is_valid()
    )
    accepted = db.read(accepted.select(*MATCH_OFFER.columns))

    processed_id_dfs = [_read_processed_ids(db, MATCH_OFFER)]
    if db.has("matches_players_rejected"):
        processed_id_dfs.append(
            db.read("matches_players_rejected").select("match_id").toDF("id")
        )
    accepted_source_ids = semi_join_all(accepted, "id", [offers.select("id")]).select(
        "id"
    )
    new_bookings = anti_join(
        bookings,
        "match_id",
        anti_join(union_all(processed_id_dfs), "id", accepted_source_ids),
    )
    valid_bookings, orphaned_bookings = db.write_split(
        flag_orphans(new_bookings, "match_id", accepted_source_ids), is_valid()
    )
    counts = frequency(db.read(valid_bookings), "match_id", name="booked")
    return {
        "match_offer": recount_places(accepted, stadiums, counts).drop("touched"),
        "match_offer_rejected": rejected,
        "matches_players": valid_bookings.select(*MATCHES_PLAYERS.columns),
        "matches_players_rejected": orphaned_bookings,
    }


def _read_processed_ids(db: Warehouse, table: Table) -> DataFrame:
    table_names = filter(db.has, (table.name, f"{table.name}_rejected"))
    return union_all(db.read(name).select("id") for name in table_names)


def _get_unprocessed_rows(db: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Return unprocessed rows, assigning the next available ids to those with a null id."""
    processed_ids = _read_processed_ids(db, table)
    new_rows, null_id_count = materialize_and_count(
        anti_join(df, "id", processed_ids), where=isnull("id")
    )
    return (
        assign_keys(new_rows, processed_ids, "id", new_rows.drop("id").columns)
        if null_id_count
        else new_rows
    )


def _build_lineups(db: Warehouse, now: datetime) -> DataFrame:
    upcoming = db.read("match_offer").filter(
        col("start_time") > timestamp_ntz_literal(now)
    )
    upcoming = upcoming.select(col("id").alias("match_id"), col("places").cast("int"))
    bookings = filter_bloom_candidates(
        db.read("matches_players"), upcoming.select("match_id")
    )
    player_names = db.read("players").select(col("id").alias("player_id"), "lastname")
    lineups = enrich(bookings.join(upcoming, "match_id"), {"player_id": player_names})
    unbooked_matches = anti_join(upcoming, "match_id", bookings.select("match_id"))
    return union_all([lineups, unbooked_matches]).select(
        "match_id", "player_id", "lastname", col("places").alias("places_left")
    )
