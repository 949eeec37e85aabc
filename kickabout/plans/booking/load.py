"""Load raw data into the booking database and quarantine invalid rows."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.aggregates import row_counts, union_all
from kickabout.operators.audit import player_log_entries
from kickabout.operators.bookings import fill_default_places
from kickabout.operators.integrity import (
    VIOLATIONS,
    violates_rule,
    cast_and_validate,
    domain_checks,
    flag,
    flag_orphans,
    flag_duplicates,
    foreign_keys_among,
    is_valid,
)
from kickabout.operators.joins import flag_members, anti_join
from kickabout.operators.registration import find_unique_conflicts, drop_existing_values
from kickabout.operators.rewrite import with_defaults
from kickabout.plans.booking.feed import FEED_MARKERS, LOADED_AT_MARKER
from kickabout.session import run_concurrently
from kickabout.settings import current_time
from kickabout.sources import catalog
from kickabout.sources.catalog import MATCH_OFFER, PLAYERS
from kickabout.sources.delimited import read_delimited
from kickabout.sources.schema import Table
from kickabout.sources.warehouse import Stored, Warehouse

BOOKING_TABLES = (
    catalog.PLAYERS,
    catalog.PLAYER_PROFILES,
    catalog.STADIUMS,
    catalog.TARIFFS,
    catalog.MATCH_OFFER,
    catalog.MATCHES_PLAYERS,
    catalog.MEDIA,
)

# Tables in which jobs log their changes to the booking tables. A full load reverts those changes.
CHANGE_LOG_TABLES = (
    *("accepted_requests", "refused_requests", "request_outcomes", "batch_offenders"),
    *("uncounted_matches", "renumbered_bookings", "refused_changes"),
    *("match_history", "unattached_history", "last_archived_offers", "blocked_offers"),
    *("deleted_players", "blocked_players", "player_id_map", "renumbered_rows"),
    *("seen_requests", "redelivered_requests", "late_requests"),
    *("admission_outcomes", "admitted_capacity", "live_capacity"),
    *("clash_decisions", "capacity_decisions"),
)


def booking_database_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    tables: Sequence[Table] = BOOKING_TABLES,
) -> DataFrame:
    """Load the raw booking tables, enforcing their constraints, and return row counts per table.

    Parent tables are loaded before child tables, so rejections cascade to referencing rows. Among
    duplicates on a unique column, only the row with the lowest id can be loaded. Rejected rows go
    to ``<table>_rejected`` with their violations. An offer's null ``places`` defaults to its
    stadium's capacity, and loaded players are logged. A single commit replaces all of these tables
    and resets the feed markers, the history and the other ``CHANGE_LOG_TABLES`` to their state in
    the source.
    """
    now = now or current_time()
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    foreign_keys = list(foreign_keys_among(tables))
    staged_tables: dict[str, Stored] = {}

    def load_table(table: Table) -> dict[str, Stored]:
        df = flag_duplicates(source_db.read(table.name), table.unique, table.key)
        df = flag(df, domain_checks(table))
        for child, foreign_key, parent in foreign_keys:
            if child is table:
                parent_keys = db.read(staged_tables[parent.name].select(parent.key))
                df = flag_orphans(df, foreign_key.column, parent_keys)
        if table is MATCH_OFFER:
            df = fill_default_places(df, db.read(staged_tables["stadiums"]))
        loaded, rejected = db.write_split(df, is_valid())
        return {
            table.name: loaded.select(*table.columns),
            f"{table.name}_rejected": rejected,
        }

    sorter = TopologicalSorter(
        {t: [p for child, _, p in foreign_keys if child is t] for t in tables}
    )
    sorter.prepare()
    while ready_tables := sorter.get_ready():
        for outputs in run_concurrently(
            spark, *(partial(load_table, table) for table in ready_tables)
        ):
            staged_tables.update(outputs)
        sorter.done(*ready_tables)
    player_log = player_log_entries(
        db.read(staged_tables["players"]), timestamp_ntz_literal(now)
    )
    change_logs = {
        name: source_db.stored(name)
        for name in CHANGE_LOG_TABLES
        if source_db.has(name)
    }
    db.commit(
        replace={**staged_tables, **change_logs, "player_log": player_log},
        drop=filter(db.has, CHANGE_LOG_TABLES),
        marks={name: source_db.mark(name) for name in FEED_MARKERS}
        | {LOADED_AT_MARKER: db.version + 1},
    )
    return _build_load_report(source_db, db, [table.name for table in tables])


def _build_load_report(
    source_db: Warehouse, db: Warehouse, table_names: Sequence[str]
) -> DataFrame:
    def build_report_row(name: str) -> Column:
        return struct(
            lit(name).alias("table_name"),
            col(f"{name}_raw").alias("rows_in"),
            col(name).alias("rows_loaded"),
            col(f"{name}_rejected").alias("rows_rejected"),
        )

    output_names = [*table_names, *(f"{name}_rejected" for name in table_names)]
    inputs = {f"{name}_raw": source_db.read(name) for name in table_names}
    counts = row_counts(inputs | {name: db.read(name) for name in output_names})
    return counts.select(inline(array(*map(build_report_row, table_names))))


def register_players(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Register sign-ups in id order, enforcing unique phones and emails, and log the accepted ones.

    A sign-up is 'invalid' if it violates a column constraint, and a 'duplicate' if an accepted one
    has its phone or email. Rejected sign-ups do not reserve either value. Sign-ups already processed
    on the same target are skipped. Returns each sign-up's status and its log entry, if any.
    """
    now = now or current_time()
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    signups = flag(source_db.read("players"), domain_checks(PLAYERS))
    if db.has("registered_players"):
        registered = db.read("registered_players")
        processed = union_all([registered, db.read("refused_signups")])
        signups = anti_join(signups, "id", processed.select("id"))
        candidates = drop_existing_values(signups, registered, PLAYERS.unique)
        duplicate_id_dfs = [
            anti_join(signups.select("id"), "id", candidates.select("id"))
        ]
    else:
        candidates, duplicate_id_dfs = signups, []
    duplicate_id_dfs.append(
        find_unique_conflicts(candidates.filter(is_valid()), "id", PLAYERS.unique)
    )

    status = (
        when(~is_valid(), "invalid")
        .when(col("late"), "duplicate")
        .otherwise("accepted")
    )
    flagged_signups = flag_members(signups, "id", union_all(duplicate_id_dfs), "late")
    flagged_signups = flagged_signups.withColumn("status", status).drop("late")
    accepted, rejected = db.write_split(flagged_signups, col("status") == "accepted")
    db.commit(
        append={
            "registered_players": accepted.select(*PLAYERS.columns),
            "refused_signups": rejected,
            "signup_log": player_log_entries(
                db.read(accepted), timestamp_ntz_literal(now)
            ),
        }
    )
    signup_log = db.read("signup_log").withColumnRenamed("created_at", "logged_at")
    return union_all(
        [
            db.read("refused_signups").select(col("id").alias("player_id"), "status"),
            signup_log.withColumn("status", lit("accepted")),
        ]
    )


def publish_offers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate and publish offers, defaulting null ``places`` to the stadium's capacity.

    Offers with an unknown stadium or a resulting ``places`` out of range go to ``refused_offers``.
    Returns every offer with its status.
    """
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    stadiums = db.read("stadiums")
    offers = fill_default_places(source_db.read("match_offer"), stadiums)
    offers = flag(offers, domain_checks(MATCH_OFFER))
    offers = flag_orphans(offers, "stadium_id", stadiums.select("id"))
    status = (
        when(is_valid(), "published")
        .when(violates_rule("foreign_key"), "unknown_stadium")
        .otherwise("bad_places")
    )
    published, rejected = db.write_split(
        offers.withColumn("status", status), is_valid()
    )
    db.commit(
        replace={
            "published_offers": published.select(*MATCH_OFFER.columns),
            "refused_offers": rejected,
        }
    )
    return db.read(published.followed_by(rejected)).select(
        col("id").alias("match_id"),
        "stadium_id",
        "start_time",
        col("places").cast("int"),
        "status",
    )


def load_text_files(
    db: Warehouse, path: str, table: Table, delimiter: str = ",", *, limits: bool = True
) -> DataFrame:
    """Overwrite a table with the rows from delimited text files that conform to its schema.

    Invalid rows go to ``<table>_rejected`` as raw text, with their violations. Pass
    ``limits=False`` to skip size limits, as required for raw tables.
    """
    typed_df = cast_and_validate(
        read_delimited(db.spark, path, table, delimiter), table, limits=limits
    )
    loaded, rejected = db.write_split(typed_df, is_valid())
    db.commit(
        replace={
            table.name: loaded.select(*table.columns),
            f"{table.name}_rejected": rejected.select("raw", VIOLATIONS),
        }
    )
    return db.read(table.name)


def insert_rows(
    db: Warehouse, df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Append rows to a table, filling missing columns with their schema defaults."""
    now = now or current_time()
    db.commit(append={table.name: with_defaults(df, table, now)})
    return db.read(table.name)
