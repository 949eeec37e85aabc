"""Maintain match offers, cascading deletes and key updates to their bookings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kickabout.operators.cascades import TableHierarchy
from kickabout.operators.ordering import add_global_row_number, sentinel_last
from kickabout.sources.catalog import MATCHES_PLAYERS, MATCH_OFFER, MEDIA
from kickabout.sources.warehouse import Warehouse

_OFFER_TABLES = (MATCH_OFFER, MATCHES_PLAYERS, MEDIA)


def cascade_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    where: Column | None = None
) -> DataFrame:
    """Delete offers, by default those without a stadium, together with their bookings.

    Offers referenced by ``media`` are retained and listed in ``blocked_offers``. Both tables are
    updated in a single commit. Returns the remaining bookings.
    """
    db = Warehouse(spark, source).branch(target)
    hierarchy = TableHierarchy(
        MATCH_OFFER, {table: db.read(table.name) for table in _OFFER_TABLES}
    )
    remaining, blocked = hierarchy.delete(
        col("stadium_id").isNull() if where is None else where
    )
    db.commit(replace={**remaining, "blocked_offers": blocked})
    return db.read("matches_players")


def cascade_key_update(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Renumber offers by start time, above the current max id, and cascade the new ids to bookings.

    Offers referenced by ``media`` keep their id. A target is renumbered only once. Returns every
    booking with its old and new match id.
    """
    db = Warehouse(spark, source).branch(target)
    if db.has("renumbered_bookings"):
        return db.read("renumbered_bookings")

    table_dfs = {table: db.read(table.name) for table in _OFFER_TABLES}
    table_dfs[MATCHES_PLAYERS] = table_dfs[MATCHES_PLAYERS].selectExpr(
        "match_id AS old_match_id", "*"
    )
    hierarchy = TableHierarchy(MATCH_OFFER, table_dfs)
    sort_cols = ["start_time", "id"]
    (max_id,) = table_dfs[MATCH_OFFER].agg(F.max("id")).first()
    new_ids = add_global_row_number(
        hierarchy.movable().select(*sort_cols), sort_cols, "new_id", (max_id or 0) + 1
    )

    staged_tables = db.write_all(hierarchy.renumber(new_ids.select("id", "new_id")))
    renumbered_bookings = staged_tables["matches_players"]
    bookings = renumbered_bookings.select(*MATCHES_PLAYERS.columns)
    db.commit(
        replace={
            **staged_tables,
            "matches_players": bookings,
            "renumbered_bookings": renumbered_bookings,
        }
    )
    return db.read("renumbered_bookings")


def sort_zeros_last(spark: SparkSession, source: str) -> DataFrame:
    """Assign row numbers to offers by ascending ``places``, with nulls first and zeros last."""
    offers = (
        Warehouse(spark, source)
        .read("match_offer")
        .select("id", col("places").cast("int"))
    )
    return add_global_row_number(offers, [*sentinel_last("places"), "id"], "position")
