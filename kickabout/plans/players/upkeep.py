"""Player deletion and id reassignment, cascaded to dependent tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kickabout.operators.aggregates import union_all
from kickabout.operators.cascades import TableHierarchy
from kickabout.operators.joins import flag_members, anti_join
from kickabout.operators.ordering import add_global_row_number
from kickabout.sources.catalog import MATCHES_PLAYERS, PLAYER_PROFILES, PLAYERS
from kickabout.sources.schema import ReferentialAction, ForeignKey
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse

# The catalog omits this foreign key because bookings may reference unknown players. It is added
# here so that id updates still cascade.
_BOOKINGS = replace(
    MATCHES_PLAYERS,
    foreign_keys=(
        ForeignKey("player_id", "players", on_update=ReferentialAction.CASCADE),
    ),
)
_PLAYER_ID_COLUMNS = {
    PLAYERS: "id",
    PLAYER_PROFILES: "player_id",
    _BOOKINGS: "player_id",
}


def delete_and_renumber_players(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete players with no bookings, unless restricted by a profile, and renumber the rest.

    New ids preserve the original order and start above the maximum player id in the three tables,
    so they cannot collide with orphaned references. Profiles and bookings are updated in the same
    commit, which also writes ``deleted_players``, ``blocked_players`` and ``player_id_map`` (for
    remapping other tables). Rerunning on the same target does not renumber it again. Returns every
    row of the three tables with its old and new player id.
    """
    db = Warehouse(spark, source).branch(target)
    if db.has("renumbered_rows"):
        return db.read("renumbered_rows")

    dfs = {
        table: db.read(table.name).withColumn("old_player_id", col(id_column))
        for table, id_column in _PLAYER_ID_COLUMNS.items()
    }
    old_ids = union_all(df.select("old_player_id") for df in dfs.values())
    (max_id,) = old_ids.agg(F.max("old_player_id")).first()
    booked_ids = dfs[_BOOKINGS].select("player_id")
    players = dfs[PLAYERS] = materialize(
        flag_members(dfs[PLAYERS], "id", booked_ids, "books")
    )
    remaining, blocked = TableHierarchy(PLAYERS, dfs).delete(~col("books"))
    dfs[PLAYERS] = materialize(remaining["players"])

    new_ids = add_global_row_number(
        dfs[PLAYERS].select("id"), ["id"], "new_id", (max_id or 0) + 1
    )
    staged = db.write_all(TableHierarchy(PLAYERS, dfs).renumber(new_ids))
    renumbered_rows = union_all(
        db.read(staged[table.name]).select(
            lit(table.name).alias("table_name"),
            "old_player_id",
            col(id_column).alias("player_id"),
            *({"match_id"} & set(table.columns)),
        )
        for table, id_column in _PLAYER_ID_COLUMNS.items()
    )
    db.commit(
        replace={
            **{table.name: staged[table.name].select(*table.columns) for table in dfs},
            "deleted_players": anti_join(players, "id", new_ids.select("id")).select(
                *PLAYERS.columns
            ),
            "blocked_players": blocked.select(*PLAYERS.columns),
            "player_id_map": new_ids.toDF("old_id", "new_id"),
            "renumbered_rows": renumbered_rows,
        }
    )
    return db.read("renumbered_rows")
