"""Reports of unique, domain and foreign key constraint violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, concat_ws, inline, lit

from kickabout.functions.text import blank_as_null
from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.graph import connected_components
from kickabout.operators.integrity import (
    VIOLATIONS,
    find_referenced_parents,
    domain_checks,
    find_key_violations,
    find_first_occurrences,
    flag,
    flag_orphans,
    foreign_keys_among,
    is_valid,
)
from kickabout.operators.skew import join_skewed
from kickabout.sources import catalog
from kickabout.sources.schema import ReferentialAction, Table
from kickabout.sources.scratch import materialize
from kickabout.sources.warehouse import Warehouse

UNIQUE_KEYS = (
    ("players", ("email",)),
    ("players", ("phone",)),
    ("booking_requests", ("seq",)),
    ("matches_players", ("match_id", "player_id")),
)

DOMAIN_CHECK_TABLES = (
    catalog.PLAYERS,
    catalog.PLAYER_PROFILES,
    catalog.STADIUMS,
    catalog.MATCH_OFFER,
    catalog.MEDIA,
    catalog.SHOP_USERS,
)

FOREIGN_KEY_CHECK_TABLES = (
    catalog.PLAYERS,
    catalog.PLAYER_PROFILES,
    catalog.STADIUMS,
    catalog.TARIFFS,
    catalog.MATCH_OFFER,
    catalog.MATCHES_PLAYERS,
    catalog.MEDIA,
    catalog.LIKES,
)


def check_unique(
    spark: SparkSession,
    source: str,
    *,
    keys: Sequence[tuple[str, Sequence[str]]] = UNIQUE_KEYS,
) -> DataFrame:
    """Find duplicate values in unique keys. Nulls do not count as duplicates."""
    db = Warehouse(spark, source)
    return union_all(
        find_key_violations(db.read(table), columns).select(
            lit(f"{table}.{','.join(columns)}").alias("key_name"),
            concat_ws(",", *(col(name).cast("string") for name in columns)).alias(
                "key_value"
            ),
            "n_rows",
        )
        for table, columns in keys
    )


def check_domain(
    spark: SparkSession, source: str, *, tables: Sequence[Table] = DOMAIN_CHECK_TABLES
) -> DataFrame:
    """Find values that violate their column's not-null, range or length constraints."""
    db = Warehouse(spark, source)
    return union_all(
        flag(db.read(table.name), domain_checks(table)).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_id"),
            inline(VIOLATIONS),
        )
        for table in tables
    )


def check_foreign_keys(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    tables: Sequence[Table] = FOREIGN_KEY_CHECK_TABLES,
) -> DataFrame:
    """Write orphaned rows to ``<table>_orphans`` and return their count per missing parent key."""
    source_db = Warehouse(spark, source)
    foreign_keys = list(foreign_keys_among(tables))
    checked = {child.name: source_db.read(child.name) for child, _, _ in foreign_keys}
    for child, fk, parent in foreign_keys:
        parent_keys = source_db.read(parent.name).select(parent.key)
        checked[child.name] = flag_orphans(checked[child.name], fk.column, parent_keys)
    db = source_db.branch(target)
    db.commit(
        replace={
            f"{name}_orphans": df.filter(~is_valid()) for name, df in checked.items()
        }
    )

    violations = union_all(
        db.read(f"{child.name}_orphans")
        .filter(array_contains(col(VIOLATIONS)["column_name"], fk.column))
        .select(
            lit(child.name).alias("child_table"),
            lit(fk.column).alias("child_column"),
            col(fk.column).alias("missing_id"),
        )
        for child, fk, _ in foreign_keys
    )
    return frequency(violations, *violations.columns, name="n_rows")


def restrict_delete(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[Table] = FOREIGN_KEY_CHECK_TABLES,
) -> DataFrame:
    """Find parent rows whose deletion is blocked by an ON DELETE RESTRICT foreign key."""
    db = Warehouse(spark, source)
    child_keys_by_parent: dict[Table, list[DataFrame]] = {table: [] for table in tables}
    for child, fk, parent in foreign_keys_among(tables):
        if fk.on_delete is ReferentialAction.RESTRICT:
            child_keys_by_parent[parent].append(db.read(child.name).select(fk.column))
    return union_all(
        find_referenced_parents(db.read(parent.name), parent.key, child_keys).select(
            lit(parent.name).alias("parent_table"),
            col(parent.key).alias("parent_id"),
            "blocking_rows",
        )
        for parent, child_keys in child_keys_by_parent.items()
        if child_keys
    )


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Group likely duplicate accounts into connected components by shared phone or email.

    Each account is linked only to the first account with the same value, so the edge count stays
    linear even for values shared by millions of rows. Groups are identified by their lowest id.
    Blank and null emails create no edges.
    """
    players = (
        Warehouse(spark, source)
        .read("players")
        .withColumn("email", blank_as_null("email"))
    )
    edges = union_all(
        join_skewed(
            players,
            find_first_occurrences(players, column, "id", "first"),
            column,
            "inner",
        )
        .filter(col("id") != col("first"))
        .select("id", "first")
        for column in catalog.PLAYERS.unique
    )
    return connected_components(materialize(edges)).toDF(
        "player_id", "group_id", "group_size"
    )
