"""Table updates with row-level constraint validation."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnull,
    lit,
    lower,
    regexp_replace,
    struct,
    to_json,
    when,
)

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.functions.text import blank_as_null
from kickabout.operators.aggregates import union_all
from kickabout.operators.integrity import (
    VIOLATIONS,
    Check,
    all_missing,
    domain_checks,
    flag,
    flag_orphans,
    is_valid,
    require_valid,
)
from kickabout.operators.rewrite import get_update_timestamps, update
from kickabout.operators.skew import join_skewed
from kickabout.session import run_concurrently
from kickabout.settings import current_time
from kickabout.sources.catalog import MATCH_OFFER, MEDIA, PLAYERS, TABLES
from kickabout.sources.schema import Table
from kickabout.sources.warehouse import Warehouse

# The club's email domain and its replacement.
OLD_DOMAIN = "club.test"
NEW_DOMAIN = "mail.example"

# Outcome label for a rejected change, keyed by the first rule it violates.
_REJECTION_REASONS = {
    "unique": "duplicate",
    "foreign_key": "unknown_stadium",
    "range": "bad_places",
    "any_required": "no_text",
}


class Update(NamedTuple):
    """Column assignments for the rows of a table that match ``where``.

    Unique and foreign key constraints on the updated columns are always checked. ``rules`` holds
    the row-level checks and defaults to those columns' declared domain constraints.
    """

    table: Table
    values: Mapping[str, Column]
    where: Column | None = None
    rules: Sequence[Check] | None = None


def checked_update(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Update emails, upcoming offers and media text, rejecting changes that violate a constraint.

    Emails are lowercased and migrated to the new domain without a length check. Offers after
    ``now`` have ``stadium_id`` incremented and ``places`` decremented. Blank file names and
    captions become null. Returns each row's outcome and the final values of the updated columns.
    """
    now = now or current_time()
    new_email = regexp_replace(
        lower("email"), rf"@\Q{OLD_DOMAIN}\E\z", f"@{NEW_DOMAIN}"
    )
    offer_values = {"stadium_id": col("stadium_id") + 1, "places": col("places") - 1}
    media_values = {column: blank_as_null(column) for column in ("filename", "body")}
    updates = [
        Update(PLAYERS, {"email": new_email}, rules=[]),
        Update(
            MATCH_OFFER,
            offer_values,
            where=col("start_time") > timestamp_ntz_literal(now),
        ),
        Update(MEDIA, media_values, rules=[all_missing(*media_values)]),
    ]
    db = Warehouse(spark, source).branch(target)
    outcomes = apply_updates(db, updates, now, _REJECTION_REASONS, strict=strict)
    return outcomes.withColumn("places", col("places").cast("int"))


def apply_updates(
    db: Warehouse,
    updates: Sequence[Update],
    now: datetime,
    rule_labels: Mapping[str, str],
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply updates to different tables in one commit, validating the updated columns.

    Rejected rows are left unchanged and appended to ``refused_changes`` with their proposed values
    as JSON. With ``strict``, any rejection raises and nothing is committed. Returns (table_name,
    row_id, outcome) and the final values of the updated columns. The outcome is 'unchanged',
    'updated', or the first violated rule, mapped through ``rule_labels`` if it has an entry.
    """
    is_accepted = ~col("changed") | is_valid()
    splits = run_concurrently(
        db.spark,
        *(
            partial(db.write_split, _build_proposed_rows(db, spec, now), is_accepted)
            for spec in updates
        ),
    )
    tables, rejections, outcomes = {}, [], []
    for (table, values, *_), (accepted, rejected) in zip(updates, splits):
        if strict:
            require_valid(db.read(rejected))
        id_columns = lit(table.name).alias("table_name"), col(table.key).alias("row_id")
        status = when(col("changed"), "updated").otherwise("unchanged").alias("outcome")
        violated_rule = col(VIOLATIONS)[0]["rule"].alias("outcome")
        proposed = to_json(struct(*values), {"ignoreNullFields": "false"}).alias(
            "proposed"
        )
        restored = db.read(rejected).select("before.*", VIOLATIONS)

        staged_originals = db.write(restored.select(*table.columns))
        tables[table.name] = accepted.select(*table.columns).followed_by(
            staged_originals
        )
        rejections.append(
            db.read(rejected).select(*id_columns, violated_rule, proposed)
        )
        outcomes.append(db.read(accepted).select(*id_columns, status, *values))
        outcomes.append(restored.select(*id_columns, violated_rule, *values))
    rejections, outcomes = (
        union_all(dfs).replace(dict(rule_labels), subset="outcome")
        for dfs in (rejections, outcomes)
    )
    db.commit(replace=tables, append={"refused_changes": rejections})
    return outcomes


def _build_proposed_rows(db: Warehouse, spec: Update, now: datetime) -> DataFrame:
    """Return the proposed rows with ``changed``, ``before`` and violations columns."""
    table, values, where, rules = spec
    old_df = db.read(table.name).withColumn("before", struct("*"))
    new_df = update(
        old_df, values, where=where, stamps=get_update_timestamps(table, now)
    )
    old_values = struct(*(col("before")[column].alias(column) for column in values))
    new_df = new_df.withColumn("changed", struct(*values) != old_values)
    for column in filter(values.__contains__, table.unique):
        new_df = _flag_unique_violations(new_df, old_df, column, table.key)
    for fk in table.foreign_keys:
        if fk.column in values:
            parent_keys = db.read(fk.parent).select(TABLES[fk.parent].key)
            new_df = flag_orphans(new_df, fk.column, parent_keys)
    default_checks = [check for check in domain_checks(table) if check[0] in values]
    checked = flag(new_df, default_checks if rules is None else rules)
    return checked.withColumn("before", when(~is_valid(), col("before")))


def _flag_unique_violations(
    new_df: DataFrame, old_df: DataFrame, column: str, key: str
) -> DataFrame:
    """Flag a 'unique' violation if a new value already exists or a lower-keyed row also sets it."""
    value_owners = (
        union_all([new_df.filter("changed").select(column, key), old_df.select(column)])
        .groupBy(column)
        .agg(bool_or(isnull(key)).alias("_held"), F.min(key).alias("_first"))
        .dropna()
    )
    is_duplicate = col("changed") & (col("_held") | (col(key) > col("_first")))
    return flag(
        join_skewed(new_df, value_owners, column), [(column, "unique", is_duplicate)]
    ).drop("_held", "_first")
