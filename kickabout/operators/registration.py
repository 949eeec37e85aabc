"""Enforce unique constraints on multiple columns with first-writer-wins semantics."""

from collections.abc import Sequence
from functools import partial
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    coalesce,
    col,
    explode,
    lit,
)

from kickabout.operators.aggregates import union_all
from kickabout.operators.graph import connected_components
from kickabout.operators.integrity import find_first_occurrences
from kickabout.operators.joins import enrich, anti_join
from kickabout.operators.ordering import top_k_per_key
from kickabout.operators.scans import claim_values
from kickabout.sources.scratch import materialize, materialize_and_count

MAX_SCAN_ROWS = 20_000


def drop_existing_values(
    rows: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop rows whose non-null value in any of ``columns`` already appears in ``existing``."""
    for name in columns:
        rows = anti_join(rows, name, existing.select(name))
    return rows


def find_unique_conflicts(
    rows: DataFrame, order: str, columns: Sequence[str], scan_rows: int = MAX_SCAN_ROWS
) -> DataFrame:
    """Return the ``order`` values of the rows that would be rejected if inserted sequentially.

    A row is rejected if an earlier accepted row has the same non-null value in any of ``columns``.
    Rejected rows do not block later ones, so outcomes can form dependency chains.

    Only rows with a duplicate value are processed. Each pass accepts the rows that are the first
    occurrence of all their values and drops those that conflict with them. This resolves even a
    value shared by millions of rows with one aggregation and one join, leaving only the tails of
    chains. Once a pass no longer halves the pending rows, they are split into connected components
    by shared value. Components are scanned in parallel, each up to ``scan_rows`` rows at a time.
    """
    conflicts = materialize(
        _get_conflicting_rows(rows.select(order, *columns), order, columns)
    )
    accepted = [conflicts.filter("accepted")]
    pending = conflicts.drop("accepted")
    previous_count = inf
    while True:
        pending, pending_count = materialize_and_count(
            drop_existing_values(pending, accepted[-1], columns)
        )
        if not pending_count:
            return anti_join(
                conflicts.select(order), order, union_all(accepted).select(order)
            )
        if pending_count <= scan_rows:
            newly_accepted = _walk(pending.withColumn("_group", lit(0)), order, columns)
        elif 2 * pending_count > previous_count:
            # Dropping rows cannot merge components, so compute them only once.
            if "_group" not in pending.columns:
                pending = materialize(
                    _with_connected_components(pending, order, columns)
                )
            earliest = top_k_per_key(
                pending, ["_group"], [order], scan_rows, "_place"
            ).drop("_place")
            newly_accepted = _walk(earliest, order, columns)
            previous_count = inf
        else:
            duplicates = _get_conflicting_rows(pending, order, columns).filter(
                ~col("accepted")
            )
            newly_accepted = anti_join(pending, order, duplicates.select(order))
            previous_count = pending_count
        accepted.append(materialize(newly_accepted))


def _with_first_occurrences(
    rows: DataFrame, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``_firsts``: the ``order`` of the first occurrence of each duplicate value in a row."""
    lookups = {
        name: find_first_occurrences(rows, name, order, f"_first_{name}")
        for name in columns
    }
    first_occurrences = array_compact(array(*(f"_first_{name}" for name in columns)))
    return enrich(rows, lookups).select(
        *rows.columns, first_occurrences.alias("_firsts")
    )


def _get_conflicting_rows(
    rows: DataFrame, order: str, columns: Sequence[str]
) -> DataFrame:
    """Return rows with duplicate values, marked ``accepted`` if the first occurrence of each."""
    accepted = (array_min("_firsts") == col(order)).alias("accepted")
    flagged = _with_first_occurrences(rows, order, columns).select(
        *rows.columns, accepted
    )
    return flagged.dropna(subset="accepted")


def _with_connected_components(
    rows: DataFrame, order: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``_group``, the lowest ``order`` among rows transitively connected by shared values."""
    edges = _with_first_occurrences(rows, order, columns).select(
        order, explode("_firsts")
    )
    components = (
        connected_components(materialize(edges))
        .select("node", "group")
        .toDF(order, "_group")
    )
    return rows.join(components, order, "left").withColumn(
        "_group", coalesce("_group", order)
    )


def _walk(rows: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Scan each ``_group`` sequentially by ``order`` and return the accepted rows."""
    ordered = rows.repartition("_group").sortWithinPartitions("_group", order)
    pending = ordered.withColumn("accepted", lit(False))
    flagged = pending.mapInArrow(partial(claim_values, columns=columns), pending.schema)
    return flagged.filter("accepted")
