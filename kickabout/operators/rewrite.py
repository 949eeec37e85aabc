"""Updates, deletes and inserts expressed as DataFrame transformations."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from kickabout.functions import ColumnOrName, is_true
from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.ordering import add_global_row_number, top, top_k_per_key
from kickabout.sources.schema import Default, Field, Table


def update(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    where: Column | None = None,
    stamps: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Update the rows matching ``where``, evaluating all values against the original row.

    The audit columns in ``stamps`` are set only on rows where a value actually changed.
    """

    def build_updates(
        condition: Column, assignments: Mapping[str, Column]
    ) -> dict[str, Column]:
        return {
            name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in assignments.items()
        }

    updates = build_updates(lit(True) if where is None else where, values)
    is_unchanged = reduce(
        and_, (value.eqNullSafe(col(name)) for name, value in updates.items())
    )
    return df.withColumns({**build_updates(~is_unchanged, stamps or {}), **updates})


def get_update_timestamps(table: Table, now: datetime) -> dict[str, Column]:
    """Return assignments that set the table's on-update timestamp columns to ``now``."""
    return {
        field.name: timestamp_ntz_literal(now)
        for field in table.fields
        if field.stamped
    }


def update_from(
    df: DataFrame, changes: DataFrame, key: str, flag_col: str = "updated"
) -> DataFrame:
    """Overwrite columns with values from ``changes``, which must have at most one row per key.

    Nulls in ``changes`` also overwrite existing values. Adds ``flag_col`` to mark matched rows.
    """
    columns = [name for name in changes.columns if name != key]
    is_matched = col("_new").isNotNull()
    return (
        df.join(changes.select(key, struct(*columns).alias("_new")), key, "left")
        .withColumns(
            {c: when(is_matched, col("_new")[c]).otherwise(col(c)) for c in columns}
        )
        .select(*df.columns, is_matched.alias(flag_col))
    )


def fill_nulls(df: DataFrame, columns: Sequence[str], value: Column) -> DataFrame:
    """Replace nulls with ``value`` in each of ``columns`` independently."""
    return df.withColumns({name: coalesce(name, value) for name in columns})


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Delete the rows matching ``condition``. Rows where it evaluates to null are kept."""
    return df.filter(~is_true(condition))


def keep_latest(
    df: DataFrame, time_col: str, tiebreak_col: str, n: int, *, per: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``n`` latest rows, overall or per key. Null timestamps are treated as oldest."""
    order = [desc_nulls_last(time_col), desc(tiebreak_col)]
    latest = (
        top_k_per_key(df, per, order, n, "_age") if per else top(df, order, n, "_age")
    )
    return latest.drop("_age")


def parse_columns(
    df: DataFrame, parsers: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Parse string columns in place, using parsers that return null for invalid input.

    Adds ``migrated``, which is false if any value failed to parse, and ``original``, which holds
    the raw values of the failed rows.
    """
    with_original = df.withColumn("original", struct(*parsers))
    parsed = with_original.withColumns(
        {c: parse(col(c)) for c, parse in parsers.items()}
    )
    is_valid = reduce(
        and_, (col(c).isNotNull() | col("original")[c].isNull() for c in parsers)
    )
    return parsed.withColumns(
        {"migrated": is_valid, "original": when(~is_valid, col("original"))}
    )


def cast_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to match ``schema`` by position."""
    return df.toDF(*schema.names).to(schema)


def with_defaults(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add missing columns with the table's default values. Explicit nulls are preserved."""

    def resolve_column(field: Field) -> Column:
        if field.name in df.columns:
            return col(field.name).cast(field.type)
        default = (
            timestamp_ntz_literal(now)
            if field.default is Default.LOAD_TIME
            else lit(field.default)
        )
        return default.cast(field.type).alias(field.name)

    return df.select(*map(resolve_column, table.fields))


def assign_keys(
    incoming: DataFrame, existing: DataFrame, key: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Fill null keys in ``incoming`` with sequential values above all existing and supplied keys."""
    (max_key,) = (
        existing.select(key).union(incoming.select(key)).agg(F.max(key)).first()
    )
    null_key_rows = incoming.filter(col(key).isNull()).drop(key)
    numbered = add_global_row_number(
        null_key_rows, order, key, start=(max_key or 0) + 1
    )
    return incoming.filter(col(key).isNotNull()).unionByName(numbered)
