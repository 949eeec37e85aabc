"""Database integrity constraints implemented as bulk checks over whole tables.

Row-level checks append (column_name, rule) entries to the ``violations`` array column. They can
be chained, and a row is valid if the array is still empty at the end.
"""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    char_length,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import DateType, TimestampNTZType

from kickabout.errors import RuleViolationError
from kickabout.functions.clock import (
    parse_dotted_date,
    parse_dotted_time,
    parse_time_of_day,
)
from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.skew import hide_partitioning, join_skewed, split_by_key
from kickabout.sources.delimited import MALFORMED_LINE
from kickabout.sources.schema import Field, ForeignKey, Table

VIOLATIONS = "violations"

Check = tuple[str, str, Column]


def flag(df: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Append a violation for each (column, rule, condition) check whose condition is true."""
    empty_array = array().cast("array<struct<column_name: string, rule: string>>")

    def build_violation(column_name: str, rule: str, is_violated: Column) -> Column:
        violation = struct(
            lit(column_name).alias("column_name"), lit(rule).alias("rule")
        )
        return when(is_violated, array(violation)).otherwise(empty_array)

    # Concatenation, unlike filtering an array, stays inside whole-stage code generation.
    existing = col(VIOLATIONS) if VIOLATIONS in df.columns else empty_array
    return df.withColumn(
        VIOLATIONS, concat(existing, *(build_violation(*check) for check in checks))
    )


def is_valid() -> Column:
    return size(VIOLATIONS) == 0


def violates_rule(rule: str) -> Column:
    return array_contains(col(VIOLATIONS)["rule"], rule)


def require_valid(df: DataFrame) -> None:
    """Raise ``RuleViolationError`` if any row has a violation."""
    violation = df.filter(~is_valid()).select(inline(VIOLATIONS)).first()
    if violation:
        raise RuleViolationError(
            f"a row breaks the rule {violation.rule!r} on {violation.column_name}"
        )


def domain_checks(table: Table) -> Iterator[Check]:
    """Yield the 'required', 'range' and 'length' checks defined by the table schema."""
    for field in table.fields:
        value = col(field.name)
        if field.required:
            yield field.name, "required", value.isNull()
        if field.minimum is not None:
            yield field.name, "range", value < field.minimum
        if field.maximum is not None:
            yield field.name, "range", value > field.maximum
        if field.max_length is not None:
            yield field.name, "length", char_length(value) > field.max_length


def all_missing(*columns: str) -> Check:
    """Return a check that fails when all the given string columns are null."""
    return ",".join(columns), "any_required", coalesce(*columns).isNull()


def cast_and_validate(
    raw_df: DataFrame, table: Table, *, limits: bool = True
) -> DataFrame:
    """Cast string columns to their schema types and validate the result.

    A failed cast violates the 'type' rule. Invalid rows keep their original strings in ``raw``.
    Range and length checks are skipped if ``limits`` is false.
    """

    def cast_field(field: Field) -> Column:
        value = col(field.name).try_cast(field.type)
        if field.time_of_day:
            return coalesce(value, parse_time_of_day(field.name))
        if field.type == DateType():
            return coalesce(value, parse_dotted_date(field.name))
        if field.type == TimestampNTZType():
            return coalesce(value, parse_dotted_time(field.name))
        return value

    raw = col("raw")
    typed_df = raw_df.select(
        *(cast_field(field).alias(field.name) for field in table.fields),
        struct(*raw_df.columns).alias("raw"),
    )
    checks = [(c, "type", col(c).isNull() & raw[c].isNotNull()) for c in table.columns]
    if MALFORMED_LINE in raw_df.columns:
        checks.append(("*", "layout", raw[MALFORMED_LINE].isNotNull()))
    checks += [
        check for check in domain_checks(table) if limits or check[1] == "required"
    ]
    checked_df = flag(typed_df, checks)
    return checked_df.withColumn("raw", when(~is_valid(), raw))


def find_key_violations(
    df: DataFrame, columns: Sequence[str], *, primary: bool = False
) -> DataFrame:
    """Return the key values that violate a key constraint, with their count as ``n_rows``.

    A unique key allows repeated nulls. A ``primary`` key allows no nulls.
    """
    parts = split_by_key(df if primary else df.dropna(subset=columns), columns)
    key_counts = union_all(frequency(part, *columns, name="n_rows") for part in parts)
    has_null = array_contains(array(*map(isnull, columns)), True)
    return key_counts.filter((col("n_rows") > 1) | has_null)


def find_first_occurrences(
    df: DataFrame, column: str, order_col: str, output_col: str
) -> DataFrame:
    """Return each duplicated non-null value with its minimum ``order_col`` as ``output_col``."""
    return (
        df.filter(isnotnull(column))
        .groupBy(column)
        .agg(F.min(order_col).alias(output_col), count("*").alias("_rows"))
        .filter(col("_rows") > 1)
        .drop("_rows")
    )


def flag_duplicates(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Add a 'unique' violation where a non-null value repeats an earlier one by ``order_col``."""
    checked_df = df
    for column in columns:
        checked_df = join_skewed(
            checked_df,
            find_first_occurrences(df, column, order_col, f"_first_{column}"),
            column,
        )
    checked_df = flag(
        checked_df,
        [(c, "unique", col(order_col) > col(f"_first_{c}")) for c in columns],
    )
    return checked_df.select(*df.drop(VIOLATIONS).columns, VIOLATIONS)


def flag_orphans(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Add a 'foreign_key' violation for non-null values missing from the unique ``parent_keys``."""
    parents = hide_partitioning(parent_keys.toDF("_parent"), "_parent")
    joined = union_all(
        part.join(parents, col(column) == col("_parent"), "left")
        for part in split_by_key(child, [column])
    )
    is_orphan = col(column).isNotNull() & col("_parent").isNull()
    return hide_partitioning(
        flag(joined, [(column, "foreign_key", is_orphan)]).drop("_parent"), column
    )


def foreign_keys_among(
    tables: Sequence[Table],
) -> Iterator[tuple[Table, ForeignKey, Table]]:
    """Yield (child, foreign key, parent) where both child and parent are in ``tables``."""
    tables_by_name = {table.name: table for table in tables}
    for child in tables:
        for key in child.foreign_keys:
            if key.parent in tables_by_name:
                yield child, key, tables_by_name[key.parent]


def find_referenced_parents(
    parents: DataFrame, key: str, child_keys: Sequence[DataFrame]
) -> DataFrame:
    """Return parents referenced by child rows, with the reference count as ``blocking_rows``."""
    references = union_all(keys.toDF(key) for keys in child_keys)
    return parents.join(frequency(references, key, name="blocking_rows"), key)
