"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kickabout.plans import get_equivalent_sql
from kickabout.sources.catalog import TABLES

Tables = dict[str, list[tuple]]

# Reference time for the sample tables and DuckDB queries. Tests freeze the clock at this value.
AS_OF = datetime(2024, 6, 15, 18)


def hours(offset: float) -> datetime:
    """Return the timestamp ``offset`` hours after ``AS_OF``."""
    return AS_OF + timedelta(hours=offset)


def as_arrow(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table, filling missing trailing columns with nulls."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(as_arrow(rows, schema), schema)


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(rows, TABLES[table_name].schema), path)


def write_tables(folder: Path, tables: Tables) -> str:
    """Write every catalog table as Parquet, leaving those not in ``tables`` empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_tables(folder: str) -> Tables:
    return {
        path.stem: _to_tuples(pq.read_table(path)) for path in _list_table_files(folder)
    }


def rows_of(df: DataFrame) -> list[tuple]:
    return _to_tuples(df.toArrow())


def multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row for order-insensitive comparisons."""
    return Counter(rows_of(rows) if isinstance(rows, DataFrame) else rows)


def query(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run DuckDB SQL over a folder's tables, and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in _list_table_files(folder):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(spark: SparkSession, job: Callable, folder: str) -> DataFrame:
    columns, expected = query(folder, get_equivalent_sql(job))
    result_df = job(spark, folder)
    assert result_df.columns == columns
    assert multiset(result_df) == multiset(expected), folder
    return result_df


def _list_table_files(folder: str) -> list[Path]:
    return [path for path in Path(folder).glob("*.parquet") if path.stem in TABLES]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
