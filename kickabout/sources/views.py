"""Registration of tables and reports as Spark SQL temporary views."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kickabout.sources.warehouse import Warehouse


def define_view(
    df: DataFrame, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Create or replace a temp view, renaming columns by position, and return its DataFrame."""
    view_df = df.toDF(*columns) if columns else df
    view_df.createOrReplaceTempView(name)
    return view_df


def define_table_views(warehouse: Warehouse) -> None:
    """Register every warehouse table as a temp view with the same name."""
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name)
