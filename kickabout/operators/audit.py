"""Audit log entries for inserted rows. The projections work for both batch and streaming input."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from kickabout.operators.aggregates import union_all

# Maps each audited shop table to (table name in the log, key column, name column).
AUDITED_TABLES = {
    "shop_users": ("users", "id", "full_name"),
    "nation": ("catalogs", "n_nationkey", "n_name"),
    "part": ("products", "p_partkey", "p_name"),
}


def player_log_entries(players: DataFrame, created_at: Column) -> DataFrame:
    """Log id, last name and phone. First name and email are deliberately left out."""
    return players.select(
        created_at.alias("created_at"),
        col("id").alias("player_id"),
        col("lastname").alias("player_lastname"),
        col("phone").alias("player_phone"),
    )


def shop_log_entries(
    inserted: Mapping[str, DataFrame], created_at: Column
) -> DataFrame:
    """Log table, key and name for the rows inserted into any of the audited tables."""

    def build_entries(
        df: DataFrame, table_name: str, key_col: str, name_col: str
    ) -> DataFrame:
        return df.select(
            created_at.alias("created_at"),
            lit(table_name).alias("table_name"),
            col(key_col).cast("long").alias("primary_key_id"),
            col(name_col).alias("name"),
        )

    return union_all(
        build_entries(df, *AUDITED_TABLES[table]) for table, df in inserted.items()
    )
