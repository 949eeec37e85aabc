"""Shop product catalog and insert audit log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kickabout.functions.clock import timestamp_ntz_literal
from kickabout.operators.audit import AUDITED_TABLES, shop_log_entries
from kickabout.operators.joins import decode
from kickabout.settings import current_time
from kickabout.sources.views import define_view
from kickabout.sources.warehouse import Warehouse


def product_catalog_view(
    spark: SparkSession, source: str, *, strict: bool = False
) -> DataFrame:
    """Return products with their catalog name and expose the two name columns as view ``prod``.

    With ``strict``, the query fails if a product's catalog id is duplicated in the lookup table.
    """
    db = Warehouse(spark, source)
    column_map = {"p_size": "catalog_name"}
    products = decode(
        db.read("part"),
        db.read("nation"),
        "n_nationkey",
        "n_name",
        column_map,
        unique=not strict,
    ).select(
        col("p_partkey").alias("id"),
        "catalog_name",
        col("p_name").alias("product_name"),
        col("p_type").alias("description"),
        col("p_retailprice").alias("price"),
    )
    define_view(products.select("product_name", "catalog_name"), "prod")
    return products


def audit_many_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    now: datetime | None = None
) -> DataFrame:
    """Append unlogged users, catalogs and products to ``shop_log`` and return the log."""
    now = now or current_time()
    source_db = Warehouse(spark, source)
    db = source_db.branch(target)
    entries = shop_log_entries(
        {name: source_db.read(name) for name in AUDITED_TABLES},
        timestamp_ntz_literal(now),
    )
    if db.has("shop_log"):
        unlogged = entries.join(
            db.read("shop_log"), ["table_name", "primary_key_id"], "left_anti"
        )
        entries = unlogged.select(*entries.columns)
    db.commit(append={"shop_log": entries})
    return db.read("shop_log")
