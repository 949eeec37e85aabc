"""Reports and migrations for shop customers."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from kickabout.functions.clock import age_in_years, anniversary_weekday, parse_day_first
from kickabout.operators import rewrite
from kickabout.operators.aggregates import union_all
from kickabout.operators.joins import semi_join_all
from kickabout.settings import current_time
from kickabout.sources.catalog import SHOP_USERS, TEXT
from kickabout.sources.warehouse import Warehouse


def average_age(
    spark: SparkSession, source: str, *, now: datetime | None = None
) -> DataFrame:
    """Return the mean customer age in completed years, to four decimal places."""
    now = now or current_time()
    age = age_in_years("birthday_at", now.date())
    mean_age = try_divide(F.sum(age).cast("decimal(19,0)"), count(age))
    customers = Warehouse(spark, source).read("shop_users")
    return customers.agg(mean_age.cast("decimal(12,4)").alias("average_age"))


def birthday_weekday(
    spark: SparkSession, source: str, *, year: int = 2020
) -> DataFrame:
    """Return the weekday (Monday = 0) of each customer's birthday in ``year``."""
    weekday = anniversary_weekday("birthday_at", year)
    return (
        Warehouse(spark, source)
        .read("shop_users")
        .select("id", weekday.alias("weekday"))
    )


def buyers_with_orders(spark: SparkSession, source: str) -> DataFrame:
    """List the buyers who have placed at least one order."""
    db = Warehouse(spark, source)
    buyer_keys = db.read("orders").select("o_custkey").distinct()
    return semi_join_all(db.read("customer"), "c_custkey", [buyer_keys])


def migrate_text_timestamps(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    clock_hours: int = 12,
) -> DataFrame:
    """Convert the customers' day-first datetime strings to timestamps.

    Rows that fail to parse move to ``unmigrated_shop_users`` with their original strings, in the
    same commit that replaces the table. Returns all rows with a ``migrated`` flag.
    """
    db = Warehouse(spark, source).branch(target)
    customers = db.read("shop_users")
    if customers.schema["created_at"].dataType == TEXT:
        parse = partial(parse_day_first, clock_hours=clock_hours)
        parsed = rewrite.parse_columns(
            customers, {"created_at": parse, "updated_at": parse}
        )
        migrated, invalid = db.write_split(parsed, col("migrated"))
        db.commit(
            replace={
                "shop_users": migrated.select(*SHOP_USERS.columns),
                "unmigrated_shop_users": invalid,
            }
        )
    customer_dfs = [
        db.read("shop_users").withColumn("migrated", lit(True)),
        db.read("unmigrated_shop_users").drop("original"),
    ]
    return union_all(customer_dfs)


def assign_keys(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Combine players and shop customers into ``all_customers`` and return that table.

    Players keep their id unless it collides with a customer id. Colliding players get consecutive
    ids above the maximum in either table, in player id order.
    """
    source_db = Warehouse(spark, source)

    def read_as_customers(table: str, name_column: str) -> DataFrame:
        return source_db.read(table).select(
            "id",
            lit(table).alias("origin"),
            col("id").alias("origin_id"),
            col(name_column).alias("name"),
        )

    customers = read_as_customers("shop_users", "full_name")
    existing_ids = customers.select("id", lit(True).alias("taken"))
    players = (
        read_as_customers("players", "lastname")
        .join(existing_ids, "id", "left")
        .withColumn("id", when(col("taken").isNull(), col("id")))
        .drop("taken")
    )
    new_customers = rewrite.assign_keys(players, customers, "id", ["origin_id"])
    return source_db.branch(target).save(
        "all_customers", customers.unionByName(new_customers)
    )


def copy_customers(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    where: Column | None = None,
    move: bool = False,
) -> DataFrame:
    """Copy the id and name of the selected customers to ``sample_users`` and return that table.

    ``where`` defaults to customers with a non-null name. Existing ids are skipped, and those
    stored under a different name are written to ``copy_conflicts``. With ``move``, the same commit
    deletes the selected rows from ``shop_users``, except for conflicts.
    """
    db = Warehouse(spark, source).branch(target)
    customers = db.read("shop_users")
    selected = customers.filter(
        col("full_name").isNotNull() if where is None else where
    )
    selected = selected.select("id", col("full_name").alias("name"))
    existing = db.read("sample_users") if db.has("sample_users") else selected.limit(0)
    conflicts = selected.join(existing.toDF("id", "taken_by"), "id").filter(
        ~col("name").eqNullSafe(col("taken_by"))
    )
    moved = selected.join(conflicts, "id", "left_anti")
    remaining = {"shop_users": customers.join(moved, "id", "left_anti")} if move else {}
    db.commit(
        append={"sample_users": selected.join(existing, "id", "left_anti")},
        replace={"copy_conflicts": conflicts, **remaining},
    )
    return db.read("sample_users")
