"""The service's business rules as SQL UDFs. Spark inlines them into the calling query."""

from pyspark.sql import SparkSession

from kickabout.functions.clock import GREETINGS, HOURS_PER_DAY_PART


def register_hello(spark: SparkSession) -> None:
    """Register ``hello(moment)``, which returns the greeting for a time of day (default: now)."""
    greetings = ", ".join(f"'{greeting}'" for greeting in GREETINGS)
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION hello(moment TIMESTAMP_NTZ DEFAULT localtimestamp())
        RETURNS STRING
        RETURN get(array({greetings}), int(hour(moment) DIV {HOURS_PER_DAY_PART}))
        """)


def register_free_places(spark: SparkSession) -> None:
    """Register ``free_places(stadium, offer)`` over the ``stadiums`` and ``matches_players`` views.

    It returns the stadium's capacity minus the offer's bookings, or null for an unknown stadium.
    When it is applied to a table, Spark rewrites its two subqueries as joins.
    """
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION free_places(stadium BIGINT, offer BIGINT)
        RETURNS BIGINT
        RETURN (SELECT max(max_players) FROM stadiums WHERE id = stadium)
             - (SELECT count(*) FROM matches_players WHERE match_id = offer)
        """)
