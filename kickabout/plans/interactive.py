"""Set up a Spark session for interactive SQL queries."""

from contextlib import suppress
from datetime import datetime
from functools import partial

from kickabout.errors import TableNotFoundError
from kickabout.functions.routines import register_free_places, register_hello
from kickabout.plans.booking.reports import priced_schedule, upcoming_rosters
from kickabout.plans.players.profiles import calendar_presence
from kickabout.plans.shop.products import product_catalog_view
from kickabout.settings import current_time
from kickabout.sources.views import define_table_views
from kickabout.sources.warehouse import Warehouse


def register_sql_objects(db: Warehouse, now: datetime | None = None) -> None:
    """Register all warehouse tables, plus each view and function whose required tables exist.

    The views are ``schedule``, ``squads``, ``overview`` and ``prod``. The functions are ``hello``
    and ``free_places``.
    """
    now = now or current_time()
    define_table_views(db)
    register_hello(db.spark)
    if db.has("stadiums") and db.has("matches_players"):
        register_free_places(db.spark)
    for report in (
        partial(priced_schedule, now=now),
        partial(upcoming_rosters, now=now),
        calendar_presence,
        product_catalog_view,
    ):
        with suppress(TableNotFoundError):
            report(db.spark, str(db.root))
