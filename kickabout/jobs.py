"""Registry of batch and streaming jobs."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from kickabout import models, plans
from kickabout.operators.audit import AUDITED_TABLES
from kickabout.streaming import bookings, counters, inserts

# Maps each streaming job to the tables it reads as streams.
STREAM_INPUTS = {
    inserts.log_shop_inserts: tuple(AUDITED_TABLES),
    inserts.log_new_players: ("players",),
    inserts.take_in_media: ("media",),
    counters.count_friend_messages: ("messages",),
    counters.count_daily_demand: ("booking_requests",),
    bookings.admit_bookings: ("booking_requests",),
    bookings.track_capacity: ("booking_requests",),
    bookings.guard_against_clashes: ("booking_requests",),
    bookings.guard_capacity: ("booking_requests",),
}


@cache
def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions in ``plans`` and ``models`` that take ``(spark, source, ...)``."""
    jobs_by_name = {}
    for package in (plans, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in vars(importlib.import_module(module_info.name)).items():
                if inspect.isfunction(job) and _leading_parameters(job) == [
                    "spark",
                    "source",
                ]:
                    jobs_by_name[name] = job
    return jobs_by_name


def _leading_parameters(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)[:2]
