"""Batch jobs, grouped by business domain.

Every job takes ``(spark, source)``, a SparkSession and a directory of input tables, and returns a
DataFrame. Jobs that modify tables also take ``target``, the output directory. If it is omitted,
the job performs a dry run by writing to a new scratch directory.

Jobs whose result can be expressed as a single SQL statement have an equivalent DuckDB query in
``<job name>.sql`` in the same directory.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to running ``job`` with default arguments, if any."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
