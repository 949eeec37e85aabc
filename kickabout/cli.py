"""Command-line interface: run a batch or streaming job, load text files, or query with SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kickabout.jobs import STREAM_INPUTS, batch_jobs
from kickabout.plans.booking.load import load_text_files
from kickabout.plans.interactive import register_sql_objects
from kickabout.session import build_session
from kickabout.sources.catalog import TABLES
from kickabout.sources.scratch import scratch_scope
from kickabout.sources.warehouse import Warehouse
from kickabout.streaming.runner import read_stream


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp such as ``2024-06-15T18:00``."""
    return datetime.fromisoformat(text)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``4h`` or ``10 days``."""
    return pd.Timedelta(text).to_pytimedelta()


_OPTION_TYPES = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: moment,
    timedelta: duration,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("kickabout").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        options.pop("command")(spark, **options)


def _run(spark: SparkSession, job: Callable, output: str | None, **options) -> None:
    _write_or_show(job(spark, **options), output)


def _stream(
    spark: SparkSession,
    job: Callable,
    inbox: str,
    source: str,
    target: str,
    every: timedelta | None,
    max_batch_bytes: int | None,
) -> None:
    streams = {
        name: read_stream(spark, f"{inbox}/{name}", TABLES[name], max_batch_bytes)
        for name in STREAM_INPUTS[job]
    }
    job_input = streams if len(streams) > 1 else next(iter(streams.values()))
    trigger = every and {"processingTime": f"{every.total_seconds()} seconds"}
    db = Warehouse(spark, source).branch(target)
    job(job_input, db, trigger or {"availableNow": True}).awaitTermination()


def _load_text(
    spark: SparkSession, table: str, files: str, target: str, delimiter: str
) -> None:
    load_text_files(Warehouse(spark, target), files, TABLES[table], delimiter)


def _sql(
    spark: SparkSession,
    query: str,
    source: str,
    now: datetime | None,
    output: str | None,
) -> None:
    register_sql_objects(Warehouse(spark, source), now)
    _write_or_show(spark.sql(query), output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    source_args = argparse.ArgumentParser(add_help=False)
    source_args.add_argument("--source", required=True, help="folder of tables to read")
    output_args = argparse.ArgumentParser(add_help=False, parents=[source_args])
    output_args.add_argument(
        "--output", help="new folder for the result; without it, print the head"
    )
    target_args = argparse.ArgumentParser(add_help=False)
    target_args.add_argument(
        "--target", required=True, help="folder of tables to write"
    )

    parser = argparse.ArgumentParser(prog="kickabout", description=__doc__)
    commands = parser.add_subparsers(required=True)

    jobs = commands.add_parser("run", help="run a batch job")
    jobs = jobs.add_subparsers(required=True, metavar="JOB")
    for job in batch_jobs().values():
        _add_options(_add_job(jobs, job, _run, [output_args]), job)

    jobs = commands.add_parser("stream", help="run a continuous job")
    jobs = jobs.add_subparsers(required=True, metavar="JOB")
    for job in STREAM_INPUTS:
        stream = _add_job(jobs, job, _stream, [source_args, target_args])
        stream.add_argument(
            "--inbox", required=True, help="has a folder of new files per table"
        )
        stream.add_argument(
            "--every", type=duration, help="without it, stop once caught up"
        )
        stream.add_argument("--max-batch-bytes", type=int)

    load = commands.add_parser(
        "load-text", help="load delimited files", parents=[target_args]
    )
    load.add_argument("table", choices=TABLES)
    load.add_argument("--files", required=True)
    load.add_argument("--delimiter", default=",")
    load.set_defaults(command=_load_text)

    sql = commands.add_parser(
        "sql", help="query the tables with Spark SQL", parents=[output_args]
    )
    sql.add_argument("query")
    sql.add_argument("--now", type=moment, help="default: the current time")
    sql.set_defaults(command=_sql)
    return parser


def _add_job(
    jobs, job: Callable, command: Callable, parents: list
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    parser = jobs.add_parser(
        job.__name__,
        help=description.splitlines()[0],
        description=description,
        parents=parents,
    )
    parser.set_defaults(command=command, job=job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter that can be parsed from the command line."""
    for name, parameter in inspect.signature(job).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "target":
            parser.add_argument(
                flag, help="folder of tables to write; without it, a dry run"
            )
        elif name == "now":
            parser.add_argument(flag, type=moment, help="default: the current time")
        elif default is False:
            parser.add_argument(flag, action="store_true")
        elif converter := _OPTION_TYPES.get(type(default)):
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
