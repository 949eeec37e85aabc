"""Parquet table storage with atomic multi-table commits.

Overwriting a Parquet table in place loses data if the job fails, and cannot keep multiple tables
consistent. Instead, a job writes new directories with Spark's standard writer and then commits a
small JSON manifest listing the directories that make up each table::

    root/<table>.parquet        raw tables, read with their declared schema
    root/data/<unique name>/    job output; immutable and never deleted
    root/_commits/<n>.json      manifest of tables and job progress markers as of commit n

A job that fails before committing leaves all tables unchanged.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from kickabout.errors import ConcurrentCommitError, TableNotFoundError
from kickabout.functions import is_true
from kickabout.session import run_concurrently
from kickabout.sources.catalog import TABLES
from kickabout.sources.files import Location
from kickabout.sources.scratch import new_scratch_path

# Integer partition column used to write ``Partitions``. It is not part of the table schema.
PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class Stored:
    """A reference to a Parquet dataset on disk: its schema and data directories."""

    schema: StructType
    folders: tuple[str, ...]

    def select(self, *columns: str) -> "Stored":
        """Project the given columns without rewriting any data."""
        return Stored(StructType([self.schema[name] for name in columns]), self.folders)

    def followed_by(self, other: "Stored") -> "Stored":
        expected_schema = self.schema.simpleString()
        actual_schema = other.schema.simpleString()
        if expected_schema != actual_schema:
            raise ValueError(
                f"cannot append rows of {actual_schema} to a table of {expected_schema}"
            )
        return Stored(self.schema, self.folders + other.folders)

    def is_partitioned(self) -> bool:
        return all(f"/{PARTITION_COLUMN}=" in folder for folder in self.folders)

    def partitions(
        self, partition_ids: Collection[int], chosen: bool = True
    ) -> "Stored":
        """Select the given partitions, or exclude them if ``chosen=False``."""
        if not self.is_partitioned():
            raise ValueError("the table was not written in partitions")
        dir_names = {
            f"{PARTITION_COLUMN}={partition_id}" for partition_id in partition_ids
        }
        selected_dirs = (
            path
            for path in self.folders
            if (path.rpartition("/")[2] in dir_names) == chosen
        )
        return Stored(self.schema, tuple(selected_dirs))

    def to_json(self) -> dict:
        return {"schema": self.schema.jsonValue(), "folders": self.folders}

    @classmethod
    def from_json(cls, entry: dict) -> "Stored":
        return cls(StructType.fromJson(entry["schema"]), tuple(entry["folders"]))


class Partitions(NamedTuple):
    """Rows to partition by ``PARTITION_COLUMN``. If set, ``parts`` limits which are overwritten."""

    rows: DataFrame
    parts: Collection[int] | None = None


Rows = DataFrame | Partitions | Stored


class Warehouse:
    """A snapshot of the tables under ``root`` when opened, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.version = self._latest_version()
        if self.version:
            self._state = json.loads(self._commit_file(self.version).read_text())
        else:
            self._state = {"raw": str(self.root), "tables": {}, "marks": {}}

    def branch(self, target: str | None = None, *, afresh: bool = False) -> "Warehouse":
        """Open ``target`` for writing, defaulting to a new directory in the shared scratch space.

        If the target has no commits or ``afresh`` is set, it starts as a shallow clone of this
        warehouse. The clone references the source files, so they must not be moved or deleted.
        """
        target_db = Warehouse(
            self.spark, target or new_scratch_path(self.spark, "warehouse")
        )
        if afresh or not target_db.version:
            target_db._state = self._state
        return target_db

    def table_names(self) -> list[str]:
        return sorted(filter(self.has, {*TABLES, *self._state["tables"]}))

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def stored(self, name: str) -> Stored:
        dataset = self._find(name)
        if dataset is None:
            raise TableNotFoundError(f"no table {name!r} in {self.root}")
        return dataset

    def mark(self, name: str) -> Any:
        """Return the progress marker that a job committed with its tables, if any."""
        return self._state["marks"].get(name)

    def read(self, table: str | Stored) -> DataFrame:
        """Read a table by name, or a staged dataset that is not yet committed."""
        dataset = self.stored(table) if isinstance(table, str) else table
        if not dataset.folders:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in dataset.schema
            )
            return self.spark.range(0).select(*null_cols)
        return self.spark.read.schema(dataset.schema).parquet(*dataset.folders)

    def new_folder(self) -> str:
        return f"{self.root}/data/{uuid4().hex}"

    def write(self, rows: Rows) -> Stored:
        """Stage rows for a later commit, skipping the write if they are already on disk."""
        if isinstance(rows, Stored):
            return rows
        path = self.new_folder()
        if isinstance(rows, DataFrame):
            rows.write.parquet(path)
            return Stored(rows.schema, (path,))
        rows.rows.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(path)
        partition_dirs = (
            child
            for child in Location(self.spark, path).children()
            if f"/{PARTITION_COLUMN}=" in child
        )
        return Stored(rows.rows.drop(PARTITION_COLUMN).schema, tuple(partition_dirs))

    def write_all(self, tables: Mapping[str, Rows]) -> dict[str, Stored]:
        """Write multiple tables concurrently."""
        writes = [partial(self.write, rows) for rows in tables.values()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def write_split(self, df: DataFrame, condition: Column) -> tuple[Stored, Stored]:
        """Write rows matching ``condition`` and all other rows separately, in a single pass."""
        path = self.new_folder()
        df.withColumn("_passed", is_true(condition)).write.partitionBy(
            "_passed"
        ).parquet(path)
        partition_dirs = [f"{path}/_passed=true", f"{path}/_passed=false"]
        for partition_dir in partition_dirs:
            Location(self.spark, partition_dir).make_folder()
        passed, failed = (
            Stored(df.schema, (partition_dir,)) for partition_dir in partition_dirs
        )
        return passed, failed

    def commit(
        self,
        *,
        replace: Mapping[str, Rows] | None = None,
        append: Mapping[str, Rows] | None = None,
        drop: Iterable[str] = (),
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit changes to any number of tables. Appends create missing tables."""
        replace, append = replace or {}, append or {}
        tables = {**self._state["tables"], **dict.fromkeys(drop)}
        for name, staged in self.write_all({**replace, **append}).items():
            retained = (
                self._find(name)
                if name in append
                else self._spared(name, replace[name])
            )
            tables[name] = (
                retained.followed_by(staged) if retained else staged
            ).to_json()
        state = {
            **self._state,
            "tables": tables,
            "marks": self._state["marks"] | dict(marks or {}),
        }
        try:
            self._commit_file(self.version + 1).create_text(json.dumps(state))
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} has moved past commit {self.version}"
            ) from error
        self._state = state
        self.version += 1

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table, and return the committed data."""
        self.commit(replace={name: df})
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List data directories that the current manifest does not reference, for cleanup."""
        data_dir = self.root / "data"
        manifest_json = json.dumps(self._state)
        folders = data_dir.children() if data_dir.exists() else []
        return [
            folder
            for folder in folders
            if folder.rpartition("/")[2] not in manifest_json
        ]

    def _spared(self, name: str, replacement: Rows) -> Stored | None:
        if (
            isinstance(replacement, Partitions)
            and replacement.parts is not None
            and self.has(name)
        ):
            return self.stored(name).partitions(replacement.parts, chosen=False)
        return None

    def _find(self, name: str) -> Stored | None:
        if name in self._state["tables"]:
            entry = self._state["tables"][name]
            return entry and Stored.from_json(entry)
        raw_path = f"{self._state['raw']}/{name}.parquet"
        if name in TABLES and Location(self.spark, raw_path).exists():
            return Stored(TABLES[name].schema, (raw_path,))
        return None

    def _commit_file(self, version: int) -> Location:
        return self.root / f"_commits/{version:012d}.json"

    def _latest_version(self) -> int:
        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
