"""Tests for warehouse commits, branches, partitions and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from kickabout.errors import ConcurrentCommitError, TableNotFoundError
from kickabout.session import run_concurrently
from kickabout.sources.scratch import (
    drop_materialized,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from kickabout.sources.warehouse import PARTITION_COLUMN, Partitions, Warehouse
from tests.support.faults import Stopped, stop_at_commit
from tests.support.tables import multiset, make_df, rows_of


def on_disk(df) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def test_create_append_truncate_and_drop_table(spark, target):
    db = Warehouse(spark, target)
    db.commit(append={"numbers": spark.range(2)})
    db.commit(append={"numbers": spark.range(1)})
    assert multiset(Warehouse(spark, target).read("numbers")) == multiset(
        [(0,), (0,), (1,)]
    )

    assert db.save("numbers", db.read("numbers").limit(0)).isEmpty()
    db.commit(drop=["numbers"])
    assert Warehouse(spark, target).table_names() == []
    with pytest.raises(TableNotFoundError):
        db.read("numbers")


def test_append_rejects_schema_mismatch(spark, target):
    db = Warehouse(spark, target)
    db.save("numbers", spark.range(1))
    with pytest.raises(ValueError, match="cannot append"):
        db.commit(append={"numbers": spark.range(1).toDF("other")})


def test_interrupted_commit_leaves_tables_unchanged(spark, target):
    db = Warehouse(spark, target)
    db.commit(replace={"a": spark.range(1), "b": spark.range(1)})
    with stop_at_commit(), pytest.raises(Stopped):
        db.commit(replace={"a": spark.range(5), "b": spark.range(5)})
    reopened = Warehouse(spark, target)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 1)
    assert len(reopened.unused_folders()) == 2


def test_reads_are_snapshot_isolated_and_stale_commits_are_rejected(spark, target):
    Warehouse(spark, target).save("numbers", spark.range(1))
    writer_db = Warehouse(spark, target)
    stale_db = Warehouse(spark, target)
    writer_db.save("numbers", spark.range(5))
    assert stale_db.read("numbers").count() == 1
    with pytest.raises(ConcurrentCommitError):
        stale_db.save("numbers", spark.range(9))


def test_warehouse_opens_at_latest_commit(spark, target):
    db = Warehouse(spark, target)
    for version in range(1, 12):
        db.commit(marks={"number": version})
        assert Warehouse(spark, target).mark("number") == version


def test_branch_does_not_modify_source(spark, make_source, target):
    source = make_source(likes=[(1, 2)])
    paths_before = sorted(Path(source).rglob("*"))
    db = Warehouse(spark, source).branch(target)
    db.commit(append={"likes": db.read("likes")}, drop=["media"])
    assert Warehouse(spark, target).read("likes").count() == 2
    assert not Warehouse(spark, target).has("media")
    assert sorted(Path(source).rglob("*")) == paths_before


def test_write_split_treats_null_predicate_as_failed(spark, target):
    db = Warehouse(spark, target)
    passed, failed = db.write_split(
        make_df(spark, [(0,), (None,)], "n int"), col("n") > 0
    )
    assert db.read(passed).isEmpty()
    assert multiset(db.read(failed)) == multiset([(0,), (None,)])


def test_only_specified_partitions_are_read_or_overwritten(spark, target):
    def make_state_df(*rows):
        return make_df(spark, rows, f"value int, {PARTITION_COLUMN} int")

    db = Warehouse(spark, target)
    db.commit(
        replace={"state": Partitions(make_state_df((1, -1), (2, 1), (3, 11), (4, 12)))}
    )
    unchanged_df = db.read(db.stored("state").partitions([-1, 11]))
    db.commit(replace={"state": Partitions(make_state_df((5, 1), (6, 7)), [1, 7, 12])})
    assert multiset(Warehouse(spark, target).read("state")) == multiset(
        [(1,), (3,), (5,), (6,)]
    )
    assert multiset(unchanged_df) == multiset([(1,), (3,)])
    assert set(unchanged_df.inputFiles()) < set(db.read("state").inputFiles())
    assert db.read(db.stored("state").partitions([12])).dtypes == [("value", "int")]

    db.save("state", db.read("state"))
    with pytest.raises(ValueError, match="not written in partitions"):
        db.commit(replace={"state": Partitions(make_state_df((7, 1)), [1])})


def test_drop_materialized_deletes_only_scratch_files(spark, make_source):
    table_df = Warehouse(spark, make_source(likes=[(1, 2)])).read("likes")
    materialized_df = materialize(table_df)
    assert urlparse(get_checkpoint_dir(spark)).path in materialized_df.inputFiles()[0]
    drop_materialized(table_df)
    drop_materialized(materialized_df)
    assert on_disk(table_df) and not on_disk(materialized_df)


def test_scratch_scope_cleans_up_only_results_materialized_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        assert rows_of(scoped_dfs[0]) == [(0,)]
    assert on_disk(outer_df) and not any(map(on_disk, scoped_dfs))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
