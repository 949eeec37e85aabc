"""Tests for the physical plan properties that let jobs scale to a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from kickabout.operators import skew
from kickabout.operators.bookings import after_changes
from kickabout.operators.integrity import find_key_violations, flag_orphans, is_valid
from kickabout.operators.joins import flag_within_gap, semi_join_all, anti_join
from kickabout.operators.ordering import rank_up_to, top_k_per_key
from kickabout.operators.skew import (
    has_hot_key,
    find_hot_keys,
    join_skewed,
    estimate_split_points,
)
from kickabout.plans.booking import reports
from tests.support.plans import plan_of, count_shuffled_rows

# Simulate large tables: disable auto-broadcast and lower the AQE size thresholds to 20 KB.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def hot_rows(spark, configure):
    """Apply the large-table settings and return a DataFrame with key 0 in a third of its rows."""
    configure(LARGE_TABLE_SETTINGS)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(150_000, numPartitions=8).select(key.alias("key"), "id")


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_folder):
    plan = plan_of(reports.co_participants(spark, small_folder))
    assert "EqualTo(player_id,17)" in plan
    assert "ReadSchema: struct<id:bigint,start_time:timestamp_ntz>" in plan


def test_skew_join_splits_hot_key_between_two_aggregations(hot_rows):
    def uses_skew_join(join_fn):
        counts = hot_rows.groupBy("key").count()
        result = (
            join_fn(hot_rows, counts, "key")
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        result.collect()
        return "skew=true" in plan_of(result)

    assert uses_skew_join(join_skewed)
    assert not uses_skew_join(type(hot_rows).join)


def test_ranking_after_join_partitions_by_key_and_shard(hot_rows):
    joined = hot_rows.join(hot_rows.select("key").distinct(), "key")
    plan = plan_of(rank_up_to(joined, ["key"], ["id"], lit(5), "rank"))
    assert re.search(r"Exchange hashpartitioning\(key#\w+, _shard", plan)


def test_top_k_applies_partial_limit_before_shuffle(hot_rows):
    plan = plan_of(top_k_per_key(hot_rows, ["key"], ["id"], 5))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_sampling_finds_hot_keys_and_split_points(hot_rows):
    assert has_hot_key(hot_rows, ["id", "key"], 40_000)
    assert not has_hot_key(hot_rows, ["id", "key"], 60_000)
    assert find_hot_keys(hot_rows, "key", 40_000).collect() == [(0,)]
    split_points = estimate_split_points(hot_rows, ["key"], "id", 15_000)
    assert split_points == pytest.approx([45_000, 90_000, 135_000], rel=0.2)
    assert estimate_split_points(hot_rows, ["key"], "id", 60_000) == []


def test_semi_and_anti_joins_deduplicate_keys_before_shuffle(spark, hot_rows):
    left = spark.range(10).toDF("key")
    right = hot_rows.select("key")
    for result in (semi_join_all(left, "key", [right]), anti_join(left, "key", right)):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*HashAggregate", plan_of(result)
        )


def test_duplicate_key_check_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 2000, raising=False)
    key = when(col("id") < 60_000, col("id") % 30_000).when(col("id") < 65_000, -1)
    violations = find_key_violations(
        spark.range(70_000).select(key.alias("key")), ["key"], primary=True
    )
    assert dict(violations.collect()) == dict.fromkeys(range(30_000), 2) | {
        -1: 5000,
        None: 5000,
    }
    assert max_partition_rows(violations) <= 1000


def test_foreign_key_check_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 2000, raising=False)
    key = when(col("id") % 20 > 1, col("id")).when(col("id") % 20 == 1, -1)
    children = spark.range(60_000, numPartitions=4).select("id", key.alias("parent"))
    checked = flag_orphans(children, "parent", spark.range(50_000))
    assert sorted(checked.select("id", is_valid()).collect()) == [
        (n, n % 20 == 0 or (n % 20 > 1 and n < 50_000)) for n in range(60_000)
    ]
    assert max_partition_rows(checked) <= 2000


def test_unaffected_bookings_are_not_shuffled(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    bookings = spark.range(20_000).selectExpr(
        "id DIV 10 AS match_id", "id AS player_id"
    )
    remaining = after_changes(
        bookings, bookings.filter("player_id < 50").withColumn("places", lit(-1))
    )
    assert 0 < count_shuffled_rows(remaining) < 1000
    assert sorted(remaining.collect()) == [(n // 10, n) for n in range(50, 20_000)]


def test_flag_within_gap_prunes_distant_timestamps_before_shuffle(spark, configure):
    configure(LARGE_TABLE_SETTINGS)
    ts_expr = "TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(CAST(id DIV 100 AS INT)) AS at"
    events = spark.range(20_000).selectExpr("id", "id % 100 AS key", ts_expr)
    left = events.filter("id < 50")
    right = events.filter("id >= 25")
    flagged = flag_within_gap(left, right, "key", "at", timedelta(hours=4), "near")
    assert 0 < count_shuffled_rows(flagged) < 1000
    assert {row.id: row.near for row in flagged.collect()} == {
        n: n >= 25 for n in range(50)
    }
