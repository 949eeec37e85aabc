"""Tests for the generic operators against plain Python reference results."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from kickabout.operators import joins, ordering, rewrite
from kickabout.operators.cascades import TableHierarchy
from kickabout.operators.integrity import find_key_violations
from kickabout.operators.sketches import find_heavy_hitters
from kickabout.operators.tariffs import (
    compute_tariff_coverage,
    join_tariff_bands,
    summarize_bands,
)
from kickabout.sources import catalog
from kickabout.sources.warehouse import Warehouse
from tests.support.tables import multiset, make_df, hours, rows_of

KEYS = st.sampled_from([None, 1, 1, 2])
TIMES = st.builds(
    lambda hour, offset_us: hours(hour) + timedelta(microseconds=offset_us),
    st.sampled_from(range(-20, 40, 2)),
    st.integers(-1, 1),
)
SECONDS = st.sampled_from([0, 1799, 1800, 1801, 43_200, 86_399]) | st.integers(
    0, 86_399
)


def test_global_row_numbers_are_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled = spark.range(5000).repartition(7)
    numbered = ordering.add_global_row_number(shuffled, [desc("id")], "n", start=2**40)
    assert len(numbered.inputFiles()) > 1
    assert multiset(numbered) == multiset(
        (value, 2**40 + 4999 - value) for value in range(5000)
    )


@pytest.mark.parametrize("n", [0, 3, 1500, 9000])
@pytest.mark.parametrize("per", [[], ["key"]])
def test_keep_latest_handles_small_and_large_limits(spark, n, per):
    df = spark.range(4000).selectExpr("id", "1 AS key", "int(NULL) AS at")
    latest = rewrite.keep_latest(df, "at", "id", n, per=per).select("id")
    assert multiset(latest) == multiset(
        (value,) for value in range(max(0, 4000 - n), 4000)
    )


@given(
    rows=st.lists(st.tuples(KEYS, st.integers(-6, 6), st.none() | st.integers(-5, 5)))
)
@pytest.mark.parametrize(
    ("combine", "fold", "backwards"), [(F.sum, sum, False), (F.min, min, True)]
)
def test_running_aggregates_carry_across_buckets(spark, combine, fold, backwards, rows):
    rows = [
        (key, at * ordering.RUNNING_BUCKET_WIDTH // 2, value) for key, at, value in rows
    ]

    def compute_expected(key, at):
        frame = [
            v for k, t, v in rows if k == key and (t >= at if backwards else t <= at)
        ]
        return fold(values) if (values := [v for v in frame if v is not None]) else None

    df = make_df(spark, rows, "key int, at bigint, value int")
    result = ordering.add_running_aggregate(
        df, ["key"], "at", col("value"), combine, "r", backwards=backwards
    )
    assert multiset(result) == multiset(
        (*row, compute_expected(*row[:2])) for row in rows
    )


@given(
    rows=st.lists(st.tuples(KEYS, TIMES), min_size=30),
    others=st.lists(st.tuples(KEYS, TIMES)),
)
def test_flag_within_gap_has_microsecond_precision(spark, rows, others):
    gap = timedelta(hours=4)
    schema = "key int, at timestamp_ntz"

    def is_within_gap(key, at):
        return key is not None and any(
            k == key and abs(t - at) <= gap for k, t in others
        )

    left = make_df(spark, rows, schema)
    right = make_df(spark, others, schema)
    flagged = joins.flag_within_gap(left, right, "key", "at", gap, "near")
    assert multiset(flagged) == multiset((*row, is_within_gap(*row)) for row in rows)


@given(
    bands=st.lists(st.tuples(SECONDS, SECONDS), max_size=6),
    starts=st.sets(SECONDS, min_size=8),
)
def test_tariff_operators_match_brute_force_reference(spark, bands, starts):
    def get_prices(second):
        return [
            Decimal(price)
            for price, (start, end) in enumerate(bands)
            if (
                start <= second <= end
                if start <= end
                else second >= start or second <= end
            )
        ]

    tariffs = make_df(
        spark,
        [(1, *band, Decimal(price)) for price, band in enumerate(bands)],
        "stadium_id long, tarif_starts int, tarif_ends int, price decimal(3,2)",
    )
    offers = make_df(
        spark,
        [(s, 1, datetime(2024, 6, 1) + timedelta(seconds=s)) for s in starts],
        "second int, stadium_id long, start_time timestamp_ntz",
    )
    assert multiset(
        join_tariff_bands(offers, tariffs).select("second", "price")
    ) == multiset((s, price) for s in starts for price in get_prices(s) or [None])
    assert multiset(
        summarize_bands(offers, tariffs).select("second", "bands", "lowest_price")
    ) == multiset(
        (s, len(get_prices(s)), min(get_prices(s), default=None)) for s in starts
    )
    day_coverage, offer_coverage = (
        [min(2, len(get_prices(s))) for s in seconds]
        for seconds in (range(86_400), starts)
    )
    expected = (
        1,
        day_coverage.count(0),
        day_coverage.count(2),
        offer_coverage.count(0),
        offer_coverage.count(2),
    )
    assert rows_of(compute_tariff_coverage(tariffs, offers)) == [expected]


def test_strict_lookup_fails_only_when_duplicate_key_is_matched(spark):
    cities = make_df(
        spark, [("a", "Alba"), ("b", "Bray"), ("b", "Brie")], "code string, name string"
    )

    def look_up(*codes):
        df = make_df(spark, [(code,) for code in codes], "origin string")
        return joins.decode(
            df, cities, "code", "name", {"origin": "city"}, unique=False
        )

    assert multiset(look_up("a", "z", None)) == multiset(
        [("a", "Alba"), ("z", None), (None, None)]
    )
    with pytest.raises(PySparkException, match="several entries for origin b"):
        look_up("b").collect()


def test_update_reads_original_values_and_stamps_only_changed_rows(spark):
    df = make_df(
        spark, [(1, 2, 0), (3, 3, 0), (4, None, 0), (None, 5, 0)], "a int, b int, v int"
    )
    swapped = rewrite.update(
        df, {"a": col("b"), "b": col("a")}, where=col("a") > 0, stamps={"v": lit(9)}
    )
    assert rows_of(swapped) == [(2, 1, 9), (3, 3, 0), (None, 4, 9), (None, 5, 0)]


def test_nulls_are_allowed_in_unique_keys_but_not_primary_keys(spark):
    df = make_df(spark, [(1, 1), (1, 1), (2, 2), (3, None)], "a int, b int")
    assert multiset(find_key_violations(df, ["a", "b"])) == multiset([(1, 1, 2)])
    assert multiset(find_key_violations(df, ["a", "b"], primary=True)) == multiset(
        [(1, 1, 2), (3, None, 1)]
    )


def test_finds_heavy_hitters_despite_long_tail_of_unique_values(spark):
    value = when(col("id") < 1000, -1).when(col("id") < 1999, -2).otherwise(col("id"))
    values = spark.range(100_000, numPartitions=5).select(value.alias("value"))
    assert rows_of(find_heavy_hitters(values, "value", 0.01)) == [(-1, 1000, 100_000)]


def test_deletes_and_key_updates_follow_referential_actions(spark, make_source):
    source = make_source(
        players=[(1,), (2,), (3,)],
        player_profiles=[(1,)],
        comments=[(9, 2, 9)],
        likes=[(1, 9), (3, 9), (None, 9)],
    )
    tables = (catalog.PLAYERS, catalog.PLAYER_PROFILES, catalog.COMMENTS, catalog.LIKES)
    hierarchy = TableHierarchy(
        catalog.PLAYERS, {t: Warehouse(spark, source).read(t.name) for t in tables}
    )

    remaining, blocked = hierarchy.delete(lit(True))
    assert (
        multiset(remaining["players"].select("id"))
        == multiset(blocked.select("id"))
        == multiset([(1,), (2,)])
    )
    assert multiset(remaining["likes"]) == multiset([(1, 9), (None, 9)])

    assert hierarchy.movable().count() == 3
    swapped = hierarchy.renumber(
        make_df(spark, [(1, 2), (2, 1)], "old bigint, new bigint")
    )
    assert rows_of(swapped["player_profiles"].select("player_id")) == [(2,)]
    assert rows_of(swapped["comments"].select("player_id")) == [(1,)]
