"""Tests for multiple jobs and reruns that write to the same target."""

import pytest
from pyspark.sql.functions import lit

from kickabout.errors import SkippedCancellationsError
from kickabout.plans.booking import archive, capacity, intake, load
from kickabout.plans.shop.customers import copy_customers
from kickabout.sources.catalog import MATCH_OFFER
from kickabout.sources.warehouse import Warehouse
from tests.support.tables import multiset, make_df, hours, rows_of


@pytest.fixture
def source(make_source):
    return make_source(
        stadiums=[(1, None, "photo", 5)],
        match_offer=[
            (1, 1, hours(-24 * 40)),
            *((n, 1, hours(9 * n), 9) for n in (2, 3, 4)),
        ],
        matches_players=[(1, 7), (3, 7)],
        booking_requests=[(1, "book", 2, 7), (2, "cancel", 3, 7), (3, "book", 9, 7)],
    )


def test_reload_resets_outcomes_and_history(spark, source, target):
    for _ in range(2):
        load.booking_database_load(spark, source, target)
        outcomes = intake.booking_intake(spark, source, target)
        history = archive.archive_and_purge(spark, source, target)
        assert [row[3] for row in sorted(rows_of(outcomes))] == [
            "accepted",
            "unknown_match",
        ]
        assert history.count() == 1


def test_capacity_refresh_includes_previously_applied_changes(spark, source, target):
    capacity.apply_booking_changes(spark, source, target)
    expected = [(1, False, None), (2, True, 4), (3, True, 5), (4, False, 9)]
    assert sorted(rows_of(capacity.refresh_capacity(spark, source, target))) == expected

    version = Warehouse(spark, target).version
    assert capacity.refresh_capacity(spark, source, target).filter("touched").isEmpty()
    assert Warehouse(spark, target).version == version


def test_replay_fails_after_intake_skips_cancellations(spark, source, target):
    intake.booking_intake(spark, source, target)
    for job in (intake.booking_serial_replay, capacity.refresh_capacity):
        with pytest.raises(SkippedCancellationsError):
            job(spark, source, target)
    load.booking_database_load(spark, source, target)
    assert intake.booking_serial_replay(spark, source, target).count() == 3


def test_batch_job_starts_from_source_on_each_run(spark, source, target):
    for _ in range(2):
        rows = sorted(
            rows_of(intake.booking_batch_all_or_nothing(spark, source, target))
        )
        assert rows == [(1, 2, 1, 0, 0, False, 2), (2, 1, 0, 0, 0, True, 3)]


def test_offer_can_be_inserted_after_capacity_recount(spark, source, target):
    intake.booking_intake(spark, source, target)
    offer = make_df(
        spark, [(5, hours(99), 3)], "id long, start_time timestamp_ntz, places short"
    )
    assert load.insert_rows(Warehouse(spark, target), offer, MATCH_OFFER).count() == 5


def test_archive_skips_rewrite_without_expired_matches(spark, source, target):
    archive.archive_and_purge(spark, source, target, now=hours(-24 * 30))
    before, after = (
        Warehouse(spark, path).stored("matches_players") for path in (source, target)
    )
    assert after.folders == before.folders


def test_move_preserves_customers_on_id_conflict(spark, make_source, target):
    source = make_source(shop_users=[(1, "Ann"), (2, "Bo"), (3, "Cy"), (4, None)])
    existing = make_df(
        spark, [(1, "Ann"), (2, "Someone else"), (4, "Di")], "id bigint, name string"
    )
    Warehouse(spark, source).branch(target).save("sample_users", existing)
    copied = copy_customers(spark, source, target, where=lit(True), move=True)
    db = Warehouse(spark, target)
    assert multiset(copied) == multiset([*rows_of(existing), (3, "Cy")])
    assert multiset(db.read("shop_users").select("id")) == multiset([(2,), (4,)])
    assert multiset(db.read("copy_conflicts")) == multiset(
        [(2, "Bo", "Someone else"), (4, None, "Di")]
    )
