"""Tests for crash recovery and idempotency of jobs that modify tables."""

from datetime import timedelta

import pytest

from kickabout.jobs import batch_jobs
from kickabout.plans.booking import archive, capacity
from kickabout.plans.social import media
from kickabout.settings import RETENTION
from kickabout.sources.warehouse import Warehouse
from tests.support.faults import Stopped, stop_at_commit
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import AS_OF, multiset, make_df, hours, rows_of

CHANGED_TABLES = {
    "apply_booking_changes": ["matches_players"],
    "refresh_capacity": ["match_offer", "matches_players"],
    "booking_intake": ["match_offer", "matches_players", "refused_requests"],
    "archive_and_purge": [
        "match_offer",
        "matches_players",
        "match_history",
        "blocked_offers",
    ],
    "cascade_delete": ["match_offer", "matches_players", "blocked_offers"],
    "cascade_key_update": ["match_offer", "matches_players"],
    "delete_and_renumber_players": ["players", "player_profiles", "matches_players"],
    "player_activity_mart": ["player_activity"],
    "publish_booking_reports": ["schedule", "squads", "co_participants"],
    "flag_minors": ["player_profiles"],
    "keep_latest_profiles": ["player_profiles"],
    "purge_future_messages": ["messages"],
    "keep_latest_messages_per_user": ["messages"],
    "rebuild_message_totals": ["message_counts"],
    "migrate_text_timestamps": ["shop_users"],
    "assign_keys": ["all_customers"],
    "copy_customers": ["sample_users"],
    "audit_many_tables": ["shop_log"],
}


@pytest.mark.parametrize("name", CHANGED_TABLES)
def test_job_is_atomic_and_idempotent(spark, odd_folder, target, name):
    job = batch_jobs()[name]

    def snapshot_tables():
        db = Warehouse(spark, odd_folder).branch(target)
        return {
            table: multiset(db.read(table))
            for table in CHANGED_TABLES[name]
            if db.has(table)
        }

    before = snapshot_tables()
    with stop_at_commit(), pytest.raises(Stopped):
        job(spark, odd_folder, target)
    assert snapshot_tables() == before

    job(spark, odd_folder, target)
    after = snapshot_tables()
    assert after != before
    job(spark, odd_folder, target)
    assert snapshot_tables() == after


@pytest.mark.parametrize("job", [media.backfill_timestamps, media.touch_updated_at])
def test_later_rerun_leaves_timestamps_unchanged(spark, odd_folder, target, job):
    first_run = multiset(job(spark, odd_folder, target))
    assert multiset(job(spark, odd_folder, target, now=hours(24))) == first_run
    unchanged_cols = [
        "id",
        "match_id",
        "user_id",
        "body",
        "size_bytes",
        "file_location",
    ]
    stored, raw = (
        Warehouse(spark, folder).read("media") for folder in (target, odd_folder)
    )
    assert multiset(stored.select(*unchanged_cols)) == multiset(
        raw.select(*unchanged_cols)
    )


def test_overlapping_change_batches_match_single_batch_result(
    spark, make_source, target
):
    tables = make_edge_case_tables(seed=4)
    expected = multiset(capacity.apply_booking_changes(spark, make_source(**tables)))
    requests = sorted(tables["booking_requests"], key=lambda row: row[0])
    for batch in (requests[:200], requests[150:450], requests[:10] + requests[450:]):
        source = make_source(**{**tables, "booking_requests": batch})
        result = capacity.apply_booking_changes(spark, source, target)
    assert multiset(result) == expected


@pytest.fixture
def old_matches(make_source):
    return make_source(
        match_offer=[(match, None, hours(-24 * 30)) for match in (1, 2, 3)]
        + [(4, None, hours(0))],
        matches_players=[(1, 7), (1, 7), (2, 7), (4, 7), (99, 7)],
        media=[(1, 1, 2)],
    )


def test_crash_between_archive_and_purge_does_not_lose_or_duplicate_rows(
    spark, old_matches
):
    with stop_at_commit(2), pytest.raises(Stopped):
        archive.archive_and_purge(spark, old_matches, old_matches)
    assert Warehouse(spark, old_matches).read("matches_players").count() == 5

    assert archive.archive_and_purge(spark, old_matches, old_matches).count() == 2
    db = Warehouse(spark, old_matches)
    assert multiset(db.read("match_offer").select("id")) == multiset([(2,), (4,)])
    assert multiset(db.read("matches_players")) == multiset([(2, 7), (4, 7), (99, 7)])
    assert rows_of(db.read("blocked_offers").select("match_id")) == [(2,)]


def test_restart_archives_booking_added_after_staging(spark, old_matches):
    db = Warehouse(spark, old_matches)
    archive.stage_history(db, AS_OF - RETENTION)
    db.commit(
        append={
            "matches_players": make_df(spark, [(3, 8)], "match_id long, player_id long")
        }
    )
    assert archive.archive_and_purge(spark, old_matches, old_matches).count() == 3


def test_history_is_append_only(spark, old_matches, target):
    first = archive.archive_and_purge(spark, old_matches, target)
    second = archive.archive_and_purge(
        spark, old_matches, target, now=AS_OF + timedelta(weeks=5)
    )
    assert set(first.inputFiles()) < set(second.inputFiles())
    assert second.count() == 3
