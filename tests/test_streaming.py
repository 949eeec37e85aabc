"""Streaming jobs match their batch results regardless of micro-batch boundaries and failures."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from kickabout.operators.audit import AUDITED_TABLES
from kickabout.plans.booking.intake import booking_serial_replay
from kickabout.plans.booking.reports import priced_schedule, upcoming_rosters
from kickabout.plans.shop.products import audit_many_tables
from kickabout.sources.catalog import TABLES
from kickabout.sources.warehouse import Warehouse
from kickabout.streaming import bookings, counters, inserts
from kickabout.streaming.runner import read_stream
from tests.support import row_by_row
from tests.support.faults import stop_at_commit
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import multiset, hours, rows_of, write_rows

# Failure injected for each batch: none, before the commit, or after the commit but before
# Spark has checkpointed its progress.
FAILURE_MODES = [None, {"published": False}, {"published": True}, None]


@pytest.fixture
def tables():
    tables = make_edge_case_tables(seed=5)
    tables["match_offer"][2] = (2, 5, hours(30), None)
    tables["matches_players"] = tables["matches_players"][:400]
    return tables


@pytest.fixture
def run(spark, tables, make_source, tmp_path, target):
    """Feed each table's batches to a job, restarting it per batch, and return its warehouse."""
    source = make_source(**tables)

    def run_available_now(job, names):
        streams = {
            name: read_stream(spark, str(tmp_path / name), TABLES[name])
            for name in names
        }
        job_input = streams if len(streams) > 1 else next(iter(streams.values()))
        db = Warehouse(spark, source).branch(target)
        job(job_input, db, {"availableNow": True}).awaitTermination()

    def run_batches(job, **batches_by_table):
        for batch_id, failure_mode in enumerate(FAILURE_MODES):
            for name, batches in batches_by_table.items():
                write_rows(
                    tmp_path / name / f"{batch_id}.parquet", name, batches[batch_id]
                )
            if failure_mode is None:
                run_available_now(job, batches_by_table)
                continue
            with stop_at_commit(**failure_mode), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                run_available_now(job, batches_by_table)
        return Warehouse(spark, target)

    return run_batches


def split_round_robin(rows):
    return [rows[start :: len(FAILURE_MODES)] for start in range(len(FAILURE_MODES))]


def split_by_seq(requests):
    ordered = sorted(requests, key=lambda row: row[0])
    batches = [
        ordered[:150],
        ordered[150:300],
        ordered[300:500],
        ordered[500:] + ordered[:40],
    ]
    return [batch[::-1] for batch in batches]


def test_shop_inserts_are_logged_exactly_once(spark, tables, make_source, run):
    db = run(
        inserts.log_shop_inserts,
        **{name: split_round_robin(tables[name]) for name in AUDITED_TABLES},
    )
    expected = audit_many_tables(spark, make_source(**tables)).drop("created_at")
    assert multiset(
        db.read("shop_log").dropna(subset="created_at").drop("created_at")
    ) == multiset(expected)


def test_new_players_are_stored_and_logged_exactly_once(tables, run):
    db = run(inserts.log_new_players, players=split_round_robin(tables["players"]))
    assert multiset(db.read("arrived_players")) == multiset(tables["players"])
    log_df = db.read("arrival_log").dropna(subset="created_at").drop("created_at")
    assert multiset(log_df) == multiset(
        (row[0], row[2], row[4]) for row in tables["players"]
    )


def test_media_uploads_are_stored_or_quarantined(tables, run):
    db = run(
        inserts.take_in_media,
        media=split_round_robin(tables["media"] + [(999, 1, 777)]),
    )
    match_ids = {row[0] for row in tables["match_offer"]}
    rejection_reasons = {
        row[0]: "no_text" for row in tables["media"] if row[4:6] == (None, None)
    }
    rejection_reasons |= {
        row[0]: "unknown_match" for row in tables["media"] if row[2] not in match_ids
    }
    assert multiset(db.read("stored_media")) == multiset(
        r for r in tables["media"] if r[0] not in rejection_reasons
    )
    quarantined_df = db.read("quarantined_media").select("id", "outcome")
    assert multiset(quarantined_df) == multiset(
        [*rejection_reasons.items(), (999, "unknown_match")]
    )


def test_messages_between_friends_are_counted(tables, run):
    db = run(
        counters.count_friend_messages, messages=split_round_robin(tables["messages"])
    )
    approved_pairs = [
        set(row[:2]) - {None}
        for row in tables["friend_requests"]
        if row[2] == "approved"
    ]
    expected = set()
    for pair in approved_pairs:
        timestamps = [row[3] for row in tables["messages"] if set(row[1:3]) == pair]
        if len(pair) == 2 and timestamps:
            expected.add(
                (
                    *sorted(pair),
                    len(timestamps),
                    max(filter(None, timestamps), default=None),
                )
            )
    assert multiset(db.read("friend_message_counts")) == multiset(expected)


def test_daily_demand_deduplicates_out_of_order_requests(tables, run):
    db = run(
        counters.count_daily_demand,
        booking_requests=split_round_robin(tables["booking_requests"]),
    )
    stadium_by_match = {row[0]: row[1] for row in tables["match_offer"]}
    counts = Counter(
        (stadium_by_match[match], sent_at and sent_at.date(), op)
        for _, op, match, _, sent_at in set(tables["booking_requests"])
        if match in stadium_by_match and op in ("book", "cancel")
    )
    assert multiset(db.read("daily_demand")) == multiset(
        {
            (s, day, counts[s, day, "book"], counts[s, day, "cancel"])
            for s, day, _ in counts
        }
    )


def free_places(tables, decisions):
    booked_by_match = {
        d.match: d.taken for d in decisions if d.outcome in ("accepted", "cancelled")
    }
    capacities = {row[0]: row[3] for row in tables["stadiums"]}
    return multiset(
        (
            match,
            booked_by_match[match],
            (
                capacities[stadium] - booked_by_match[match]
                if stadium in capacities
                else None
            ),
        )
        for match, stadium, *_ in tables["match_offer"]
        if match in booked_by_match
    )


def test_live_capacity_tracks_bookings_and_cancellations(tables, run):
    db = run(
        bookings.track_capacity,
        booking_requests=split_by_seq(tables["booking_requests"]),
    )
    decisions, final_bookings = row_by_row.replay(tables, clashes=False, capacity=False)
    assert multiset(db.read("live_capacity").drop("start_time")) == free_places(
        tables, decisions
    )
    assert multiset(db.read("matches_players")) == final_bookings


def test_combined_clash_and_capacity_checks_match_serial_replay(
    tables, run, make_source, tmp_path
):
    db = run(
        bookings.admit_bookings,
        booking_requests=split_by_seq(tables["booking_requests"]),
    )
    decisions, _ = row_by_row.replay(tables)
    assert multiset(db.read("admission_outcomes")) == multiset(
        decision[:4] for decision in decisions
    )
    assert multiset(db.read("admitted_capacity").drop("start_time")) == free_places(
        tables, decisions
    )

    batch_target = str(tmp_path / "batch")
    booking_serial_replay(db.spark, make_source(**tables), batch_target)
    for report in (priced_schedule, upcoming_rosters):
        assert multiset(report(db.spark, str(db.root))) == multiset(
            report(db.spark, batch_target)
        )


def test_clash_check_matches_serial_replay(tables, run):
    batches = split_by_seq(tables["booking_requests"])
    db = run(bookings.guard_against_clashes, booking_requests=batches)
    booking_decisions = row_by_row.filter_booking_decisions(
        row_by_row.replay(tables, capacity=False)[0]
    )
    assert multiset(db.read("clash_decisions")) == multiset(
        (d.seq, d.player, d.match, d.outcome == "accepted") for d in booking_decisions
    )
    redelivered_seqs = {
        row[0] for row in batches[-1][:40] if row[1] in ("book", "cancel")
    }
    assert redelivered_seqs <= {
        row[0] for row in rows_of(db.read("redelivered_requests"))
    }
    assert db.read("late_requests").isEmpty()


def test_capacity_check_matches_serial_replay(tables, run):
    db = run(
        bookings.guard_capacity,
        booking_requests=split_by_seq(tables["booking_requests"]),
    )
    booking_decisions = row_by_row.filter_booking_decisions(
        row_by_row.replay(tables, clashes=False)[0]
    )
    assert multiset(db.read("capacity_decisions")) == multiset(
        (d.seq, d.match, d.player, d.outcome == "accepted", d.taken)
        for d in booking_decisions
    )


ACROSS_MIDNIGHT = {
    "match_offer": [
        (1, None, datetime(2024, 7, 1, 23)),
        (2, None, datetime(2024, 7, 2, 3)),
    ],
    "matches_players": [(1, 7), (1, 7)],
}


@pytest.mark.parametrize("tables", [ACROSS_MIDNIGHT])
def test_booking_state_spans_midnight_and_empty_batches(tables, run):
    batches = [[(1, "book", 2, 7)], [], [(2, "cancel", 1, 7)], [(3, "book", 2, 7)]]
    db = run(bookings.guard_against_clashes, booking_requests=batches)
    assert sorted(rows_of(db.read("clash_decisions"))) == [
        (1, 7, 2, False),
        (3, 7, 2, True),
    ]


@pytest.mark.parametrize("tables", [ACROSS_MIDNIGHT])
def test_late_requests_are_reported_separately_from_duplicates(tables, run, caplog):
    first, second, third = ((seq, "book", 1, seq) for seq in (1, 2, 3))
    db = run(
        bookings.track_capacity,
        booking_requests=[[first, third], [], [], [first, second]],
    )
    assert [row[:4] for row in rows_of(db.read("redelivered_requests"))] == [first]
    assert [row[:4] for row in rows_of(db.read("late_requests"))] == [second]
    assert "1 requests came after later ones" in caplog.text


WEEKLY = {
    "match_offer": [(week, 1, hours(24 * 7 * week)) for week in range(4)],
    "matches_players": [(week, 7) for week in range(4)],
}


@pytest.mark.parametrize("tables", [WEEKLY])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (bookings.track_capacity, "matches_players"),
        (counters.count_daily_demand, "daily_demand"),
    ],
)
def test_batch_reads_and_overwrites_only_affected_partitions(
    tables, run, monkeypatch, job, table
):
    partition_counts = []
    original_read = Warehouse.read

    def spy_read(db, rows):
        stored = db.stored(rows) if isinstance(rows, str) else rows
        if db.has(table) and stored.schema.names == db.stored(table).schema.names:
            partition_counts.append(len(stored.folders))
        return original_read(db, rows)

    monkeypatch.setattr(Warehouse, "read", spy_read)
    first, second, third = (
        [(week, "book", week, 8, hours(24 * week))] for week in range(3)
    )
    folders = (
        run(job, booking_requests=[first, second, [], third]).stored(table).folders
    )
    assert partition_counts and max(partition_counts) <= 1
    assert len({folder.rpartition("/")[0] for folder in folders}) == len(folders) >= 3


def test_many_small_batches_lose_no_rows(spark, tmp_path, target):
    for player_id in range(18):
        write_rows(
            tmp_path / "inbox" / f"{player_id}.parquet", "players", [(player_id,)]
        )
    stream_df = read_stream(spark, str(tmp_path / "inbox"), TABLES["players"], 1)
    db = Warehouse(spark, target)
    inserts.log_new_players(stream_df, db, {"availableNow": True}).awaitTermination()
    assert multiset(db.read("arrival_log").select("player_id")) == multiset(
        (n,) for n in range(18)
    )
