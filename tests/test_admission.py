"""Test clash and capacity rules against a sequential reference implementation."""

import random

import pytest
from pyspark.sql.functions import lit

from kickabout.operators import leases
from kickabout.operators.admission import RequestReplay, admit_without_clash
from kickabout.operators.bookings import deduplicate_requests
from kickabout.operators.leases import AdmissionRules
from kickabout.plans.booking import intake
from kickabout.plans.booking.feed import load_request_context
from kickabout.settings import CLASH_GAP
from kickabout.sources.warehouse import Warehouse
from tests.support import row_by_row
from tests.support.odd_tables import make_edge_case_tables
from tests.support.tables import multiset, make_df, hours, read_tables, rows_of


def make_feed(*requests):
    return [(seq, *request) for seq, request in enumerate(requests, start=1)]


def make_replay(spark, source, rules):
    db = Warehouse(spark, source)
    requests, held = load_request_context(
        deduplicate_requests(db.read("booking_requests")), db, CLASH_GAP
    )
    return RequestReplay(
        requests.dropna(subset="start_time"), held.withColumn("places", lit(1)), rules
    )


def expected_outcomes(tables, **rules):
    decisions, _ = row_by_row.replay(tables, **rules)
    return multiset(
        decision[:4] for decision in decisions if decision.outcome != "unknown_match"
    )


@pytest.mark.parametrize(
    ("held", "asked", "accepted"),
    [
        ([], [10, 13, 16], [True, False, True]),
        ([], [13, 10, 16], [True, False, False]),
        (
            [10],
            [10, 14, 14 + 1 / 3600, 6, 6 - 1 / 3600],
            [False, False, True, False, True],
        ),
    ],
)
def test_clash_detection_uses_arrival_order_and_inclusive_gap(
    spark, make_source, held, asked, accepted
):
    times = sorted({*held, *asked})
    source = make_source(
        match_offer=[(match, None, hours(time)) for match, time in enumerate(times)],
        matches_players=[(times.index(time), 1) for time in held],
        booking_requests=make_feed(*(("book", times.index(time), 1) for time in asked)),
    )
    decisions = sorted(rows_of(intake.admit_without_conflict(spark, source)))
    assert [row[-1] for row in decisions] == accepted


def test_serial_replay_outcomes_and_tables_match_reference(spark, any_folder, target):
    tables = read_tables(any_folder)
    decisions, bookings = row_by_row.replay(tables)
    capacities = {row[0]: row[3] for row in tables["stadiums"]}
    occupancy = {
        d.match: d.taken for d in decisions if d.outcome in ("accepted", "cancelled")
    }

    def recompute_places(match, stadium, start, places):
        if match in occupancy:
            places = (
                capacities[stadium] - occupancy[match]
                if stadium in capacities
                else None
            )
        return match, stadium, start, places

    for _ in range(2):
        outcomes = intake.booking_serial_replay(spark, any_folder, target)
        db = Warehouse(spark, target)
        assert multiset(outcomes) == multiset(decision[:4] for decision in decisions)
        assert multiset(db.read("matches_players")) == bookings
        assert multiset(db.read("match_offer")) == multiset(
            recompute_places(*row) for row in tables["match_offer"]
        )


@pytest.mark.parametrize(
    "rules",
    [
        AdmissionRules(CLASH_GAP, capacity=True, finish_rows=0),
        AdmissionRules(CLASH_GAP, capacity=True, group_rows=25),
        AdmissionRules(CLASH_GAP, capacity=False, group_rows=25),
        AdmissionRules(None, capacity=True, group_rows=25),
    ],
    ids=["sweeps only", "portions", "clashes in portions", "capacity in portions"],
)
def test_outcomes_are_independent_of_batching_strategy(spark, make_source, rules):
    tables = make_edge_case_tables(seed=2)
    tables["match_offer"][2] = (2, 5, hours(30), None)
    tables["matches_players"] = tables["matches_players"][:350]
    outcomes = make_replay(spark, make_source(**tables), rules).outcomes()
    expected = expected_outcomes(
        tables, clashes=bool(rules.gap), capacity=rules.capacity
    )
    assert multiset(outcomes) == expected


def test_serial_replay_resolves_long_dependency_chain(spark, make_source):
    chain_length = 400
    tables = {
        "stadiums": [(1, None, "photo", 1)],
        "match_offer": [(match, 1, hours(1)) for match in range(chain_length + 1)],
        "matches_players": [],
        "booking_requests": make_feed(
            *(("book", p + m, p) for p in range(chain_length) for m in (0, 1))
        ),
    }
    outcomes = intake.booking_serial_replay(spark, make_source(**tables))
    assert multiset(outcomes) == expected_outcomes(tables)


def test_most_hot_key_requests_are_rejected_without_scanning(
    spark, make_source, monkeypatch
):
    rng = random.Random(0)
    tables = {
        "stadiums": [],
        "match_offer": [(match, None, hours(match / 7)) for match in range(300)],
        "matches_players": [],
        "booking_requests": make_feed(
            *(("book", rng.randrange(300), 23) for _ in range(20_000))
        ),
    }
    scanned_counts, original_scan = [], leases._scan

    def spy_scan(df, *args):
        scanned_counts.append(df.filter("clash IS NULL").count())
        return original_scan(df, *args)

    monkeypatch.setattr(leases, "_scan", spy_scan)
    replay = make_replay(
        spark, make_source(**tables), AdmissionRules(CLASH_GAP, False, group_rows=200)
    )
    assert multiset(replay.outcomes()) == expected_outcomes(tables)
    assert max(scanned_counts) <= 200
    assert sum(scanned_counts) < 1_000


def test_materialized_rows_scale_linearly_with_book_and_cancel_requests(
    spark, make_source, monkeypatch
):
    row_counts = []
    original_materialize = leases.materialize

    def spy_materialize(df):
        result = original_materialize(df)
        row_counts[-1] += result.count()
        return result

    monkeypatch.setattr(leases, "materialize", spy_materialize)
    for size in (400, 800):
        tables = {
            "stadiums": [],
            "match_offer": [(1, None, hours(1))],
            "matches_players": [],
            "booking_requests": make_feed(*[("book", 1, 23), ("cancel", 1, 23)] * size),
        }
        row_counts.append(0)
        replay = make_replay(
            spark,
            make_source(**tables),
            AdmissionRules(CLASH_GAP, False, group_rows=100),
        )
        assert multiset(replay.outcomes()) == expected_outcomes(tables)
    assert row_counts[1] <= 2.2 * row_counts[0]


def test_only_oversubscribed_matches_are_scanned_in_python(
    spark, make_source, monkeypatch
):
    source = make_source(
        stadiums=[(1, None, "photo", 2)],
        match_offer=[(match, 1, hours(9 * match)) for match in range(20)],
        booking_requests=make_feed(
            *(("book", max(player - 4, 0), player) for player in range(24))
        ),
    )
    scanned_counts, original_scan = {}, leases._scan

    def spy_scan(df, rules, key):
        scanned_counts[key] = df.count()
        return original_scan(df, rules, key)

    monkeypatch.setattr(leases, "_scan", spy_scan)
    make_replay(spark, source, AdmissionRules(CLASH_GAP, capacity=True))
    assert scanned_counts == {"player_id": 24, "match_id": 5}


def test_request_for_full_match_causes_clash_in_intake_but_not_serial_replay(
    spark, make_source
):
    source = make_source(
        stadiums=[(1, None, "photo", 0), (2, None, "photo", 5)],
        match_offer=[(1, 1, hours(1)), (2, 2, hours(2))],
        booking_requests=make_feed(("book", 1, 7), ("book", 2, 7), ("book", 9, 7)),
    )

    def collect_outcomes(job):
        return [row[3] for row in sorted(rows_of(job(spark, source)))]

    assert collect_outcomes(intake.booking_intake) == ["full", "clash", "unknown_match"]
    assert collect_outcomes(intake.booking_serial_replay) == [
        "full",
        "accepted",
        "unknown_match",
    ]


def test_intake_writes_bookings_and_places_idempotently(spark, make_source, target):
    source = make_source(
        stadiums=[(1, None, "photo", 3)],
        match_offer=[
            (1, 1, hours(1), 9),
            (2, 1, hours(30), 9),
            (3, None, hours(60), 9),
        ],
        matches_players=[(1, 5)],
        booking_requests=make_feed(
            *(("book", 1, player) for player in (5, 6, 7, 8)), ("book", 3, 5)
        ),
    )
    for _ in range(2):
        outcomes = intake.booking_intake(spark, source, target)
        db = Warehouse(spark, target)
        assert [row[3:] for row in sorted(rows_of(outcomes))] == [
            ("clash", None),
            ("accepted", 1),
            ("accepted", 0),
            ("full", None),
            ("accepted", None),
        ]
        assert multiset(db.read("matches_players")) == multiset(
            [(1, 5), (1, 6), (1, 7), (3, 5)]
        )
        assert dict(rows_of(db.read("match_offer").select("id", "places"))) == {
            1: 0,
            2: 9,
            3: None,
        }
        assert db.read("refused_requests").count() == 2


def test_insert_batch_rejects_entire_batch_on_any_violation(spark, make_source, target):
    source = make_source(match_offer=[(1, None, hours(1)), (2, None, hours(5))])
    db = Warehouse(spark, source).branch(target)
    schema = "seq bigint, match_id bigint, player_id bigint"

    result = intake.insert_batch(
        db, make_df(spark, [(1, 1, 7), (2, 2, 7), (3, 1, 8)], schema)
    )
    assert not result.committed
    assert db.read("matches_players").isEmpty()
    assert multiset(db.read("batch_offenders").select("seq", "clashing")) == multiset(
        [(1, True), (2, True)]
    )

    assert intake.insert_batch(db, result.clean).committed
    assert multiset(db.read("matches_players")) == multiset([(1, 8)])


@pytest.mark.parametrize("flood", [20, 200_000])
def test_decisions_are_independent_of_hot_key_threshold(spark, make_source, flood):
    tables = make_edge_case_tables(seed=3)
    tables["booking_requests"] = [
        row for row in tables["booking_requests"] if row[1] == "book"
    ]
    db = Warehouse(spark, make_source(**tables))
    requests, held = load_request_context(
        deduplicate_requests(db.read("booking_requests")), db, CLASH_GAP
    )
    decisions = admit_without_clash(
        requests.dropna(subset="start_time"), held, CLASH_GAP, flood
    )
    expected = row_by_row.filter_booking_decisions(
        row_by_row.replay(tables, capacity=False)[0]
    )
    assert multiset(decisions.select("seq", "accepted")) == multiset(
        (decision.seq, decision.outcome == "accepted") for decision in expected
    )
