"""Test validated inserts, updates and deletes. All names, emails and phones are synthetic."""

from collections import Counter

import pytest

from kickabout.errors import RuleViolationError
from kickabout.plans.booking.service import live_booking_service
from kickabout.plans.players.upkeep import delete_and_renumber_players
from kickabout.plans.quality.updates import checked_update
from kickabout.sources.warehouse import Warehouse
from tests.support import row_by_row
from tests.support.faults import Stopped, stop_at_commit
from tests.support.tables import AS_OF, multiset, hours, read_tables, rows_of

LONG_EMAIL = "É" * 120 + "@club.test.x"


def reference_lineups(tables):
    signups = [
        (*row[:3], row[3] and row[3].lower(), row[4]) for row in tables["players"]
    ]
    statuses = row_by_row.register_signups(signups)
    names = {row[0]: row[2] for row in signups if statuses[row[0]] == "accepted"}
    capacities = {None: None} | {row[0]: row[3] for row in tables["stadiums"]}
    offers = {
        match: (match, stadium, start, places)
        for match, stadium, start, offered_places in tables["match_offer"]
        if stadium in capacities
        for places in [
            capacities[stadium] if offered_places is None else offered_places
        ]
        if places is None or 0 <= places <= 255
    }
    initial_bookings = [row for row in tables["matches_players"] if row[0] in offers]
    decisions, final_bookings = row_by_row.replay(
        {
            **tables,
            "match_offer": list(offers.values()),
            "matches_players": initial_bookings,
        }
    )
    ever_booked = {row[0] for row in initial_bookings} | {
        d.match for d in decisions if d.outcome == "accepted"
    }
    occupancy = Counter(match for match, _ in final_bookings.elements())
    for match, player in [
        *final_bookings.elements(),
        *((m, None) for m in offers if not occupancy[m]),
    ]:
        _, stadium, start, places = offers[match]
        if match in ever_booked:
            places = None if stadium is None else capacities[stadium] - occupancy[match]
        if start > AS_OF:
            yield match, player, names.get(player), places


def test_booking_service_matches_sequential_reference(spark, any_folder):
    expected = reference_lineups(read_tables(any_folder))
    assert multiset(live_booking_service(spark, any_folder)) == multiset(expected)


def test_booking_service_inserts_exactly_once_after_restart_and_refreshes_views(
    spark, make_source, target
):
    first_source = make_source(
        players=[(5, "Ann", "Lee", "Ann@x.test", 1), (None, "Bo", "Ray", None, 2)],
        stadiums=[(1, "Main St", "photo", 2)],
        match_offer=[(1, 1, hours(2)), (2, 9, hours(2)), (None, 1, hours(26), 1)],
        matches_players=[(1, 5), (2, 5), (3, 5)],
        booking_requests=[(1, "book", 1, 6), (2, "book", 1, 7)],
    )
    with stop_at_commit(3), pytest.raises(Stopped):
        live_booking_service(spark, first_source, target)
    lineups = live_booking_service(spark, first_source, target)
    assert multiset(lineups) == multiset(
        [(1, 5, "Lee", 0), (1, 6, "Ray", 0), (3, None, None, 1)]
    )
    assert multiset(spark.table("schedule").select("places_left")) == multiset(
        [(0,), (1,)]
    )

    second_source = make_source(
        players=[(8, "Cy", "Orr", "ANN@X.test", 3), (9, "Di", "Fox", None, 4)],
        booking_requests=[(3, "cancel", 1, 5), (4, "book", 1, 9)],
    )
    live_booking_service(spark, second_source, target)
    db = Warehouse(spark, target)
    assert multiset(spark.table("squads").select("lastname")) == multiset(
        [("Ray",), ("Fox",)]
    )
    assert multiset(db.read("player_log").select("player_id")) == multiset(
        [(5,), (6,), (9,)]
    )
    assert rows_of(db.read("players_rejected").select("id", "violations.rule")) == [
        (8, ["unique"])
    ]
    assert rows_of(db.read("match_offer_rejected").select("id")) == [(2,)]
    assert multiset(db.read("matches_players_rejected").select("match_id")) == multiset(
        [(2,), (3,)]
    )


@pytest.fixture
def to_update(make_source):
    emails = [
        "A@Club.test",
        "a@club.test",
        "b@club.test",
        "b@mail.example",
        None,
        LONG_EMAIL,
    ]
    places = [(1, 1), (1, 0), (2, 0), (None, None), (None, 256)]
    texts = [(" ", "name"), ("", None), (None, None), ("\t", "")]
    return make_source(
        players=[(n, None, None, email, n) for n, email in enumerate(emails)],
        stadiums=[(2, None, "photo", 5)],
        match_offer=[
            (9, 1, AS_OF, 5),
            *((n, s, hours(1), p) for n, (s, p) in enumerate(places)),
        ],
        media=[(n, 1, 1, None, *pair) for n, pair in enumerate(texts)],
    )


def test_checked_update_applies_or_rejects_each_row_individually(
    spark, to_update, target
):
    outcomes = [
        row[2] for row in sorted(rows_of(checked_update(spark, to_update, target)))
    ]
    assert outcomes == [
        *(
            "updated",
            "bad_places",
            "unknown_stadium",
            "unchanged",
            "updated",
            "unchanged",
        ),
        *("updated", "no_text", "unchanged", "updated"),
        *("updated", "duplicate", "duplicate", "unchanged", "unchanged", "updated"),
    ]
    db = Warehouse(spark, target)
    emails = [row[3] for row in sorted(rows_of(db.read("players")))]
    assert emails[:3] == ["a@mail.example", "a@club.test", "b@club.test"]
    assert emails[5] == LONG_EMAIL.lower()
    assert [row[-1] for row in sorted(rows_of(db.read("media")))] == [
        AS_OF,
        None,
        None,
        AS_OF,
    ]
    assert min(rows_of(db.read("refused_changes"))) == (
        ("match_offer", 1, "bad_places", '{"stadium_id":2,"places":-1}')
    )


def test_strict_update_commits_nothing_if_any_row_is_rejected(spark, to_update, target):
    with pytest.raises(RuleViolationError, match="unique"):
        checked_update(spark, to_update, target, strict=True)
    assert Warehouse(spark, target).version == 0


def test_deletes_inactive_players_unless_referenced_and_renumbers_above_orphan_ids(
    spark, make_source, target
):
    source = make_source(
        players=[(1, "Idle"), (2, "Profiled"), (3, "Booked")],
        player_profiles=[(2, "Peru"), (20, "Chad")],
        matches_players=[(99, 3), (99, 3), (99, 30)],
    )
    delete_and_renumber_players(spark, source, target)
    db = Warehouse(spark, target)
    table_names = [name for name in db.table_names() if "player" in name]
    assert {
        name: sorted(row[:2] for row in rows_of(db.read(name))) for name in table_names
    } == {
        "players": [(31, "Profiled"), (32, "Booked")],
        "player_profiles": [(20, "Chad"), (31, "Peru")],
        "matches_players": [(99, 30), (99, 32), (99, 32)],
        "deleted_players": [(1, "Idle")],
        "blocked_players": [(2, "Profiled")],
        "player_id_map": [(2, 31), (3, 32)],
    }
