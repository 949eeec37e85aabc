"""Test data loading, player registration and offer publishing."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from kickabout.errors import RuleViolationError
from kickabout.operators import registration
from kickabout.operators.registration import find_unique_conflicts
from kickabout.plans.booking import load
from kickabout.plans.social.media import require_name_or_description
from kickabout.sources import catalog
from kickabout.sources.delimited import write_delimited
from kickabout.sources.schema import Field, Table
from kickabout.sources.warehouse import Warehouse
from tests.support import row_by_row
from tests.support.odd_tables import TEXTS
from tests.support.tables import AS_OF, multiset, make_df, hours, read_tables, rows_of

# All names, emails and phone numbers in these tests are synthetic.
ANN = (1, "Ann", "Lee", "ann@example.test", 100)


def collect_violations(df, key):
    return multiset(df.selectExpr(key, "inline(violations)"))


def test_load_cascades_rejections_and_is_idempotent(spark, make_source, target):
    source = make_source(
        players=[ANN, (2, "Bo", "Ray", "ann@example.test", -1)],
        player_profiles=[(1,), (2,)],
        stadiums=[(1, "Main St", "photo", 14), (2, "Side St", None, 10)],
        match_offer=[(1, 1, hours(1)), (2, 2, hours(1)), (3, None, hours(1))],
        matches_players=[(1, 999), (1, 999), (2, 1)],
        media_types=[(1, "photo")],
        media=[(1, 1, 1), (2, 9, 1)],
        comments=[(1, 1, 1), (2, 2, 2)],
    )
    tables = [catalog.COMMENTS, catalog.MEDIA_TYPES, *load.BOOKING_TABLES]
    for _ in range(2):
        load.booking_database_load(spark, source, target, tables=tables)
    db = Warehouse(spark, target)

    assert rows_of(db.read("players")) == [ANN]
    assert rows_of(db.read("player_log")) == [(AS_OF, 1, "Lee", 100)]
    assert dict(rows_of(db.read("match_offer").select("id", "places"))) == {
        1: 14,
        3: None,
    }
    assert multiset(db.read("matches_players")) == multiset([(1, 999), (1, 999)])
    assert collect_violations(db.read("players_rejected"), "id") == multiset(
        [(2, "email", "unique"), (2, "phone", "range")]
    )
    assert collect_violations(db.read("comments_rejected"), "id") == multiset(
        [(2, "player_id", "foreign_key"), (2, "media_id", "foreign_key")]
    )


def test_signups_are_registered_and_logged_idempotently(spark, any_folder, target):
    signups = read_tables(any_folder)["players"]
    statuses = row_by_row.register_signups(signups)
    accepted = [row for row in signups if statuses[row[0]] == "accepted"]
    expected = [
        *(
            (player, "accepted", AS_OF, last_name, phone)
            for player, _, last_name, _, phone in accepted
        ),
        *(
            (p, status, None, None, None)
            for p, status in statuses.items()
            if status != "accepted"
        ),
    ]
    for _ in range(2):
        assert multiset(load.register_players(spark, any_folder, target)) == multiset(
            expected
        )
    assert multiset(Warehouse(spark, target).read("registered_players")) == multiset(
        accepted
    )


def test_new_signups_are_deduplicated_against_registered_players(
    spark, make_source, target
):
    load.register_players(spark, make_source(players=[ANN]), target)
    second_source = make_source(
        players=[(2, "Bo", "Ray", "bo@example.test", 100), (3, "", "", "", 101)]
    )
    statuses = load.register_players(spark, second_source, target).select(
        "player_id", "status"
    )
    assert dict(rows_of(statuses)) == {1: "accepted", 2: "duplicate", 3: "accepted"}


@pytest.mark.parametrize("scan_rows", [100, 20_000])
def test_conflict_chains_and_hot_key_match_sequential_reference(spark, scan_rows):
    rng = random.Random(scan_rows)
    contacts = [(f"e{(n + 1) // 2}", n // 2) for n in range(400)]
    contacts += [
        (rng.choice([None, f"e{rng.randrange(300)}"]), 777) for _ in range(200)
    ]
    signups = [(n, None, None, *pair) for n, pair in enumerate(contacts)]
    df = make_df(
        spark, signups, "id bigint, f string, l string, email string, phone bigint"
    )
    statuses = row_by_row.register_signups(signups)
    assert multiset(
        find_unique_conflicts(df, "id", ["email", "phone"], scan_rows)
    ) == multiset(
        (player,) for player, status in statuses.items() if status == "duplicate"
    )


def test_independent_conflict_chains_are_scanned_in_parallel(spark, monkeypatch):
    group_counts = []
    original_walk = registration._walk

    def spy_walk(df, *args):
        group_counts.append(df.select("_group").distinct().count())
        return original_walk(df, *args)

    monkeypatch.setattr(registration, "_walk", spy_walk)
    chains, positions = range(30), range(80)
    contacts = [
        (f"e{c}-{(n + 1) // 2}", 1000 * c + n // 2) for n in positions for c in chains
    ]
    signups = [(n, None, None, *pair) for n, pair in enumerate(contacts)]
    df = make_df(
        spark, signups, "id bigint, f string, l string, email string, phone bigint"
    )
    statuses = row_by_row.register_signups(signups)
    assert multiset(
        find_unique_conflicts(df, "id", ["email", "phone"], scan_rows=100)
    ) == multiset(
        (player,) for player, status in statuses.items() if status == "duplicate"
    )
    assert group_counts == [len(chains)]


def test_rejected_offers_are_quarantined(spark, make_source, target):
    source = make_source(
        stadiums=[(1, None, "photo", 14), (2, None, "photo", 300)],
        match_offer=[(1, 1, hours(1)), (2, 2, hours(1)), (3, 9, hours(1), -1)],
    )
    load.publish_offers(spark, source, target)
    db = Warehouse(spark, target)
    assert rows_of(db.read("published_offers")) == [(1, 1, hours(1), 14)]
    rejected_df = db.read("refused_offers").select("id", "status")
    assert dict(rows_of(rejected_df)) == {2: "bad_places", 3: "unknown_stadium"}


NOTES = Table("notes", (Field("left", catalog.TEXT), Field("right", catalog.TEXT)))
EDGE_CASE_TEXT = st.none() | st.text("\\\"',#Nnr0 \t\n\r\0\x85\ufeff\uffff") | st.text()


@given(
    rows=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=30, max_size=60)
)
@example(rows=[(left, right) for left in TEXTS for right in TEXTS])
@example(rows=[("\ufeff", '"'), ('""', '","'), ("x" * 2_000_000, "\\\\n\\\n")])
def test_arbitrary_text_round_trips_through_delimited_files(
    spark, tmp_path_factory, rows
):
    folder = tmp_path_factory.mktemp("text")
    write_delimited(
        make_df(spark, rows, "left string, right string"), f"{folder}/files"
    )
    loaded_df = load.load_text_files(
        Warehouse(spark, f"{folder}/db"), f"{folder}/files", NOTES
    )
    assert multiset(loaded_df) == multiset(rows)


def test_malformed_records_are_quarantined_with_raw_values(spark, tmp_path, target):
    # The last four lines are intentionally malformed.
    lines = [
        '"3";"20:30:00";"00:29:59";"4.50"',
        r"\N;0;86399;1",
        "x;0;1;1",
        "1;0;1;12.5",
        r"2;\N;1;1",
        "4;0;1;1;extra",
    ]
    (tmp_path / "tariffs.txt").write_text("\n".join(lines))
    db = Warehouse(spark, target)
    loaded_df = load.load_text_files(
        db, str(tmp_path / "tariffs.txt"), catalog.TARIFFS, ";"
    )
    assert multiset(loaded_df) == multiset(
        [(3, 73_800, 1_799, Decimal("4.5")), (None, 0, 86_399, Decimal(1))]
    )
    assert collect_violations(
        db.read("tariffs_rejected"), "raw.stadium_id"
    ) >= multiset(
        [
            ("x", "stadium_id", "type"),
            ("1", "price", "type"),
            ("2", "tarif_starts", "required"),
            ("4", "*", "layout"),
        ]
    )


def test_dates_load_with_dashes_or_dots(spark, tmp_path, target):
    (tmp_path / "days.txt").write_text("2018-08-01\n2018.08.04\n2018.02.30\n")
    days_table = Table("days", (Field("day", catalog.DATE),))
    loaded_df = load.load_text_files(
        Warehouse(spark, target), str(tmp_path / "days.txt"), days_table
    )
    assert multiset(loaded_df) == multiset([(date(2018, 8, 1),), (date(2018, 8, 4),)])


def test_defaults_apply_only_to_omitted_columns(spark, target):
    df = make_df(spark, [(1, None)], "id bigint, created_at timestamp_ntz")
    now = datetime(2024, 3, 10, 2, 30)
    stored_df = load.insert_rows(Warehouse(spark, target), df, catalog.MEDIA, now)
    assert rows_of(stored_df) == [(1, *[None] * 8, now)]


def test_strict_mode_fails_before_anything_is_written(spark, make_source, tmp_path):
    source = make_source(media=[(1, 1, 1, None, "", None), (2, 1, 1, None, None, None)])
    with pytest.raises(RuleViolationError, match="filename,body"):
        require_name_or_description(spark, source, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()
