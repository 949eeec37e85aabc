"""Example-based tests for the reports, their views and their options."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from kickabout.errors import RuleViolationError
from kickabout.functions.routines import register_free_places
from kickabout.plans.booking import capacity, offers, reports
from kickabout.plans.players.profiles import calendar_presence
from kickabout.plans.quality.checks import check_foreign_keys
from kickabout.plans.shop import customers, products
from kickabout.plans.social import friends
from kickabout.plans.venues import pricing
from kickabout.sources.views import define_table_views
from kickabout.sources.warehouse import Warehouse
from tests.support.tables import multiset, hours, rows_of


def test_schedule_prices_by_minute_and_across_midnight_unlike_legacy_rule(
    spark, make_source
):
    low = Decimal("2.10")
    middle = Decimal("3.20")
    high = Decimal("4.30")
    start_times = [(18, 30), (20, 30), (0, 15), (9, 0)]
    source = make_source(
        stadiums=[(1, "Main St", "photo", 10)],
        tariffs=[
            (1, 45_000, 66_599, low),
            (1, 66_600, 73_799, middle),
            (1, 73_800, 1_799, high),
        ],
        match_offer=[
            (n, 1, datetime(2024, 6, 17, *time), n)
            for n, time in enumerate(start_times)
        ],
    )
    assert rows_of(reports.priced_schedule(spark, source).orderBy("places_left")) == [
        ("Main St", "17 June, 18:30", middle, 0),
        ("Main St", "17 June, 20:30", high, 1),
        ("Main St", "17 June, 00:15", high, 2),
        ("Main St", "17 June, 09:00", None, 3),
    ]
    legacy = sorted(rows_of(pricing.schedule_price_legacy(spark, source)))
    assert [row[2] for row in legacy] == [low, middle, None, None]


def test_strict_price_lookup_fails_on_overlapping_bands(spark, make_source):
    band = (1, 0, 86_399, Decimal(1))
    offer = (1, 1, hours(1))
    valid_source = make_source(tariffs=[band], match_offer=[offer])
    assert pricing.single_price_lookup(spark, valid_source, strict=True).count() == 1
    with pytest.raises(RuleViolationError, match="offer 1"):
        overlapping_source = make_source(tariffs=[band, band], match_offer=[offer])
        pricing.single_price_lookup(spark, overlapping_source, strict=True)


@pytest.mark.parametrize(
    ("job", "view", "columns"),
    [
        (reports.priced_schedule, "schedule", ["*"]),
        (reports.upcoming_rosters, "squads", ["*"]),
        (calendar_presence, "overview", ["day", "day_matched"]),
        (products.product_catalog_view, "prod", ["product_name", "catalog_name"]),
    ],
)
def test_report_replaces_existing_view(
    spark, empty_folder, odd_folder, job, view, columns
):
    job(spark, empty_folder)
    expected = multiset(job(spark, odd_folder).select(*columns))
    assert multiset(spark.sql(f"SELECT * FROM {view}")) == expected


def test_published_reports_match_standalone_jobs(spark, odd_folder, target):
    reports.publish_booking_reports(spark, odd_folder, target)
    published = Warehouse(spark, target)
    for name, job in {
        "schedule": reports.priced_schedule,
        "squads": reports.upcoming_rosters,
        "homelands": reports.players_by_homeland,
        "participation": reports.participation_frequency,
        "co_participants": reports.co_participants,
    }.items():
        assert multiset(published.read(name)) == multiset(job(spark, odd_folder))


def test_legacy_ranking_counts_inviter_messages_to_other_users(spark, make_source):
    sender_recipient_pairs = [(2, 1), (2, 1), (3, 1), (3, 4), (3, 4), (3, 4)]
    source = make_source(
        friend_requests=[(1, 2, "approved"), (3, 1, "approved")],
        messages=[(n, *pair) for n, pair in enumerate(sender_recipient_pairs)],
    )
    assert rows_of(friends.top_correspondent(spark, source)) == [(2, 2)]
    assert rows_of(friends.top_correspondent(spark, source, user=3)) == [(1, 1)]
    assert multiset(friends.top_correspondent_legacy(spark, source)) == multiset(
        [(3, 4, 1), (2, 2, 2)]
    )


def test_capacity_refresh_overwrites_places_only_when_bookings_change(
    spark, make_source
):
    source = make_source(
        stadiums=[(1, None, "photo", 14)],
        match_offer=[(1, 1, hours(1), None), (2, 1, hours(1), 5), (3, 1, hours(1), 5)],
        booking_requests=[(1, "book", 1, 7), (2, "book", 2, 7), (3, "cancel", 3, 7)],
    )
    expected = [(1, True, 13), (2, True, 13), (3, False, 5)]
    assert multiset(capacity.refresh_capacity(spark, source)) == multiset(expected)


def test_offer_key_update_cascades_to_bookings(spark, odd_folder, target):
    offers.cascade_key_update(spark, odd_folder, target)
    assert multiset(reports.upcoming_rosters(spark, target)) == multiset(
        reports.upcoming_rosters(spark, odd_folder)
    )


def test_calendar_once_per_day_returns_each_day_of_given_month(spark, make_source):
    created = [datetime(2020, 2, 29, hour) for hour in (1, 2)]
    source = make_source(
        player_profiles=[(n, *[None] * 5, ts) for n, ts in enumerate(created)]
    )
    days = calendar_presence(spark, source, month=date(2020, 2, 10), once_per_day=True)
    assert multiset(days) == multiset(
        (date(2020, 2, day), int(day == 29)) for day in range(1, 30)
    )


def test_moving_customers_removes_exactly_the_copied_rows(spark, make_source, target):
    source = make_source(shop_users=[(1, "Ann"), (2, "Bo"), (3, None)])
    predicate = col("full_name") == "Ann"
    moved = customers.copy_customers(spark, source, target, where=predicate, move=True)
    assert rows_of(moved) == [(1, "Ann")]
    assert multiset(
        Warehouse(spark, target).read("shop_users").select("id")
    ) == multiset([(2,), (3,)])


def test_unmigrated_rows_preserve_both_timestamp_strings(spark, make_source, target):
    valid, invalid = "1.2.2020 3:04", "31.2.2020 3:04"
    source = make_source(
        shop_users=[(1, None, None, valid, None), (2, None, None, valid, invalid)]
    )
    customers.migrate_text_timestamps(spark, source, target)
    db = Warehouse(spark, target)
    assert rows_of(db.read("shop_users")) == [
        (1, None, None, datetime(2020, 2, 1, 3, 4), None)
    ]
    assert rows_of(db.read("unmigrated_shop_users").select("id", "original.*")) == [
        (2, valid, invalid)
    ]


def test_orphans_are_stored_once_with_all_foreign_key_violations(
    spark, make_source, target
):
    check_foreign_keys(spark, make_source(likes=[(5, 6), (None, None)]), target)
    orphans = Warehouse(spark, target).read("likes_orphans")
    assert rows_of(orphans.select("user_id", "violations.column_name")) == [
        (5, ["user_id", "media_id"])
    ]


def test_free_places_sql_function_matches_capacity_job(spark, odd_folder):
    define_table_views(Warehouse(spark, odd_folder))
    register_free_places(spark)
    expected = capacity.remaining_capacity(spark, odd_folder).select(
        "match_id", "places_left"
    )
    actual = spark.sql("SELECT id, free_places(stadium_id, id) FROM match_offer")
    assert multiset(actual) == multiset(expected)
