"""Hand-computed results covering boundary values and nulls, independent of the jobs' SQL.

The clock is pinned to Saturday, 15 June 2024, 18:00. All people, emails and phones are fictitious.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from kickabout import settings
from kickabout.jobs import batch_jobs
from tests.support.tables import AS_OF, multiset, hours

HOURS_PER_SECOND = 1 / 3600
HOURS_PER_WEEK = 24 * 7


@pytest.fixture
def result(spark, make_source):
    return lambda job, **tables: multiset(
        batch_jobs()[job](spark, make_source(**tables))
    )


def stadium(stadium_id, capacity):
    return stadium_id, None, "photo", capacity


def test_null_free_places_are_stale_once_match_has_a_booking(result):
    offers = [(1, None), (1, None), (1, 9), (1, 10), (None, 3)]
    assert result(
        "stale_free_places",
        stadiums=[stadium(1, 10)],
        match_offer=[
            (n, stadium_id, AS_OF, free_places)
            for n, (stadium_id, free_places) in enumerate(offers)
        ],
        matches_players=[(match, 7) for match in (1, 2, 3, 4)],
    ) == multiset([(1, None, 9), (3, 10, 9)])


def test_blank_and_null_contacts_do_not_link_accounts(result):
    contacts = [("", 1), ("", 2), (" ", None), (" ", None)]
    contacts += [(None, 5), ("a@x.test", 5), ("a@x.test", 6)]
    players = [(n, None, None, *contact) for n, contact in enumerate(contacts)]
    assert result("linked_accounts", players=players) == multiset(
        [(4, 4, 3), (5, 4, 3), (6, 4, 3)]
    )


def test_next_offer_requires_previously_booked_stadium_capacity_and_gap_over_four_hours(
    result,
):
    offers = [(1, 1, -1), (2, 1, 3), (3, None, 4), (4, 1, 5), (6, 1, 240), (5, 1, 240)]
    offers += [(7, 2, -50), (8, 2, 240 + HOURS_PER_SECOND)]
    assert result(
        "next_bookable_offer",
        stadiums=[stadium(1, 2), stadium(2, 2)],
        match_offer=[
            (match, stadium_id, hours(start)) for match, stadium_id, start in offers
        ],
        matches_players=[(1, 7), (4, 8), (4, 8), (7, 9), (3, 10)],
    ) == multiset([(7, 5, 1, hours(240), 2), (8, 5, 1, hours(240), 2)])


def test_matches_clash_within_four_hours_inclusive(result):
    assert result(
        "booking_clash_pairs",
        match_offer=[
            (n, None, hours(start))
            for n, start in enumerate([3, 3, 7, 11 + HOURS_PER_SECOND])
        ],
        matches_players=[(match, 7) for match in (0, 0, 1, 2, 3, 99)] + [(0, 8)],
    ) == multiset([(7, hours(3), hours(3), 1), (7, hours(3), hours(7), 2)])


def test_rolling_participation_window_includes_thirteen_preceding_days(result):
    starts = [
        datetime(2024, 6, 1, 23, 59),
        datetime(2024, 6, 14),
        datetime(2024, 6, 15),
    ]
    assert result(
        "rolling_participation",
        match_offer=[(n, None, start) for n, start in enumerate(starts)],
        matches_players=[(match, 7) for match in (0, 0, 1, 2, 99)],
    ) == multiset(
        (7, date(2024, 6, day), *sums)
        for day, *sums in [(1, 2, 2), (14, 1, 3), (15, 1, 2)]
    )


def test_revenue_uses_lowest_price_with_inclusive_tariff_end(result):
    midnight = datetime(2024, 6, 1)
    starts = [(1, -1), (1, 0), (1, 1), (None, 0)]
    assert result(
        "stadium_monthly_revenue",
        tariffs=[
            (1, 80_000, 0, Decimal(3)),
            (1, 0, 0, Decimal("1.25")),
            (None, 0, 9, Decimal(9)),
        ],
        match_offer=[
            (n, s, midnight + timedelta(seconds=offset))
            for n, (s, offset) in enumerate(starts)
        ],
        matches_players=[(match, 7) for match in (0, 1, 1, 2, 3, 99)],
    ) == multiset(
        [
            (1, date(2024, 5, 1), 1, 1, 0, Decimal(3)),
            (1, date(2024, 6, 1), 2, 3, 1, Decimal("2.50")),
            (None, date(2024, 6, 1), 1, 1, 1, Decimal(0)),
        ]
    )


def test_calendar_zero_fills_leap_day_without_matches(result):
    starts = [
        (1, datetime(2024, 2, 28, 23, 59, 59)),
        (1, datetime(2024, 3, 1)),
        (None, AS_OF),
    ]
    assert result(
        "stadium_daily_calendar",
        stadiums=[stadium(1, 2), stadium(2, 2)],
        match_offer=[(n, *start) for n, start in enumerate(starts)],
        matches_players=[(0, 7), (0, 7), (2, 7)],
    ) == multiset(
        [
            (1, date(2024, 2, 28), 1, 2, 1),
            (1, date(2024, 2, 29), 0, 0, 0),
            (1, date(2024, 3, 1), 1, 0, 1),
        ]
    )


def test_occupancy_excludes_future_matches_and_evening_starts_at_6pm(result):
    starts = [
        (1, 0),
        (1, -HOURS_PER_WEEK),
        (1, -HOURS_PER_SECOND),
        (1, HOURS_PER_SECOND),
        (2, 0),
        (None, 0),
    ]
    assert result(
        "occupancy_by_weekday_and_day_part",
        stadiums=[stadium(1, 2), stadium(2, 0)],
        match_offer=[
            (n, stadium_id, hours(start))
            for n, (stadium_id, start) in enumerate(starts)
        ],
        matches_players=[(match, 7) for match in (0, 0, 2, 2, 2, 3, 4, 5)],
    ) == multiset([(5, "evening", 2, 2, 4, 1, 0.5), (5, "day", 1, 3, 2, 1, 1.5)])


def test_zeros_sort_last_and_nulls_first(result):
    offers = [
        (n, None, AS_OF, free_places)
        for n, free_places in enumerate([0, 1, None, -1, 0, 1])
    ]
    assert result("sort_zeros_last", match_offer=offers) == multiset(
        [(2, None, 1), (3, -1, 2), (1, 1, 3), (5, 1, 4), (0, 0, 5), (4, 0, 6)]
    )


def test_restrict_delete_blocks_only_existing_parents_with_restricting_children(result):
    assert result(
        "restrict_delete",
        players=[(1,), (2,)],
        player_profiles=[(1,), (9,)],
        stadiums=[stadium(1, 2), stadium(2, 2)],
        tariffs=[(stadium_id, 0, 1, Decimal(1)) for stadium_id in (1, 1, None)],
        match_offer=[(1, 1, AS_OF), (2, None, AS_OF)],
        matches_players=[(1, 2)],
        media=[(1, 1, 2), (2, 1, 9)],
    ) == multiset([("players", 1, 1), ("stadiums", 1, 3), ("match_offer", 2, 1)])


def test_buyers_with_orders_returns_one_row_per_buyer(result):
    assert result(
        "buyers_with_orders",
        customer=[(1, "Ann"), (2, None), (3, "Cy")],
        orders=list(enumerate([1, 1, 2, None, 9])),
    ) == multiset([(1, "Ann", None, None, None), (2, None, None, None, None)])


def test_co_participants_use_inclusive_three_week_window(result):
    starts = [
        -3 * HOURS_PER_WEEK - HOURS_PER_SECOND,
        -3 * HOURS_PER_WEEK,
        0,
        HOURS_PER_SECOND,
        -1,
    ]
    bookings = [(match, player) for match in range(4) for player in (17, 5)]
    assert result(
        "co_participants",
        match_offer=[(n, None, hours(start)) for n, start in enumerate(starts)],
        matches_players=[*bookings, (1, 17), (2, 4), (2, 4), (4, 6), (99, 17)],
    ) == multiset([(17, 3, 1), (4, 2, 2), (5, 2, 3)])


def test_participation_uses_inclusive_two_week_window_and_ties_share_rank(result):
    starts = [
        -2 * HOURS_PER_WEEK - HOURS_PER_SECOND,
        -2 * HOURS_PER_WEEK,
        0,
        HOURS_PER_SECOND,
    ]
    assert result(
        "participation_frequency",
        players=[(1, None, "Lee"), (2, None, "Lee")],
        match_offer=[(n, None, hours(start)) for n, start in enumerate(starts)],
        matches_players=[*((match, 1) for match in range(4)), (1, 2), (2, 9), (2, 9)],
    ) == multiset([(1, "Lee", 2, 1), (9, None, 2, 1), (2, "Lee", 1, 3)])


def test_homelands_are_grouped_by_exact_value(result):
    profiles = list(enumerate(["Peru", "Peru", None, None, "peru", ""]))
    assert result("players_by_homeland", player_profiles=profiles) == multiset(
        [("Peru", 2, 1), (None, 2, 1), ("peru", 1, 3), ("", 1, 3)]
    )


PEOPLE = [
    (date(2014, 6, 16), "f"),
    (date(2014, 6, 15), "m"),
    (date(2006, 6, 15), "F"),
    (None,),
]
LIKES = {
    "player_profiles": [(n, None, None, *person) for n, person in enumerate(PEOPLE)],
    "media": [(n, 1, 1, owner) for n, owner in enumerate([0, 1, 2, 3, None])],
    "likes": [(0, 0), (0, 0), (None, 0), (1, 1), (2, 2), (3, 3), (9, 4), (0, None)],
}


def test_children_media_excludes_owner_on_tenth_birthday(result):
    assert result("likes_on_children_media", **LIKES) == multiset([(3,)])


def test_likes_by_gender_is_case_sensitive(result):
    assert result("likes_by_gender", **LIKES) == multiset([(3, 1)])


def test_each_like_is_counted_in_exactly_one_age_and_gender_group(result):
    assert result("likes_by_owner_age_and_liker_gender", **LIKES) == multiset(
        [
            ("under_10", "f", 2, 1),
            ("under_10", "other", 1, 0),
            ("under_18", "m", 1, 1),
            ("adult", "other", 1, 1),
            ("unknown", "other", 2, 2),
            ("unknown", "f", 1, 1),
        ]
    )


def test_cohorts_start_on_monday_and_include_empty_weeks(result):
    starts = [
        datetime(2024, 6, 2, 23, 59, 59),
        datetime(2024, 6, 10),
        hours(HOURS_PER_SECOND),
    ]
    assert result(
        "player_retention_cohorts",
        match_offer=[(n, None, start) for n, start in enumerate(starts)],
        matches_players=[(0, 1), (0, 1), (0, 2), (1, 2), (1, 3), (2, 1), (99, 4)],
    ) == multiset(
        [
            *(
                (date(2024, 5, 27), n, 2, active, active / 2)
                for n, active in enumerate([2, 0, 1])
            ),
            (date(2024, 6, 10), 0, 1, 1, 1.0),
        ]
    )


def test_unicode_grouping_is_case_insensitive_but_accent_sensitive(result):
    players = [
        (1, "ЯНА", None, "A@x.test"),
        (2, "Яна", "", "a@X.test"),
        (3, "Éa"),
        (4, "Ea"),
    ]
    assert result("names_and_emails_ignoring_case", players=players) == multiset(
        [
            ("firstname", 1, "яна", 2, 1, 2, False),
            ("firstname", 2, "éa", 1, 3, 1, False),
            ("firstname", 3, "ea", 1, 4, 1, False),
            ("lastname", 1, "", 1, 2, 1, False),
            ("lastname", 2, None, 3, 1, 0, False),
            ("email", 1, "a@x.test", 2, 1, 2, True),
            ("email", 2, None, 2, 3, 0, False),
        ]
    )


def test_activity_mart_splits_past_and_future_matches_and_fills_zeros(result):
    assert result(
        "player_activity_mart",
        players=[(1,), (2,)],
        player_profiles=[(1, "Peru")],
        tariffs=[(5, 0, 86_399, Decimal(2)), (5, 64_800, 64_800, Decimal("1.5"))],
        match_offer=[
            (1, 5, AS_OF),
            (2, 4, hours(-9)),
            (3, None, hours(-9)),
            (4, 5, hours(HOURS_PER_SECOND)),
        ],
        matches_players=[(match, 1) for match in (1, 2, 3, 3, 4, 99)],
        friend_requests=[
            (*pair, "approved") for pair in [(1, 9), (9, 1), (1, 1), (1, None)]
        ],
        messages=[(1, 1, 2), (2, None, 1)],
        media=[(1, 1, 1, 1)],
        likes=[(None, 1), (None, 1), (1, None)],
    ) == multiset(
        [
            (1, "Peru", 4, 1, AS_OF, 4, 1.5, 1, 1, 2),
            (2, None, 0, 0, None, None, 0, 0, 0, 0),
        ]
    )


def test_purge_future_messages_uses_system_time_when_clock_is_not_pinned(
    result, monkeypatch
):
    monkeypatch.setattr(settings, "_pinned_time", None)
    past, future = (
        datetime.now().replace(microsecond=0) + timedelta(days) for days in (-2, 2)
    )
    messages = [(1, 1, 2, past), (2, 1, 2, future)]
    assert result("purge_future_messages", messages=messages) == multiset(messages[:1])
