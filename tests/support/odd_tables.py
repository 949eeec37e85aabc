"""Small random tables covering the edge cases that the declared schemas allow.

All names, addresses, emails and phone numbers are synthetic, and the malformed strings are
intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.tables import AS_OF, Tables

TEXTS = [
    *(None, "", " ", "NULL", r"\N", "a", "A", "ab", " Mixed.JPG ", "Юля", "ｚ", "🥅"),
    *('say "hi", ok', "back\\slash\\", "\\n", "two\nlines\r\n", "tab\t", "\u2028"),
    *("é" * 50, "🥅" * 50, "x" * 51, "y" * 255, "y" * 256),
]
HOMELANDS = [
    None,
    "",
    "Téramond",
    "TERAMOND",
    "te\u0301ramond",
    "teramond ",
    "Зарв",
    "ЗАРВ",
]
TIME_TEXTS = [
    *(
        None,
        "",
        "07.03.2021 9:45",
        "7.3.2021 12:05",
        "29.02.2020 01:00",
        "10.10.1582 2:30",
    ),
    *(
        "29.02.2021 1:00",
        "1.1.2020 0:10",
        "1.1.2020 13:10",
        "1.1.0999 1:10",
        "1.1.2020 1:60",
    ),
    *(
        " 1.1.2020 1:10",
        "1.1.2020 1:10\n",
        "1.1.2020 1:10 pm",
        "2020-01-01 01:10",
        "١.1.2020 1:10",
    ),
]
BIRTHDAYS = [
    *(None, date(1900, 1, 1), date(2000, 2, 29), date(2025, 6, 14), date(2025, 6, 15)),
    *(date(year, 6, day) for year in (2006, 2014) for day in (14, 15, 16)),
]
BAND_BOUNDARIES = [
    -5,
    0,
    1799,
    1800,
    50_400,
    64_799,
    64_800,
    64_801,
    66_600,
    79_200,
    86_399,
    90_000,
]


def make_edge_case_tables(seed: int) -> Tables:
    """Return tables with nulls, duplicates, orphaned and huge ids, key skew and boundary times."""
    rng = random.Random(seed)
    pick = rng.choice
    users = [-3, 0, *range(1, 140), 2**40 + 1]
    venues = [-1, 1, 2, 3, 4, 5, 2**33]
    matches = [-7, *range(1, 160), 2**41]
    media_ids = range(1, 40)

    def pick_skewed(values, hot_value):
        return hot_value if rng.random() < 1 / 3 else pick(values)

    def pick_user():
        return pick_skewed([*users[:40], None, 999], 1)

    def pick_boundary_time():
        days = pick([-60, -49, -42, -35, -28, -21, -14, -3, 0, 0, 1, 1, 2, 10, 31])
        jitter = pick([0, 0, 0, 1, -1, 0.000001, -0.000001, 1800])
        return AS_OF + timedelta(
            days=days, hours=pick([0, 0, -18, -4, 2, 4, 8]), seconds=jitter
        )

    def pick_timestamp():
        return pick(
            [
                None,
                pick_boundary_time(),
                pick_boundary_time(),
                datetime(2018, 8, pick([1, 9, 31]), 23, 59, 59),
            ]
        )

    def make_request(seq):
        op = pick(["book"] * 6 + ["cancel"] * 3 + ["Book"])
        return (
            seq,
            op,
            pick_skewed([*matches[:60], 777], 2),
            pick_skewed([*users[:25], 999], 23),
            pick_timestamp(),
        )

    offers = [
        (
            match,
            pick_skewed([*venues, None, 99], 1),
            pick_boundary_time(),
            pick([None, None, 0, 3, 255, 256, -1]),
        )
        for match in matches
    ]
    offers[1] = (1, 1, AS_OF - timedelta(days=3), None)
    requests = [make_request(seq) for seq in rng.sample(range(-(2**21), 2**23), 500)]
    return {
        "players": [
            (
                player,
                pick_skewed(TEXTS, "Ann"),
                pick_skewed(TEXTS, "Lee"),
                pick_skewed(
                    [None, "", "e" * 121, *(f"p{n}@example.test" for n in range(60))],
                    None,
                ),
                pick_skewed([None, -1, *range(70)], 5),
            )
            for player in users
        ],
        "player_profiles": [
            (
                player,
                pick([*HOMELANDS, "x" * 51]),
                pick(TEXTS),
                pick(BIRTHDAYS),
                pick(["f", "m", "F", "", None]),
                pick([0, 1, None]),
                pick_timestamp(),
            )
            for player in rng.sample([*users, 999], 120)
        ],
        "stadiums": [
            (venue, pick(TEXTS), pick_skewed(TEXTS, "photo"), capacity)
            for venue, capacity in zip(venues, [-2, 9, 5, 0, 300, 12, 7])
        ],
        "tariffs": [
            (
                pick_skewed([1, 2, 3, 4, None, 99], 1),
                pick(BAND_BOUNDARIES),
                pick(BAND_BOUNDARIES),
                Decimal(pick(["0.00", "2.50", "9.99"])),
            )
            for _ in range(16)
        ],
        "match_offer": offers,
        "matches_players": [
            (pick_skewed([*matches, 777], 1), pick_skewed([*users, 999], 17))
            for _ in range(700)
        ]
        + [(match, player) for match in range(20, 45) for player in (5, 6, 7)],
        "booking_requests": requests + rng.choices(requests, k=40) + requests[:1] * 100,
        "media": [
            (
                media_id,
                1,
                pick([*matches, 777]),
                pick_user(),
                pick_skewed(TEXTS, None),
                pick_skewed(TEXTS, None),
            )
            + (
                pick([None, 0, 5, 2**31 - 1]),
                pick(TEXTS),
                pick_timestamp(),
                pick_timestamp(),
            )
            for media_id in media_ids
        ],
        "likes": [
            (pick_user(), pick_skewed([*media_ids, None, 555], 1)) for _ in range(200)
        ],
        "friend_requests": [
            (
                pick_user(),
                pick_user(),
                pick(["approved"] * 4 + ["Approved", "approved ", "refused", None]),
            )
            for _ in range(90)
        ],
        "messages": [
            (message, pick_user(), pick_user(), pick_timestamp())
            for message in range(400)
        ],
        "shop_users": [
            (
                customer,
                pick(TEXTS),
                pick(BIRTHDAYS),
                pick(TIME_TEXTS),
                pick_skewed(TIME_TEXTS, None),
            )
            for customer in range(0, 180, 3)
        ],
        "customer": [
            (customer, pick(TEXTS), pick([None, 1]), 1.5, None)
            for customer in range(12)
        ],
        "orders": [(order, pick_skewed([None, 2, 5, 77], 1)) for order in range(20)],
        "part": [
            (part, pick(TEXTS), "b", None, pick([None, 0, 1, 9]), 2.5)
            for part in range(15)
        ],
        "nation": [(0, "Boots", 0), (1, None, 0), (2, "Balls", 0)],
    }
