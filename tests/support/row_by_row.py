"""Sequential, pure-Python reference implementations of the order-dependent rules."""

from collections import Counter, defaultdict
from datetime import timedelta
from typing import NamedTuple

from tests.support.tables import Tables


class RequestResult(NamedTuple):
    seq: int
    match: int
    player: int
    outcome: str
    taken: int


def replay(
    tables: Tables, *, clashes: bool = True, capacity: bool = True
) -> tuple[list[RequestResult], Counter]:
    """Return the result of each booking or cancellation request, and the final bookings."""
    stadium_capacities = {row[0]: row[3] for row in tables["stadiums"]}
    start_times = {row[0]: row[2] for row in tables["match_offer"]}
    match_capacities = {
        row[0]: stadium_capacities.get(row[1]) for row in tables["match_offer"]
    }
    bookings = defaultdict(Counter)
    occupancy = Counter()
    for match, player in tables["matches_players"]:
        bookings[player][match] += 1
        occupancy[match] += 1

    results = []
    for seq, op, match, player in sorted(
        {row[:4] for row in tables["booking_requests"]}
    ):
        if op not in ("book", "cancel"):
            continue
        booked_times = (
            start_times[other] for other in bookings[player] if other in start_times
        )
        if match not in start_times:
            outcome = "unknown_match"
        elif op == "cancel":
            outcome = "cancelled" if match in bookings[player] else "not_held"
            occupancy[match] -= bookings[player].pop(match, 0)
        elif clashes and any(
            abs(time - start_times[match]) <= timedelta(hours=4)
            for time in booked_times
        ):
            outcome = "clash"
        elif (
            capacity
            and match_capacities[match] is not None
            and occupancy[match] >= match_capacities[match]
        ):
            outcome = "full"
        else:
            outcome = "accepted"
            bookings[player][match] += 1
            occupancy[match] += 1
        results.append(RequestResult(seq, match, player, outcome, occupancy[match]))
    final_bookings = Counter(
        {
            (m, p): count
            for p, matches in bookings.items()
            for m, count in matches.items()
        }
    )
    return results, final_bookings


def filter_booking_decisions(results: list[RequestResult]) -> list[RequestResult]:
    return [
        result for result in results if result.outcome in ("accepted", "clash", "full")
    ]


def register_signups(signups: list[tuple]) -> dict[int, str]:
    """Return each sign-up's status."""
    phones, emails, statuses = set(), set(), {}
    for player, first_name, last_name, email, phone in sorted(
        signups, key=lambda row: row[0]
    ):
        too_long = (
            len(first_name or "") > 50
            or len(last_name or "") > 50
            or len(email or "") > 120
        )
        if phone is None or phone < 0 or too_long:
            statuses[player] = "invalid"
        elif phone in phones or (email is not None and email in emails):
            statuses[player] = "duplicate"
        else:
            statuses[player] = "accepted"
            phones.add(phone)
            emails.add(email)
    return statuses
