"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from kickabout.plans.venues import usage
from tests.support.tables import hours, query, rows_of


@pytest.fixture(params=["medium", "odd", "empty", "busy"])
def folder(request, make_source):
    if request.param != "busy":
        return request.getfixturevalue(f"{request.param}_folder")
    return make_source(
        match_offer=[(match, 1, hours(24 * 20 * match)) for match in range(4)],
        matches_players=[(n % 4, n // 2) for n in range(120_000)],
        booking_requests=[
            (n, "book", 0, n, hours(-(n * n % 9973) / 60)) for n in range(60_000)
        ],
    )


def test_approx_distinct_players_is_within_tolerance(spark, folder):
    _, exact = query(
        folder,
        """
        SELECT stadium_id, date_trunc('month', start_time)::DATE AS month,
            count(*), count(DISTINCT player_id)
        FROM matches_players JOIN match_offer ON id = match_id WHERE stadium_id IS NOT NULL
        GROUP BY GROUPING SETS ((stadium_id, month), (stadium_id))
        """,
    )
    estimates = {
        row[:3]: row[3] for row in rows_of(usage.approx_distinct_players(spark, folder))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_lead_time_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    _, exact = query(
        folder,
        """
        SELECT stadium_id, list_sort(list(trunc(epoch(start_time - requested_at))::BIGINT))
        FROM (SELECT DISTINCT * FROM booking_requests) JOIN match_offer ON id = match_id
        WHERE op = 'book' AND requested_at IS NOT NULL GROUP BY stadium_id
        """,
    )
    result = usage.approx_booking_lead_quantiles(spark, folder)
    estimates = {row[0]: row[1:] for row in rows_of(result)}
    assert estimates.keys() == dict(exact).keys()
    for stadium, lead_times in exact:
        request_count, *quantiles = estimates[stadium]
        assert request_count == len(lead_times)
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(lead_times)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_right(lead_times, quantile)
                >= (probability - 0.01) * request_count - 1
            )
            assert (
                bisect_left(lead_times, quantile)
                <= (probability + 0.01) * request_count + 1
            )
