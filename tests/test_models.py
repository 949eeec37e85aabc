"""Tests for model holdout accuracy, data leakage and determinism."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from kickabout.models import recommendations
from kickabout.models.cancellations import SCORING_START, cancellation_risk
from kickabout.models.habits import player_habit_segments
from kickabout.models.recommendations import stadium_recommendations
from kickabout.models.turnout import match_turnout_forecast
from kickabout.settings import HOLDOUT
from kickabout.sources.warehouse import Warehouse
from tests.support.tables import AS_OF, multiset, hours, query, read_tables, rows_of

SPLIT_TIME = AS_OF - HOLDOUT


@pytest.fixture(params=["medium", "odd", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def shuffle_rows(tables):
    return {
        name: random.Random(0).sample(rows, len(rows)) for name, rows in tables.items()
    }


def test_turnout_forecast_beats_mean_baseline(spark, folder, target):
    tables = read_tables(folder)
    turnout = Counter(match for match, _ in tables["matches_players"])
    forecast = rows_of(match_turnout_forecast(spark, folder, target))
    assert multiset(row[:2] for row in forecast) == multiset(
        (row[0], turnout[row[0]])
        for row in tables["match_offer"]
        if SPLIT_TIME <= row[2] <= AS_OF
    )
    assert all(0 <= predicted < math.inf for _, _, predicted in forecast)
    if len(forecast) >= 500:
        mean = np.mean(
            [turnout[row[0]] for row in tables["match_offer"] if row[2] < SPLIT_TIME]
        )
        _, actual, predicted = np.array(forecast).T
        mae = np.abs(actual - predicted).mean()
        baseline_mae = np.abs(actual - mean).mean()
        assert mae <= 0.8 * baseline_mae
        (metrics,) = rows_of(Warehouse(spark, target).read("turnout_quality"))
        assert metrics == pytest.approx((len(forecast), mae, baseline_mae))


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, folder, target):
    _, expected = query(
        folder,
        f"""
        SELECT DISTINCT seq, EXISTS (
            FROM booking_requests c WHERE c.op = 'cancel' AND c.seq > b.seq
                AND c.match_id = b.match_id AND c.player_id = b.player_id)
        FROM booking_requests b JOIN match_offer ON id = match_id
        WHERE op = 'book' AND requested_at IS NOT NULL AND start_time >= '{SCORING_START}'
        """,
    )
    scores = rows_of(cancellation_risk(spark, folder, target))
    assert multiset(row[:2] for row in scores) == multiset(expected)
    assert all(0 <= risk <= 1 for _, _, risk in scores)
    if len(scores) >= 2000:
        _, cancelled, risk = np.array(scores).T
        n_pos = cancelled.sum()
        ranks = pd.Series(risk).rank().to_numpy()
        auc = (ranks @ cancelled - n_pos * (n_pos + 1) / 2) / (
            n_pos * (len(scores) - n_pos)
        )
        assert auc >= 0.68
        assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.05)
        (metrics,) = rows_of(Warehouse(spark, target).read("cancellation_quality"))
        assert metrics == pytest.approx(
            (len(scores), auc, risk.mean(), cancelled.mean())
        )


def test_recommendations_are_unvisited_complete_and_beat_popularity_baseline(
    spark, folder, target
):
    tables = read_tables(folder)
    stadium_ids = {row[0] for row in tables["stadiums"]}
    offers = {
        row[0]: row
        for row in tables["match_offer"]
        if row[1] in stadium_ids and row[2] <= AS_OF
    }
    train = defaultdict(set)
    holdout = defaultdict(set)
    for match, player in tables["matches_players"]:
        if match in offers:
            (train if offers[match][2] < SPLIT_TIME else holdout)[player].add(
                offers[match][1]
            )
    popularity = Counter(stadium for visited in train.values() for stadium in visited)

    recs = defaultdict(list)
    for player, *rec in sorted(rows_of(stadium_recommendations(spark, folder, target))):
        recs[player].append(rec)
    assert recs.keys() <= train.keys()
    evaluated_players = hits = baseline_hits = 0
    for player, visited in train.items():
        unvisited = sorted(
            popularity.keys() - visited, key=lambda s: (-popularity[s], s)
        )
        positions, stadiums, scores = (
            [rec[n] for rec in recs[player]] for n in range(3)
        )
        assert positions == [1, 2, 3][: len(unvisited)]
        assert len(set(stadiums) & set(unvisited)) == len(positions)
        assert scores == sorted(scores, reverse=True)
        newly_visited = holdout[player] - visited
        evaluated_players += bool(newly_visited)
        hits += bool(newly_visited & set(stadiums))
        baseline_hits += bool(newly_visited & set(unvisited[:3]))
    metrics = Warehouse(spark, target).read("recommendation_quality")
    assert rows_of(metrics) == [(evaluated_players, hits, baseline_hits)]
    assert evaluated_players < 300 or hits >= 3 * baseline_hits


def test_segment_clusters_are_compact_and_converged(spark, folder, target):
    _, expected = query(
        folder,
        """
        SELECT player_id, avg((part = 0)::INT), avg((part = 1)::INT), avg((part = 2)::INT),
            avg((part = 3)::INT), avg((isodow(start_time) > 5)::INT)
        FROM (SELECT *, hour(start_time) // 6 AS part FROM match_offer)
        JOIN matches_players ON match_id = id GROUP BY player_id ORDER BY player_id
        """,
    )
    players = np.array(
        sorted(rows_of(player_habit_segments(spark, folder, target)))
    ).reshape(-1, 7)
    assert players[:, :6] == pytest.approx(np.array(expected).reshape(-1, 6))
    if not expected:
        return
    shares = players[:, 1:6]
    labels, assignments, sizes = np.unique(
        players[:, 6], return_inverse=True, return_counts=True
    )
    centroids = np.array(
        [shares[assignments == n].mean(axis=0) for n in range(len(labels))]
    )
    stored = sorted(rows_of(Warehouse(spark, target).read("habit_centres")))
    assert np.array(stored) == pytest.approx(
        np.column_stack([labels, centroids, sizes])
    )
    assert set(labels) <= set(range(5))

    sq_distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(assignments)), assignments]
    assert np.mean(sq_errors <= sq_distances.min(axis=1) + 1e-12) >= 0.95
    assert (
        len(assignments) < 1000
        or sq_errors.sum() <= ((shares - shares.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("job", [match_turnout_forecast, stadium_recommendations])
def test_predictions_ignore_holdout_bookings_and_row_order(
    spark, small_folder, make_source, job
):
    tables = shuffle_rows(read_tables(small_folder))
    train_ids = {row[0] for row in tables["match_offer"] if row[2] < SPLIT_TIME}
    tables["matches_players"] = [
        row for row in tables["matches_players"] if row[0] in train_ids
    ]
    masked, full = (
        job(spark, source) for source in (make_source(**tables), small_folder)
    )
    assert multiset(masked.drop("actual")) == multiset(full.drop("actual"))


def test_risk_scores_ignore_holdout_cancellations_and_row_order(
    spark, small_folder, make_source
):
    tables = shuffle_rows(read_tables(small_folder))
    holdout_ids = {row[0] for row in tables["match_offer"] if row[2] >= SCORING_START}
    tables["booking_requests"] = [
        row
        for row in tables["booking_requests"]
        if not (row[1] == "cancel" and row[2] in holdout_ids)
    ]
    masked, full = (
        cancellation_risk(spark, s) for s in (make_source(**tables), small_folder)
    )
    assert multiset(masked.drop("cancelled")) == multiset(full.drop("cancelled"))


def test_segments_do_not_depend_on_row_order(spark, small_folder, make_source):
    reordered = make_source(**shuffle_rows(read_tables(small_folder)))
    assert multiset(player_habit_segments(spark, reordered)) == multiset(
        player_habit_segments(spark, small_folder)
    )


def test_models_return_defaults_without_training_data(spark, make_source):
    source = make_source(
        match_offer=[(1, None, hours(-1)), (2, 9, SCORING_START)],
        matches_players=[(1, 7), (1, 8)],
        booking_requests=[(1, "book", 2, 7, hours(0))],
    )
    assert rows_of(match_turnout_forecast(spark, source)) == [(1, 2, 0.0)]
    assert rows_of(cancellation_risk(spark, source)) == [(1, False, 0.5)]
    assert multiset(player_habit_segments(spark, source).select("segment")) == multiset(
        [(0,), (0,)]
    )


def test_turnout_forecast_is_robust_to_single_outlier(spark, make_source):
    weeks = range(200)
    source = make_source(
        match_offer=[(week, 1, hours(-24 * 7 * week)) for week in weeks],
        matches_players=[
            (week, n) for week in weeks for n in range(9000 if week == 50 else 10)
        ],
    )
    predicted = [row[2] for row in rows_of(match_turnout_forecast(spark, source))]
    assert predicted == pytest.approx([10] * 5, abs=0.5)


def test_one_segment_per_pattern_when_fewer_patterns_than_clusters(spark, make_source):
    source = make_source(
        match_offer=[(match, None, hours(6 * match)) for match in range(3)],
        matches_players=[(player % 3, player) for player in range(9)],
    )
    sizes = player_habit_segments(spark, source).groupBy("segment").count()
    assert multiset(sizes) == multiset((segment, 3) for segment in range(3))


def test_third_most_visited_stadium_affects_recommendations(spark, make_source):
    def get_top_recommendation(third_stadium):
        visits = {1: [1, 1, 1, 2, 2, third_stadium], 2: [3, 3, 5], 3: [4, 4, 6]}
        source = make_source(
            stadiums=[(n, None, "photo", 10) for n in range(1, 7)],
            match_offer=[(n, n, hours(-24 * 60)) for n in range(1, 7)],
            matches_players=[
                (match, player) for player in visits for match in visits[player]
            ],
        )
        recs = stadium_recommendations(spark, source, k=1)
        return recs.where("player_id = 1").first()["stadium_id"]

    assert (get_top_recommendation(3), get_top_recommendation(4)) == (5, 6)


def make_visits_source(make_source, visits):
    stadiums = set().union(*visits.values())
    return make_source(
        stadiums=[(n, None, "photo", 10) for n in stadiums],
        match_offer=[(n, n, hours(-24 * 60)) for n in stadiums],
        matches_players=[
            (match, player) for player in visits for match in visits[player]
        ],
    )


def test_recommendations_use_cooccurrence_of_non_favourite_stadiums(spark, make_source):
    visits = {player: [player, player, 1, 2] for player in range(10, 20)}
    source = make_visits_source(make_source, visits | {1: [3, 3, 1], 2: [4, 4, 2]})
    recs = stadium_recommendations(spark, source, k=1).where("player_id < 10")
    assert multiset(recs.select("player_id", "stadium_id")) == multiset(
        [(1, 2), (2, 1)]
    )


@pytest.mark.parametrize("roamer_stadiums", [1, 6, 100])
def test_scores_include_all_pairs_regardless_of_stadium_count_threshold(
    spark, make_source, monkeypatch, roamer_stadiums
):
    rng = random.Random(0)
    visits = {
        n: rng.choices(range(40), k=60 if n < 3 else 1 + n % 5) for n in range(40)
    }
    shares = {
        n: {s: c / len(ids) for s, c in Counter(ids).items()}
        for n, ids in visits.items()
    }
    popularity = Counter(s for visited in shares.values() for s in visited)
    cooccurrence = defaultdict(Counter)
    for player_shares in shares.values():
        for stadium, neighbour in permutations(player_shares, 2):
            cooccurrence[stadium][neighbour] += math.ceil(
                player_shares[neighbour] * 1_000_000
            )
    expected = []
    for player, player_shares in shares.items():
        scores, weighted = defaultdict(float), [
            (cooccurrence[s], share) for s, share in player_shares.items()
        ]
        for counts, weight in [
            *weighted,
            (popularity, recommendations.POPULARITY_WEIGHT),
        ]:
            for candidate in counts.keys() - player_shares.keys():
                scores[candidate] = max(
                    scores[candidate], weight / counts.total() * counts[candidate]
                )
        top_k = sorted(scores, key=lambda s: (-scores[s], s))[:3]
        expected += [
            (player, position, s, scores[s]) for position, s in enumerate(top_k, 1)
        ]

    monkeypatch.setattr(recommendations, "ROAMER_STADIUMS", roamer_stadiums)
    assert multiset(
        stadium_recommendations(spark, make_visits_source(make_source, visits))
    ) == multiset(expected)


def test_forecast_does_not_clip_largest_turnouts(spark, make_source):
    offers = [(n, 2 if n % 150 == 0 else 1, hours(-n)) for n in range(4000)]
    source = make_source(
        stadiums=[(1, None, "photo", 4), (2, None, "photo", 40)],
        match_offer=offers,
        matches_players=[
            (n, p) for n, stadium, _ in offers for p in range(3 if stadium == 1 else 30)
        ],
    )
    predicted = [
        row[2] for row in rows_of(match_turnout_forecast(spark, source)) if row[1] == 30
    ]
    assert predicted == pytest.approx([30] * 5, rel=0.2)
