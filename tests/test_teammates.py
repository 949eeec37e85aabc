"""Check shared-match counts against a brute-force reference, with and without oversized matches."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, floor

from kickabout.operators import skew, teammates
from kickabout.operators.teammates import (
    shared_matches,
    find_similar_players,
    find_top_partners,
)
from kickabout.plans.players.partners import playing_communities
from kickabout.sources.warehouse import Warehouse
from tests.support.plans import count_shuffled_rows
from tests.support.tables import multiset, make_df, hours, read_tables, rows_of

BOOKING_SCHEMA = "match_id bigint, player_id bigint"


def random_bookings(seed):
    rng = random.Random(seed)
    sizes = [*rng.choices(range(1, 8), k=40), 25, 30, 40, 60, 90]
    return [
        (m, p) for m, size in enumerate(sizes) for p in rng.choices(range(50), k=size)
    ]


def reference_pair_counts(bookings):
    rosters = defaultdict(set)
    for match, player in bookings:
        rosters[match].add(player)
    return Counter(
        pair for roster in rosters.values() for pair in combinations(sorted(roster), 2)
    )


@pytest.mark.parametrize(
    ("crowd", "at_least"), [(100, 3), (20, 3), (4, 4), (1, 2), (20, 1)]
)
def test_shared_matches_are_exact_for_any_roster_size_threshold(spark, crowd, at_least):
    bookings = random_bookings(crowd)
    expected = [
        (*pair, n)
        for pair, n in reference_pair_counts(bookings).items()
        if n >= at_least
    ]
    actual_df = shared_matches(
        make_df(spark, bookings, BOOKING_SCHEMA), at_least, crowd=crowd
    )
    assert multiset(actual_df) == multiset(expected)


@pytest.mark.parametrize(("crowd", "k"), [(100, 3), (70, 2), (35, 3), (20, 1), (4, 4)])
def test_top_partners_are_exact_for_any_roster_size_threshold(spark, crowd, k):
    bookings = random_bookings(crowd)
    partners = defaultdict(list)
    for (a, b), shared_count in reference_pair_counts(bookings).items():
        partners[a].append((-shared_count, b))
        partners[b].append((-shared_count, a))
    expected = [
        (player, partner, -score, rank)
        for player, scored_partners in partners.items()
        for rank, (score, partner) in enumerate(sorted(scored_partners)[:k], start=1)
    ]
    assert multiset(
        find_top_partners(make_df(spark, bookings, BOOKING_SCHEMA), k, crowd=crowd)
    ) == multiset(expected)


@pytest.mark.parametrize(("crowd", "threshold"), [(20, 0.4), (4, 0.5)])
def test_similar_players_are_exact_with_oversized_matches(spark, crowd, threshold):
    bookings = random_bookings(crowd)
    match_counts = Counter(player for _, player in set(bookings))
    expected = [
        (a, b, similarity)
        for (a, b), n in reference_pair_counts(bookings).items()
        if n >= 2
        and (similarity := n / (match_counts[a] + match_counts[b] - n)) >= threshold
    ]
    actual_df = find_similar_players(
        make_df(spark, bookings, BOOKING_SCHEMA), 2, threshold, crowd=crowd
    )
    assert expected and multiset(
        actual_df.select("player_a", "player_b", "similarity")
    ) == multiset(expected)


def test_two_oversized_matches_avoid_pair_explosion(spark):
    num_players = 100_000
    bookings_df = spark.range(2 * num_players).select(
        (col("id") % 2).alias("match_id"), floor(col("id") / 2).alias("player_id")
    )
    assert shared_matches(bookings_df, 3).isEmpty()
    top_partner_counts_df = (
        find_top_partners(bookings_df, 1)
        .groupBy("partner_id", "shared_matches")
        .count()
    )
    assert multiset(top_partner_counts_df) == multiset(
        [(0, 2, num_players - 1), (1, 2, 1)]
    )


def test_many_oversized_matches_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(0)
    candidate_counts = []
    original_join = teammates._meet
    bookings = [
        (match, p) for match in range(40) for p in rng.sample(range(20_000), 3000)
    ]

    def spy_join(*args):
        candidate_counts.append(
            original_join(*args).filter("one.player_id < other.player_id").count()
        )
        return original_join(*args)

    monkeypatch.setattr(teammates, "_meet", spy_join)
    assert not find_similar_players(
        make_df(spark, bookings, BOOKING_SCHEMA), 4, 0.5
    ).isEmpty()
    assert sum(candidate_counts) < 0.02 * 40 * 3000 * 2999 / 2


def test_shared_matches_does_not_shuffle_individual_pairs(spark):
    bookings = [(player // 40, player) for player in range(2000)]
    pairs_df = shared_matches(make_df(spark, bookings, BOOKING_SCHEMA), 1)
    assert 0 < count_shuffled_rows(pairs_df) <= len(bookings)
    assert pairs_df.count() == len(reference_pair_counts(bookings))


def test_shared_matches_are_exact_with_skewed_player_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 120, raising=False)
    bookings = [*random_bookings(0), *((match, -1) for match in range(45))]
    expected = [
        (*pair, n) for pair, n in reference_pair_counts(bookings).items() if n >= 2
    ]
    assert multiset(
        shared_matches(make_df(spark, bookings, BOOKING_SCHEMA), 2)
    ) == multiset(expected)


def test_planted_communities_are_detected_despite_guests_and_hub_account(
    spark, make_source, target
):
    rng = random.Random(3)
    communities = [range(first_id, first_id + 12) for first_id in range(100, 1300, 100)]
    offers, bookings = [], []
    for match in range(240):
        home_stadium = match % len(communities)
        guest = rng.choice(rng.choice(communities))
        offers.append((match, home_stadium, hours(-match)))
        bookings += [
            (match, player)
            for player in (*rng.sample(communities[home_stadium], 8), guest, 17)
        ]
    source = make_source(match_offer=offers, matches_players=bookings)

    actual = rows_of(playing_communities(spark, source, target))
    ((num_communities, num_players, num_iterations),) = rows_of(
        Warehouse(spark, target).read("community_summary")
    )
    assert (num_communities, num_players) == (13, 145) and num_iterations > 1
    assert [row[:3] for row in actual if row[0] == 17] == [(17, 17, 1)]
    actual = [row for row in actual if row[0] != 17]
    assert multiset(row[:4] for row in actual) == multiset(
        (player, members[0], 12, home_stadium)
        for home_stadium, members in enumerate(communities)
        for player in members
    )
    assert all(0.7 < row[4] <= 1 for row in actual)


def test_empty_bookings_produce_no_communities(spark, empty_folder):
    assert playing_communities(spark, empty_folder).isEmpty()


def test_communities_predict_future_teammates(spark, medium_folder, make_source):
    tables = read_tables(medium_folder)
    train_match_ids = {
        row[0] for row in tables["match_offer"] if row[2] < hours(-24 * 28)
    }
    train_bookings = [
        row for row in tables["matches_players"] if row[0] in train_match_ids
    ]
    source = make_source(
        match_offer=tables["match_offer"], matches_players=train_bookings
    )
    labels = {row[0]: row[1] for row in rows_of(playing_communities(spark, source))}

    holdout_pairs = reference_pair_counts(
        row for row in tables["matches_players"] if row[0] not in train_match_ids
    )
    intra_community_count = sum(
        n
        for (a, b), n in holdout_pairs.items()
        if a in labels and labels[a] == labels.get(b)
    )
    random_baseline = sum(
        (size / len(labels)) ** 2 for size in Counter(labels.values()).values()
    )
    assert random_baseline < 0.05
    assert intra_community_count / holdout_pairs.total() > 0.5
