"""Test graph algorithms on worst-case topologies."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from kickabout.operators import graph
from kickabout.operators.graph import (
    connected_components,
    hop_distances,
    page_rank,
    propagate_labels,
)
from kickabout.plans.social.messages import message_influence_rank
from tests.support.tables import multiset, make_df, read_tables, rows_of

EDGE_SCHEMA = "a bigint, b bigint"


def make_chain_edges(first, last):
    return [(node, node + 1) for node in range(first, last)]


def reference_page_rank(messages):
    edges = [(a, b) for _, a, b, *_ in messages if None not in (a, b) and a != b]
    index = {
        user: n for n, user in enumerate({user for edge in edges for user in edge})
    }
    weights = np.zeros((len(index), len(index)))
    for sender, recipient in edges:
        weights[index[recipient], index[sender]] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(zip(index, np.linalg.solve(coefficients, np.full(len(index), 0.15))))


@pytest.mark.parametrize("finish_edges", [20_000, 0])
def test_connected_components_on_long_chain_star_and_pair(spark, finish_edges):
    edges = [
        *make_chain_edges(0, 1500),
        *((9000, leaf) for leaf in range(2000, 2500)),
        (-1, 2**40),
    ]
    expected = [
        *((node, 0, 1501) for node in range(1501)),
        *((node, 2000, 501) for node in (9000, *range(2000, 2500))),
        *((node, -1, 2) for node in (-1, 2**40)),
    ]
    assert multiset(
        connected_components(make_df(spark, edges, EDGE_SCHEMA), finish_edges)
    ) == multiset(expected)


@pytest.mark.parametrize(("nodes", "finish_edges"), [(2001, 20_000), (29, 0)])
def test_hop_distances_use_shortest_path_in_cycle(spark, nodes, finish_edges):
    edges = [*make_chain_edges(0, nodes - 1), (nodes - 1, 0), (-5, -6)]
    distances = hop_distances(make_df(spark, edges, EDGE_SCHEMA), 0, finish_edges)
    assert multiset(distances) == multiset(
        (node, min(node, nodes - node)) for node in range(nodes)
    )


def test_hop_distances_finish_long_chain_quickly_despite_many_unreachable_edges(spark):
    edges = [
        *make_chain_edges(0, 400),
        *((-node, -node - 1) for node in range(1, 6000, 2)),
    ]
    distances = hop_distances(make_df(spark, edges, EDGE_SCHEMA), 0, finish_edges=1000)
    assert multiset(distances) == multiset((node, node) for node in range(401))
    assert len(distances.inputFiles()) < 100


def test_influence_rank_is_within_one_percent_of_exact_solution(spark, any_folder):
    scores = dict(rows_of(message_influence_rank(spark, any_folder)))
    assert scores == pytest.approx(
        reference_page_rank(read_tables(any_folder)["messages"]), rel=0.01
    )
    assert sum(scores.values()) == pytest.approx(len(scores))


def test_page_rank_propagates_from_hub_along_long_chain(spark):
    edges = [
        *((leaf, 0) for leaf in range(100, 900)),
        *make_chain_edges(0, 60),
        (70, 71),
        (71, 70),
        (0, 70),
    ]
    weighted_edges = make_df(
        spark, [(*edge, 1) for edge in edges], f"{EDGE_SCHEMA}, weight bigint"
    )
    expected = reference_page_rank((None, *edge) for edge in edges)
    assert dict(rows_of(page_rank(weighted_edges, hub_edges=1))) == pytest.approx(
        expected, rel=0.01
    )


def test_large_hub_score_does_not_delay_page_rank_convergence(spark, monkeypatch):
    convergence_checks = []
    original_materialize = graph.materialize_measured
    num_leaves = 50_000

    def spy_materialize(scores, **aggregates):
        convergence_checks.append(scores)
        return original_materialize(scores, **aggregates)

    monkeypatch.setattr(graph, "materialize_measured", spy_materialize)
    edges = spark.range(num_leaves + 2).selectExpr(
        "id", "IF(id = 0, 1L, 0L) AS idol", "1L AS weight"
    )
    hub_score = (0.15 + 0.85 * 0.15 * (num_leaves + 1)) / (1 - 0.85**2)
    scores = dict(rows_of(page_rank(edges).filter("node < 3")))
    assert scores == pytest.approx(
        {0: hub_score, 1: 0.15 + 0.85 * hub_score, 2: 0.15}, rel=0.01
    )
    assert len(convergence_checks) <= 8


def test_label_propagation_separates_bridged_cliques_regardless_of_row_order(spark):
    cliques = [(a + k, b + k) for k in (0, 10) for a in range(5) for b in range(a)]
    edges = [*cliques, (4, 10), (20, 21)]
    random.Random(0).shuffle(edges)
    communities, _ = propagate_labels(make_df(spark, edges, EDGE_SCHEMA))
    assert multiset(communities.select("group", "size").distinct()) == multiset(
        [(0, 5), (10, 5), (20, 2)]
    )


def test_label_propagation_recounts_votes_only_for_neighbors_of_relabeled_nodes(
    spark, monkeypatch
):
    proposal_counts = []
    propose_labels = graph._wishes

    def spy_propose_labels(*args):
        proposal_counts.append(propose_labels(*args).count())
        return propose_labels(*args)

    bipartite_edges = [(a, b) for a in range(3) for b in range(10, 13)]
    isolated_edges = [(node, node + 1) for node in range(100, 2100, 2)]
    baseline, baseline_iterations = propagate_labels(
        make_df(spark, bipartite_edges, EDGE_SCHEMA)
    )
    monkeypatch.setattr(graph, "_wishes", spy_propose_labels)
    communities, iterations = propagate_labels(
        make_df(spark, bipartite_edges + isolated_edges, EDGE_SCHEMA)
    )
    assert multiset(communities.filter("node < 100")) == multiset(baseline)
    assert communities.filter("node >= 100 AND size = 2").count() == 2000
    assert iterations == baseline_iterations > 2
    assert max(proposal_counts[2:]) < 20


def test_label_propagation_is_independent_of_hub_threshold(spark):
    star = make_df(spark, [(0, leaf) for leaf in range(1, 30)], EDGE_SCHEMA)
    assert multiset(propagate_labels(star, hub_edges=10)[0]) == multiset(
        propagate_labels(star)[0]
    )


def test_label_propagation_converges_where_synchronous_updates_would_oscillate(spark):
    rng = random.Random(1)
    edges = {(a, b) for a in range(6) for b in range(10, 16)}
    edges |= {tuple(sorted(rng.sample(range(100, 160), 2))) for _ in range(150)}
    communities, iterations = propagate_labels(make_df(spark, edges, EDGE_SCHEMA))
    labels = {node: label for node, label, _ in rows_of(communities)}
    votes = defaultdict(Counter)
    for a, b in [*edges, *(edge[::-1] for edge in edges), *zip(labels, labels)]:
        votes[a][labels[b]] += 1
    assert all(
        votes[node][labels[node]] == max(votes[node].values()) for node in labels
    )
    assert iterations > 2
