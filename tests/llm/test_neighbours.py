"""Test the permutation index against brute-force nearest neighbour search."""

import os
from math import inf, nan
from pathlib import Path

import numpy as np
import pytest

from kickabout.llm import neighbours
from kickabout.llm.neighbours import (
    InvertedFiles,
    build_index,
    exact_search,
    recall,
    search,
)
from kickabout.llm.queries import nearest_neighbours
from tests.llm.support import SCHEMAS, run_reference_sql
from tests.support.tables import make_df, rows_of


def embeddings(spark, rows):
    return make_df(spark, rows, SCHEMAS["embeddings"])


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(50)])

    def pivot_ranks(permutation):
        return np.array([[*permutation, pivot].index(pivot) for pivot in range(12)])

    expected = [
        np.abs(pivot_ranks(perm) - pivot_ranks(permutations[0])).sum()
        for perm in permutations
    ]
    assert (
        InvertedFiles(permutations, 12).footrule(permutations[0]).tolist() == expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_query_has_high_recall_and_exact_scores(spark, scale):
    folder = str(Path(os.environ["TEST_DATA_DIR"], scale))
    exact = sorted(run_reference_sql(folder, "embeddings", "exact_neighbours"))
    results = sorted(rows_of(nearest_neighbours(spark, folder)))
    assert [row[:2] for row in results] == [row[:2] for row in exact]
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))

    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in exact}
    hits = [
        (score, scores[query_id, vec_id])
        for query_id, _, vec_id, score in results
        if (query_id, vec_id) in scores
    ]
    assert len(hits) >= 0.95 * len(exact)
    assert all(
        actual == pytest.approx(expected, abs=1e-12) for actual, expected in hits
    )


@pytest.mark.parametrize("shape", ["lengths vary", "a third are copies", "clusters"])
def test_recall_stays_high_across_multiple_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24))
    if shape == "lengths vary":
        vectors *= rng.lognormal(size=(3000, 1))
    elif shape == "clusters":
        vectors += 3 * vectors[rng.integers(10, size=3000)]
    else:
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(float)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, 256, 32, shard_vectors=1000)
    queries = df.filter("vec_id % 50 = 0")

    exact = exact_search(index, queries, 10, block_queries=25)
    scores = (vectors * vectors[0]).sum(axis=1)
    expected = sorted(range(1, 3000), key=lambda vec_id: (-scores[vec_id], vec_id))[:10]
    assert [row[2] for row in sorted(rows_of(exact))[:10]] == expected
    assert recall(search(index, queries, 10, block_queries=25), exact) >= 0.95


@pytest.mark.parametrize(("spread", "most_visited"), [(4, 0.2), (0, 1)])
def test_search_limits_shard_visits_while_maintaining_recall(
    spark, monkeypatch, spread, most_visited
):
    rng = np.random.default_rng(0)
    visit_counts = []
    original_visit = neighbours._visit
    centres = spread * rng.normal(size=(200, 24))
    vectors = rng.normal(size=(8000, 24)) + centres[rng.integers(200, size=8000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    index = build_index(df, shard_vectors=16)
    queries = df.filter("vec_id % 200 = 0")
    exact = exact_search(index, queries, 10)

    def counting_visit(index, queries, visits, *args):
        visit_counts.append(visits.count())
        return original_visit(index, queries, visits, *args)

    monkeypatch.setattr(neighbours, "_visit", counting_visit)
    assert recall(search(index, queries, 10), exact) >= 0.93
    assert sum(visit_counts) <= most_visited * 40 * 500


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [inf, 1.0],
        [-inf, 1.0],
    ]
    rows = [
        (9, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (4, [1.0, 5.0]),
        (2, [1.0]),
        (7, [-3.0, 0.0, 1.0]),
    ]
    df = embeddings(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=100)]
    )
    results = sorted(rows_of(search(build_index(df), df, 20)))
    assert {row[0] for row in results} == {2, 4, 7, 9}
    assert results[-3:] == [(9, 1, 2, 1.0), (9, 2, 4, 1.0), (9, 3, 7, -3.0)]
