"""Tests for SimHash fingerprints and near-duplicate clusters against brute-force references."""

import random
import string
from itertools import combinations

import numpy as np
import pytest
import xxhash

from kickabout.llm.queries import near_duplicates
from kickabout.llm.simhash import SegmentRing, drop_near_duplicates, find_spanning_edges
from tests.llm.support import (
    documents,
    edge_case_documents,
    prose,
    read_rows,
    split_words,
)
from tests.support.tables import multiset, make_df, rows_of

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_pairs(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_near_duplicates_match_all_pairs_reference(
    spark, medium_folder, make_corpus, tables
):
    folder = (
        make_corpus(documents=edge_case_documents())
        if tables == "odd"
        else medium_folder
    )
    texts = read_rows(folder, "documents", "doc_id", "text")
    docs = [(n, reference_fingerprint(text)) for n, text in texts]
    fingerprints = {fingerprint for _, fingerprint in docs}
    components = reference_components(
        fingerprints, reference_near_pairs(fingerprints, 3)
    )

    def get_min_doc_id(component):
        return min(
            (
                n
                for n, fingerprint in docs
                if fingerprint in component and n is not None
            ),
            default=None,
        )

    assert multiset(near_duplicates(spark, folder)) == multiset(
        (n, f"{fingerprint:016x}", get_min_doc_id(components[fingerprint]))
        for n, fingerprint in docs
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(3, 2048), (3, 24), (5, 64), (1, 4), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    centres = [0, -1, *(rng.getrandbits(63) for _ in range(3))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(900)
    )
    fingerprints = {
        ((rng.choice(centres) ^ mask) + 2**63) % 2**64 - 2**63 for mask in flip_masks
    }
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = rows_of(find_spanning_edges(fingerprints_df, distance, bucket_limit))
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, reference_near_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_far_fewer_edges_than_near_pairs(spark):
    cluster = {(1 << a | 1 << b) for a in range(63) for b in range(63)}
    edges_df = find_spanning_edges(
        make_df(spark, [(value,) for value in cluster], "fingerprint bigint")
    )
    assert (
        edges_df.count() < 4 * len(cluster) < len(reference_near_pairs(cluster, 3)) / 20
    )


def test_segment_ring_keeps_all_near_pairs_and_prunes_most_others():
    ring = SegmentRing(3)
    rng = np.random.default_rng(0)
    near_diffs = np.array(
        [sum(1 << b for b in bits) for bits in combinations(range(64), 3)], np.uint64
    )
    is_candidate = np.zeros(len(near_diffs), bool)
    for start in range(4):
        matching = np.flatnonzero(near_diffs & ring.masks[start, 0] == 0)
        is_candidate[
            matching[ring.viable(near_diffs[matching], np.full(len(matching), start))]
        ] = True
    assert is_candidate.all()

    random_diffs = rng.integers(0, 2**64, 10_000, np.uint64) & ~ring.masks[0, 0]
    assert len(ring.viable(random_diffs, np.zeros(len(random_diffs), int))) < 3


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = prose("original", 3000)
    expected = [
        (3, text.upper()),
        (8, prose(8, 50)),
        (8, prose(9, 50)),
        (10, ""),
        (None, prose(1, 50)),
    ]
    duplicates = [
        (5, f"{text} more"),
        (None, text),
        (8, prose(8, 50)),
        (11, None),
        (12, " "),
    ]
    result_df = drop_near_duplicates(documents(spark, duplicates + expected))
    assert multiset(result_df.select("doc_id", "text")) == multiset(expected)
