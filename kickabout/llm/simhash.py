"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonring similarity search.

A fingerprint is split into a ring of ``max_distance`` + 1 segments. If two fingerprints are within
Hamming distance ``max_distance``, there is a start segment from which every chain of consecutive
segments stays within its proportional distance budget (Qin and Xiao, 2018). The first budget is
zero, so candidates are bucketed by exact segment match; longer chains then prune them before the
full Hamming distance is computed.
"""

from collections.abc import Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    size,
    transform,
)
from xxhash import xxh64_intdigest

from kickabout.llm.corpus import document_key, indices, repeat_documents, text_or_empty
from kickabout.operators.aggregates import union_all
from kickabout.operators.graph import connected_components
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize, materialize_and_count

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Buckets with more distinct fingerprints than this are split on extra bits before collect_list.
MAX_BUCKET_SIZE = 2048

_BUCKET_KEYS = ["start", "mask", "bits"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text: the strict bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as one shingle, and
    a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int.from_bytes(np.packbits(majority), "little")


class SegmentRing:
    """Bit masks and distance budgets for pigeonring filtering.

    ``masks[start, n]`` selects a chain of n + 1 segments, and ``budgets[n]`` is the maximum Hamming
    distance allowed within that chain.
    """

    def __init__(self, max_distance: int):
        self.max_distance = max_distance
        self.segments = n = max_distance + 1
        segment_masks = [
            (1 << FINGERPRINT_BITS * (i + 1) // n) - (1 << FINGERPRINT_BITS * i // n)
            for i in range(n)
        ]
        rotations = np.array(
            [segment_masks[i:] + segment_masks[:i] for i in range(n)], np.uint64
        )
        self.masks = np.bitwise_or.accumulate(rotations, axis=1)
        self.budgets = [length * max_distance // n for length in range(1, n + 1)]

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate pairs whose chains are within budget.

        Each pair is assumed to match exactly on its segment in ``starts``.
        """
        candidates = np.arange(len(diff_bits))
        for n in range(1, self.segments - 1):
            distances = np.bitwise_count(
                diff_bits[candidates] & self.masks[starts[candidates], n]
            )
            candidates = candidates[distances <= self.budgets[n]]
        return candidates

    def link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield spanning-forest edges for the near-duplicates in each (start, members) bucket.

        Comparisons are vectorized across all buckets in a batch, pairing each member with the one
        ``gap`` positions later. A bucket always yields fewer edges than it has members, regardless
        of how many pairs match.
        """
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            members = batch["members"].flatten().to_numpy()
            starts = np.repeat(batch["start"].to_numpy(), sizes)
            ends = sizes.cumsum().repeat(sizes)
            nodes = np.arange(len(members))
            parents, left = nodes.copy(), nodes
            for gap in range(1, sizes.max(initial=0)):
                left = left[left + gap < ends[left]]
                diff_bits = (members[left] ^ members[left + gap]).view(np.uint64)
                candidates = self.viable(diff_bits, starts[left])
                matches = left[
                    candidates[
                        np.bitwise_count(diff_bits[candidates]) <= self.max_distance
                    ]
                ]
                _union_sets(parents, matches, matches + gap)
            roots = _find_roots(parents, nodes)
            is_child = roots != nodes
            yield pa.record_batch(
                {"a": members[is_child], "b": members[roots[is_child]]}
            )

    def chain_masks(self, n: int) -> Column:
        return array(
            *(lit(mask).cast("long") for mask in self.masks[:, n].view("i8").tolist())
        )

    def finer_masks(self, depth: int) -> Column:
        """Return the sub-bucket masks for a bucket being split for the ``depth``-th time.

        The next longer chain can differ in at most its budget of bits. Distributing its unmasked
        bits round-robin over budget + 1 parts therefore guarantees an exact match on some part.
        """
        n = min(depth, self.segments - 1)
        num_parts = self.budgets[n] + 1
        mask = col("mask")
        free_mask = self.chain_masks(n)[col("start")].bitwiseAND(bitwise_not(mask))
        all_bits = expr(
            f"transform(sequence(0, {FINGERPRINT_BITS - 1}), n -> shiftleft(1L, n))"
        )
        free_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(free_mask) != 0)

        def extend_mask(part: Column) -> Column:
            bits = F.filter(free_bits, lambda _, i: i % num_parts == part)
            return aggregate(bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

        return transform(indices(lit(num_parts)), extend_mask)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (a, b) that give the same connected components as all near-duplicate pairs.

    Expects distinct fingerprints. Bucket sizes are counted first, and oversized buckets are split,
    without losing any matching pair, until none exceeds ``max_bucket_size``. This bounds the work
    per fingerprint regardless of corpus size.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "max_distance must be from 0 to the binary logarithm of bucket_limit"
        )
    ring, buckets = SegmentRing(max_distance), []
    entries = fingerprints.select("fingerprint", posexplode(ring.chain_masks(0)))
    for depth in count(1):
        entries = entries.toDF("fingerprint", "start", "mask")
        entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        sizes = entries.groupBy(_BUCKET_KEYS).count()
        oversized, num_oversized = materialize_and_count(
            sizes.filter(col("count") > max_bucket_size)
        )
        buckets.append(
            (
                join_skewed(entries, oversized, _BUCKET_KEYS, "left_anti")
                if num_oversized
                else entries
            )
            .groupBy(_BUCKET_KEYS)
            .agg(collect_list("fingerprint").alias("members"))
        )
        if not num_oversized:
            break
        splits = oversized.withColumn("finer", ring.finer_masks(depth))
        to_split = join_skewed(entries, splits, _BUCKET_KEYS, "inner")
        entries = materialize(
            to_split.select("fingerprint", "start", explode("finer")).distinct()
        )
    candidate_buckets = (
        union_all(buckets).filter(size("members") > 1).select("start", "members")
    )
    return candidate_buckets.mapInArrow(ring.link, "a bigint, b bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, keeper) for each row of (doc_id, text).

    Groups are the connected components formed by linking fingerprints at most ``max_distance`` bits
    apart. ``component_id`` is the group's lowest id, null only if all its ids are null, and
    ``keeper`` is that member's ``document_key``. Texts with no words all have fingerprint 0 and so
    fall in one group. Exact duplicates share a fingerprint, which is searched only once.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    fingerprint_col = simhash(text_or_empty().cast("binary")).alias("fingerprint")
    hashed = materialize(docs.select(document_key().alias("key"), fingerprint_col))
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(F.min("key").alias("keeper"))
    )
    edges = materialize(find_spanning_edges(distinct, max_distance, max_bucket_size))
    components = connected_components(edges).select(
        col("node").alias("fingerprint"), "group"
    )

    members = distinct.join(components, "fingerprint", "left")
    members = materialize(members.withColumn("group", coalesce("group", "fingerprint")))
    canonical_keys = members.groupBy("group").agg(F.min("keeper").alias("keeper"))
    members = join_skewed(members.drop("keeper"), canonical_keys, "group")
    return join_skewed(
        hashed.select("key.doc_id", "fingerprint"), members, "fingerprint"
    ).select(
        "doc_id", "fingerprint", col("keeper.doc_id").alias("component_id"), "keeper"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns."""
    canonical_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .select("keeper")
        .distinct()
    )
    return repeat_documents(
        docs, document_key(), canonical_keys.select("keeper", lit(1))
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return each node's union-find root, applying path halving to ``parents`` in place."""
    while ((grandparents := parents[parents[nodes]]) != nodes).any():
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
