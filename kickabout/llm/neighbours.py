"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Each vector is represented by an ordered list of its nearest pivots, and is added to the inverted
file of each with that pivot's rank. A query scans the files of its own nearest pivots to compute
Spearman's footrule distance, then reranks candidates by exact score in order of that distance.

Vectors are partitioned into bands by norm (Yan et al., 2018), so similarity within a band depends
mainly on direction. Each band is sorted by nearest pivot and split into shards of bounded size, and
a query probes the shards in the order of its own pivots. Probing and reranking both run in rounds
that double in size until a round finds no better neighbour, so there is no fixed candidate count.
"""

from dataclasses import dataclass
from itertools import accumulate, pairwise
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    arrow_udf,
    avg,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    log,
    map_from_arrays,
    pmod,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from kickabout.llm.corpus import indices, let
from kickabout.operators.aggregates import total, union_all
from kickabout.operators.ordering import add_global_row_number, top_k_per_key
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_count,
    union_materialized,
)

# Maximum number of indexed vectors sampled as pivots; the index needs no other training.
NUM_PIVOTS = 1024
NEAREST_PIVOTS = 64

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 2048

# Vector norms within a shard differ by at most this factor.
LENGTH_RATIO = 1.25

# First-round sizes: pivots whose shards are probed, and candidates reranked per neighbour.
INITIAL_PIVOTS = 32
INITIAL_CANDIDATES = 4

_SHARD_KEYS = ["band", "shard"]
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, band int"


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded permutation index.

    ``entries`` holds (band, shard, vec_id, vector, permutation), and ``pivots`` holds one unit
    vector per row. ``directory`` holds (band, pivot, shard) for each pivot that is the nearest pivot
    of some vector in a shard. ``shards`` maps each band to its shard count.
    """

    entries: DataFrame
    directory: DataFrame
    shards: dict[int, int]
    pivots: np.ndarray
    nearest_pivots: int

    def each_band(self) -> Column:
        """Generate one (band, shard count) row per band."""
        return explode(
            map_from_arrays(lit([*self.shards]), lit([*self.shards.values()]))
        )


class InvertedFiles:
    """Inverted index for one shard, mapping each pivot to its (vector row, pivot rank) postings."""

    def __init__(self, permutations: np.ndarray, num_pivots: int):
        self._vectors, self._length = permutations.shape
        pivot_ids = permutations.ravel()
        self._rows, self._places = np.divmod(
            pivot_ids.argsort(kind="stable"), self._length
        )
        self._sizes = np.bincount(pivot_ids, minlength=num_pivots)
        self._ends = self._sizes.cumsum()

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance, ranking missing pivots one past the last position.

        Disjoint permutations have distance length x (length + 1), and each shared pivot reduces it
        by 2 x (length - the larger of its ranks), so only the query's posting lists are scanned.
        """
        sizes = self._sizes[permutation]
        offsets = self._ends[permutation] - sizes.cumsum()
        postings = np.arange(sizes.sum()) + offsets.repeat(sizes)
        max_ranks = np.maximum(
            self._places[postings], np.repeat(np.arange(self._length), sizes)
        )
        reductions = np.bincount(
            self._rows[postings], self._length - max_ranks, self._vectors
        )
        max_distance = self._length * (self._length + 1)
        return (max_distance - 2 * reductions).astype(np.min_scalar_type(max_distance))


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Convert (vec_id, embedding) to double-precision (vec_id, vector), deduplicated by id.

    Rows are dropped if the id is null, or if the vector is null, zero, or has a null or non-finite
    component. Among valid rows with the same id, the lexicographically smallest vector is kept.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < inf) & exists(
        vector, lambda x: x != 0
    )
    return (
        embeddings.filter(col("vec_id").isNotNull() & is_valid)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def build_index(
    embeddings: DataFrame,
    num_pivots: int = NUM_PIVOTS,
    nearest_pivots: int = NEAREST_PIVOTS,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> PermutationIndex:
    """Index every valid row of (vec_id, embedding), zero-padding shorter vectors.

    Shards are assigned by row number, so even duplicate vectors are split across shards as needed.
    The range of a double spans only a few thousand bands, so per-band counts are safe to collect.
    """
    vectors = materialize(
        get_valid_vectors(embeddings).withColumn("band", _length_band("vector"))
    )
    band_stats = (
        vectors.groupBy("band").agg(count("*"), F.max(F.size("vector"))).collect()
    )
    bands, band_sizes, dimensions = map(list, zip(*sorted(band_stats) or [(0, 0, 1)]))
    sample = _sample_vectors(vectors, sum(band_sizes), num_pivots)
    pivot_vectors = np.unique(
        _normalize_rows(_to_matrix(sample, max(dimensions))), axis=0
    )
    nearest_pivots = min(nearest_pivots, len(pivot_vectors))

    permutation = _pivots_by_distance(pivot_vectors, 0, nearest_pivots)
    pivot = col("permutation")[0]
    with_permutation = materialize(vectors.withColumn("permutation", permutation))
    numbered = add_global_row_number(
        with_permutation, ["band", pivot, "vec_id"], "row", start=0
    )
    drop_materialized(vectors)
    drop_materialized(with_permutation)

    def lookup_by_band(values: list[int]) -> Column:
        return lit(values)[array_position(lit(bands), col("band")).cast("int") - 1]

    shard_counts = [ceil(size / shard_vectors) for size in band_sizes]
    relative_pos = (
        col("row") - lookup_by_band([0, *accumulate(band_sizes)])
    ) / lookup_by_band(band_sizes)
    entries = numbered.withColumn(
        "shard", floor(relative_pos * lookup_by_band(shard_counts))
    ).drop("row")
    directory = materialize(
        entries.select(*_SHARD_KEYS, pivot.alias("pivot")).distinct()
    )
    shards_by_band = dict(zip(bands, shard_counts))
    return PermutationIndex(
        entries, directory, shards_by_band, pivot_vectors, nearest_pivots
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each valid query's approximate top ``k`` neighbours.

    ``queries`` holds (vec_id, embedding), and a query never matches its own id. Scores are exact,
    and ties are broken by the smaller id. A query stops searching a band once it has probed all its
    shards, or when a round's new shards do not improve its results. Clustered data therefore needs
    few probes, while data without cluster structure requires probing every shard.
    """
    query_vectors = _prepare_queries(index, queries, k)
    active = query_vectors.select("vec_id", index.each_band().alias("band", "unseen"))
    num_doublings = (len(index.pivots) // INITIAL_PIVOTS).bit_length()
    probes, top_k = [], []
    for first, last in pairwise(
        [0, *(INITIAL_PIVOTS << n for n in range(num_doublings + 1))]
    ):
        pivots = explode(_pivots_by_distance(index.pivots, first, last)).alias("pivot")
        query_pivots = active.join(query_vectors, "vec_id").select(
            "vec_id", "band", pivots
        )
        query_shards = join_skewed(
            query_pivots, index.directory, ["band", "pivot"], "inner"
        ).drop("pivot")
        probes.append(
            materialize(
                query_shards.subtract(union_all(probes))
                if probes
                else query_shards.distinct()
            )
        )
        candidates = _visit(
            index, query_vectors, probes[-1], k, block_queries
        ).withColumn("sweep", lit(first))
        top_k = [materialize(_top_k_neighbours(union_all([*top_k, candidates]), k))]

        new_neighbours = top_k[0].filter(col("sweep") == first)
        events = [
            active,
            probes[-1].withColumn("visits", lit(1)),
            new_neighbours.select(
                col("query_id").alias("vec_id"), "band", lit(1).alias("gains")
            ),
        ]
        should_continue = (total("visits") == 0) | (total("gains") > 0)
        remaining_shards = when(
            should_continue, total("unseen") - total("visits")
        ).alias("unseen")
        active, num_active = materialize_and_count(
            union_all(events)
            .groupBy("vec_id", "band")
            .agg(remaining_shards)
            .filter(col("unseen") > 0)
        )
        if not num_active:
            break
    return top_k[0].select("query_id", "rank", "vec_id", "score")


def exact_search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the exact top ``k`` by brute force, as ground truth for the ``recall`` of ``search``."""
    query_vectors = _prepare_queries(index, queries, k)
    probes = query_vectors.select("vec_id", index.each_band().alias("band", "shard"))
    probes = probes.withColumn("shard", explode(indices(col("shard").cast("long"))))
    candidates = _visit(index, query_vectors, probes, k, block_queries, exact=True)
    return _top_k_neighbours(candidates, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        avg(zeroifnull("hit"))
    )
    return hit_rate.fillna(1).first()[0]


def _sample_vectors(vectors: DataFrame, num_vectors: int, sample_size: int) -> pa.Array:
    """Sample the vectors with the lowest id hashes, prefiltering so tasks emit only likely candidates."""
    approx_rank = (xxhash64("vec_id") / 2.0**64 + 0.5) * num_vectors
    sample = (
        vectors.filter(approx_rank < 2 * sample_size + 32)
        .orderBy(approx_rank)
        .limit(sample_size)
    )
    return sample.toArrow()["vector"].combine_chunks()


def _prepare_queries(index: PermutationIndex, queries: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    permutation = _pivots_by_distance(index.pivots, 0, index.nearest_pivots)
    return materialize(
        get_valid_vectors(queries).withColumn("permutation", permutation)
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(candidates, ["query_id"], [desc("score"), "vec_id"], k, "rank")


def _visit(
    index: PermutationIndex,
    asked: DataFrame,
    visits: DataFrame,
    k: int,
    block_queries: int,
    exact: bool = False,
) -> DataFrame:
    """Probe each shard with the queries that ``visits`` routes to it, in blocks of bounded size."""
    block_counts = visits.groupBy(_SHARD_KEYS).agg(
        F.ceil(count("*") / block_queries).alias("blocks")
    )
    block_counts = materialize(block_counts)
    routed_queries = join_skewed(visits, block_counts, _SHARD_KEYS, "inner").join(
        asked, "vec_id"
    )
    routed_queries = routed_queries.withColumn(
        "block", pmod(xxhash64("vec_id"), "blocks")
    )
    # Re-read the block counts because the two sides of a cogroup cannot share a DataFrame.
    entries = join_skewed(
        index.entries, union_materialized([block_counts]), _SHARD_KEYS, "inner"
    )
    entries = entries.withColumn("block", explode(indices(col("blocks"))))
    num_pivots, dimensions = index.pivots.shape

    def search_group(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            shard, query_block, dimensions, k, None if exact else num_pivots
        )

    group_keys = [*_SHARD_KEYS, "block"]
    cogrouped = entries.groupBy(group_keys).cogroup(routed_queries.groupBy(group_keys))
    return cogrouped.applyInArrow(search_group, _RESULT_SCHEMA)


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    dimensions: int,
    k: int,
    num_pivots: int | None,
) -> pa.Table:
    """Find each query's top ``k`` in one shard, by brute force if ``num_pivots`` is None."""
    ids, vectors, permutations = _limit_duplicate_vectors(
        *_table_to_arrays(shard.sort_by("vec_id"), dimensions), copies=k + 1
    )
    inverted_files = num_pivots and InvertedFiles(permutations, num_pivots)
    results = []
    for query_id, query, permutation in zip(*_table_to_arrays(query_block, dimensions)):
        order = (
            inverted_files.footrule(permutation) if inverted_files else ids
        ).argsort(kind="stable")
        initial_candidates = INITIAL_CANDIDATES * k if inverted_files else len(order)
        top_rows, scores = _rerank(
            vectors, query, order[ids[order] != query_id], k, initial_candidates
        )
        results.append((np.full(len(top_rows), query_id), ids[top_rows], scores))
    query_ids, vec_ids, scores = map(np.concatenate, zip(*results))
    band = pa.repeat(shard["band"][0], len(scores))
    return pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": scores, "band": band}
    )


def _rerank(
    vectors: np.ndarray,
    query: np.ndarray,
    order: np.ndarray,
    k: int,
    initial_candidates: int,
) -> tuple[np.ndarray, np.ndarray]:
    top_rows = order[:0]
    scores = np.empty(0)
    num_scored = 0
    while len(rows := order[num_scored : max(2 * num_scored, initial_candidates)]):
        # Unlike a matrix product, this gives identical vectors identical scores at any row position.
        new_scores = (vectors[rows] * query).sum(axis=1)
        meets_cutoff = new_scores >= (scores[-1] if len(top_rows) == k else -inf)
        if not meets_cutoff.any():
            break
        top_rows = np.append(top_rows, rows[meets_cutoff])
        scores = np.append(scores, new_scores[meets_cutoff])
        top_k = np.lexsort((top_rows, -scores))[:k]
        top_rows = top_rows[top_k]
        scores = scores[top_k]
        num_scored = num_scored + len(rows)
    return top_rows, scores


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, permutations: np.ndarray, copies: int
) -> tuple[np.ndarray, ...]:
    """Keep the first ``copies`` of each vector; later ones lose every tie and waste rerank slots."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = group_ids.argsort(kind="stable")
    rank_in_group = np.arange(len(group_ids)) - group_ids[order].searchsorted(
        group_ids[order]
    )
    keep_indices = np.sort(order[rank_in_group < copies])
    return ids[keep_indices], vectors[keep_indices], permutations[keep_indices]


def _pivots_by_distance(pivots: np.ndarray, first: int, last: int) -> Column:
    """Return the ``[first:last]`` slice of the pivot ids sorted by distance to ``vector``."""

    @arrow_udf("array<int>")
    def rank_pivots(batch: pa.Array) -> pa.Array:
        unit_vectors = _normalize_rows(_to_matrix(batch, pivots.shape[1]))
        chunks = np.array_split(unit_vectors, ceil(len(batch) / QUERIES_PER_BLOCK) or 1)
        nearest = [
            (-chunk @ pivots.T).argsort()[:, first:last].astype(np.int32)
            for chunk in chunks
        ]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * nearest[0].shape[1]
        return pa.ListArray.from_arrays(offsets, np.concatenate(nearest).ravel())

    return rank_pivots("vector")


def _length_band(vector_col: str) -> Column:
    def log_norm(max_abs: Column) -> Column:
        sum_squares = aggregate(
            vector_col, lit(0.0), lambda acc, x: acc + (x / max_abs) * (x / max_abs)
        )
        return log(LENGTH_RATIO, max_abs) + log(LENGTH_RATIO, sum_squares) / 2

    max_abs = greatest(array_max(vector_col), -array_min(vector_col))
    return rint(let(max_abs, log_norm)).cast("int")


def _table_to_arrays(table: pa.Table, dimensions: int) -> tuple[np.ndarray, ...]:
    permutations = table["permutation"].combine_chunks().flatten().to_numpy()
    vectors = _to_matrix(table["vector"].combine_chunks(), dimensions)
    return table["vec_id"].to_numpy(), vectors, permutations.reshape(len(table), -1)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    width = lengths.max(initial=dimensions)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return np.ascontiguousarray(matrix[:, :dimensions])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.hypot.reduce(matrix, axis=1, keepdims=True, initial=0)
    return matrix / np.where(norms > 0, norms, 1)
