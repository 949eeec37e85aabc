"""Graph algorithms implemented as iterative joins and aggregations.

An edge list is a DataFrame whose first two columns are node ids. The neighbours of a hub
(high-degree node) are never collected in one place. Every algorithm materializes its intermediate
state, which truncates lineage and lets a job survive executor loss.
"""

from contextlib import nullcontext
from itertools import count
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from kickabout.operators.aggregates import total, union_all
from kickabout.operators.joins import (
    flag_bloom_candidates,
    semi_join_all,
    anti_join,
    filter_bloom_candidates,
    find_reachable_keys,
)
from kickabout.operators.scans import merge_linked, walk_outwards
from kickabout.operators.skew import has_hot_key, join_skewed, spread
from kickabout.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_and_count,
    materialize_measured,
    pinned,
)

# Once a graph shrinks to this many edges, finish it in a single task to avoid more Spark jobs.
LOCAL_EDGE_THRESHOLD = 20_000

# Nodes with a higher out-degree have their edges joined across multiple tasks.
HUB_DEGREE_THRESHOLD = 200_000

_HOPS_BETWEEN_PRUNING = 6
_DEEP_SEARCH_THRESHOLD = 3 * _HOPS_BETWEEN_PRUNING
_STEPS_BETWEEN_CHECKS = 9
_LOW_CHANGE_RATIO = 0.1


def connected_components(
    edges: DataFrame, finish_edges: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Return the connected components of an undirected graph as (node, group, size).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Every node merges into the
    node with the lowest hash among itself and its neighbours. This shrinks a graph of any shape
    by a constant factor, so even a long chain takes only O(log n) iterations.
    """
    mappings, edges = [], edges.toDF("a", "b")
    for level in count():
        source, target = col("source"), col("target")
        source_hash = xxhash64(lit(level), source)
        target_hash = xxhash64(lit(level), target)
        representative = when(
            F.min(target_hash) < source_hash, min_by(target, target_hash)
        ).otherwise(source)
        mapping = (
            _symmetrize_edges(edges)
            .groupBy(source)
            .agg(representative)
            .toDF("node", "label")
        )
        mappings.append(materialize(mapping))
        cross_edges = (
            edges.join(mappings[-1].toDF("a", "new_a"), "a")
            .join(mappings[-1].toDF("b", "new_b"), "b")
            .filter(col("new_a") != col("new_b"))
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
        )
        contracted, edge_count = materialize_and_count(cross_edges.distinct())
        drop_materialized(edges)
        edges = contracted
        if edge_count <= finish_edges:
            break

    labels = edges.repartition(1).mapInArrow(merge_linked, "node bigint, label bigint")
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", coalesce("final", "label").alias("label"))
    return _assign_group_ids(materialize(labels))


def hop_distances(
    edges: DataFrame, origin: int, finish_edges: int = LOCAL_EDGE_THRESHOLD
) -> DataFrame:
    """Return (node, hops) for ``origin`` and every node reachable from it in an undirected graph.

    Runs a breadth-first search, one hop per join. A frontier's neighbours lie in the same level or
    an adjacent one, so only the last two frontiers need excluding. Edges into visited nodes are
    pruned every few hops, and an unusually deep search also prunes unreachable edges. Once at most
    ``finish_edges`` remain, a single task traverses them to avoid one job per hop on long paths.
    """
    adjacency = materialize(_symmetrize_edges(edges))
    frontier = edges.sparkSession.range(origin, origin + 1, numPartitions=1).toDF(
        "node"
    )
    prev_frontier = frontier
    levels = [frontier.withColumn("hops", lit(0))]
    for hops in count(1):
        next_frontier = (
            adjacency.join(frontier.toDF("source"), "source", "left_semi")
            .select(col("target").alias("node"))
            .distinct()
            .join(frontier.union(prev_frontier), "node", "left_anti")
        )
        prev_frontier, (frontier, frontier_size) = frontier, materialize_and_count(
            next_frontier
        )
        if not frontier_size:
            break
        levels.append(frontier.withColumn("hops", lit(hops)))
        if hops % _HOPS_BETWEEN_PRUNING:
            continue
        visited = union_all(levels[-_HOPS_BETWEEN_PRUNING - 1 :]).select("node")
        remaining_edges = anti_join(adjacency, "target", visited)
        if hops == _DEEP_SEARCH_THRESHOLD:
            remaining_edges = _find_reachable_edges(
                frontier, materialize(remaining_edges), finish_edges
            )
        remaining_edges, edge_count = materialize_and_count(remaining_edges)
        drop_materialized(adjacency)
        adjacency = remaining_edges
        if edge_count <= finish_edges:
            local_distances = _bfs_from_frontier(frontier, adjacency)
            levels.append(local_distances.withColumn("hops", col("hops") + hops))
            break
    return union_all(levels)


def _find_reachable_edges(
    frontier: DataFrame, edges: DataFrame, finish_edges: int
) -> DataFrame:
    components = connected_components(edges, finish_edges)
    reachable_groups = (
        components.join(frontier, "node", "left_semi").select("group").distinct()
    )
    return semi_join_all(
        edges,
        "source",
        [semi_join_all(components, "group", [reachable_groups]).select("node")],
    )


def _bfs_from_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    joined = edges.join(frontier, col("source") == col("node"), "left")
    source = when(col("node").isNull(), col("source")).alias("source")
    rooted_edges = joined.select(source, "target").repartition(1)
    return rooted_edges.mapInArrow(walk_outwards, "node bigint, hops int")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    hub_edges: int = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Return PageRank as (node, score) for distinct (source, target, weight) edges.

    Scores are normalised to a mean of 1. Dangling nodes (no outgoing edges) distribute their score
    across all nodes. That only scales the result, so it is enough to solve
    x = (1 - damping) + damping * inflow(x) and normalise at the end.

    If one iteration changes every score by between ``low`` and ``high``, each lies within a factor
    of 1 - high / (1 - damping) to 1 - low / (1 - damping) of the solution. Iteration stops when
    this bound, which holds for any graph, puts every normalised score within ``tolerance``.

    With that bound alone, the iteration count would grow with the largest score. However, the mean
    path length contributing to any score is at most ``depth``, so a relative change of f in each
    score adds at most f * depth to the error. A second bound allocates half of the tolerance to
    this term. Satisfying either bound is sufficient.
    """
    nodes, transitions = _build_transitions(
        edges.toDF("source", "target", "weight"), damping
    )
    has_hubs = not nodes.filter(col("edges") > hub_edges).isEmpty()
    reset_prob, score = 1 - damping, col("score")
    depth = log(max(nodes.count(), 1) / reset_prob**2) / reset_prob + 2
    slack = min(tolerance, 1) / 4
    delta = (score - col("previous")) / reset_prob
    margin = score * (slack / depth / reset_prob)
    scores = nodes.select("source", lit(1.0).alias("score"))
    # Without hubs, co-partition the transitions with the scores so each iteration shuffles once.
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_source = transitions.repartition(num_partitions, "source")
    with (
        nullcontext(transitions) if has_hubs else pinned(by_source, "source")
    ) as transitions:
        while True:
            new_scores = scores
            for _ in range(_STEPS_BETWEEN_CHECKS - 1):
                new_scores = _propagate_scores(
                    new_scores,
                    transitions.filter(isnotnull("share")),
                    reset_prob,
                    has_hubs,
                )
            new_scores = _propagate_scores(
                new_scores, transitions, reset_prob, has_hubs
            )
            new_scores, metrics = materialize_measured(
                new_scores,
                low=F.min(delta),
                high=F.max(delta),
                eased_low=F.min(delta + margin),
                eased_high=F.max(delta - margin),
                mean=avg(score),
            )
            drop_materialized(scores)
            scores = new_scores
            bounds = (metrics["low"], metrics["high"], 0), (
                metrics["eased_low"],
                metrics["eased_high"],
                slack,
            )
            if any(_has_converged(tolerance, *bound) for bound in bounds):
                return scores.select("source", score / (metrics["mean"] or 1)).toDF(
                    "node", "score"
                )


def _has_converged(
    tolerance: float, low: float | None, high: float | None, slack: float
) -> bool:
    """Check that the upper and lower bounds on score / exact score agree within ``tolerance``."""
    max_ratio = (1 - min(low or 0, 0)) / (1 - slack)
    return max_ratio <= (1 + tolerance) * (1 - max(high or 0, 0) - slack * max_ratio)


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, reset_prob: float, has_hubs: bool
) -> DataFrame:
    """Run one PageRank iteration. Nodes with no inflow are omitted and score ``reset_prob``."""
    current = scores.select("source", "score")
    score = coalesce("score", lit(reset_prob))
    joined = (
        join_skewed(transitions, current, "source")
        if has_hubs
        else transitions.join(current, "source", "left")
    )
    return joined.groupBy(col("target").alias("source")).agg(
        (reset_prob + total(col("share") * score)).alias("score"),
        F.max(when(col("share").isNull(), score)).alias("previous"),
    )


def _build_transitions(edges: DataFrame, damping: float) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their out-degree (``edges``) and edges with their damped ``share``."""
    weight = col("weight")
    nodes = materialize(
        union_all([edges, edges.select(col("target").alias("source"))])
        .groupBy("source")
        .agg(F.sum(weight).alias("sent"), F.count(weight).alias("edges"))
    )
    share = (damping * weight / col("sent")).alias("share")
    transitions = edges.join(nodes, "source").select("source", "target", share)
    # Self-loops with a null share keep every node in the result and carry its previous score.
    self_loops = nodes.select("source", col("source").alias("target"))
    return nodes, materialize(union_all([transitions, self_loops]))


def propagate_labels(
    edges: DataFrame, hub_edges: int = HUB_DEGREE_THRESHOLD
) -> tuple[DataFrame, int]:
    """Return an undirected graph's communities as (node, group, size), and the iteration count.

    Uses label propagation (Raghavan, Albert and Kumara, 2007): each node adopts the most frequent
    label among itself and its neighbours until no label changes. Ties are broken by label hash.

    Updates are synchronous as long as they increase the number of intra-community edges. Once they
    do not, labels may be oscillating, so from then on adjacent nodes never update in the same
    iteration. Each such update increases that number, which guarantees termination.

    Votes change only next to an updated node, so when few nodes update, only their neighbourhoods
    are recounted. Without hubs, edges keep their partitioning and each iteration shuffles the
    votes once.
    """
    edges, edge_count = materialize_and_count(edges)
    nodes, node_count = materialize_and_count(
        _symmetrize_edges(edges).select("source").distinct()
    )
    adjacency = _symmetrize_edges(edges).union(nodes.select("source", "source"))
    adjacency_count = 2 * edge_count + node_count
    has_hubs = adjacency_count > hub_edges and has_hot_key(
        adjacency, ["source"], hub_edges
    )
    by_source = spread(adjacency, ["source"], adjacency_count)
    needs_update = col("wish") != col("label")
    is_self_loop = col("source") == col("target")
    with (
        nullcontext(adjacency) if has_hubs else pinned(by_source, "source")
    ) as adjacency:
        # Each node's initial label is its own id, so the edges serve as the first votes.
        proposals = _wishes(
            adjacency.select("source", "target", is_self_loop).toDF(
                "target", "label", "own"
            )
        )
        prev_agreement, async_updates, stale_dfs = -1, False, []
        for iteration in count(1):
            proposals, metrics = materialize_measured(
                proposals, restless=count_if(needs_update), agreement=total("agreeing")
            )
            for stale_df in stale_dfs:
                drop_materialized(stale_df)
            if not metrics["restless"]:
                return (
                    _assign_group_ids(
                        proposals.select(col("source").alias("node"), "label")
                    ),
                    iteration,
                )
            async_updates |= metrics["agreement"] <= prev_agreement
            updates = proposals.filter(needs_update).select("source", "wish")
            labels = proposals.select("source", "wish")
            if async_updates:
                updates = materialize(
                    _select_independent_updates(updates, adjacency, iteration)
                )
                labels = proposals.drop("wish").join(updates, "source", "left")
                labels = labels.select("source", coalesce("wish", "label"))
            prev_agreement, stale_dfs = metrics["agreement"], [proposals, updates]

            active_edges, unchanged = adjacency, []
            if metrics["restless"] < _LOW_CHANGE_RATIO * node_count:
                affected_nodes = adjacency.join(updates, "source", "left_semi").select(
                    "target"
                )
                flagged = flag_bloom_candidates(
                    proposals.withColumnRenamed("source", "target"),
                    affected_nodes,
                    "due",
                )
                active_edges = filter_bloom_candidates(adjacency, affected_nodes)
                unchanged = [
                    flagged.filter(~col("due")).drop("due").toDF(*proposals.columns)
                ]
            ballots = active_edges.join(labels.toDF("source", "label"), "source")
            ballots = ballots.select("target", "label", is_self_loop.alias("own"))
            ballots = (
                ballots if has_hubs else spread(ballots, ["target"], adjacency_count)
            )
            proposals = union_all([_wishes(ballots), *unchanged])


def _select_independent_updates(
    updates: DataFrame, edges: DataFrame, seed: int
) -> DataFrame:
    """Keep updates for nodes that precede all their updating neighbours in seeded hash order."""
    source_hash, target_hash = (
        xxhash64(lit(seed), endpoint) for endpoint in ("source", "target")
    )
    return anti_join(
        updates,
        "source",
        find_reachable_keys(
            updates.select("source"), [edges.filter(source_hash < target_hash)]
        ),
    )


def _wishes(ballots: DataFrame) -> DataFrame:
    """Return each node's ``label``, its vote count (``agreeing``) and the top label (``wish``)."""
    is_own_label = bool_or("own").alias("own")
    vote_counts = ballots.groupBy("target", "label").agg(
        F.count("*").alias("n"), is_own_label
    )
    return vote_counts.groupBy(col("target").alias("source")).agg(
        F.max(when(col("own"), col("label"))).alias("label"),
        F.max(when(col("own"), col("n"))).alias("agreeing"),
        F.max(struct("n", xxhash64("label"), "label"))["label"].alias("wish"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    source, target = edges.columns
    return edges.select(
        stack(lit(2), source, target, target, source).alias("source", "target")
    )


def _assign_group_ids(labels: DataFrame) -> DataFrame:
    """Convert (node, label) to (node, group, size), using the minimum node id as the group id."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return join_skewed(labels, groups, "label", "inner").select("node", "group", "size")
