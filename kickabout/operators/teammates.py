"""Player co-occurrence: exact counts of the matches that two players share.

A regular match has at most ``crowd`` bookings, so enumerating its pairs has a bounded cost per
booking. A large match may hold any fraction of all bookings. For large matches, players are paired
only if they have several in common, which yields candidates that provably include every required
pair. Shared large matches are then counted for those candidates only. Only hot players, who have
more than ``_HOT_PLAYER_THRESHOLD`` large matches, are compared against full rosters.

Bookings are deduplicated, and ``player_a`` is always the lower id. If ``matches`` is given, as
(match_id, start_time), only those matches are counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    explode,
    explode_outer,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
)

from kickabout.operators.aggregates import frequency, union_all
from kickabout.operators.bookings import BOOKING_KEYS
from kickabout.operators.joins import (
    flag_members,
    semi_join_all,
    anti_join,
    filter_bloom_candidates,
)
from kickabout.operators.ordering import rank_up_to, top_k_per_key
from kickabout.operators.skew import join_skewed, split_by_key, spread
from kickabout.sources.scratch import materialize, materialize_and_count

LARGE_MATCH_THRESHOLD = 100

# Maximum number of large matches collected into a player's list, and per combination from it.
_HOT_PLAYER_THRESHOLD = 16
_MAX_COMBINATION_SIZE = 4

_BLOCK_ROWS = 1_000
_EPSILON = 1e-9
_PAIR_COLUMNS = ["player_a", "player_b"]


def shared_matches(
    bookings: DataFrame,
    min_shared: int,
    *,
    matches: DataFrame | None = None,
    crowd: int = LARGE_MATCH_THRESHOLD,
) -> DataFrame:
    """Return (player_a, player_b, shared_matches) for pairs sharing ``min_shared`` or more matches.

    If ``matches`` is given, the latest shared start time is added as ``last_shared``.
    """
    rosters, large_matches = _split_by_match_size(bookings, matches, crowd)
    pairs = _count_roster_pairs(rosters, crowd)
    if large_matches:
        pairs = _add_large_match_counts(
            pairs, large_matches.often_together(min_shared), large_matches
        )
    pairs = pairs.filter(col("shared_matches") >= min_shared)
    return pairs.drop("last_shared") if matches is None else pairs


def find_top_partners(
    bookings: DataFrame,
    k: int,
    *,
    matches: DataFrame | None = None,
    crowd: int = LARGE_MATCH_THRESHOLD,
) -> DataFrame:
    """Return each player's top ``k`` partners by shared matches, breaking ties by lowest id."""
    rosters, large_matches = _split_by_match_size(bookings, matches, crowd)
    pairs = _count_roster_pairs(rosters, crowd)
    if large_matches:
        pairs = _add_large_match_counts(
            pairs, _find_large_match_candidates(large_matches, k), large_matches
        )
    partners = _symmetrize_pairs(pairs.drop("last_shared"))
    return top_k_per_key(
        partners, ["player_id"], [desc("shared_matches"), "partner_id"], k
    )


def find_similar_players(
    bookings: DataFrame,
    min_shared: int,
    min_similarity: float,
    *,
    matches: DataFrame | None = None,
    crowd: int = LARGE_MATCH_THRESHOLD,
) -> DataFrame:
    """Return the pairs that meet both the ``min_shared`` and ``min_similarity`` thresholds.

    ``similarity`` is the Jaccard similarity of the two players' match sets. Each player's total
    match count is included as ``matches_a`` and ``matches_b``.
    """
    rosters, large_matches = _split_by_match_size(bookings, matches, crowd)
    pairs = _count_roster_pairs(rosters, crowd)
    match_counts = _count_matches_per_player(rosters, large_matches)
    if large_matches:
        pairs = _add_large_match_counts(
            pairs,
            large_matches.often_together(min_shared, min_similarity, match_counts),
            large_matches,
        )
    shared = col("shared_matches")
    return (
        _join_player_metric(
            pairs.filter(shared >= min_shared).drop("last_shared"), match_counts
        )
        .withColumn(
            "similarity", shared / (col("matches_a") + col("matches_b") - shared)
        )
        .filter(col("similarity") >= min_similarity)
    )


def _join_player_metric(pairs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Inner join a (player_id, metric) table to both players of each pair."""
    for side in "ab":
        renamed = metrics.toDF(f"player_{side}", f"{metrics.columns[1]}_{side}")
        pairs = join_skewed(pairs, renamed, f"player_{side}", "inner")
    return pairs


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each (player_a, player_b) row into (player_id, partner_id) rows in both directions."""
    directed_pairs = stack(lit(2), *_PAIR_COLUMNS, *reversed(_PAIR_COLUMNS)).alias(
        "player_id", "partner_id"
    )
    return pairs.select(directed_pairs, *pairs.drop(*_PAIR_COLUMNS).columns)


def _join_matches(rows: DataFrame, matches: DataFrame | None) -> DataFrame:
    if matches is None:
        return rows.withColumn("start_time", lit(None).cast("timestamp_ntz"))
    return join_skewed(
        rows, matches.select("match_id", "start_time"), "match_id", "inner"
    )


def _split_by_match_size(
    bookings: DataFrame, matches: DataFrame | None, crowd: int
) -> tuple[DataFrame, "_Crowds | None"]:
    """Return the sorted ``roster`` of each regular match, and the large-match bookings, if any."""
    bookings = regular_bookings = bookings.select(*BOOKING_KEYS)
    match_sizes = frequency(bookings, "match_id", name="size")
    large_match_sizes, row_count = materialize_and_count(
        match_sizes.filter(col("size") > crowd)
    )
    if row_count:
        regular_bookings = anti_join(
            bookings, "match_id", large_match_sizes.select("match_id")
        )
        large_bookings = join_skewed(
            bookings, _join_matches(large_match_sizes, matches), "match_id", "inner"
        )
        large_bookings, row_count = materialize_and_count(large_bookings.distinct())
    rosters = materialize(_collect_rosters(regular_bookings, matches, bookings.count()))
    return rosters, _Crowds(large_bookings) if row_count else None


def _collect_rosters(
    bookings: DataFrame, matches: DataFrame | None, rows: int
) -> DataFrame:
    """Collect rosters in one shuffle, flagging a match's later start times as ``relisted``."""
    if matches is None:
        partitioned = _join_matches(spread(bookings, ["match_id"], rows), None)
    else:
        partitioned = spread(
            filter_bloom_candidates(bookings, matches.select("match_id")),
            ["match_id"],
            rows,
        )
        partitioned = partitioned.join(
            matches.select("match_id", "start_time"), "match_id"
        )
    listing_number = row_number().over(
        Window.partitionBy("match_id").orderBy("start_time")
    )
    return (
        partitioned.groupBy("match_id", "start_time")
        .agg(sort_array(collect_set("player_id")).alias("roster"))
        .select("start_time", "roster", (listing_number > 1).alias("relisted"))
    )


def _count_roster_pairs(rosters: DataFrame, crowd: int) -> DataFrame:
    """Count player pairs across rosters, shuffling them as one partner array per booking."""
    later_players = F.slice("roster", col("seat") + 2, crowd).alias("later")
    partner_lists = (
        rosters.select(
            "start_time", "roster", posexplode("roster").alias("seat", "player_a")
        )
        .filter(col("seat") + 1 < F.size("roster"))
        .select("start_time", "player_a", later_players)
    )
    return union_all(
        _count_shared_matches(part.withColumn("player_b", explode_outer("later")))
        for part in split_by_key(partner_lists, ["player_a"], F.size("later"))
    )


def _count_matches_per_player(
    rosters: DataFrame, large_matches: "_Crowds | None"
) -> DataFrame:
    appearances = rosters.filter(~col("relisted")).select(
        explode("roster").alias("player_id")
    )
    counts = appearances.withColumn("load", lit(1))
    counts = counts.union(large_matches.loads) if large_matches else counts
    return materialize(counts.groupBy("player_id").agg(F.sum("load").alias("matches")))


def _count_shared_matches(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(*_PAIR_COLUMNS).agg(
        F.count("*").alias("shared_matches"), F.max("start_time").alias("last_shared")
    )


def _to_distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    ordered = least(left_col, right_col).alias("player_a"), greatest(
        left_col, right_col
    ).alias("player_b")
    return rows.filter(col(left_col) != col(right_col)).select(*ordered).distinct()


class _Crowds:
    """Large-match bookings, with each match's ``size`` and each player's match count (``load``)."""

    def __init__(self, bookings: DataFrame):
        self.loads = materialize(frequency(bookings, "player_id", name="load"))
        self.bookings = materialize(
            join_skewed(bookings, self.loads, "player_id", "inner")
        )
        sorted_matches = sort_array(collect_list(struct("start_time", "match_id")))
        self._lists = materialize(
            self.bookings.filter(~_is_hot_player())
            .groupBy("player_id")
            .agg(sorted_matches["match_id"], sorted_matches["start_time"])
            .toDF("player_id", "list", "starts")
        )

    def often_together(
        self,
        min_shared: int,
        min_similarity: float = 0.0,
        match_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Return a superset of the pairs that share at least ``min_shared`` large matches.

        Given each player's total in ``match_counts``, the result only needs to include pairs that
        reach ``min_similarity`` on large matches alone.
        """
        match_counts = (self.loads if match_counts is None else match_counts).toDF(
            "player_id", "total"
        )
        min_overlap = ceil(col("total") * min_similarity - _EPSILON)
        thresholds = match_counts.withColumn(
            "needed", greatest(lit(min_shared), min_overlap).cast("int")
        )
        candidates = self._listed_pairs(
            thresholds, min(min_shared, _MAX_COMBINATION_SIZE), min_similarity
        ).select(*_PAIR_COLUMNS)
        return candidates.union(self._busy_pairs(thresholds, min_similarity))

    def closest(self, k: int) -> DataFrame:
        """Return candidate pairs that include each player's top ``k`` repeat partners.

        A player who has ``k`` partners with at least ``_MAX_COMBINATION_SIZE`` shared matches needs
        no further search. For other players, a top partner with fewer shared matches must be among
        the k + 1 lowest ids that appear in all of those matches.
        """
        match_counts = self.loads.toDF("player_id", "total")
        frequent_pairs = self._listed_pairs(
            match_counts.withColumn("needed", lit(_MAX_COMBINATION_SIZE)),
            _MAX_COMBINATION_SIZE,
            0.0,
        )
        order = [desc("shared_matches"), "partner_id"]
        top_partners = materialize(
            top_k_per_key(_symmetrize_pairs(frequent_pairs), ["player_id"], order, k)
        )
        resolved = top_partners.filter(col("position") == k).select("player_id")
        candidates = [top_partners]
        for size in range(2, _MAX_COMBINATION_SIZE):
            combinations = _explode_combinations(self._lists, col("list"), size).select(
                "player_id", "common"
            )
            lowest_ids = top_k_per_key(combinations, ["common"], ["player_id"], k + 1)
            lowest_ids = lowest_ids.withColumnRenamed("player_id", "partner_id")
            unresolved = anti_join(combinations, "player_id", resolved)
            candidates.append(join_skewed(unresolved, lowest_ids, "common", "inner"))
        hot_pairs = self._busy_pairs(match_counts.withColumn("needed", lit(2)), 0.0)
        return _to_distinct_pairs(
            union_all(candidates), "player_id", "partner_id"
        ).union(hot_pairs)

    def count(self, pairs: DataFrame) -> DataFrame:
        """Count shared large matches for distinct pairs, intersecting lists where both have one."""
        pairs = materialize(_join_player_metric(pairs, self.loads))
        has_hot_player = greatest("load_a", "load_b") > _HOT_PLAYER_THRESHOLD
        match_lists = self._lists.select(
            "player_id", struct("list", "starts").alias("of")
        )
        common = col("common")
        last_position = array_position("of_a.list", element_at(common, -1)).cast("int")
        intersection_counts = (
            _join_player_metric(pairs.filter(~has_hot_player), match_lists)
            .withColumn("common", array_intersect("of_a.list", "of_b.list"))
            .filter(F.size(common) > 0)
            .select(
                *_PAIR_COLUMNS, F.size(common), element_at("of_a.starts", last_position)
            )
        )
        a, b = map(col, _PAIR_COLUMNS)
        a_is_probe_side = col("load_a") <= col("load_b")
        probes = pairs.filter(has_hot_player).select(
            *_PAIR_COLUMNS,
            when(a_is_probe_side, a).otherwise(b).alias("player_id"),
            when(a_is_probe_side, b).otherwise(a).alias("busier"),
        )
        partner_bookings = self.bookings.select(
            "match_id", col("player_id").alias("busier")
        )
        cooccurrences = probes.join(self.bookings, "player_id").join(
            partner_bookings, ["match_id", "busier"]
        )
        return _count_shared_matches(cooccurrences).union(intersection_counts)

    def _listed_pairs(
        self, thresholds: DataFrame, size: int, min_similarity: float
    ) -> DataFrame:
        """Return distinct pairs of non-hot players that meet the thresholds, with shared counts.

        Uses adaptive prefix filtering (Wang, Li and Feng, 2012): if two players share n matches,
        the first ``size`` of them must precede the last n - ``size`` entries of both lists.
        """
        prefix_length = greatest(F.size("list") - col("needed") + size, lit(0))
        eligible = (
            self._lists.drop("starts")
            .join(thresholds, "player_id")
            .filter(prefix_length >= size)
        )
        combinations = materialize(
            _explode_combinations(eligible, F.slice("list", 1, prefix_length), size)
        )
        group_sizes = frequency(combinations, "common", name="size").filter(
            col("size") > 1
        )
        combinations = join_skewed(combinations, group_sizes, "common", "inner")
        intersection = array_intersect("one.list", "other.list")
        shared, (a, b) = F.size(intersection), (
            col(f"{side}.player_id") for side in ("one", "other")
        )
        return (
            _meet(combinations, combinations, "common")
            .filter((a < b) & (F.slice(intersection, 1, size) == col("common")))
            .filter(_meets_thresholds(shared, min_similarity))
            .select(a, b, shared.cast("long"))
            .toDF(*_PAIR_COLUMNS, "shared_matches")
        )

    def _busy_pairs(self, thresholds: DataFrame, min_similarity: float) -> DataFrame:
        """Find hot players' candidate pairs, skipping each side's ``needed`` - 1 largest matches."""
        bookings = join_skewed(self.bookings, thresholds, "player_id", "inner")
        order = [desc("size"), "match_id"]
        suffix_length = col("needed") - 1
        ranked = rank_up_to(bookings, ["player_id"], order, suffix_length, "largest")
        prefixes = materialize(ranked.filter(isnull("largest")))
        cooccurrences = _meet(prefixes.filter(_is_hot_player()), prefixes, "match_id")
        candidates = cooccurrences.filter(
            _meets_thresholds(least("one.load", "other.load"), min_similarity)
        )
        return _to_distinct_pairs(candidates, "one.player_id", "other.player_id")


def _is_hot_player() -> Column:
    return col("load") > _HOT_PLAYER_THRESHOLD


def _meets_thresholds(shared: Column, min_similarity: float) -> Column:
    union_size = col("one.total") + col("other.total") - shared
    min_shared = greatest("one.needed", "other.needed")
    return (shared >= min_shared) & (shared >= union_size * min_similarity - _EPSILON)


def _explode_combinations(rows: DataFrame, items: Column, size: int) -> DataFrame:
    """Emit one row per ``size``-element combination of ``items``, in array order, as ``common``."""
    exploded = rows.withColumn("_rest", items)
    for i in range(size):
        exploded = exploded.select("*", posexplode("_rest").alias("_at", f"_item{i}"))
        exploded = exploded.withColumn(
            "_rest", F.slice("_rest", col("_at") + 2, _HOT_PLAYER_THRESHOLD)
        ).drop("_at")
    combination = array(*(f"_item{i}" for i in range(size)))
    return exploded.select(*rows.columns, combination.alias("common"))


def _meet(ones: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Join rows as the structs ``one`` and ``other``, salting keys whose ``size`` is large."""
    num_partitions = int(ones.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = least(ceil(col("size") / _BLOCK_ROWS), lit(num_partitions))
    salt = pmod(xxhash64("player_id"), num_salts).alias("block")
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("block")
    left = ones.select(key, salt, struct(*ones.drop(key).columns).alias("one"))
    right = others.select(
        key, all_salts, struct(*others.drop(key).columns).alias("other")
    )
    return left.repartition(num_partitions, key, "block").join(right, [key, "block"])


def _find_large_match_candidates(large_matches: _Crowds, k: int) -> DataFrame:
    """Return candidate pairs that include each player's top ``k`` partners in large matches alone.

    Ties are broken by lowest id, so a top partner with a single shared match must be among the
    k + 1 lowest ids in that match. For repeat partners, players with the same set of large matches
    form an equivalence class, and only the k + 1 lowest ids in each class need to be compared.
    """
    bookings = large_matches.bookings.drop("load")
    digests = [bit_xor(xxhash64(lit(salt), "match_id")).alias(salt) for salt in "xy"]
    player_classes = materialize(bookings.groupBy("player_id").agg(*digests))
    representatives = top_k_per_key(player_classes, ["x", "y"], ["player_id"], k + 1)
    representative_matches = _Crowds(
        materialize(
            semi_join_all(bookings, "player_id", [representatives.select("player_id")])
        )
    )
    self_pairs = representative_matches.loads.selectExpr(
        "*", "player_id AS partner_id", "load AS shared_matches"
    )
    partner_pairs = _symmetrize_pairs(
        representative_matches.count(representative_matches.closest(k + 1))
    )
    first_per_class = representatives.filter(col("position") == 1).drop("position")
    top_partners = materialize(
        top_k_per_key(
            union_all([self_pairs, partner_pairs]).join(first_per_class, "player_id"),
            ["x", "y"],
            [desc("shared_matches"), "partner_id"],
            k + 1,
        )
    )
    repeat_pairs = join_skewed(
        player_classes, top_partners.select("x", "y", "partner_id"), ["x", "y"], "inner"
    )

    resolved = top_partners.filter(
        (col("position") == k + 1) & (col("shared_matches") > 1)
    )
    unresolved = join_skewed(
        player_classes, resolved.select("x", "y"), ["x", "y"], "left_anti"
    )
    lowest_ids = top_k_per_key(bookings, ["match_id"], ["player_id"], k + 1)
    lowest_ids = lowest_ids.select("match_id", col("player_id").alias("partner_id"))
    unresolved_bookings = semi_join_all(
        bookings, "player_id", [unresolved.select("player_id")]
    )
    single_match_pairs = join_skewed(
        unresolved_bookings, lowest_ids, "match_id", "inner"
    )
    return _to_distinct_pairs(
        union_all([single_match_pairs, repeat_pairs]), "player_id", "partner_id"
    )


def _add_large_match_counts(
    pairs: DataFrame, candidates: DataFrame, large_matches: _Crowds
) -> DataFrame:
    """Add shared large-match counts for the regular-match ``pairs`` and extra ``candidates``."""
    flagged = pairs
    for player_col in _PAIR_COLUMNS:
        flagged = flag_members(
            flagged,
            player_col,
            large_matches.loads.select("player_id"),
            f"{player_col}_in",
        )
    flagged = materialize(flagged)
    both_in_large_matches = col("player_a_in") & col("player_b_in")
    partial_counts = flagged.filter(both_in_large_matches).select(*pairs.columns)
    pairs_to_count = partial_counts.select(*_PAIR_COLUMNS).union(candidates).distinct()
    total_counts = (
        partial_counts.union(large_matches.count(pairs_to_count))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared_matches"), F.max("last_shared"))
    )
    return (
        flagged.filter(~both_in_large_matches)
        .select(*pairs.columns)
        .union(total_counts)
    )
