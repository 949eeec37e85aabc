"""Mix sources to target weights with weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, with a new random order on every pass. A document's virtual
finish time is (cumulative word count of its source) / (the source's target). Sorting by finish time
keeps the sources in their target proportions throughout the mix, which ends when the budget is
exhausted. Texts are read once to count words; only keys and sizes are shuffled.
"""

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from kickabout.llm.corpus import (
    document_key,
    indices,
    null_safe_skew_join,
    repeat_documents,
    text_or_empty,
    words,
)
from kickabout.operators.aggregates import total
from kickabout.operators.ordering import add_global_row_number, add_running_aggregate
from kickabout.sources.scratch import (
    drop_materialized,
    materialize_and_count,
    materialize_measured,
)

BUDGET_SHARE = 1.5
MAX_PASSES = 2

_SHUFFLE_BITS = 48
_RANGES_PER_PARTITION = 16


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), repeating ``cycle`` over sources in code point order, nulls last."""
    sources = docs.select("source").distinct()
    numbered = add_global_row_number(
        sources, [asc_nulls_last("source")], "number", start=0
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def build_fair_queue(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_SHARE,
    max_passes: int = MAX_PASSES,
    seed: int = 0,
) -> DataFrame:
    """Enqueue each row of (doc_id, text, source) ``max_passes`` times and flag those in the mix.

    The budget is ``budget_share`` times the total word count. It is allocated according to
    ``weights``, a table of (source, weight). Multiple weights for a source are summed, and a source
    without a positive weight gets no budget.

    The result has one row per document and ``pass``, with its ``key``, a ``row`` id to distinguish
    duplicate rows, ``size``, ``source``, ``source_size``, ``target``, virtual ``finish`` time,
    1-based ``position`` and an ``in_mix`` flag. Ties are broken by key for determinism. Empty texts
    are enqueued as usual, but a source with only empty texts has a target of 0 and is excluded from
    the mix.
    """
    if budget_share < 0 or max_passes < 1:
        raise ValueError(
            "budget_share must not be negative, and max_passes must be positive"
        )
    doc_sizes, num_docs = materialize_and_count(
        docs.select(
            document_key("source").alias("key"),
            monotonically_increasing_id().alias("row"),
            F.size(words(text_or_empty())).cast("long").alias("size"),
            "source",
        )
    )
    targets, budget = _allocate_budget(doc_sizes, weights, budget_share, max_passes)

    # Compute running sums over equal ranges of the sort key to spread a hot source across all tasks.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = _RANGES_PER_PARTITION * num_partitions
    size = col("size")
    random_key = shiftrightunsigned(
        xxhash64(lit(seed), "pass", "key"), 64 - _SHUFFLE_BITS
    )
    shuffled = doc_sizes.withColumn(
        "pass", explode(indices(lit(max_passes)))
    ).withColumn(
        "turn", shiftleft(col("pass").cast("long"), _SHUFFLE_BITS) + random_key
    )
    range_id = floor(col("turn") / (max_passes << _SHUFFLE_BITS) * num_ranges)
    with_source_cumsum = add_running_aggregate(
        shuffled, ["source"], "turn", size, F.sum, "served", stretch=range_id
    )
    with_finish_time = null_safe_skew_join(
        with_source_cumsum, targets, "source"
    ).withColumn("finish", try_divide("served", "target"))

    sort_keys = [asc_nulls_last("finish"), "key", "pass", "row"]
    queue = add_global_row_number(
        with_finish_time.drop("turn", "served"), sort_keys, "position"
    )
    drop_materialized(doc_sizes)
    range_id = floor(col("position") / max(num_docs * max_passes, 1) * num_ranges)
    with_global_cumsum = add_running_aggregate(
        queue, [], "position", size, F.sum, "spent", stretch=range_id
    )
    in_mix = col("finish").isNotNull() & (col("spent") <= budget)
    return with_global_cumsum.select(*queue.columns, in_mix.alias("in_mix"))


def summarize_mix(queue: DataFrame) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, copies) per queued document."""
    copy_counts = queue.groupBy(
        "row", "key.doc_id", "size", "source_size", "target", "source"
    ).agg(count_if("in_mix").alias("copies"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def select_mixed_documents(docs: DataFrame, queue: DataFrame) -> DataFrame:
    """Return each row of ``docs``, with all its columns, once per occurrence in the mix."""
    copy_counts = queue.filter("in_mix").groupBy("key").count()
    return repeat_documents(docs, document_key("source"), copy_counts)


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_passes: int
) -> tuple[DataFrame, float]:
    """Return (source, source_size, target) and the sum of the targets, using water-filling.

    Each target is the source's weight times a common level, capped at ``max_passes`` times its size.
    Budget that saturated sources cannot use is redistributed by raising the level until no more
    sources saturate.
    """
    weight = col("weight")
    capacity = col("source_size") * max_passes
    source_weights = (
        weights.filter(weight > 0).groupBy("source").agg(F.sum(weight).alias("weight"))
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, totals = materialize_measured(
        null_safe_skew_join(sources, source_weights, "source").withColumn(
            "weight", weight.cast("double")
        ),
        size=total("source_size"),
        most=total(when(weight > 0, capacity)),
    )
    budget = min(budget_share * totals["size"], totals["most"])
    level = 0.0
    while True:
        is_saturated = capacity <= level * weight
        allocated, unsaturated_weight = sources.agg(
            total(when(is_saturated, capacity)), total(when(~is_saturated, weight))
        ).first()
        next_level = (
            (budget - allocated) / unsaturated_weight if unsaturated_weight else -inf
        )
        if next_level <= level:
            break
        level = next_level
    target = when(weight > 0, least(level * weight, capacity)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target")), budget
