"""Lookups, membership tests and time-range joins.

No input table is forced to broadcast. Spark broadcasts a side based on its measured size, and
otherwise splits skewed partitions at run time. It cannot split the right side of a semi or anti
join, so that side is deduplicated before the shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    raise_error,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from kickabout.functions.clock import time_slot
from kickabout.operators.skew import hide_partitioning, join_skewed

# Maximum Bloom filter size in 64-bit words. About 10% of the bits are set at 7 million members.
_BITMAP_WORDS = 1 << 20


def enrich(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each lookup table in turn; ``lookups`` maps each join key to its table."""
    return reduce(lambda acc, key: join_skewed(acc, lookups[key], key), lookups, df)


def decode(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value_col: str,
    columns: Mapping[str, str],
    *,
    unique: bool = True,
) -> DataFrame:
    """Decode several columns with one lookup table; ``columns`` maps input to output names.

    Unmatched values decode to null. Set ``unique`` to false if the lookup key may have duplicates:
    a row that matches multiple entries then fails the query instead of being duplicated.
    """
    if unique:
        entries = lookup_df.select(key, value_col, lit(1))
    else:
        entries = hide_partitioning(
            lookup_df.groupBy(key).agg(any_value(value_col), count("*")), key
        )
    for input_col, output_col in columns.items():
        duplicate_error = raise_error(
            concat(lit(f"several entries for {input_col} "), input_col)
        )
        df = (
            df.join(
                entries.toDF("_key", "_value", "_n"),
                col(input_col) == col("_key"),
                "left",
            )
            .withColumn(
                output_col,
                when(col("_n") > 1, duplicate_error).otherwise(col("_value")),
            )
            .drop("_key", "_value", "_n")
        )
    return df


def semi_join_all(df: DataFrame, key: str, key_sets: Sequence[DataFrame]) -> DataFrame:
    """Keep rows whose key is in every single-column table, without duplicating any row."""
    filtered = df
    for members in key_sets:
        filtered = join_skewed(filtered, members.toDF(key).distinct(), key, "left_semi")
    return filtered.select(*df.columns)


def anti_join(df: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Remove rows whose key is in a single-column table. Rows with a null key are kept."""
    return join_skewed(df, members.toDF(key).distinct(), key, "left_anti").select(
        *df.columns
    )


def flag_members(
    df: DataFrame, key: str, members: DataFrame, output_col: str
) -> DataFrame:
    """Add a non-null flag for whether each row's key is in a single-column table."""
    flags = members.toDF(key).distinct().withColumn(output_col, lit(True))
    return join_skewed(df, flags, key).select(
        *df.columns, col(output_col).isNotNull().alias(output_col)
    )


def flag_bloom_candidates(
    df: DataFrame, members: DataFrame, output_col: str
) -> DataFrame:
    """Flag rows that may match ``members`` on its columns, using a single-hash Bloom filter.

    Members are hashed into a bitmap of bounded size, which is broadcast to avoid shuffling ``df``.
    Rows with equal keys get the same flag. False positives increase as the bitmap fills, but there
    are no false negatives.
    """
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType) for key in members.columns)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = members.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    probed = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return probed.select(*df.columns, is_set.alias(output_col))


def filter_bloom_candidates(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep only the rows flagged by ``flag_bloom_candidates`` to reduce shuffle volume."""
    return (
        flag_bloom_candidates(df, members, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def semi_join_any(df: DataFrame, key_sets: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows where at least one of the named columns matches its single-column table."""
    flagged = df
    for key, members in key_sets.items():
        flagged = flag_members(flagged, key, members, f"_in_{key}")
    return flagged.filter(reduce(or_, (col(f"_in_{key}") for key in key_sets))).select(
        *df.columns
    )


def find_reachable_keys(
    frontier: DataFrame, edge_tables: Sequence[DataFrame]
) -> DataFrame:
    """Traverse (from, to) tables in order from a single-column table and return the final keys."""
    for edges in edge_tables:
        source, target = edges.columns
        frontier = semi_join_all(edges, source, [frontier]).select(target)
    return frontier


def flag_within_gap(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows for which ``other_df`` has a row with the same key at most ``gap`` away in time.

    Time is bucketed into slots of twice the gap, so the interval around each ``other_df`` row
    covers the end of one slot and the start of the next. Each slot aggregates to two timestamps
    regardless of its row count, which avoids generating row pairs and spreads a hot key across
    slots. A Bloom filter prunes slots that cannot match ``df`` before the shuffle.
    """
    timestamp = col(time_col)
    first_slot = time_slot(timestamp - gap, 2 * gap)
    bucketed = df.withColumn("_slot", time_slot(time_col, 2 * gap))
    both_slots = posexplode(array(first_slot, first_slot + 1)).alias("pos", "_slot")
    slot_bounds = (
        filter_bloom_candidates(
            other_df.select(key, time_col, both_slots), bucketed.select(key, "_slot")
        )
        .groupBy(key, "_slot")
        .agg(
            F.min(when(col("pos") == 0, timestamp - gap)).alias("_near_from"),
            F.max(when(col("pos") == 1, timestamp + gap)).alias("_near_until"),
        )
    )
    is_within_gap = (timestamp >= col("_near_from")) | (timestamp <= col("_near_until"))
    return join_skewed(bucketed, slot_bounds, [key, "_slot"]).select(
        *df.columns, coalesce(is_within_gap, lit(False)).alias(output_col)
    )


def self_join_within_gap(
    df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Join each row to same-key rows from its own time to ``gap`` later, including itself.

    Returns the key and both rows as the structs ``first`` and ``second``. Rows are joined within
    slots a few gaps wide, which spreads hot keys and keeps the work proportional to the output.
    """

    def explode_slots(struct_name: str, lookahead: timedelta) -> DataFrame:
        slot_bounds = (
            time_slot(col(time_col) + offset, 3 * gap)
            for offset in (timedelta(0), lookahead)
        )
        slot = explode(sequence(*slot_bounds)).alias("_slot")
        return df.select(key, slot, struct(*df.columns).alias(struct_name))

    start_time = col("first")[time_col]
    return (
        explode_slots("first", gap)
        .join(explode_slots("second", timedelta(0)), [key, "_slot"])
        .filter(col("second")[time_col].between(start_time, start_time + gap))
        .drop("_slot")
    )
