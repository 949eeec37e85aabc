"""Tokenization helpers, document keys, and joins that apply operator results to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from kickabout.operators.skew import join_skewed

# Words are delimited by ASCII whitespace; a term is a run of letters and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]+"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def terms(text: Column) -> Column:
    """Extract the lowercased terms from ``text``, in order."""
    return regexp_extract_all(lower(text), lit(TERM_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0 to ``count`` - 1; unlike ``sequence``, it is empty for a count below 1."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def accumulate(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine``.

    The stride doubles on each pass (Hillis-Steele scan). Appending one running total at a time
    would copy the array for every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def step_indices(array: Column) -> Column:
        return indices(ceil(log2(size(array))).cast("int"))

    return let(values, lambda array: aggregate(step_indices(array), array, scan_step))


def document_key(*extra_cols: str) -> Column:
    """Build a row key from ``doc_id`` and a hash of ``text`` and ``extra_cols``.

    The key is never null, distinguishes different rows sharing an id, and sorts by id, nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id"),
        xxhash64("text", *extra_cols).alias("digest"),
    )


def null_safe_skew_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Null-safe join of possibly skewed rows to a lookup table with one row per ``key`` value."""
    wrapped_dfs = (df.withColumn(key, struct(key)) for df in (skewed_df, lookup_df))
    return join_skewed(*wrapped_dfs, key, how).withColumn(key, col(key)[key])


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return (doc_id, label) where ``label_col`` is 0 or 1, dropping ids whose labels conflict."""
    return (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def repeat_documents(docs: DataFrame, key: Column, copy_counts: DataFrame) -> DataFrame:
    """Deduplicate by ``key``, then replicate each row per ``copy_counts``, a (key, count) table."""
    # Match the key types exactly so that the join reuses the deduplication shuffle.
    key = key.cast(copy_counts.schema[0].dataType).alias("key")
    deduplicated = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    with_counts = deduplicated.join(copy_counts.toDF("key", "copies"), "key")
    return with_counts.select("row", explode(indices(col("copies")))).select("row.*")
