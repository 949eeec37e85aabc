"""Text quality rules with statistically calibrated cutoffs, using only native Spark expressions.

Implements Learn then Test (Angelopoulos et al., 2021). All cutoffs tighten together over a grid of
levels (the ``rung`` column). The grid is fixed before any label is seen, so all labelled documents
serve as a holdout set. For each stratum and level, an exact binomial test checks the null
hypothesis that the false rejection rate exceeds a given limit. Only levels for which that
hypothesis is rejected can be selected.
"""

from collections.abc import Sequence
from math import pi
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    explode,
    factorial,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kickabout.llm.corpus import (
    WORD_PATTERN,
    indices,
    null_safe_skew_join,
    get_valid_labels,
    let,
    text_or_empty,
    words,
)
from kickabout.operators.skew import join_skewed
from kickabout.sources.scratch import materialize, materialize_and_count

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Thresholds for the base rules, which apply regardless of the labels.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

NUM_CUTOFF_LEVELS = 40


class QualityRule(NamedTuple):
    """Rejects a document whose ``count`` / ``per`` ratio exceeds the selected cutoff."""

    name: str
    count: str
    per: str
    lenient: float
    strict: float

    def cutoffs(self) -> Column:
        """Return each level's cutoff, decreasing geometrically from ``lenient`` to ``strict``."""
        decay = (self.strict / self.lenient) ** (1 / (NUM_CUTOFF_LEVELS - 1))
        return transform(
            indices(lit(NUM_CUTOFF_LEVELS)),
            lambda level: self.lenient * F.pow(decay, level),
        )

    def rungs_passed(self) -> Column:
        ratio = coalesce(try_divide(self.count, self.per), lit(0.0))
        return size(F.filter(self.cutoffs(), lambda cutoff: ratio <= cutoff))


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.5, 0.005),
    QualityRule("capitals", "n_capitals", "word_chars", 0.9, 0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.9, 0.15),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.2),
    QualityRule("long_words", "word_chars", "n_words", 40, 9),
    QualityRule("short_words", "n_words", "word_chars", 0.9, 0.33),
)


def compute_text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return doc_id, ``stratum`` and the counts used by the rules, for each row of ``docs``.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines that contain a word
    and duplicate an earlier line, and ``n_repeat_words`` the words covered by a repeated n-gram.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select("doc_id", stratum, text, words(text), lines)
    tokenized = tokenized.toDF("doc_id", "stratum", "text", "words", "lines")

    def count_non_matching_chars(pattern: str) -> Column:
        return F.length(regexp_replace("text", f"{pattern}++", ""))

    counts = {
        "n_words": size("words"),
        "word_chars": F.length(concat_ws("", "words")),
        "n_symbols": F.length("text") - count_non_matching_chars(SYMBOL_PATTERN),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
        "n_lines": size("lines"),
        "n_capitals": count_non_matching_chars(r"\P{Lu}"),
        "n_non_letters": count_non_matching_chars(r"[\p{L}\s\p{M}]"),
    }
    return tokenized.select(
        "doc_id",
        "stratum",
        *(expr.cast("long").alias(name) for name, expr in counts.items()),
    )


def calibrate(
    holdout: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Select cutoffs for each stratum from labelled signals (``label`` is 1 for a good document).

    With probability at least 1 - ``error_rate``, no stratum's false rejection rate exceeds
    ``max_false_rejection``. The error rate is split evenly across strata (Bonferroni correction).
    Levels need no further correction: their p-values are non-decreasing, so this amounts to
    fixed-sequence testing.

    Among the levels that pass the test, select the one that maximises bad rejections minus good
    rejections, taking the middle level on ties. A stratum is omitted if no level both passes and
    has a positive net gain.
    """
    first_failure = _first_failure(rules)["rung"].alias("first_failure")
    histogram = holdout.groupBy("stratum", "label", first_failure).count()
    is_good = col("label") == 1
    is_rejected = col("first_failure") <= col("rung")

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    level_stats, num_strata = materialize_and_count(
        histogram.withColumn("rung", explode(indices(lit(NUM_CUTOFF_LEVELS))))
        .groupBy("stratum", "rung")
        .agg(
            count_documents(is_good).alias("n_good"),
            count_documents(is_good & is_rejected).alias("good_rejected"),
            count_documents(~is_good & is_rejected).alias("bad_rejected"),
        ),
        where=col("rung") == 0,
    )
    p_value = binomial_p_value(col("good_rejected"), col("n_good"), max_false_rejection)
    gain = col("bad_rejected") - col("good_rejected")
    stratum_window = Window.partitionBy("stratum")
    cutoffs = struct(*(rule.cutoffs()[col("rung")].alias(rule.name) for rule in rules))
    return (
        level_stats.withColumn("p_value", p_value)
        .filter((col("p_value") * num_strata <= error_rate) & (gain > 0))
        .withColumn("best", F.max(gain).over(stratum_window))
        .filter(gain == col("best"))
        .withColumn("tied", sort_array(collect_list("rung").over(stratum_window)))
        .filter(col("rung") == col("tied")[((size("tied") - 1) / 2).cast("int")])
        .select(*level_stats.columns, "p_value", cutoffs.alias("cutoffs"))
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
) -> DataFrame:
    """Return each document's signals, ``base_failed``, ``kept`` and the ``failed_rule``, if any.

    ``labels`` has columns (doc_id, quality); null and conflicting labels are ignored. The guarantee
    from ``calibrate`` covers documents that pass the base rules, which null and empty texts fail.
    If a stratum has too few labels for any level to pass the test, only the base rules apply.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    signals = materialize(compute_text_signals(docs, stratum))
    signals = signals.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    base_passed = ~col("base_failed")
    holdout = join_skewed(
        signals.filter(base_passed),
        get_valid_labels(labels, "quality"),
        "doc_id",
        "inner",
    )
    calibration = materialize(
        calibrate(holdout, rules, max_false_rejection, error_rate)
    )
    failed_rule = let(
        _first_failure(rules),
        lambda failure: when(failure["rung"] <= col("rung"), failure["rule"]),
    )
    return (
        null_safe_skew_join(signals, calibration.select("stratum", "rung"), "stratum")
        .select(*signals.columns, failed_rule.alias("failed_rule"))
        .withColumn("kept", base_passed & col("failed_rule").isNull())
    )


def binomial_p_value(k: Column, n: Column, rate: float) -> Column:
    """Return P(X <= k) for X ~ Binomial(n, rate) if k is below the mean, and 1 otherwise.

    The tail is summed relative to its largest term, P(X = k). Below the mean, the ratio
    P(X = k - j) / P(X = k) is less than exp(-j(j - 1) / 2k), so terms beyond j = 10 sqrt(k) + 10
    are negligible at double precision.
    """
    log_binomial_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    pmf_at_k = exp(
        log_binomial_coeff + k * log(lit(rate)) + (n - k) * log1p(lit(-rate))
    )
    lower_bound = greatest(k - ceil(10 * sqrt(k) + 10), lit(0))
    relative_tail_sum = aggregate(
        sequence(lower_bound, k),
        lit(1.0),
        lambda acc, j: 1 + acc * j * (1 - rate) / ((n - j + 1) * rate),
    )
    return when(k < n * rate, pmf_at_k * relative_tail_sum).otherwise(1.0)


def _log_factorial(n: Column) -> Column:
    """Return log(n!), using Stirling's series for n > 20, where it reaches double precision."""
    series = 1 / (12.0 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = n * log(n) - n + log(2 * pi * n) / 2 + series
    return when(n <= 20, log(factorial(n.cast("int")))).otherwise(stirling)


def _first_failure(rules: Sequence[QualityRule]) -> Column:
    """Return (rung, rule) for the lowest level that rejects a document.

    ``rung`` is ``NUM_CUTOFF_LEVELS`` if the document passes every level.
    """
    failures = (
        struct(r.rungs_passed().alias("rung"), lit(r.name).alias("rule")) for r in rules
    )
    return array_min(array(*failures))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting and comparing adjacent hashes."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (prev_hash == ngram["window"]) | (next_hash == ngram["window"])

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("window"), i.alias("start"))
        )
        num_repeated = let(
            let(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(hashes)) < size(hashes), num_repeated
        ).otherwise(0)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(all_words[start + offset] for offset in range(REPEAT_WINDOW)))

    return let(
        transform(indices(size(all_words) - REPEAT_WINDOW + 1), hash_ngram),
        count_from_hashes,
    )
