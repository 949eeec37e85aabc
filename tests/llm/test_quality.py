"""Test quality signals against SQL, p-values against exact sums, and the false rejection bound."""

import random
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col

from kickabout.llm.quality import (
    QualityRule,
    binomial_p_value,
    calibrate,
    evaluate_quality,
)
from kickabout.llm.queries import quality_verdicts
from tests.llm.support import (
    SCHEMAS,
    documents,
    edge_case_documents,
    prose,
    read_rows,
    run_reference_sql,
)
from tests.support.tables import multiset, make_df, rows_of

SHARE_RULES = [QualityRule("share", "n", "of", 1.0, 0.5)]


def make_holdout_df(spark, rows):
    return make_df(
        spark, [(*row, 1) for row in rows], "stratum int, label int, n double, of int"
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_signals_match_reference_sql(spark, small_folder, make_corpus, tables):
    rng = random.Random(0)
    texts = [row[1] and row[1][:9000] for row in edge_case_documents()]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "\r\n", "#|", "é"], k=n))
        for n in range(300)
    ]
    folder = (
        make_corpus(documents=list(enumerate(texts)))
        if tables == "odd"
        else small_folder
    )
    verdicts = rows_of(quality_verdicts(spark, folder))
    expected = run_reference_sql(folder, "documents", "quality_signals")
    assert multiset(row[:7] for row in verdicts) == multiset(expected)
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in verdicts)


def test_p_values_match_exact_binomial_tail(spark):
    cases = [
        (0, 1),
        (0, 59),
        (1, 21),
        (3, 100),
        (20, 500),
        (21, 500),
        (180, 4000),
        (249, 5000),
    ]
    df = make_df(
        spark, [*cases, (5, 100), (0, 0), (499_950_000, 10**10)], "k bigint, n bigint"
    )
    actual = rows_of(df.select(binomial_p_value(col("k"), col("n"), 0.05)))
    numerators = [
        sum(comb(n, j) * 19 ** (n - j) for j in range(k + 1)) for k, n in cases
    ]
    expected = [
        Fraction(numerator, 20**n) for numerator, (_, n) in zip(numerators, cases)
    ]
    assert [p for (p,) in actual[:-1]] == pytest.approx(
        [*map(float, expected), 1, 1], rel=1e-9
    )
    assert actual[-1][0] == pytest.approx(0.01089, rel=1e-3)


def test_more_strata_need_more_labels(spark):
    def make_stratum(stratum_id, num_good):
        return [(stratum_id, 1, 0.0)] * num_good + [(stratum_id, 0, 2.0)]

    def certified_strata(rows):
        return sorted(
            row[0]
            for row in rows_of(calibrate(make_holdout_df(spark, rows), SHARE_RULES))
        )

    assert certified_strata(make_stratum(1, 59)) == [1]
    assert certified_strata(make_stratum(1, 58)) == []
    assert certified_strata(make_stratum(1, 71) + make_stratum(2, 72)) == [2]


def test_false_rejection_is_bounded_per_stratum_when_labels_favour_strict_cutoffs(
    spark,
):
    rng = random.Random(0)
    rows = [
        (stratum_id, 1, rng.random()) for stratum_id in range(100) for _ in range(300)
    ]
    rows += [
        (stratum_id, 0, rng.uniform(0.6, 1))
        for stratum_id in range(100)
        for _ in range(300)
    ]
    calibrated = calibrate(
        make_holdout_df(spark, rows), SHARE_RULES, max_false_rejection=0.2
    )
    false_rejection_rates = [
        1 - cutoff for (cutoff,) in rows_of(calibrated.select("cutoffs.share"))
    ]
    assert len(false_rejection_rates) == 100
    assert 0.05 < min(false_rejection_rates) and max(false_rejection_rates) <= 0.2


def test_calibrates_cutoffs_per_stratum(spark):
    def text_with_symbols(seed, symbols):
        return prose(seed, 40).replace(" ", f"{symbols} ")

    cases = [("prose", "", 1), ("prose", "#", 0), (None, "#", 1), (None, "#####", 0)]
    rows = [
        (n, text_with_symbols(n, cases[n % 4][1]), cases[n % 4][0]) for n in range(440)
    ]
    labels = [(n, cases[n % 4][2]) for n in range(400)] + [(1, None), (2, 0), (None, 1)]
    docs = documents(spark, [*rows, (999, text_with_symbols(0, "#"), "unlabelled")])
    verdicts = evaluate_quality(docs, make_df(spark, labels, SCHEMAS["labels"]))
    kept_by_id = dict(rows_of(verdicts.select("doc_id", "kept")))
    assert kept_by_id == {n: bool(cases[n % 4][2]) for n in range(440)} | {999: True}


def test_keeps_good_and_rejects_most_bad_held_out_documents(
    spark, medium_folder, make_corpus
):
    labels = read_rows(medium_folder, "labels", "doc_id", "quality")
    docs = read_rows(medium_folder, "documents", "doc_id", "text")
    verdicts = quality_verdicts(spark, make_corpus(documents=docs, labels=labels[::2]))
    kept_by_id = dict(
        rows_of(verdicts.filter("NOT base_failed").select("doc_id", "kept"))
    )
    held_out = [
        (label, kept_by_id[doc_id])
        for doc_id, label in labels[1::2]
        if doc_id in kept_by_id
    ]
    bad_verdicts, good_verdicts = (
        [is_kept for label, is_kept in held_out if label == target_label]
        for target_label in (0, 1)
    )
    assert sum(good_verdicts) >= 0.98 * len(good_verdicts)
    assert sum(bad_verdicts) <= 0.1 * len(bad_verdicts)
