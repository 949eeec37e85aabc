"""Test source targets against reference water-filling, and check the fair queue's invariants."""

from collections import Counter
from itertools import cycle

import pytest

from kickabout.llm.mixing import (
    cyclic_weights,
    build_fair_queue,
    select_mixed_documents,
    summarize_mix,
)
from kickabout.llm.queries import source_mix
from tests.llm.support import documents, edge_case_documents, read_rows, split_words
from tests.support.tables import multiset, make_df, rows_of


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, budget, targets = (
        dict(zip(sources, cycle([3, 1, 2]))),
        1.5 * sizes.total(),
        {},
    )
    while True:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_each_source_is_within_one_document_of_its_target(
    spark, medium_folder, make_corpus, tables
):
    folder = (
        make_corpus(documents=edge_case_documents())
        if tables == "odd"
        else medium_folder
    )
    docs = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, source in read_rows(
            folder, "documents", "doc_id", "text", "source"
        )
    ]
    sizes, selected_words = Counter(), Counter()
    for _, size, source in docs:
        sizes[source] += size
    targets = reference_targets(sizes)
    max_doc_size = max(size for _, size, _ in docs)

    mix = rows_of(source_mix(spark, folder))
    assert multiset((row[0], row[1], row[5]) for row in mix) == multiset(docs)
    for _, size, source_size, target, num_words, source, _ in mix:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert num_words in (0, size, 2 * size)
        selected_words[source] += num_words
    assert all(
        abs(selected_words[source] - targets[source]) <= max_doc_size
        for source in sizes
    )
    assert 0 <= 1.5 * sizes.total() - selected_words.total() < max_doc_size


def test_queue_is_sorted_by_finish_time_and_fair_at_every_position(spark, configure):
    sources = ["hot" if n % 3 else "abc"[n % 9 // 3] for n in range(900)]
    rows = [(n, "w " * (1 + n % 9), None, source) for n, source in enumerate(sources)]

    def collect_queue(docs):
        queue = build_fair_queue(docs, cyclic_weights(docs, (3, 1, 2)))
        columns = [
            "position",
            "source",
            "size",
            "target",
            "finish",
            "in_mix",
            "key.doc_id",
            "pass",
        ]
        return sorted(rows_of(queue.select(*columns)))

    queue = collect_queue(documents(spark, rows))
    cumulative_words = Counter()
    assert [row[0] for row in queue] == list(range(1, 1801))
    assert [row[4] for row in queue] == sorted(row[4] for row in queue)
    for _, source, size, target, finish_time, in_mix, *_ in queue:
        cumulative_words[source] += size
        assert finish_time == pytest.approx(cumulative_words[source] / target)
        assert in_mix == (cumulative_words.total() <= 1.5 * 4500)
    hot_entries = [row[6:] for row in queue if row[1] == "hot"]
    assert [pass_index for _, pass_index in hot_entries] == [0] * 600 + [1] * 600
    assert hot_entries[:600] != sorted(hot_entries[:600])

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_queue(documents(spark, rows[::-1])) == queue


def test_mix_follows_explicit_weights_and_excludes_unweighted_sources(spark):
    sources = ["a", "b", "c", None] * 100
    docs = documents(
        spark, [(n, "one two", None, source) for n, source in enumerate(sources)]
    )
    weights = make_df(
        spark, [("a", 1), (None, 3), ("b", 0), ("z", 9)], "source string, weight int"
    )
    queue = build_fair_queue(docs, weights, budget_share=0.25, max_passes=1)
    selected_words = summarize_mix(queue).groupBy("source").sum("taken")
    assert dict(rows_of(selected_words)) == {"a": 50, None: 150, "b": 0, "c": 0}


def test_documents_appear_once_per_selected_pass(spark):
    docs = documents(spark, edge_case_documents())
    queue = build_fair_queue(
        docs, cyclic_weights(docs, (1,)), budget_share=5, max_passes=3
    )
    assert multiset(select_mixed_documents(docs, queue)) == multiset(rows_of(docs) * 3)
