"""Test each pipeline stage, and how every operator handles edge-case tables."""

import re
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kickabout.llm import queries
from kickabout.session import run_concurrently
from tests.llm.support import (
    SCHEMAS,
    as_bytes,
    edge_case_documents,
    read_rows,
    token_ids,
)
from tests.support.plans import plan_of, written_plans
from tests.support.tables import multiset, rows_of

JVM_ONLY_QUERIES = [
    queries.personal_data,
    queries.reply_ordered_conversations,
    queries.quality_verdicts,
    queries.source_mix,
]
PYTHON_WORKER_QUERIES = [
    queries.stored_token_ids,
    queries.nearest_neighbours,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.license_findings,
    queries.packed_pieces,
]
COLLIDING_COLUMN_NAMES = """key row copies spans changed score label words size count term ids start length
    fingerprint stratum position message blocks vector band weight target rank a.b""".split()


@pytest.fixture(scope="module")
def odd_tables():
    return {
        "documents": [
            *edge_case_documents(),
            (900, "Made up: Zed at zed@mail.test", "en", "a", 29),
        ],
        "labels": [
            (-20, 1, 0),
            (-20, 1, 0),
            (-13, None, None),
            (None, 0, 1),
            (12345, 1, 1),
        ],
        "embeddings": [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (20, None), (None, None)],
        "conversations": [
            (1, 0, "user", "Hello."),
            (1, 1, None, "> hello"),
            (None,) * 4,
        ],
    }


@pytest.fixture(scope="module")
def clashing_folder(make_corpus, odd_tables):
    folder = make_corpus(**odd_tables)
    for path in (f"{folder}/{name}.parquet" for name in SCHEMAS):
        table = pq.read_table(path)
        for name in COLLIDING_COLUMN_NAMES:
            table = table.append_column(name, pa.array([name] * len(table)))
        pq.write_table(table, path)
    return folder


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_WORKER_QUERIES)
def test_query_ignores_extra_columns_and_handles_empty_input(
    spark, make_corpus, odd_tables, clashing_folder, query
):
    folders = (make_corpus(**odd_tables), clashing_folder, make_corpus())
    with written_plans() as plans:
        baseline, extended, empty = run_concurrently(
            spark, *(partial(query, spark, f) for f in folders)
        )
    assert multiset(extended) == multiset(baseline) != multiset(empty) == multiset([])
    assert empty.dtypes == baseline.dtypes

    forbidden_nodes = "Cartesian|NestedLoop|BatchEvalPython" + "|Python|Arrow|RDD" * (
        query in JVM_ONLY_QUERIES
    )
    assert not re.search(forbidden_nodes, "".join([*plans, plan_of(baseline)]))


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, clashing_folder, target
):
    assert corpus_pipeline.run(spark, clashing_folder, target).count() > 0
    input_dtypes = spark.read.parquet(f"{clashing_folder}/documents.parquet").dtypes
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.read.parquet(f"{target}/{name}")
        assert stage_output.dtypes == input_dtypes
        assert {row[5:] for row in rows_of(stage_output)} == {
            tuple(COLLIDING_COLUMN_NAMES)
        }


def test_empty_corpus_produces_no_sequences(spark, make_corpus):
    assert corpus_pipeline.run(spark, make_corpus()).isEmpty()


def test_each_stage_processes_previous_stage_output(spark, medium_folder, target):
    pieces = corpus_pipeline.run(spark, medium_folder, target)
    non_toxic, deduplicated, masked, mixed = (
        rows_of(spark.read.parquet(f"{target}/{name}").select("doc_id", "text"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    labels = read_rows(medium_folder, "labels", "doc_id", "toxic")
    confusion_matrix = multiset(
        (toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels
    )
    assert (
        confusion_matrix[1, False] > 3 * confusion_matrix[1, True]
        and confusion_matrix[0, True] > 50 * confusion_matrix[0, False]
    )

    assert set(deduplicated) < set(non_toxic) and len(deduplicated) > 0.8 * len(
        non_toxic
    )
    assert len({text for _, text in deduplicated}) == len(deduplicated)

    assert dict(masked).keys() == dict(deduplicated).keys()
    assert all(re.search("[0-9@]", text) for _, text in set(deduplicated) - set(masked))
    assert any("@" in text for _, text in deduplicated) and not any(
        "@" in text for _, text in masked
    )

    assert set(mixed) <= set(masked) and set(multiset(mixed).values()) == {1, 2}
    assert multiset(pieces.filter("piece = 0").select("doc_id", "ids")) == multiset(
        (doc_id, as_bytes(token_ids(text)[:4096])) for doc_id, text in mixed
    )
