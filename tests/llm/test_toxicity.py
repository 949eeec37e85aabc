"""Tests for the toxicity classifier, including gradient checks and held-out evaluation.

The insults are invented words.
"""

import zlib
from itertools import count

import numpy as np
import pytest

from kickabout.llm import convnet, toxicity
from kickabout.llm.queries import toxicity_scores
from tests.llm.support import SCHEMAS, documents, edge_case_documents, prose, read_rows
from tests.support.plans import plan_of
from tests.support.tables import multiset, make_df, rows_of


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_toxic_corpus():
    insults = ["Snarfwit, grumbletoad!" * (n % 5 == 0) for n in range(300)]
    texts = [
        f"{prose(n, 15)} {insult} {prose(-n, 9)}" for n, insult in enumerate(insults)
    ]
    labels = [(n, None, int(bool(insult))) for n, insult in enumerate(insults, 100)]
    return list(enumerate(texts, 100)), labels


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    document = rng.permutation(24).reshape(12, 2)
    base_model = convnet.train([document] * 3, np.array([0, 1, 0]))
    param_names = convnet.Gradients._fields[1:]
    model = base_model._replace(
        **{n: rng.normal(0, 0.2, getattr(base_model, n).shape) for n in param_names}
    )
    model.filters[base_model.filters == 0] = 0
    embedding_rows, word_grads, *dense_grads = model.gradients(document, 1)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, embedding_rows, word_grads)

    for name, gradient in zip(param_names, [embedding_grads, *dense_grads]):
        weights = getattr(model, name)
        step = 1e-7 * rng.normal(size=weights.shape) * (weights != 0)
        perturbed_model = model._replace(**{name: weights + step})
        loss_delta = np.log(
            model.probability(document) / perturbed_model.probability(document)
        )
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_wider_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = np.arange(1200) % 2
    texts = [
        [*rng.integers(3, 9, 2), *([1, 2] if label else [2, 1]), 9] for label in labels
    ]
    examples = [np.array(words)[:, None] for words in texts]
    model = convnet.train(examples[:1000], labels[:1000])
    assert [model.probability(example) > 0.5 for example in examples[1000:]] == list(
        labels[1000:] == 1
    )


def test_learns_rare_stem_from_three_documents_with_unique_word_forms():
    rng = np.random.default_rng(0)
    common_insult = (1, 2)
    rare_stem = 3
    form_ids = count(10_000)

    def make_document(*words):
        return np.array(
            [*((word, word + 1000) for word in rng.integers(10, 300, 40)), *words]
        )

    def make_document_with_unseen_forms():
        return make_document(*((next(form_ids), rare_stem) for _ in range(4)))

    toxic = [make_document(*[common_insult] * 4) for _ in range(60)]
    toxic += [make_document_with_unseen_forms() for _ in range(3)]
    clean = [make_document() for _ in range(240)]
    model = convnet.train(toxic + clean, np.repeat([1, 0], [len(toxic), len(clean)]))
    assert all(
        model.probability(make_document_with_unseen_forms()) > 0.5 for _ in range(20)
    )
    assert all(model.probability(make_document()) < 0.5 for _ in range(200))


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_folder, make_corpus
):
    labels = read_rows(medium_folder, "labels", "doc_id", "quality", "toxic")
    scores = {
        row[0]: row[1:4] for row in rows_of(toxicity_scores(spark, medium_folder))
    }
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (held_out, predicted) == (
            is_held_out(doc_id),
            score >= 0.5,
        ) and 0 <= score <= 1
    confusion_matrix = multiset(
        (toxic, scores[n][2]) for n, _, toxic in labels if is_held_out(n)
    )
    assert confusion_matrix[1, 1] >= confusion_matrix[1, 0] + confusion_matrix[0, 1]
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
        <= 0.06 * confusion_matrix.total()
    )

    flipped_folder = make_corpus(
        documents=read_rows(medium_folder, "documents", "doc_id", "text")[::-1],
        labels=[
            (n, None, 1 - toxic if is_held_out(n) else toxic) for n, _, toxic in labels
        ],
    )
    assert {
        row[0]: row[1:4] for row in rows_of(toxicity_scores(spark, flipped_folder))
    } == scores


def test_drops_text_with_trailing_insult_and_keeps_edge_case_rows(spark):
    labelled, labels = make_toxic_corpus()
    toxic = [
        (None, "snarfwit grumbletoad"),
        (7000, prose(1, 20_000) + " Snarfwits, grumbletoads"),
    ]
    clean = edge_case_documents() + [
        row for row, label in zip(labelled, labels) if not label[2]
    ]
    labels = make_df(
        spark, [*labels, (101, 1, None), (None, 1, 1), (102, 1, 1)], SCHEMAS["labels"]
    )
    docs_df = documents(spark, edge_case_documents() + labelled + toxic)
    filtered_df = toxicity.drop_toxic(
        docs_df, toxicity.train_classifier(docs_df, labels)
    )
    assert "Exchange hashpartitioning" not in plan_of(filtered_df)
    assert plan_of(filtered_df).count("ArrowEvalPython") == 1
    assert multiset(filtered_df) == multiset(documents(spark, clean))


@pytest.mark.parametrize("bound", [{"max_rows": 50}, {"max_words": 1200}])
def test_limits_training_sample_but_scores_every_document(spark, monkeypatch, bound):
    captured = []

    def spy_train(examples, *args):
        captured.extend(examples)
        return convnet.train(examples, *args)

    monkeypatch.setattr(toxicity, "train", spy_train)
    docs, labels = make_toxic_corpus()
    docs = documents(spark, docs)
    labels = make_df(spark, labels, SCHEMAS["labels"])
    config = toxicity.SamplingConfig(**bound)
    classifier = toxicity.train_classifier(docs, labels, config)
    assert toxicity.classify_toxicity(docs, classifier).count() == 300
    assert (
        45 <= len(captured) <= config.max_rows
        and sum(map(len, captured)) <= config.max_words
    )


def test_calibrates_thresholds_per_language_with_minimal_adjustment(spark):
    rows = [
        ("harsh", 0.705, 0),
        ("harsh", 0.9, 1),
        (None, 0.305, 1),
        (None, 0.1, 0),
    ] * 20
    rows += [("thin", 0.95, 0)]
    holdout_df = make_df(spark, rows, "lang string, score double, label int")
    thresholds = dict(rows_of(toxicity.calibrate_thresholds(holdout_df)))
    assert thresholds == {"harsh": 0.71, None: 0.3, "thin": 0.5}


def test_keeps_all_documents_when_there_are_no_labels(spark):
    docs_df = documents(spark, edge_case_documents())
    classifier = toxicity.train_classifier(
        docs_df, make_df(spark, [], SCHEMAS["labels"])
    )
    assert multiset(toxicity.drop_toxic(docs_df, classifier)) == multiset(docs_df)
