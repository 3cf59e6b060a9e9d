"""Tests for the toxicity model's gradients, threshold calibration, and held-out accuracy.

The insults in these tests are synthetic and give the classifier a signal to learn.
"""

import numpy as np
import pyarrow as pa
import pytest

from playtrail.llm import convnet
from playtrail.llm.queries import toxicity_scores
from playtrail.llm.sampling import SampleLimits, sample_training_data
from playtrail.llm.text import RaggedArray
from playtrail.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from playtrail.session import configured
from tests.llm.support import (
    LARGE_SCALE_CONF,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    random_text,
    select,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, f"{random_text(9, n)} {'nincompoop' * (n % 2)} {random_text(9, -n)}")
        for n in range(10, 200)
    ]
    labels = [(n, n % 2) for n, _ in texts] + [
        (1, 0),
        (2, None),
        (None, 1),
        (11, 0),
        (6, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, [*texts, *EDGE_CASE_DOCUMENTS]))
    return fit_toxicity_model(
        docs_df, with_conflicting_columns(create_df(spark, LABEL_SCHEMA, labels))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    num_filters = 24
    window_dim = 3 * convnet.EMBEDDING_DIM
    weights = [
        rng.normal(0, 0.2, shape)
        for shape in [(num_filters, window_dim), num_filters, num_filters, 1]
    ]
    network = convnet.ConvNet(None, *weights)
    embeddings = rng.normal(size=(14, convnet.EMBEDDING_DIM))
    labels = np.array([1, 0])

    def compute_loss():
        conv_output = (
            np.array([embeddings[n : n + 3].ravel() for n in range(12)])
            @ network.kernel.T
        )
        max_pooled = np.array(
            [conv_output[:5].max(axis=0), conv_output[5:].max(axis=0)]
        )
        logits = (
            np.maximum(max_pooled + network.filter_bias, 0) @ network.output
            + network.output_bias
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, positions, word_grads = convnet.compute_gradients(
        network, RaggedArray.of_lengths(embeddings, [5, 7]), labels
    )
    embedding_grads = np.zeros_like(embeddings)
    np.add.at(embedding_grads, positions, word_grads)
    for param, grad in zip([*weights, embeddings], [*weight_grads, embedding_grads]):
        step = 1e-7 * rng.normal(size=param.shape) * (grad != 0)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(grad * step), rel=1e-3
        )


def test_wide_filters_learn_word_order():
    phrases = ["lost get", "get lost"]
    texts = pa.array(
        f"{random_text(3, n)} {phrases[n % 2]} {random_text(3, -n)}" for n in range(400)
    )
    labels = np.arange(400) % 2
    network = convnet.train(texts[:300], labels[:300], steps=1500, seed=0)
    assert np.mean((network.scores(texts[300:]) >= 0.5) == labels[300:]) > 0.95


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    toxic_records = [
        (20, f"{LONG_TEXT} NINCOMPOOP!"),
        (21, f"nincompoop {LONG_TEXT}"),
        (22, "Nincompoops"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCUMENTS, *toxic_records])
    ).selectExpr("*", "1 AS score")
    actual = rows(score_toxicity(docs_df, model))
    assert all(0 <= row.score <= 1 for row in actual)
    assert sorted(row.doc_id for row in actual if row.rejected) == [20, 21, 22]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows((row[:4] for row in rows(filtered_df)), EDGE_CASE_DOCUMENTS)


def test_score_depends_only_on_text(spark, model):
    text = random_text(30, "same")
    records = [
        (1, text, "en", "a"),
        (2, "nincompoop"),
        (3, text, None, "b"),
        (4, ""),
        (5, None),
    ]
    scores = dict(
        rows(score_toxicity(documents(spark, records), model).select("doc_id", "score"))
    )
    assert (scores[1], scores[4]) == pytest.approx((scores[3], scores[5]))


def test_model_fitted_without_labels_rejects_nothing(spark, model):
    untrained_model = fit_toxicity_model(
        documents(spark, []), create_df(spark, LABEL_SCHEMA, [])
    )
    assert drop_toxic(make_edge_case_documents(spark), untrained_model).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert rows(score_toxicity(documents(spark, []), model)) == []


def test_label_join_handles_hot_key_without_broadcast(spark):
    docs_df = documents(
        spark, [(1, "a nincompoop")] * 200 + [(2, "a friend"), (None, "a guest")] * 30
    )
    labels_df = create_df(spark, LABEL_SCHEMA, [(1, 1), (2, 0), (None, 1)])
    baseline_scores = rows(
        score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df, steps=20))
    )
    with configured(spark, LARGE_SCALE_CONF):
        salted_scores = rows(
            score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df, steps=20))
        )
    assert_same_rows(salted_scores, baseline_scores)


def test_calibrated_thresholds_separate_classes_per_language(spark):
    shifted = [
        ("de", 0, 0.105),
        ("de", 1, 0.305),
        (None, 0, 0.705),
        (None, 1, 0.9),
    ] * 20
    scored = [*shifted, ("en", 0, 0.0), ("en", 1, 1.0), ("fr", 1, 0.05)]
    thresholds_df = calibrate_thresholds(
        create_df(spark, "lang string, label int, score double", scored), 2.0
    )
    assert dict(rows(thresholds_df)) == {"de": 0.3, None: 0.71, "en": 0.5, "fr": 0.5}


def test_training_sample_respects_limits_and_retains_minority_class(spark):
    majority_class = [(random_text(n % 50, n), 0) for n in range(2000)] + [
        ("a hot copy", 0)
    ] * 1000
    examples_df = create_df(
        spark, "text string, label int", [*majority_class, ("rare", 1), (LONG_TEXT, 0)]
    )
    limits = SampleLimits(rows=100, text_bytes=20_000)
    sample = sample_training_data(examples_df, limits, seed=0)
    texts = sample["text"].to_pylist()
    assert "rare" in texts and 10 < len(texts) == len(set(texts)) <= 100
    assert sum(map(len, texts)) <= 20_000
    assert sample_training_data(examples_df.repartition(5), limits, seed=0) == sample


def test_held_out_precision_and_recall(spark, large_dir):
    labels = dict(select(large_dir, "SELECT doc_id, toxic FROM labels"))
    held_out_rows = [
        row for row in rows(toxicity_scores(spark, large_dir)) if row.held_out
    ]
    toxic_ids = {row.doc_id for row in held_out_rows if labels.get(row.doc_id)}
    flagged_ids = {
        row.doc_id for row in held_out_rows if row.predicted and row.doc_id in labels
    }
    assert len(toxic_ids & flagged_ids) >= max(
        0.95 * len(flagged_ids), 0.85 * len(toxic_ids)
    )
