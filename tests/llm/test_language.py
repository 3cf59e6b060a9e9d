"""Test language identification on synthetic languages and held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playtrail.llm import language
from playtrail.llm.language import fit_language_model, identify_language
from playtrail.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    select,
)
from tests.support import rows

# The second language is written in two scripts.
SCRIPTS = [("aa", "abcdef"), ("bb", "stuvwx"), ("bb", "бвгдеж")]


def random_text_from_alphabet(alphabet, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(40))


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, random_text_from_alphabet(alphabet, n), lang, "a")
        for lang, alphabet in SCRIPTS
        for n in range(60)
    ]
    ignored_records = [
        (1, "qqq", None, "a"),
        (2, "123", "digits", "a"),
        (3, None, "none", "a"),
    ]
    return fit_language_model(documents(spark, records + ignored_records))


@pytest.mark.parametrize("symbols_at_once", [1, 4, 100])
def test_ngrams_are_counted_within_words(monkeypatch, symbols_at_once):
    monkeypatch.setattr(language, "_SYMBOLS_AT_ONCE", symbols_at_once)
    texts = ["Aab, aAB-é", "", "x"]
    features, counts = language._count_ngrams(pa.array(texts))
    padded = [" aab ", " aab ", " é "]
    expected = Counter(
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del expected[" "]
    assert np.diff(features.offsets).tolist() == [len(expected), 0, 4]
    assert sorted(counts[: len(expected)]) == sorted(expected.values())


def test_each_script_of_a_language_has_a_nearby_centroid(spark, model):
    texts = [
        random_text_from_alphabet(alphabet, "new")
        + " "
        + random_text_from_alphabet(alphabet, "more")
        for _, alphabet in SCRIPTS
    ]
    predictions = sorted(
        rows(identify_language(make_numbered_documents(spark, texts), model))
    )
    assert set(model.languages) == {"aa", "bb"}
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (s[0], False) for s in SCRIPTS
    ]
    assert all(row.score > 0.8 for row in predictions)


def test_rejects_unknown_language(spark, model):
    (prediction,) = rows(
        identify_language(
            make_numbered_documents(spark, [random_text_from_alphabet("αβγδεa", 0)]),
            model,
        )
    )
    assert (prediction.lang_pred, prediction.rejected) == ("aa", True)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark).selectExpr("*", "'x' AS score")
    predictions = rows(identify_language(docs, fit_language_model(docs)))
    assert len(predictions) == len(EDGE_CASE_DOCUMENTS)
    for row in predictions:
        if (row.text or "").strip():
            assert row.lang_pred == (row.lang or "en") and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_handles_empty_training_set_and_empty_input(spark, model):
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        rows(
            identify_language(make_numbered_documents(spark, ["text"]), untrained_model)
        )[0].lang_pred
        == "und"
    )
    assert rows(identify_language(documents(spark, []), model)) == []


def test_held_out_accuracy(spark, large_dir):
    labels = dict(select(large_dir, "SELECT doc_id, lang FROM documents"))
    predictions = [
        row for row in rows(document_languages(spark, large_dir)) if row.held_out
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.97
    assert np.mean([row.rejected for row in predictions]) < 0.03
