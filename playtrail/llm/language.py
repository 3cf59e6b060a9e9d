"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit vector of TF-IDF weights over hashed character n-grams of its
words. Spherical k-means fits a few centroids per language to capture its written variants. A text
is assigned the language of the centroid with the highest cosine similarity, and is rejected if it
is farther from that centroid than nearly all of the centroid's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, percentile, when

from playtrail.llm.frames import wrap_rows, text_or_empty, unwrap_rows
from playtrail.llm.sampling import SampleLimits, sample_training_data
from playtrail.llm.text import (
    SEPARATOR,
    RaggedArray,
    iter_text_chunks,
    letter_alphabet,
    encode_symbols,
)
from playtrail.llm.workers import prepare_workers

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS

_LETTER_PATTERN = r"\p{L}"
_HASH_FACTOR = 0x9E3779B1
_SYMBOLS_AT_ONCE = 1 << 19
_PREDICTION_SCHEMA = "centroid long, lang_pred string, score double, rejected boolean"


class Vector(NamedTuple):
    """An L2-normalized sparse vector, or the zero vector for a text without letters."""

    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Each centroid has a column in ``centroids``, a label in ``languages`` and a rejection threshold
    in ``least_cosines``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosines: np.ndarray

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest centroid, language, cosine similarity and rejection flag."""
        centroid_indices = np.zeros(len(texts), np.int64)
        scores = np.zeros(len(texts))
        is_scorable = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_scorable &= bool(self.languages)
        vectors = _build_tfidf_vectors(texts.filter(is_scorable), self.idf)
        for row_idx, vector in zip(np.flatnonzero(is_scorable), vectors):
            similarities = _cosine_similarities(vector, self.centroids)
            centroid_indices[row_idx], scores[row_idx] = similarities.argmax(), min(
                similarities.max(), 1
            )
        centroid_ids = pa.array(centroid_indices, mask=~is_scorable)
        languages = (
            pa.array(self.languages, pa.string())
            .take(centroid_ids)
            .fill_null(UNDETERMINED)
        )
        rejected = pc.less(
            scores, pa.array(self.least_cosines).take(centroid_ids)
        ).fill_null(True)
        return pa.StructArray.from_arrays(
            [centroid_ids, languages, scores, rejected],
            ["centroid", "lang_pred", "score", "rejected"],
        )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    rejection_rate: float = 0.01,
    sample_limits: SampleLimits = SampleLimits(rows=6_000),
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Only the centroids are fitted on a sample, bounded by ``sample_limits``. Document frequencies
    and rejection thresholds use all eligible rows. Each centroid's threshold is set to reject a
    ``rejection_rate`` fraction of its own training texts.
    """
    prepare_workers(docs.sparkSession)
    examples = docs.select(
        text_or_empty().alias("text"), col("lang").cast("string").alias("label")
    )
    examples = examples.where(
        col("label").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    idf = _compute_idf(examples.select("text"))

    sample = sample_training_data(examples, sample_limits, seed)
    rng = np.random.default_rng(seed)
    languages = []
    centroid_matrices = [np.zeros((NUM_FEATURES, 0), np.float32)]
    for language in sorted(sample["label"].unique().to_pylist()):
        texts = sample.filter(pc.field("label") == language)["text"].combine_chunks()
        centroid_matrices.append(
            _fit_spherical_kmeans(
                list(_build_tfidf_vectors(texts, idf)), centroids_per_language, rng
            )
        )
        languages += [language] * centroid_matrices[-1].shape[1]
    model = LanguageModel(
        idf, np.hstack(centroid_matrices).copy(), languages, np.zeros(len(languages))
    )
    return replace(
        model,
        least_cosines=_compute_rejection_thresholds(examples, model, rejection_rate),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity from 0 to 1) and ``rejected`` to each row.

    Predictions use the full ``text`` and no other column. Ties go to the language that sorts first.
    Rejected texts still report their nearest language. Null texts and texts without letters are
    labeled ``und`` and rejected with score 0, as is every text if the model had no training data.
    """
    prepare_workers(docs.sparkSession)
    predictions = wrap_rows(
        docs,
        _predict_language(docs.sparkSession, model, text_or_empty()).alias("match"),
    )
    return unwrap_rows(
        predictions.select("row", "match.*"), "lang_pred", "score", "rejected"
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, text: Column
) -> Column:
    # Safe to broadcast: the sample bounds the number of languages, and therefore the model size.
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.match(texts)

    return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(text)


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute each feature's smoothed IDF. An extra slot in the counts holds the document total."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NUM_FEATURES + 1, np.int64)
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            np.add.at(counts, _count_ngrams(chunk)[0].values, 1)
            counts[NUM_FEATURES] += len(chunk)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    totals = (
        texts.mapInArrow(count_doc_frequencies, "cell long, texts long")
        .groupBy("cell")
        .sum("texts")
        .toArrow()
    )
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), NUM_FEATURES + 1)
    return (
        1 + np.log((1 + counts[NUM_FEATURES]) / (1 + counts[:NUM_FEATURES]))
    ).astype(np.float32)


def _compute_rejection_thresholds(
    examples: DataFrame, model: LanguageModel, quantile: float
) -> np.ndarray:
    """Return each centroid's cosine similarity ``quantile`` over its correctly classified texts."""
    prediction = _predict_language(examples.sparkSession, model, col("text"))
    is_correct = col("match.lang_pred") == col("label")
    # An exact percentile stores a count per distinct value, so quantize to at most 1,001 values.
    quantized_score = when(is_correct, floor(col("match.score") * 1000) / 1000)
    predictions = examples.select("label", prediction.alias("match"))
    thresholds = dict(
        predictions.groupBy("match.centroid")
        .agg(percentile(quantized_score, quantile))
        .collect()
    )
    return np.array(
        [
            thresholds.get(centroid_id) or 0.0
            for centroid_id in range(len(model.languages))
        ]
    )


def _count_ngrams(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the distinct features of each text in a chunk, and their term frequencies."""
    symbols, starts = encode_symbols(texts, letter_alphabet())
    text_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    symbol_text_keys = np.repeat(text_keys, np.diff(starts, append=len(symbols)))
    keys, counts = _count_keys(symbols, symbol_text_keys)
    # Process very long texts in batches to keep the intermediate arrays small.
    for start in range(_SYMBOLS_AT_ONCE, len(symbols), _SYMBOLS_AT_ONCE):
        batch_keys, batch_counts = _count_keys(
            symbols[start:], symbol_text_keys[start:]
        )
        keys, inverse_indices = np.unique(
            np.concatenate([keys, batch_keys]), return_inverse=True
        )
        counts = np.bincount(inverse_indices, np.concatenate([counts, batch_counts]))
    return (
        RaggedArray(
            (keys % NUM_FEATURES).astype(np.intp), np.searchsorted(keys, text_keys)
        ),
        counts,
    )


def _count_keys(
    symbols: np.ndarray, symbol_text_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams starting in the first ``_SYMBOLS_AT_ONCE`` symbols, keyed by text and hash.

    N-grams never cross word boundaries. Each word is padded with a space on both sides.
    """
    symbols = symbols[: _SYMBOLS_AT_ONCE + MAX_NGRAM_LENGTH]
    is_letter = symbols != SEPARATOR
    hashes = np.zeros_like(symbols)
    is_within_word = np.ones_like(is_letter)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        count = max(len(symbols) - offset, 0)
        hashes = (hashes[:count] + symbols[offset:] + 1) * _HASH_FACTOR
        if offset < 2:
            is_ngram = is_letter[:count] | is_letter[offset:]
        else:
            is_ngram = is_within_word = (
                is_within_word[:count] & is_letter[offset - 1 : -1]
            )
        packed_keys = symbol_text_keys[:count] | hashes >> (32 - FEATURE_BITS)
        keys.append(packed_keys.compress(is_ngram[:_SYMBOLS_AT_ONCE]))
    return np.unique(np.concatenate(keys), return_counts=True)


def _build_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[Vector]:
    for chunk in iter_text_chunks(texts):
        features, counts = _count_ngrams(chunk)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features.values]
        for row_features, row_weights in zip(
            features.rows(), RaggedArray(weights, features.offsets).rows()
        ):
            yield Vector(row_features, row_weights / np.sqrt(row_weights @ row_weights))


def _cosine_similarities(vector: Vector, centroids: np.ndarray) -> np.ndarray:
    return vector.weights @ centroids.take(vector.features, axis=0)


def _fit_spherical_kmeans(
    vectors: list[Vector], count: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``count`` centroids by spherical k-means until total similarity stops improving."""
    assignments = rng.permutation(len(vectors)) % count
    best_total = -np.inf
    while True:
        sums = np.zeros((NUM_FEATURES, count), np.float32)
        for vector, cluster in zip(vectors, assignments):
            sums[vector.features, cluster] += vector.weights
        norms = np.linalg.norm(sums, axis=0)
        centroids = sums / np.where(norms > 0, norms, 1)
        similarities = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors], np.float64
        )
        assignments = similarities.argmax(axis=1)
        total = similarities.max(axis=1).sum()
        if total <= best_total:
            return centroids[:, np.unique(assignments)]
        best_total = total
