"""A small convolutional text classifier in NumPy.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014):
embeddings, filters of several widths, global max pooling, and a logistic output. Feature hashing
replaces the vocabulary. A word's embedding is the mean of the embedding rows indexed by hashes of
the word and its prefixes, so a collision affects only part of it, and an unseen form of a known
word is still recognised.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playtrail.llm.text import (
    RaggedArray,
    iter_text_chunks,
    hash_words,
    letter_alphabet,
    splitmix64,
)

NUM_EMBEDDINGS = 1 << 19
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Prefix length hashed for each of a word's embedding indices; None hashes the whole word.
_PREFIX_LENGTHS = (None, None, 4, 5, 6, 7)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_INDEX = 0
_WINDOWS_PER_CHUNK = 1 << 15

_BATCH_SIZE = 32
_LEARNING_RATE = 0.1
_EMBEDDING_LEARNING_RATE = 0.2
_WORD_DROPOUT = 0.1
_COLLISION_RATE = 0.05
_PRIOR_TEXTS = 10


@dataclass(eq=False)
class ConvNet:
    """Model weights. ``kernel`` has one row per filter, zero-padded beyond the filter's width."""

    embeddings: np.ndarray
    kernel: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability of each non-null text, without truncating it."""
        logits = [
            np.maximum(self._peaks(_get_embedding_indices(chunk)) + self.filter_bias, 0)
            @ self.output
            for chunk in iter_text_chunks(texts)
        ]
        return _sigmoid((np.concatenate(logits) + self.output_bias).astype(np.float64))

    def embed(self, indices: np.ndarray) -> np.ndarray:
        """Embed each word by averaging the embedding rows at its indices."""
        return sum(self.embeddings.take(column, axis=0) for column in indices.T) / len(
            _PREFIX_LENGTHS
        )

    def _peaks(self, encoded_texts: RaggedArray) -> np.ndarray:
        """Max-pool each filter's activations over each text, in chunks to bound memory use."""
        indices, offsets = encoded_texts
        pooled = np.full((len(self.kernel), len(offsets) - 1), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOWS_PER_CHUNK):
            end = min(start + _WINDOWS_PER_CHUNK, offsets[-1])
            activations = (
                self.kernel
                @ _build_sliding_windows(
                    self.embed(indices[start : end + _MAX_FILTER_WIDTH - 1])
                ).T
            )
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            chunk_max = np.maximum.reduceat(
                activations, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return pooled.T


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ConvNet:
    """Train a network on non-null texts and 0/1 labels for ``steps`` gradient descent steps.

    If either class has no examples, the network predicts a constant score: near 1 if there are
    only positive examples, otherwise near 0.
    """
    rng = np.random.default_rng(seed)
    network = _initialize_network(rng)
    if len(np.unique(labels)) < 2:
        network.output[:] = 0
        network.output_bias[:] = 5 if labels.any() else -5
        return network

    counts = _count_document_frequencies(texts, labels)
    # Leave rare features zero-initialized, like those not seen in training.
    is_common = counts.sum(axis=0) > _PRIOR_TEXTS
    network.embeddings[is_common] = rng.normal(size=(is_common.sum(), EMBEDDING_DIM))
    network.embeddings[:, 0], leave_one_out_delta = _compute_log_odds(counts)
    weights = [network.kernel, network.filter_bias, network.output, network.output_bias]
    squared_grad_sums = [np.full_like(weight, 1e-3) for weight in weights]
    for _ in range(steps):
        batch = rng.integers(len(texts), size=_BATCH_SIZE)
        indices, offsets = _get_embedding_indices(texts.take(batch))
        _add_noise(indices, rng)
        word_labels = np.repeat(
            [*labels[batch], 0], np.diff(offsets, append=len(indices))
        )
        word_vectors = network.embed(indices)
        word_vectors[:, 0] -= leave_one_out_delta[word_labels[:, None], indices].mean(
            axis=1
        )

        dense_grads, positions, word_grads = compute_gradients(
            network, RaggedArray(word_vectors, offsets), labels[batch]
        )
        for weight, squared_grad_sum, grad in zip(
            weights, squared_grad_sums, dense_grads
        ):
            squared_grad_sum += grad**2
            weight -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
        np.subtract.at(
            network.embeddings,
            indices[positions],
            _EMBEDDING_LEARNING_RATE * word_grads[:, None],
        )
        network.embeddings[_PADDING_INDEX] = 0
    return network


def compute_gradients(
    network: ConvNet, embedded_texts: RaggedArray, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute the gradients of the mean log loss over embedded texts.

    Returns the gradients of the four dense weights, then the positions and gradients of the words
    that backpropagation reaches: those in a window selected by max pooling.
    """
    windows = _build_sliding_windows(embedded_texts.values)
    activations = network.kernel @ windows.T
    spans = pairwise(embedded_texts.offsets.tolist())
    max_positions = np.stack(
        [start + activations[:, start:end].argmax(axis=1) for start, end in spans]
    )
    max_windows = windows[max_positions]
    pooled = np.maximum(
        (max_windows * network.kernel).sum(axis=2) + network.filter_bias, 0
    )

    logit_grads = (
        _sigmoid(pooled @ network.output + network.output_bias) - labels
    ) / len(labels)
    filter_grads = np.outer(logit_grads, network.output) * (pooled > 0)
    kernel_grads = np.einsum("tf,tfi->fi", filter_grads, max_windows) * _kernel_mask()
    dense_grads = [
        kernel_grads,
        filter_grads.sum(axis=0),
        logit_grads @ pooled,
        logit_grads.sum(keepdims=True),
    ]

    word_grads = (filter_grads[..., None] * network.kernel).astype(windows.dtype)
    return (
        dense_grads,
        (max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH)).ravel(),
        word_grads.reshape(-1, EMBEDDING_DIM),
    )


def _build_sliding_windows(word_vectors: np.ndarray) -> np.ndarray:
    """Concatenate the embeddings in each sliding window of consecutive words."""
    return sliding_window_view(word_vectors.ravel(), _MAX_FILTER_WIDTH * EMBEDDING_DIM)[
        ::EMBEDDING_DIM
    ].copy()


def _get_embedding_indices(texts: pa.Array) -> RaggedArray:
    """Return each word's embedding indices, padding around texts so no window spans two of them."""
    word_hashes = hash_words(texts, letter_alphabet(), _PREFIX_LENGTHS)
    indices = np.empty(word_hashes.values.shape, np.int32)
    for salt, hashes in enumerate(word_hashes.values.T):
        indices[:, salt] = splitmix64(hashes + salt) & (NUM_EMBEDDINGS - 1)
    padded = np.insert(
        indices,
        np.repeat(word_hashes.offsets, _MAX_FILTER_WIDTH - 1),
        _PADDING_INDEX,
        axis=0,
    )
    return RaggedArray(
        padded,
        word_hashes.offsets
        + (_MAX_FILTER_WIDTH - 1) * np.arange(len(word_hashes.offsets)),
    )


def _add_noise(indices: np.ndarray, rng: np.random.Generator) -> None:
    """Apply word dropout and simulate the hash collisions seen in long texts, in place."""
    collisions = rng.integers(
        indices.size, size=(2, round(_COLLISION_RATE * indices.size))
    )
    indices.flat[collisions[0]] = indices.flat[collisions[1]]
    indices[rng.random(len(indices)) < _WORD_DROPOUT] = _PADDING_INDEX


def _count_document_frequencies(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the per-class document frequency of each embedding index."""
    counts = np.zeros((2, NUM_EMBEDDINGS), np.float32)
    examples = (
        indices
        for chunk in iter_text_chunks(texts)
        for indices in _get_embedding_indices(chunk).rows()
    )
    for indices, label in zip(examples, labels):
        counts[label, indices.ravel()] += 1
    counts[:, _PADDING_INDEX] = 0
    return counts


def _compute_log_odds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each feature's contribution to the positive-class log odds, shrunk for rare features.

    Max pooling means a filter learns from only one window per text. With random initialization it
    would rarely select the few informative words of a long text, so these values initialize one
    embedding dimension. Also returns the leave-one-out delta: the contribution of a single text of
    each class. Training subtracts it to avoid target leakage, so its examples resemble unseen texts.
    """
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)

    def log_odds(counts: np.ndarray) -> np.ndarray:
        negative, positive = np.log(
            np.maximum(counts, 0) / class_proportions + _PRIOR_TEXTS
        )
        return positive - negative

    leave_one_out = [
        log_odds(counts - one_hot[:, None]) for one_hot in np.eye(2, dtype=np.float32)
    ]
    return log_odds(counts), log_odds(counts) - np.stack(leave_one_out)


def _initialize_network(rng: np.random.Generator) -> ConvNet:
    mask = _kernel_mask()
    kernel = rng.normal(0, 0.1, mask.shape)
    kernel[:, ::EMBEDDING_DIM] += 1 / np.sqrt(
        mask[:, ::EMBEDDING_DIM].sum(axis=1, keepdims=True)
    )
    return ConvNet(
        embeddings=np.zeros((NUM_EMBEDDINGS, EMBEDDING_DIM), np.float32),
        kernel=(kernel * mask).astype(np.float32),
        filter_bias=np.zeros(len(mask), np.float32),
        output=np.full(len(mask), 1 / len(mask), np.float32),
        output_bias=np.full(1, -2, np.float32),
    )


def _kernel_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM) < widths[:, None] * EMBEDDING_DIM
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
