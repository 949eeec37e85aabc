"""A small convolutional text classifier (Kim, 2014) over hashed embeddings, in NumPy.

A document is an array with one row of hash buckets per word: the word's own bucket, followed by any
it shares with other words. The word vector is the sum of those buckets' embeddings. Filters of
several widths are convolved over the vectors, followed by k-max pooling (Kalchbrenner et al., 2014)
and a logistic output layer over the pooled activations and the document length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

NUM_BUCKETS = 1 << 21
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 6
POOL_SIZE = 3

EPOCHS = 3
MIN_STEPS = 3000
LEARNING_RATE = 0.1
EMBEDDING_LEARNING_RATE = 0.01

# Minimum document frequency in the training set for a bucket to get an embedding.
MIN_DOCUMENTS = 3

# Significance threshold: a bucket's z-score rarely exceeds this by chance.
_SIGNIFICANCE_Z_SCORE = 3.5

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

# All filters are padded to the maximum width; this mask selects the non-padding weights.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_DIM)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


class _ForwardPass(NamedTuple):
    rows: np.ndarray
    windows: np.ndarray
    winners: np.ndarray
    features: np.ndarray
    probability: float


class Gradients(NamedTuple):
    """Log-loss gradients. ``rows`` holds the embedding index for each row of ``embeddings``."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray


class ConvNet(NamedTuple):
    """Model weights. ``rows`` maps buckets to rows of ``embeddings``; row 0 is fixed at zero."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray
    usual_length: float

    def probability(self, document: np.ndarray) -> float:
        return self._forward(document).probability

    def gradients(self, document: np.ndarray, label: int) -> Gradients:
        rows, windows, top_idx, features, probability = self._forward(document)
        error = probability - label
        n_pooled = top_idx.size
        d_conv = (error * self.output[:n_pooled] * (features[:n_pooled] > 0)).reshape(
            top_idx.shape
        )
        d_vectors = (d_conv[:, :, None] * self.filters).reshape(-1, EMBEDDING_DIM)
        return Gradients(
            rows=rows[top_idx[:, :, None] + np.arange(_MAX_FILTER_WIDTH)].ravel(),
            embeddings=d_vectors.repeat(rows.shape[1], axis=0),
            filters=np.einsum("kf,kfd->fd", d_conv, windows[top_idx]) * _FILTER_MASK,
            biases=d_conv.sum(axis=0),
            output=error * features,
        )

    def _forward(self, document: np.ndarray) -> _ForwardPass:
        # Padding gives every document, even an empty one, enough windows to pool.
        n_windows = len(document) + POOL_SIZE
        rows = np.zeros(
            (n_windows + _MAX_FILTER_WIDTH - 1, document.shape[1]), np.int32
        )
        rows[: len(document)] = self.rows.take(document)
        vectors = self.embeddings.take(rows.T, axis=0).sum(axis=0)
        windows = np.hstack(
            [vectors[i : i + n_windows] for i in range(_MAX_FILTER_WIDTH)]
        )
        feature_maps = self.filters @ windows.T
        filter_idx = np.arange(len(self.filters))

        top_idx, top_values = [], []
        for _ in range(POOL_SIZE):
            top_idx.append(feature_maps.argmax(axis=1))
            top_values.append(feature_maps[filter_idx, top_idx[-1]])
            feature_maps[filter_idx, top_idx[-1]] = -np.inf
        pooled = np.maximum(np.array(top_values) + self.biases, 0)
        features = np.append(
            pooled, [np.log10((len(document) + 1) / self.usual_length), 1]
        )
        probability = (1 + np.tanh(features @ self.output / 2)) / 2
        return _ForwardPass(
            rows, windows, np.array(top_idx), features, float(probability)
        )


def train(
    documents: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
) -> ConvNet:
    """Fit all weights by stochastic gradient descent, using AdaGrad for the dense parameters."""
    rng = np.random.default_rng(seed)
    net = _initialize_network(documents, labels, rng)
    dense_params = (net.filters, net.biases, net.output)
    squared_grad_sums = [np.full_like(weights, 0.1) for weights in dense_params]
    epochs = max(EPOCHS, MIN_STEPS // max(len(labels), 1))
    for i in np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)]):
        rows, embedding_grads, *dense_grads = net.gradients(documents[i], labels[i])
        np.subtract.at(
            net.embeddings,
            rows,
            EMBEDDING_LEARNING_RATE * embedding_grads.astype(np.float32),
        )
        net.embeddings[0] = 0
        for weights, grad, squared_grad_sum in zip(
            dense_params, dense_grads, squared_grad_sums
        ):
            squared_grad_sum += grad**2
            weights -= LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
    return net


def _initialize_network(
    documents: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialize weights, setting each embedding's first dimension to its association with label 1.

    Max pooling propagates gradients only to the words it selects. With random initialization, rare
    words would seldom be selected and the network would overfit instead (Li et al., 2017).

    A word counts once per document, but a shared bucket counts once for each distinct word in it.
    A stem with many forms therefore gives a strong signal even in a language with few labels.
    """
    counts = np.zeros((2, NUM_BUCKETS), np.int32)
    doc_freq = np.zeros(NUM_BUCKETS, np.int32)
    for document, label in zip(documents, labels):
        buckets, bucket_counts = np.unique(
            _distinct_words(document), return_counts=True
        )
        counts[label, buckets] += bucket_counts
        doc_freq[buckets] += 1
    vocab = np.flatnonzero(doc_freq >= MIN_DOCUMENTS)
    rows = np.zeros(NUM_BUCKETS, np.int32)
    rows[vocab] = np.arange(1, len(vocab) + 1)

    embeddings = np.zeros((len(vocab) + 1, EMBEDDING_DIM), np.float32)
    embeddings[1:] = rng.normal(0, 0.01, (len(vocab), EMBEDDING_DIM))
    embeddings[1:, 0] = _label_association(counts[:, vocab], counts.sum(axis=1))
    filters = rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK
    filters[:, 0] = rng.uniform(0.5, 1.5, len(filters))
    output = np.zeros(POOL_SIZE * len(filters) + 2)
    output[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 2))
    median_length = 1 + np.median([len(document) for document in documents] or [0])
    biases = np.zeros(len(filters))
    return ConvNet(
        rows, embeddings, filters.astype(np.float32), biases, output, median_length
    )


def _distinct_words(document: np.ndarray) -> np.ndarray:
    """Deduplicate a document's words, using each word's first bucket as the key."""
    return document[np.unique(document[:, 0], return_index=True)[1]]


def _label_association(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each bucket's positive rate minus the base rate, weighted by its significance."""
    base_rates = (totals + 1) / (totals.sum() + 2)
    expected = base_rates[:, None] * counts.sum(axis=0)
    deviance = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    significance = np.clip(np.sqrt(np.abs(deviance)) - _SIGNIFICANCE_Z_SCORE, 0, 1)
    return significance * (counts[1] / counts.sum(axis=0) - base_rates[1])
