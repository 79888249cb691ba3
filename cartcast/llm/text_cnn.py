"""A convolutional text classifier in NumPy (Kim, 2014).

A word's embedding is the sum of the hashed embeddings of the word and its prefixes, so it
generalizes to unseen inflections. Filters of several widths are convolved over the full text, then
max-pooled and passed to a logistic layer. A few words can therefore determine a long text's score.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cartcast.llm.arrays import (
    lengths_to_bounds,
    flag_run_starts,
    sequence_indices,
    mix_bits,
)
from cartcast.llm.text import TextBatch, text_slices
from cartcast.llm.training import Adam, Parameters, sigmoid

BUCKET_BITS, DIMENSIONS = 19, 4
PREFIX_BYTES = (4, 6)
FILTER_WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 4

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDING_BUCKET = 1 << BUCKET_BITS
_STEPS = 600
_BATCH_TEXTS = 32
_DENSE_RATE = 0.01
_EMBEDDING_RATE = 0.2
_BLAME_PASSES = 10
_ALIBI_WEIGHT = 2
_PRIOR_TRIALS = 1
_START_SCALE = 3
# Lowercase ASCII letters, preserve digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = np.array(
    [ord(chr(code).lower()) if chr(code).isalnum() else 32 for code in range(128)]
    + list(range(128, 256)),
    np.uint8,
)
_WIDTH_PER_FILTER = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
# All filters are stored at the maximum width. This masks the unused weights of narrower filters.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * DIMENSIONS) < DIMENSIONS * _WIDTH_PER_FILTER[:, None]
)


class EncodedTexts(NamedTuple):
    """Hash buckets per word, one row per feature (full word or prefix). Texts are right-padded."""

    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        texts = TextBatch.of(column)
        words = TextBatch(_NORMALIZATION_TABLE.take(texts.data), texts.bounds).words()
        prefix_hashes = (
            mix_bits(words.heads(size) | np.uint64(size << 56)) for size in PREFIX_BYTES
        )
        features = np.stack([words.hashes(), *prefix_hashes]) >> np.uint64(
            64 - BUCKET_BITS
        )
        pad_positions = np.repeat(words.bounds[1:], _MAX_FILTER_WIDTH)
        buckets = np.insert(
            features.astype(np.int32), pad_positions, _PADDING_BUCKET, axis=1
        )
        return cls(
            buckets, lengths_to_bounds(np.diff(words.bounds) + _MAX_FILTER_WIDTH)
        )


@dataclass(frozen=True)
class TextCnn:
    embeddings: np.ndarray
    layers: Parameters

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> Self:
        """Train on full texts. The model predicts a constant unless both classes are present."""
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK
        filters[:, 0] += 0.5
        layers = {
            "filters": filters,
            "filter_bias": np.zeros(len(filters)),
            "output": np.full(len(filters), 0.3),
            "output_bias": np.full(1, 2.0 if len(labels) and labels.all() else -2.0),
        }
        model = cls(
            np.zeros((_PADDING_BUCKET + 1, DIMENSIONS), np.float32),
            {name: values.astype(np.float32) for name, values in layers.items()},
        )
        if len(np.unique(labels)) == 2:
            model._train(texts, labels, rng)
        return model

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        encoded = EncodedTexts.of(texts)
        feature_maps = self.layers["filters"] @ self._windows(encoded).T
        pooled = np.maximum.reduceat(feature_maps, encoded.bounds[:-1], axis=1).T
        logits = self._logits(self._activations(pooled)).astype(np.float64)
        return np.exp(-np.logaddexp(0, -logits))

    def gradients(
        self, batch: EncodedTexts, labels: np.ndarray
    ) -> tuple[Parameters, np.ndarray, np.ndarray]:
        """Return mean log loss gradients: dense for layers, sparse (buckets, rows) for embeddings."""
        windows = self._windows(batch)
        feature_maps = self.layers["filters"] @ windows.T
        spans = pairwise(batch.bounds.tolist())
        max_indices = np.stack(
            [start + feature_maps[:, start:end].argmax(axis=1) for start, end in spans]
        )
        activations = self._activations(
            np.take_along_axis(feature_maps.T, max_indices, axis=0)
        )
        logit_grads = (sigmoid(self._logits(activations)) - labels).astype(
            np.float32
        ) / len(labels)
        pooled_grads = np.outer(logit_grads, self.layers["output"]) * (activations > 0)
        layer_grads = {
            "filters": np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices])
            * _FILTER_MASK,
            "filter_bias": pooled_grads.sum(axis=0),
            "output": logit_grads @ activations,
            "output_bias": logit_grads.sum(keepdims=True),
        }
        word_grads = (pooled_grads[:, :, None] * self.layers["filters"]).reshape(
            -1, DIMENSIONS
        )
        buckets = batch.buckets[
            :, (max_indices[:, :, None] + np.arange(_MAX_FILTER_WIDTH)).ravel()
        ]
        return layer_grads, buckets.ravel(), np.tile(word_grads, (len(buckets), 1))

    def _train(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        self.embeddings[:_PADDING_BUCKET, 0] = (
            _START_SCALE
            * _estimate_bucket_probabilities(texts, labels)[:_PADDING_BUCKET]
        )
        optimizer = Adam(self.layers, _DENSE_RATE)
        for _ in range(_STEPS):
            batch_indices = rng.integers(len(labels), size=_BATCH_TEXTS)
            batch = EncodedTexts.of(texts.take(batch_indices))
            layer_grads, buckets, embedding_grads = self.gradients(
                batch, labels[batch_indices]
            )
            optimizer.step(layer_grads)
            np.subtract.at(self.embeddings, buckets, _EMBEDDING_RATE * embedding_grads)
            self.embeddings[_PADDING_BUCKET] = 0

    def _windows(self, encoded: EncodedTexts) -> np.ndarray:
        vectors = sum(
            self.embeddings.take(buckets, axis=0) for buckets in encoded.buckets
        )
        return sliding_window_view(vectors.ravel(), _MAX_FILTER_WIDTH * DIMENSIONS)[
            ::DIMENSIONS
        ].copy()

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.layers["filter_bias"], 0)

    def _logits(self, activations: np.ndarray) -> np.ndarray:
        return (activations * self.layers["output"]).sum(axis=1) + self.layers[
            "output_bias"
        ]


def _estimate_bucket_probabilities(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Estimate the probability that each bucket alone makes a text positive (label 1).

    Used to initialize the embeddings: max pooling backpropagates to one window per filter, which is
    rarely the relevant one under random initialization. Each EM-style iteration distributes a
    positive text's label across its buckets in proportion to their current estimates, so buckets
    that explain many positives take weight from those that merely co-occur with them.
    """
    positive_counts = np.zeros(_PADDING_BUCKET + 1)
    negative_counts = np.zeros(_PADDING_BUCKET + 1)
    positive_pairs = []
    for chunk in text_slices(texts):
        encoded = EncodedTexts.of(texts[chunk])
        pairs = np.sort(
            sequence_indices(encoded.bounds) << 32 | encoded.buckets, axis=None
        )
        text_ids, buckets = np.array(
            np.divmod(pairs[flag_run_starts(pairs)], 1 << 32), np.int32
        )
        is_positive = labels[chunk][text_ids] == 1
        np.add.at(positive_counts, buckets[is_positive], 1.0)
        np.add.at(negative_counts, buckets[~is_positive], 1.0)
        positive_pairs.append((text_ids[is_positive], buckets[is_positive]))
    trials = positive_counts + _ALIBI_WEIGHT * negative_counts + _PRIOR_TRIALS
    for _ in range(_BLAME_PASSES):
        probs = positive_counts / trials
        positive_counts = np.zeros_like(positive_counts)
        for text_ids, buckets in positive_pairs:
            np.add.at(
                positive_counts,
                buckets,
                probs[buckets] / np.bincount(text_ids, probs[buckets])[text_ids],
            )
    return positive_counts / trials
