"""Logistic regression using Newton's method, which needs only a few passes over packed rows.

The objective matches MLlib's: mean log loss plus an L2 penalty on standardised coefficients.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from cartcast.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


class LinearScorer(NamedTuple):
    """The intercept and coefficients of a logistic regression on centred features."""

    centres: Sequence[float]
    intercept: float
    slopes: Sequence[float]

    def chance(self, features: Sequence[Column]) -> Column:
        """Return the probability of label 1, given the imputed features in vector order."""
        terms = zip(features, self.centres, self.slopes)
        log_odds = (
            sum((value - centre) * coef for value, centre, coef in terms)
            + self.intercept
        )
        return 1 / (1 + exp(-log_odds))


def fit_logistic(
    classifier: LogisticRegression,
    train_df: DataFrame,
    row_count: int,
    centres: Sequence[float],
) -> LinearScorer:
    """Fit a logistic regression on rows of one double per feature followed by a 0/1 label.

    ``centres`` are typical values, such as medians, subtracted for numerical stability.
    """
    packed_df = train_df.mapInArrow(partial(_pack_blocks, centres), "cells binary")
    blocks = packed_df.rdd.map(lambda row: bytes(row.cells)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        intercept, *coefficients = _optimize_weights(
            classifier, blocks, row_count, 1 + len(centres)
        ).tolist()
    finally:
        blocks.unpersist()
    return LinearScorer(centres, intercept, coefficients)


def _optimize_weights(
    classifier: LogisticRegression, blocks: RDD, row_count: int, dim: int
) -> np.ndarray:
    weights = np.zeros(dim)
    step = np.zeros(dim)
    penalty = None
    best_loss = np.inf
    for _ in range(classifier.getMaxIter()):
        means = blocks.map(partial(_sums, weights + step)).reduce(add) / row_count
        loss = means[0]
        gradient = means[1 : 1 + dim]
        hessian = means[1 + dim :].reshape(dim, -1)
        if penalty is None:
            # With all weights at 0, the Hessian is a quarter of the features' second moments.
            variances = (4 * hessian.diagonal() - (4 * hessian[0]) ** 2).clip(0)
            penalty = (
                classifier.getRegParam() * variances * row_count / max(row_count - 1, 1)
            )
        loss += penalty @ (weights + step) ** 2 / 2
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        gradient = gradient + penalty * weights
        hessian = hessian + np.diag(penalty)
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        step = (
            -np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
            / scale
        )
        if -gradient @ step / 2 <= classifier.getTol() * loss:
            break
    return weights + step


def _pack_blocks(
    centres: Sequence[float], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each batch as a float32 matrix: a row of labels, then a row per centred feature."""
    for batch in batches:
        *features, labels = (column.to_numpy() for column in batch.columns)
        matrix = np.array([labels, *map(np.subtract, features, centres)], np.float32)
        yield pa.record_batch({"cells": [matrix.tobytes()]})


def _sums(weights: np.ndarray, block: bytes) -> np.ndarray:
    """Return a block's log loss, gradient and flattened Hessian, concatenated into one array."""
    matrix = np.frombuffer(block, np.float32).reshape(len(weights), -1)
    labels, features = matrix[0], matrix.astype(float)
    features[0] = 1
    log_odds = weights @ features
    softplus = np.logaddexp(0, log_odds)
    probabilities = np.exp(log_odds - softplus)
    gradient = features @ (probabilities - labels)
    features *= np.sqrt(probabilities * (1 - probabilities))
    return np.r_[
        (softplus - labels * log_odds).sum(), gradient, (features @ features.T).ravel()
    ]
