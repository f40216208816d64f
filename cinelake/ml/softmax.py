"""Fit a large softmax regression with weights and gradients sharded across the executors.

MLlib collects the full gradient to the driver on every iteration. This solver uses the same
objective, initialization and step sizes, so it produces the same model up to rounding error, but
collects the weights only once, at the end.
"""

import sys
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel, cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, unwrap_udt

from cinelake.ml.lbfgs import minimize
from cinelake.ml.vectors import Vector, VectorStore

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of feature indices plus class scores per block; bounds task memory.
BLOCK_SIZE = 2**22

# A batch of examples: label indices, feature count per example, and concatenated feature indices.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_sharded(
    estimator: LogisticRegression,
    df: DataFrame,
    shape: tuple[int, int],
    start: LogisticRegressionModel | None = None,
) -> tuple[LogisticRegressionModel, list[float]]:
    """Return the model that ``estimator`` would fit to ``df``, and the loss per iteration.

    ``estimator`` must be multinomial, with intercepts and an L2 penalty on unstandardized
    weights. ``shape`` is ``(num_classes, num_features)``. Each row must have a sparse binary
    feature vector with at least one nonzero entry.
    """
    sc = df.sparkSession.sparkContext
    feature_indices = unwrap_udt(estimator.getFeaturesCol())["indices"]
    # Each task shuffles one gradient per iteration, so coalesce to at most one task per core.
    examples = df.select(col(estimator.getLabelCol()).cast("int"), feature_indices)
    blocks = examples.coalesce(sc.defaultParallelism).rdd.mapPartitions(
        partial(_pack_blocks, shape)
    )
    with ExitStack() as stack, VectorStore(sc, shape[0] * (shape[1] + 1)) as store:
        stack.callback(blocks.persist(StorageLevel.MEMORY_AND_DISK).unpersist)
        class_counts, means, scales = _compute_statistics(blocks, shape)
        stats_bc = sc.broadcast((class_counts.sum(), means, scales))
        stack.callback(stats_bc.destroy)
        initial_bc = sc.broadcast(_initial_point(start, class_counts, means, scales))
        stack.callback(initial_bc.destroy)
        _, point = store.add_up(
            sc.parallelize([0.0], 1).map(lambda zero: (zero, initial_bc.value))
        )
        objective = partial(_evaluate, blocks, stats_bc, estimator.getRegParam())
        point, losses = minimize(objective, point, estimator.getMaxIter())
        weights, intercepts = _unstandardize_weights(
            point.pieces().collect(), means, scales
        )
    return _build_model(estimator, weights, intercepts), losses


def _pack_blocks(shape: tuple[int, int], examples: Iterator[Row]) -> Iterator[Block]:
    labels = array("i")
    lengths = array("i")
    features = array("i")
    for label, indices in examples:
        labels.append(label)
        lengths.append(len(indices))
        features.extend(indices)
        if len(features) + len(labels) * shape[0] >= BLOCK_SIZE:
            yield np.array(labels), np.array(lengths), np.array(features)
            del labels[:], lengths[:], features[:]
    if labels:
        yield np.array(labels), np.array(lengths), np.array(features)


def _compute_statistics(
    blocks: RDD[Block], shape: tuple[int, int]
) -> tuple[np.ndarray, ...]:
    """Return class counts, feature means and inverse standard deviations (0 if constant)."""

    def count_occurrences(block: Block) -> tuple[int, np.ndarray]:
        labels, _, features = block
        return 0, np.bincount(
            np.append(labels, features + shape[0]), minlength=sum(shape)
        )

    [(_, counts)] = blocks.map(count_occurrences).reduceByKey(np.add, 1).collect()
    class_counts, feature_counts = np.split(counts.astype(float), [shape[0]])
    n = class_counts.sum()
    stddevs = np.sqrt(feature_counts * (n - feature_counts) / n / max(n - 1, 1))
    return class_counts, feature_counts / n, _safe_reciprocal(stddevs)


def _initial_point(
    start: LogisticRegressionModel | None,
    class_counts: np.ndarray,
    means: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Build the initial parameter vector: per class, standardized weights, then the intercept."""
    if start is None:
        weights = np.zeros((len(class_counts), len(means)))
        intercepts = np.log1p(class_counts) - np.log1p(class_counts).mean()
    else:
        weights = start.coefficientMatrix.toArray()
        intercepts = start.interceptVector.toArray()
    return np.column_stack(
        [weights * _safe_reciprocal(scales), intercepts + weights @ means]
    ).ravel()


def _unstandardize_weights(
    pieces: list[np.ndarray], means: np.ndarray, scales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert parameter vector shards to weights and intercepts on the original feature scale."""
    point = np.concatenate(pieces).reshape(-1, len(means) + 1)
    weights = point[:, :-1] * scales
    return weights, point[:, -1] - weights @ means


def _evaluate(
    blocks: RDD[Block], shared: Broadcast, penalty: float, point: Vector
) -> tuple[float, Vector]:
    """Compute the loss and gradient in one pass. Tasks fetch parameter shards from executors."""
    shards = point.pieces().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shards.count()
        pairs = blocks.cartesian(shards.coalesce(1).glom())
        return point.store.add_up(
            pairs.mapPartitions(partial(_loss_and_gradient, shared, penalty))
        )
    finally:
        shards.unpersist()


def _loss_and_gradient(
    shared: Broadcast, penalty: float, pairs: Iterator[tuple[Block, list[np.ndarray]]]
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield a partition's contribution to the regularized mean cross-entropy and its gradient."""
    num_examples, means, scales = shared.value
    loss, num_seen = 0.0, 0
    for (labels, lengths, features), shards in pairs:
        if not num_seen:
            weights, intercepts = _unstandardize_weights(shards, means, scales)
            gradient = np.zeros((len(weights), len(means) + 1))
        num_seen += len(labels)
        features, offsets = features.astype(np.intp), np.cumsum(lengths) - lengths
        target_index = labels, np.arange(len(labels))
        logits = np.array([np.add.reduceat(row[features], offsets) for row in weights])
        logits += intercepts[:, None]
        logits -= logits.max(axis=0)
        errors = np.exp(logits)
        exp_sums = errors.sum(axis=0)
        loss += np.sum(np.log(exp_sums) - logits[target_index])
        errors /= exp_sums
        errors[target_index] -= 1
        for class_grad, error in zip(gradient, errors):
            class_grad[:-1] += np.bincount(
                features, np.repeat(error, lengths), len(means)
            )
            class_grad[-1] += error.sum()
    if num_seen:
        loss += num_seen * penalty * np.vdot(weights, weights) / 2
        for class_grad, row in zip(gradient, weights):
            class_grad[:-1] = (
                class_grad[:-1] + num_seen * penalty * row - class_grad[-1] * means
            ) * scales
        gradient /= num_examples
        yield loss / num_examples, gradient.ravel()


def _build_model(
    estimator: LogisticRegression, weights: np.ndarray, intercepts: np.ndarray
) -> LogisticRegressionModel:
    # Only the JVM model can be constructed from existing weights.
    java_model = estimator._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        estimator.uid,
        DenseMatrix(*weights.shape, weights.ravel(), isTransposed=True),
        DenseVector(intercepts),
        len(intercepts),
        True,
    )
    return estimator._copyValues(LogisticRegressionModel(java_model))


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1.0, values, out=np.zeros_like(values), where=values != 0)
