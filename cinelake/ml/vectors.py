"""Large distributed vectors, stored as shards on the executors.

The optimizer only forms linear combinations of its initial point and its gradients. These basis
vectors are cached once along with their pairwise dot products, and any other vector is
represented as a short list of coefficients (vector-free L-BFGS).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARD_SIZE = 2**18

# (shard index, (scalar summed alongside the vectors, shard values))
Shard = tuple[int, tuple[float, np.ndarray]]


class VectorStore:
    """Context manager that caches co-partitioned vectors of the same length."""

    def __init__(self, sc: SparkContext, length: int):
        self.context = sc
        self.shards = math.ceil(length / SHARD_SIZE)
        self.stored: list[RDD[Shard]] = []
        self.products = np.zeros((0, 0))

    def __enter__(self) -> VectorStore:
        return self

    def __exit__(self, *exc_info) -> None:
        for rdd in self.stored:
            rdd.unpersist()

    def add_up(self, terms: RDD[tuple[float, np.ndarray]]) -> tuple[float, Vector]:
        """Sum (scalar, vector) pairs and cache the result. Only scalars reach the driver."""
        shards = terms.flatMap(partial(_split, self.shards)).partitionBy(self.shards)
        sum_rdd = shards.mapPartitions(_add, preservesPartitioning=True)
        self.stored.append(sum_rdd.persist(StorageLevel.MEMORY_AND_DISK))
        newest_first = self.context.union([sum_rdd, *self.stored[:-1]])
        scalars, dot_products = zip(
            *newest_first.mapPartitions(_dot_products).collect()
        )
        # The shuffle files hold one vector per task, and the lineage would keep them on disk.
        sum_rdd.cleanShuffleDependencies()
        self.products = np.pad(self.products, (0, 1))
        self.products[-1] = self.products[:, -1] = np.sum(dot_products, axis=0)
        return scalars[0], Vector(self, [0.0] * (len(self.stored) - 1) + [1.0])


@dataclass(frozen=True)
class Vector:
    """A linear combination of a store's first vectors, with ``factors`` as the coefficients."""

    store: VectorStore
    factors: list[float]

    def __add__(self, other: Vector) -> Vector:
        pairs = zip_longest(self.factors, other.factors, fillvalue=0.0)
        return Vector(self.store, [left + right for left, right in pairs])

    def __sub__(self, other: Vector) -> Vector:
        return self + other * -1.0

    def __mul__(self, number: float) -> Vector:
        return Vector(self.store, [factor * number for factor in self.factors])

    def __matmul__(self, other: Vector) -> float:
        dot_products = self.store.products[: len(self.factors), : len(other.factors)]
        return float(self.factors @ dot_products @ other.factors)

    def pieces(self) -> RDD[np.ndarray]:
        """Return the vector's values in order, one array per shard."""
        # A union of co-partitioned RDDs merges matching partitions without a shuffle.
        terms = self.store.context.union(self.store.stored[: len(self.factors)])
        return terms.mapPartitions(partial(_weighted_sum, self.factors))


def _split(shards: int, term: tuple[float, np.ndarray]) -> Iterator[Shard]:
    scalar, values = term
    return enumerate((scalar, chunk) for chunk in np.array_split(values, shards))


def _add(terms: Iterator[Shard]) -> Iterator[Shard]:
    shard_index, (scalar_sum, vector_sum) = next(terms)
    for _, (scalar, values) in terms:
        scalar_sum = scalar_sum + scalar
        vector_sum = vector_sum + values
    yield shard_index, (float(scalar_sum), vector_sum)


def _dot_products(shards: Iterator[Shard]) -> Iterator[tuple[float, list[float]]]:
    _, (scalar, newest) = next(shards)
    yield scalar, [*(newest @ values for _, (_, values) in shards), newest @ newest]


def _weighted_sum(
    factors: list[float], shards: Iterator[Shard]
) -> Iterator[np.ndarray]:
    yield sum(
        factor * values
        for factor, (_, (_, values)) in zip(factors, shards, strict=True)
    )
