"""Find near-duplicate embeddings with spherical k-means and blocked cosine similarity per cell.

This follows SemDeDup (Abbas et al. 2023). Each vector is assigned to several nearest cells, so
pairs that cross a cell boundary are still compared. That is not enough when k-means splits a dense
cluster of near-duplicates into many cells, so those cells are merged.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    mode,
    monotonically_increasing_id,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cinelake.llm.support.arrays import concat_ranges
from cinelake.llm.support.components import UnionFind, with_components
from cinelake.llm.support.skew import TILE, tile_groups, lookup
from cinelake.llm.support.staging import Stage, staging_area
from cinelake.llm.support.tasks import (
    Batches,
    Columns,
    batch_udf,
    iter_groups,
    list_array,
    map_batches,
    rebatch_by_group,
)

CELL_KEYS = ["dimension", "cell"]
VECTOR_HASH_COLUMNS = ["hash_one", "hash_two"]
# Caps the size of the centroid broadcast. Beyond this limit, cells grow instead.
MAX_CENTROID_VALUES = 2**24
SCORES_PER_BATCH = 2**22
# A cell is tight if its mean pairwise cosine distance is below this multiple of 1 - threshold.
TIGHT_SPREAD = 5


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    cell_rows: int = 256,
    probes: int = 4,
    sample_per_cell: int = 64,
    iterations: int = 4,
    block_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors are linked if they share a cell and their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts the other directly linked rows, ``component_id`` is the
    smallest id in the connected component, and the row with that id is ``kept``.

    One centroid is fitted per ``cell_rows`` distinct vectors, in ``iterations`` steps on a
    hash-based sample of about ``sample_per_cell`` vectors each. Every vector is then assigned to
    its ``probes`` nearest cells; more probes improve recall. A cell with more than ``block_rows``
    vectors is split across tasks, and exact duplicates are compared only once.

    Vectors that are null, empty, zero, or have a null or non-finite element are never linked, nor
    are vectors of different lengths. Duplicate rows link to each other. A row with a null id is
    linked as usual but is never kept. Other columns are ignored, and empty input returns an empty
    result.
    """
    if (
        not -1 <= threshold <= 1
        or min(cell_rows, probes, sample_per_cell, block_rows) < 1
    ):
        raise ValueError(
            "The threshold must be a cosine, and all sizes must be positive"
        )
    vector = col(vector_column).cast("array<double>")
    input_df = vectors.select(
        col(id_column).alias("id"),
        when(_is_valid_vector(vector), vector).alias("vector"),
    )
    with staging_area(vectors.sparkSession) as stage:
        nodes_df = stage(
            input_df.filter(col("vector").isNotNull())
            .groupBy("vector")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .select("*", *_vector_hashes(), monotonically_increasing_id().alias("node"))
        )
        centroids = _fit_centroids(
            nodes_df, threshold, cell_rows, sample_per_cell, iterations, stage
        )
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
        nearest_cells_udf = batch_udf(
            partial(_nearest_cells, centroids_bc, probes), "array<int>"
        )
        assignments_df = stage(
            nodes_df.select(
                "node", "copies", "vector", nearest_cells_udf("vector").alias("cells")
            )
        ).select(
            "*", F.size("vector").alias("dimension"), explode("cells").alias("cell")
        )
        edges_df = stage(
            map_batches(
                tile_groups(assignments_df, CELL_KEYS, "node", block_rows),
                partial(_find_similar_pairs, threshold),
                "node bigint, other bigint, linked bigint",
            )
        )
        link_counts_df = edges_df.groupBy("node").agg(F.sum("linked").alias("linked"))
        n_links = coalesce("linked", lit(0)) + col("copies") - 1
        degrees_df = nodes_df.join(link_counts_df, "node", "left").select(
            "node", "first_id", *VECTOR_HASH_COLUMNS, n_links.alias("n_links")
        )
        components_df = with_components(degrees_df.filter(col("n_links") > 0), edges_df)
    results_df = components_df.select(*VECTOR_HASH_COLUMNS, "n_links", "component_id")
    component_id = coalesce("component_id", "id")
    return lookup(
        input_df.select("id", *_vector_hashes()),
        results_df,
        VECTOR_HASH_COLUMNS,
        ["id"],
    ).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # Spark sorts NaN above infinity, and a null element makes the predicate null.
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _vector_hashes() -> list[Column]:
    return [xxhash64(lit(name), "vector").alias(name) for name in VECTOR_HASH_COLUMNS]


def _fit_centroids(
    nodes_df: DataFrame,
    threshold: float,
    cell_rows: int,
    sample_per_cell: int,
    iterations: int,
    stage: Stage,
) -> np.ndarray:
    """Fit spherical k-means. Tasks assign and sum their vectors; only centroids are collected."""
    count, dimension = nodes_df.agg(F.count("*"), mode(F.size("vector"), True)).first()
    if not count:
        return np.ones((1, 1), np.float32)
    k = max(1, min(math.ceil(count / cell_rows), MAX_CENTROID_VALUES // dimension))

    def is_sampled(size: int) -> Column:
        return shiftrightunsigned("hash_one", 11) / float(2**53) < size / count

    sample_df = stage(
        nodes_df.filter(is_sampled(k * sample_per_cell + 100)).select(
            "hash_one", "vector"
        )
    )
    seeds = (
        sample_df.filter(is_sampled(2 * k + 100)).orderBy("hash_one").limit(k).toArrow()
    )
    centroids = _to_unit_matrix(seeds["vector"].combine_chunks(), dimension).astype(
        np.float32
    )
    variances = np.full(len(centroids), np.inf)
    for _ in range(iterations if k > 1 else 0):
        centroids_bc = nodes_df.sparkSession.sparkContext.broadcast(centroids)
        sums = (
            map_batches(
                sample_df,
                partial(_sum_by_cell, centroids_bc),
                "entry bigint, value double",
            )
            .groupBy("entry")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        centroids_bc.destroy()
        totals = np.zeros((len(centroids), dimension + 1))
        totals.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
        update_mask = totals[:, :-1].any(axis=1)
        means = totals[update_mask, :-1] / totals[update_mask, -1:]
        centroids[update_mask], variances[update_mask] = _normalize_rows(means), 1 - (
            means**2
        ).sum(axis=1)
    is_tight = variances < TIGHT_SPREAD * (1 - threshold)
    return np.vstack(
        [centroids[~is_tight], _deduplicate_centroids(centroids[is_tight], threshold)]
    )


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids whose cosine similarity to any earlier centroid is at least ``threshold``."""
    keep_mask = np.ones(len(centroids), bool)
    step = 1 + SCORES_PER_BATCH // (1 + len(centroids))
    for start in range(0, len(centroids), step):
        is_similar = (
            centroids[start : start + step] @ centroids[: start + step].T >= threshold
        )
        keep_mask[start : start + step] = ~np.tril(is_similar, start - 1).any(axis=1)
    return centroids[keep_mask]


def _sum_by_cell(centroids: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield the nonzero entries of a matrix with one row per cell: its vector sum, then count."""
    k, dimension = centroids.value.shape
    totals = np.zeros((k, dimension + 1))
    for batch in batches:
        cells = _nearest_cells(centroids, 1, batch["vector"]).values.to_numpy()
        np.add.at(
            totals,
            cells,
            np.c_[_to_unit_matrix(batch["vector"], dimension), np.ones(len(cells))],
        )
    entries = np.flatnonzero(totals)
    yield {"entry": entries, "value": totals.flat[entries]}


def _nearest_cells(
    centroids: Broadcast, probes: int, vectors: pa.ListArray
) -> pa.ListArray:
    k, dimension = centroids.value.shape
    probes = min(probes, k)
    step = max(1, SCORES_PER_BATCH // max(k, dimension))
    cells = np.empty((len(vectors), probes), np.int32)
    for start in range(0, len(vectors), step):
        unit_vectors = _to_unit_matrix(vectors[start : start + step], dimension).astype(
            np.float32
        )
        order = np.argpartition(-(unit_vectors @ centroids.value.T), probes - 1, axis=1)
        cells[start : start + step] = order[:, :probes]
    return list_array(cells.ravel(), np.full(len(vectors), probes))


def _find_similar_pairs(threshold: float, batches: Batches) -> Iterator[Columns]:
    """Yield the linked row count and an edge to the union-find root per linked vector in a tile."""
    for tile in iter_groups(
        rebatch_by_group(batches, [*CELL_KEYS, *TILE]), [*CELL_KEYS, *TILE]
    ):
        dimension, cell, low_block, high_block = (
            tile[name][0].as_py() for name in (*CELL_KEYS, *TILE)
        )
        nodes, copies, blocks = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        unit_vectors = _to_unit_matrix(tile["vector"], dimension)
        cells = tile["cells"].flatten().to_numpy().reshape(len(nodes), -1)
        union_find = UnionFind(nodes)
        link_counts = np.zeros(len(nodes), np.int64)
        low_rows = np.flatnonzero(blocks == low_block)
        high_rows = np.flatnonzero(blocks == high_block)
        high_vectors = unit_vectors[high_rows].T
        step = max(1, SCORES_PER_BATCH // 8 // len(nodes))
        for start in range(0, len(low_rows), step):
            left, right = np.nonzero(
                unit_vectors[low_rows[start : start + step]] @ high_vectors >= threshold
            )
            left = low_rows[start + left]
            right = high_rows[right]
            keep_mask = (left < right) | (low_block != high_block)
            # Deduplicate pairs that share several cells: count them only in the lowest one.
            for left_cells in cells[left].T:
                candidates = np.flatnonzero(keep_mask & (left_cells < cell))
                keep_mask[candidates] = (
                    cells[right[candidates]] != left_cells[candidates, None]
                ).all(axis=1)
            left, right = left[keep_mask], right[keep_mask]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            union_find.connect(left, right)
        has_links = link_counts > 0
        yield {
            "node": nodes[has_links],
            "other": union_find.roots()[has_links],
            "linked": link_counts[has_links],
        }


def _to_unit_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return a matrix of unit vectors, padding or truncating other lengths for cell assignment."""
    offsets = vectors.offsets.to_numpy()
    lengths = np.minimum(np.diff(offsets), dimension)
    matrix = np.zeros((len(vectors), dimension))
    values = vectors.values.to_numpy()[concat_ranges(offsets[:-1], lengths)]
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(norms > 0, norms, 1)
