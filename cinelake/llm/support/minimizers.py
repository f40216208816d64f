"""Minimizer-based prefilter for duplicate windows, with no false negatives.

A window's minimizer is the smallest hash of the shorter seeds it contains. Identical windows have
the same minimizer, and adjacent windows usually share one, so counting one hash per run of
windows is enough to filter out most of a corpus (Schleimer et al. 2003, "Winnowing").
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    sort_array,
    xxhash64,
)

from cinelake.llm.support.arrays import run_start_mask, window_minima
from cinelake.llm.support.documents import DOCUMENT_KEYS


def minimizer_runs(
    seed_hashes: np.ndarray, seeds_per_window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and minimizer of each run of windows sharing a minimizer occurrence."""
    minimizers = window_minima(seed_hashes, seeds_per_window)
    is_run_start = run_start_mask(minimizers)
    is_run_start[1:] |= (seed_hashes[: len(minimizers)] == minimizers)[:-1]
    bounds = np.append(np.flatnonzero(is_run_start), len(minimizers))
    return bounds[:-1], bounds[1:], minimizers[is_run_start].view(np.int64)


def with_unique_hashes(keyed_docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """Add ``unique``, the document's hashes that occur exactly once in the corpus.

    ``hashes`` has ``DOCUMENT_KEYS`` and an array column ``hashes``. Returning unique rather than
    repeated hashes avoids using the hash as a join key, so very frequent hashes are reduced by
    partial aggregation instead of causing skew.
    """
    doc_key_hash = xxhash64(*DOCUMENT_KEYS)
    unique_hashes = (
        hashes.select(
            doc_key_hash.alias("owner"), explode_outer("hashes").alias("hash")
        )
        .groupBy("hash")
        .agg(count("hash").alias("listed"), F.min("owner").alias("owner"))
        .filter(col("listed") == 1)
        .repartition("owner")
        .groupBy("owner")
        .agg(sort_array(collect_list("hash")).alias("unique"))
    )
    return (
        keyed_docs.withColumn("owner", doc_key_hash)
        .join(unique_hashes, "owner", "left")
        .drop("owner")
    )


def is_repeated(hashes: np.ndarray, unique_hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes absent from the sorted array added by ``with_unique_hashes``."""
    return np.searchsorted(unique_hashes, hashes) == np.searchsorted(
        unique_hashes, hashes, "right"
    )
