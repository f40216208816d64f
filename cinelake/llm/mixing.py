"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    lit,
    log,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cinelake.llm.support.documents import (
    DOCUMENT_KEYS,
    with_document_keys,
    text_or_empty,
    restore_documents,
)
from cinelake.llm.support.skew import lookup, with_duplicate_index
from cinelake.llm.support.staging import staged
from cinelake.operators.frames import from_values, with_summary


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    source: str = "source",
) -> DataFrame:
    """Resample and shuffle documents so that each source has its target proportion.

    Proportions are measured in UTF-8 bytes, plus one end-of-document byte each. The targets are
    ``weights``, normalized over the sources present; a source without a weight is dropped. By
    default, a source's weight is its size to the power ``1 / temperature``, which upsamples small
    sources. The expected output size is ``epochs`` times the input size.

    Each document is repeated a Poisson-distributed number of times, whose mean is its source's
    ``repeat_rate``. Sampling hashes ``seed``, id and text, so it is deterministic across
    partitionings and retries. ``copy`` numbers the repeats from 0, and rows are sorted by
    ``shuffle_key``.

    A null source is a regular source, keyed by ``None`` in ``weights``. Rows with the same id and
    text are indexed and sampled independently, so heavy duplicates neither skew the proportions
    nor cluster in the output. See ``support.documents`` for other edge cases.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "Weights and epochs must be 0 or more, and the temperature above 0"
        )
    keyed_df = with_document_keys(docs, source=xxhash64(col(source).cast("string")))
    rates_df = _compute_sampling_rates(keyed_df, weights, temperature, epochs)
    hash_inputs = [lit(seed), *DOCUMENT_KEYS, "twin"]
    uniform_draw = shiftrightunsigned(xxhash64(*hash_inputs), 11) / float(2**53)
    repeats = array_repeat(
        lit(True), poisson_quantile(uniform_draw, col("repeat_rate"))
    )
    with_rates_df = lookup(
        with_duplicate_index(keyed_df), rates_df, ["source"], [*DOCUMENT_KEYS, "twin"]
    )
    return restore_documents(
        with_rates_df.select("*", posexplode(repeats)),
        docs,
        repeat_rate=col("repeat_rate"),
        copy=col("pos"),
        shuffle_key=xxhash64(*hash_inputs, "pos"),
    ).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    The PMF is computed in log space because ``exp(-mean)`` underflows for large means.
    """

    def build_state(count: Column, log_mass: Column, previous_cdf: Column) -> Column:
        cdf = previous_cdf + exp(log_mass)
        return struct(
            count.alias("count"), log_mass.alias("log_mass"), cdf.alias("sum")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(count, acc["log_mass"] + log(mean / count), acc["sum"])
        return when(acc["sum"] > probability, acc).otherwise(next_state)

    # The tail probability beyond this count is negligible in double precision.
    max_count = ceil(mean + 10 * sqrt(mean) + 20).cast("int")
    initial_state = build_state(lit(0), -mean.cast("double"), lit(0.0))
    return aggregate(sequence(lit(1), max_count), initial_state, update_state)["count"]


def _compute_sampling_rates(
    df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    size = F.sum(octet_length(text_or_empty()) + 1).alias("size")
    sizes_df = staged(df.groupBy("source").agg(size))
    if weights is None:
        weighted_df = sizes_df.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        targets_df = from_values(
            df.sparkSession, weight_rows, "source string, weight double"
        )
        hashed_targets_df = targets_df.withColumn("source", xxhash64("source"))
        weighted_df = sizes_df.join(hashed_targets_df, "source", "left")
    totals_df = weighted_df.agg(
        F.sum("size").alias("all_sizes"), F.sum("weight").alias("all_weights")
    )
    target_size = epochs * col("all_sizes") * try_divide("weight", "all_weights")
    rate = coalesce(target_size / col("size"), lit(0.0))
    return with_summary(weighted_df, totals_df).select(
        "source", rate.alias("repeat_rate")
    )
