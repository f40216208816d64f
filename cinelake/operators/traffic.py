"""Approximate topic traffic metrics, computed with fixed-size sketches that merge across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring_index,
    unix_micros,
)

from cinelake.functions.dates import utc_day
from cinelake.operators.messages import deduplicate_accepted, message_key

SKETCHES_PER_MERGE = 256


def distinct_titles(messages: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate the daily and cumulative distinct title counts for each feed.

    With the default size, a HyperLogLog estimate has a standard error of about 0.8%.
    """
    cumulative_window = Window.partitionBy("source").orderBy("day")
    return (
        deduplicate_accepted(messages, utc_day(col("sent_at")).alias("day"))
        .groupBy("source", "day")
        .agg(
            count("*").alias("messages"),
            hll_sketch_agg("id", log2_buckets).alias("sketch"),
        )
        .select(
            "source",
            "day",
            "messages",
            hll_sketch_estimate("sketch").alias("day_titles"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "titles_to_date"
            ),
        )
    )


def hot_titles(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all titles with at least ``min_share`` of the accepted messages.

    Titles below the threshold may be included, but none below half of it. The sketch is sized
    to keep the count error under a twentieth of ``min_share``. Per-task sketches are merged in
    two stages, so that no single task has to merge all of them.
    """

    def call_approx_top_k(step: str, value: Column | str, size: Column) -> Column:
        return call_function(f"approx_top_k_{step}", value, size)

    num_candidates = lit(int(2 / min_share))
    num_counters = lit(int(100 / min_share))
    title_key = message_key(col("source"), col("id"))
    return (
        deduplicate_accepted(messages)
        .groupBy(floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(
            count("*").alias("total"),
            call_approx_top_k("accumulate", title_key, num_counters).alias("sketch"),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("total").alias("total"),
            call_approx_top_k("combine", "sketch", num_counters).alias("sketch"),
        )
        .select(
            "total", inline(call_approx_top_k("estimate", "sketch", num_candidates))
        )
        .filter(col("count") >= 0.75 * min_share * col("total"))
        .select(
            substring_index("item", ":", 1).alias("source"),
            substring_index("item", ":", -1).cast("bigint").alias("id"),
            col("count").alias("messages"),
        )
    )


def publish_lag(
    messages: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate extraction-to-send lag percentiles, with rank error at most ``1 / accuracy``."""
    lag = unix_micros("sent_at") - unix_micros("extracted_at")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        deduplicate_accepted(messages, lag.alias("lag"))
        .filter(col("lag").isNotNull())
        .groupBy("source")
        .agg(
            count("*").alias("messages"),
            lit(list(percentiles)).alias("percent"),
            percentile_approx("lag", quantiles, accuracy).alias("lag_micros"),
        )
        .select("source", "messages", inline(arrays_zip("percent", "lag_micros")))
        .select("source", "percent", "messages", "lag_micros")
    )
