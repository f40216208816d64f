"""Join and grouping helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from cinelake.llm.support.documents import DOCUMENT_KEYS
from cinelake.llm.support.staging import staged

SALTS = 256
MAX_BROADCAST_ROWS = 200_000
MAX_PARTITIONS = 2**17
SLICE_BITS = 12
TILE = ["low_block", "high_block"]


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which must have one fixed-width row per key.

    A small lookup table is broadcast. Otherwise ``df`` is salted on ``salt_cols``, and each
    lookup row is replicated only for the salt values that occur with its key.
    """
    lookup_df = staged(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), list(keys), "left")
    salted = df.withColumn("salt", _salt(salt_cols))
    replicated = salted.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, "salt"], "left").drop("salt")


def with_group_minimum(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add a column ``name`` containing the minimum ``value`` for each ``key``."""
    salted = df.withColumn("salt", _salt([value]))
    minima = (
        salted.groupBy(key, "salt")
        .agg(F.min(value).alias(name))
        .withColumn(name, F.min(name).over(Window.partitionBy(key)))
    )
    return salted.join(minima, [key, "salt"]).drop("salt")


def with_duplicate_index(df: DataFrame, above: int = 1) -> DataFrame:
    """Add ``twin``, a zero-based row index per ``DOCUMENT_KEYS`` group, for salting duplicates.

    Only rows whose id occurs more than ``above`` times are indexed; all others get 0. Those rows
    are staged first so that indices are stable across retries, and counted in bounded slices.
    """
    id_counts = df.groupBy("order_id").count().filter(col("count") > above)
    duplicate_ids = staged(id_counts.drop("count"))
    default_index = lit(0).cast("bigint")
    if duplicate_ids.isEmpty():
        return df.withColumn("twin", default_index)
    duplicates = staged(
        df.join(duplicate_ids, "order_id", "semi").withColumn(
            "row", monotonically_increasing_id()
        )
    ).withColumn("slice", shiftright("row", SLICE_BITS))
    slice_keys = [*DOCUMENT_KEYS, "slice"]
    running_count = F.sum("count").over(
        Window.partitionBy(*DOCUMENT_KEYS).orderBy("slice")
    )
    slice_ends = (
        duplicates.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, running_count.alias("end"))
    )
    index = col("end") - row_number().over(
        Window.partitionBy(*slice_keys).orderBy("row")
    )
    return (
        df.join(duplicate_ids, "order_id", "anti")
        .withColumn("twin", default_index)
        .unionByName(
            duplicates.join(slice_ends, slice_keys).select(
                *df.columns, index.alias("twin")
            )
        )
    )


def tile_groups(
    df: DataFrame, group_cols: Sequence[str], member_col: str, block_rows: int
) -> DataFrame:
    """Partition each group into tiles of bounded size, sorted by ``group_cols`` and ``TILE``.

    Each group is hashed into blocks of about ``block_rows`` members, with one tile per block and
    one per pair of blocks. Every pair of members therefore shares a tile, and comparisons for a
    large group are distributed across many tasks. The ``block`` column holds each row's block.
    """
    skewed_groups = (
        df.groupBy(*group_cols)
        .agg(ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
        .filter(col("blocks") > 1)
    )
    num_blocks = coalesce("blocks", lit(1))
    return (
        lookup(df, skewed_groups, group_cols, [member_col])
        .withColumn("block", pmod(F.hash(member_col), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn("low_block", least("block", "other"))
        .withColumn("high_block", greatest("block", "other"))
        .drop("blocks", "other")
        .repartition(*group_cols, *TILE)
        .sortWithinPartitions(*group_cols, *TILE)
    )


def repartition_by_index(df: DataFrame, number: str, count: int) -> DataFrame:
    """Assign each of ``count`` consecutive indices a partition, wrapping at ``MAX_PARTITIONS``.

    Hash partitioning would leave a third of the partitions empty and put several indices in others.
    """
    return df.repartitionById(min(count, MAX_PARTITIONS), col(number).cast("int"))


def _salt(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(SALTS)).cast("int")
