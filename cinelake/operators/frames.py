"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression, such as JSON parsing, only once.

    Catalyst inlines a column's expression into every filter that references it. It cannot push
    those filters below a generator, so a single-element ``explode`` prevents re-evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Hot keys are reduced map-side."""
    return _deduplicate_by_key(df, keys, max_by, order_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key. Hot keys are reduced map-side."""
    return _deduplicate_by_key(df, keys, min_by, order_by)


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or per group, with a 1-based ``rank``.

    In both cases, each task emits at most its local top ``k`` rows per group.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group or a single row overall."""
    if by:
        # A null-safe join also stops Catalyst from filtering only one of two uses of ``df``.
        aliases = {name: f"_{name}" for name in by}
        conditions = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        return df.join(summary.withColumnsRenamed(aliases), conditions).drop(
            *aliases.values()
        )
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return df.select("*", inline(array(summary_struct)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def from_values(spark: SparkSession, values: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals; ``createDataFrame`` would start Python workers."""
    rows = array(*[struct(*map(lit, row)) for row in values]).cast(
        f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_fn, order_by: Column
) -> DataFrame:
    payload = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(agg_fn(payload, order_by).alias("picked"))
        .select(*keys, "picked.*")
    )
