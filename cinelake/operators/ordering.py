"""Skew-resistant window operations that avoid sorting all of a key's rows in one task.

Rows are range-partitioned by key *and* sort order into roughly equal partitions (slices), so a
key with a third of all rows spans a third of the slices. A window runs within each slice, and a
small broadcast table supplies the carry-over from preceding slices. Only a key that crosses a
slice boundary has a carry-over, so that table has fewer rows than there are slices.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
)

from cinelake.session import materialize

SLICE = "_slice"
MAX_SINGLE_TASK_ROWS = 1_000_000


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` in the key's preceding rows, null if none."""
    partitioned = _range_partition(df, [*keys, *order_by], slices)
    carry_over = (
        partitioned.groupBy(SLICE, *keys)
        .agg(F.max(value_col).alias("highest"))
        .select(
            SLICE,
            *keys,
            F.max("highest").over(_preceding_window(keys, [SLICE])).alias("carried"),
        )
        .filter(col("carried").isNotNull())
    )
    local_max = F.max(value_col).over(_preceding_window([SLICE, *keys], order_by))
    return (
        partitioned.join(broadcast(carry_over), [SLICE, *keys], "left")
        .withColumn(output_col, greatest(local_max, "carried"))
        .drop(SLICE, "carried")
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``output_col``, numbering each key's runs of equal, non-null ``value_col`` from 1."""
    local_window = Window.partitionBy(SLICE, *keys).orderBy(*order_by)
    cumulative_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = (
        _range_partition(df, [*keys, *order_by], slices)
        .withColumn(
            "starts", ~col(value_col).eqNullSafe(lag(value_col).over(local_window))
        )
        .withColumn(output_col, count_if("starts").over(cumulative_window))
    )
    slice_stats = numbered.groupBy(SLICE, *keys).agg(
        min_by(value_col, output_col).alias("opening"),
        max_by(value_col, output_col).alias("closing"),
        F.max(output_col).alias("runs"),
    )
    key_window = Window.partitionBy(*keys).orderBy(SLICE)
    run_offset = F.sum("runs").over(_preceding_window(keys, [SLICE])) - count_if(
        "goes_on"
    ).over(key_window)
    carry_over = (
        slice_stats.withColumn(
            "goes_on", col("opening").eqNullSafe(lag("closing").over(key_window))
        )
        .select(SLICE, *keys, run_offset.alias("carried"))
        .filter(col("carried").isNotNull())
    )
    return (
        numbered.join(broadcast(carry_over), [SLICE, *keys], "left")
        .withColumn(output_col, col(output_col) + coalesce("carried", lit(0)))
        .drop(SLICE, "starts", "carried")
    )


def with_row_numbers(
    df: DataFrame,
    orderings: Mapping[str, Sequence[Column]],
    start: int = 1,
    one_task_rows: int = MAX_SINGLE_TASK_ROWS,
    slices: int | None = None,
) -> DataFrame:
    """Add a global row number column for each of ``orderings``, counting from ``start``.

    Up to ``one_task_rows`` rows are sorted in a single task; larger inputs are range-partitioned.
    """
    df = materialize(df)
    if df.count() <= one_task_rows:
        return df.withColumns(
            {
                output_col: row_number().over(Window.orderBy(*order_by)) + (start - 1)
                for output_col, order_by in orderings.items()
            }
        )
    for output_col, order_by in orderings.items():
        partitioned = _range_partition(df, order_by, slices)
        row_offset = coalesce(
            F.sum("count").over(_preceding_window([], [SLICE])), lit(0)
        )
        carry_over = (
            partitioned.groupBy(SLICE)
            .count()
            .select(SLICE, row_offset.alias("carried"))
        )
        local_row_number = row_number().over(
            Window.partitionBy(SLICE).orderBy(*order_by)
        )
        df = (
            partitioned.join(broadcast(carry_over), SLICE)
            .withColumn(
                output_col,
                (local_row_number + col("carried") + (start - 1)).cast("int"),
            )
            .drop(SLICE, "carried")
        )
    return df


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], slices: int | None
) -> DataFrame:
    """Range-partition ``df`` into slices, letting Spark pick the count unless ``slices`` is set."""
    partitioned = (
        df.repartitionByRange(slices, *order_by)
        if slices
        else df.repartitionByRange(*order_by)
    )
    # Range boundaries are sampled, so materialize to keep them stable across readers and retries.
    return materialize(partitioned.withColumn(SLICE, spark_partition_id()))


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
