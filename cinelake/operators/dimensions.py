"""Join a large fact table to a much smaller dimension table on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

MAX_BROADCAST_BYTES = 32 * 2**20
SALTS = 64


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[Column],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner join the tables without sending all rows of a hot key to one task.

    ``dim_df`` is broadcast if its measured size is small enough. Otherwise the join is salted:
    ``dim_df`` is replicated ``SALTS`` times, and a hash of ``salt_cols`` sets each fact row's salt.
    """
    size_bytes = dim_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    if (size_bytes or 0) <= MAX_BROADCAST_BYTES:
        return fact_df.join(broadcast(dim_df), list(on))
    salted_dim = dim_df.withColumn("_salt", explode(sequence(lit(0), lit(SALTS - 1))))
    salt_matches = pmod(F.hash(*salt_cols), lit(SALTS)) == col("_salt")
    return fact_df.join(salted_dim, [*on, salt_matches]).drop("_salt")
