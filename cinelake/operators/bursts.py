"""Sessionize each feed into bursts: runs of messages with no gap above a threshold.

A session window would sort a whole feed in one task. Instead, messages are bucketed into time
slots as wide as the maximum gap. All messages in a slot belong to the same burst, so only the
slots, a few hundred per day, need to be sorted.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MAX_GAP_SECONDS = 5 * 60
BURST_SCHEMA = "source string, started_at timestamp, ended_at timestamp, messages bigint, titles bigint"
_MICROS = 1_000_000
_PARTS_PER_SLOT = 256


def find_bursts(events: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Group events into bursts. A gap of exactly ``max_gap_seconds`` does not end a burst.

    An event holds a message's partition and offset, ``source``, ``id`` and ``sent_micros``.
    Duplicate events are counted once.
    """
    max_gap_micros = max_gap_seconds * _MICROS
    sent_at = col("sent_micros")
    # One slot may hold most of a run's messages, so salt the join key to avoid skew.
    salt = pmod("msg_offset", lit(_PARTS_PER_SLOT))
    bucketed = events.withColumns(
        {"slot": sent_at - pmod(sent_at, lit(max_gap_micros)), "part": salt}
    )
    window = Window.partitionBy("source").orderBy("slot")
    time_bounds = F.min(sent_at).alias("first"), F.max(sent_at).alias("last")
    slot_bursts = (
        bucketed.groupBy("source", "slot")
        .agg(*time_bounds, collect_set("part").alias("parts"))
        .withColumn(
            "after_pause", col("first") - lag("last").over(window) > max_gap_micros
        )
        .withColumn("burst", count_if("after_pause").over(window))
        .select("source", "slot", "burst", explode("parts").alias("part"))
    )
    return (
        bucketed.distinct()
        .join(slot_bursts, ["source", "slot", "part"])
        .groupBy("source", "burst")
        .agg(
            timestamp_micros(F.min(sent_at)).alias("started_at"),
            timestamp_micros(F.max(sent_at)).alias("ended_at"),
            count("*").alias("messages"),
            count_distinct("id").alias("titles"),
        )
        .drop("burst")
    )


def extend_bursts(
    bursts: DataFrame,
    events: DataFrame,
    since_micros: int,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Incrementally update ``bursts`` with new events sent at or after ``since_micros``.

    Bursts that ended more than the maximum gap earlier are kept without rereading their events.
    """
    started_at = unix_micros("started_at")
    ended_at = unix_micros("ended_at")
    is_open = ended_at >= since_micros - max_gap_seconds * _MICROS
    # Collects only one row per feed: the start of its earliest open burst.
    open_starts = (
        bursts.filter(is_open).groupBy("source").agg(F.min(started_at)).collect()
    )
    in_scope = col("sent_micros") >= since_micros
    for source, start in open_starts:
        in_scope |= (col("source") == source) & (col("sent_micros") >= start)
    return bursts.filter(~is_open).unionByName(
        find_bursts(events.filter(in_scope), max_gap_seconds)
    )
