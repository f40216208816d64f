"""Title and catalogue change history, rebuilt from the topic since upserts overwrite it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    last,
    lit,
    max_by,
    row_number,
    when,
)

from cinelake.functions.dates import utc_day
from cinelake.functions.records import RATING_KEYS, extract_rating
from cinelake.operators.messages import deduplicate_accepted, version
from cinelake.operators.ordering import with_preceding_max, with_run_number
from cinelake.schemas import MESSAGE_KEY, TITLE_KEY


def rating_history(messages: DataFrame, slices: int | None = None) -> DataFrame:
    """Return each title's rating history with validity intervals (SCD Type 2)."""
    ratings = _timestamped_ratings(messages).filter(col("rating").isNotNull())
    order_by = ["extracted_at", *MESSAGE_KEY]
    runs = (
        with_run_number(ratings, TITLE_KEY, order_by, "rating", "version", slices)
        .groupBy(*TITLE_KEY, "version")
        .agg(
            F.min("rating").alias("rating"),
            F.min("extracted_at").alias("valid_from"),
            count("*").alias("messages"),
        )
    )
    # Emit each run twice so that its valid_from also becomes the previous run's valid_to.
    # Using lead() would sort all of a title's runs in a single task.
    is_same_run = col("step") == 0
    return (
        runs.withColumn("step", explode(lit([0, 1])))
        .withColumn("version", col("version") - col("step"))
        .filter(col("version") > 0)
        .groupBy(*TITLE_KEY, "version")
        .agg(
            F.max(when(is_same_run, col("rating"))).alias("rating"),
            F.max(when(is_same_run, col("valid_from"))).alias("valid_from"),
            F.max(when(~is_same_run, col("valid_from"))).alias("valid_to"),
            F.max(when(is_same_run, col("messages"))).alias("messages"),
        )
    )


def stale_messages(messages: DataFrame, slices: int | None = None) -> DataFrame:
    """Return out-of-order messages: those sent after one with newer data for the same title."""
    timestamped = deduplicate_accepted(messages, "sent_at", "extracted_at").filter(
        col("extracted_at").isNotNull()
    )
    order_by = ["sent_at", *MESSAGE_KEY]
    return (
        with_preceding_max(
            timestamped, TITLE_KEY, order_by, "extracted_at", "newest_seen", slices
        )
        .filter(col("newest_seen") > col("extracted_at"))
        .select(*MESSAGE_KEY, *TITLE_KEY, "extracted_at", "newest_seen")
    )


def daily_catalog(messages: DataFrame) -> DataFrame:
    """Return each feed's end-of-day catalogue size and mean rating for every day with messages.

    To avoid forward-filling titles across days, this takes running sums of each title's rating
    deltas on the days it appears. Both windows hold one row per day for each partition key.
    """
    rated_version = when(col("rating").isNotNull(), version())
    title_window = Window.partitionBy(*TITLE_KEY).orderBy("day")
    preceding_window = title_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_rating = coalesce(
        last("rating", ignorenulls=True).over(preceding_window), lit(0.0)
    )
    cumulative_window = Window.partitionBy("source").orderBy("day")
    title_count = F.sum("new_titles").over(cumulative_window)
    return (
        _timestamped_ratings(messages)
        .groupBy(*TITLE_KEY, utc_day(col("extracted_at")).alias("day"))
        .agg(max_by("rating", rated_version).alias("rating"))
        .withColumns(
            {
                "is_new": row_number().over(title_window) == 1,
                "gain": col("rating") - prev_rating,
            }
        )
        .groupBy("source", "day")
        .agg(
            count_if("is_new").alias("new_titles"),
            coalesce(F.sum("gain"), lit(0.0)).alias("gain"),
        )
        .select(
            "source",
            "day",
            title_count.alias("titles"),
            "new_titles",
            (F.sum("gain").over(cumulative_window) / title_count).alias("avg_rating"),
        )
    )


def daily_upserts(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Count the messages that insert into or update ``lake``, per feed and send date."""
    is_first_day = col("day") == F.min("day").over(Window.partitionBy(*TITLE_KEY))
    insert_count = count_if("inserts")
    return (
        deduplicate_accepted(messages, utc_day(col("sent_at")).alias("day"))
        .groupBy(*TITLE_KEY, "day")
        .agg(count("*").alias("messages"))
        .join(lake.select(*TITLE_KEY, lit(True).alias("stored")), TITLE_KEY, "left")
        .withColumn("inserts", col("stored").isNull() & is_first_day)
        .groupBy("source", "day")
        .agg(
            insert_count.alias("inserted"),
            (F.sum("messages") - insert_count).alias("updated"),
        )
    )


def _timestamped_ratings(messages: DataFrame) -> DataFrame:
    rating = extract_rating(col("record")).alias("rating")
    accepted = deduplicate_accepted(messages, "extracted_at", rating, keys=RATING_KEYS)
    return accepted.filter(col("extracted_at").isNotNull())
