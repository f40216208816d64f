"""Data quality checks on the topic, and reconciliation of the topic, lake and media table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    explode,
    from_json,
    least,
    lit,
    sha2,
    shiftright,
    to_json,
    transform_values,
    unhex,
    when,
)

from cinelake.functions.json_values import json_type
from cinelake.functions.text import media_id
from cinelake.operators.frames import union_all
from cinelake.operators.messages import (
    deduplicate_accepted,
    decode,
    is_accepted,
    send_order,
)
from cinelake.schemas import TITLE_KEY


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report redeliveries, missing offsets and producer resends for each topic partition.

    Offsets are packed into a bitmap of 64-bit words. A contiguous run starts at each offset
    whose predecessor is missing, so gaps can be counted without sorting the partition.
    """
    offset = col("msg_offset")
    is_actual = col("ahead") == 0
    bit_pos = offset + col("ahead")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), bit_pos.bitwiseAND(63).cast("int")
    )

    def mask(condition: Column) -> Column:
        return bit_or(when(condition, bit).otherwise(0))

    word_stats = (
        messages.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("msg_partition", shiftright(bit_pos, 6).alias("word"))
        .agg(
            count_if(is_actual).alias("deliveries"),
            bit_count(mask(is_actual)).alias("messages"),
            bit_count(mask(is_actual & col("msg_value").isNotNull())).alias(
                "with_value"
            ),
            bit_count(mask(is_actual).bitwiseAND(bitwise_not(mask(~is_actual)))).alias(
                "stretches"
            ),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
        )
    )
    # Among messages with the same value, all but the first are resends. Group by hash to avoid
    # shuffling the payloads.
    first_occurrences = (
        messages.filter(col("msg_value").isNotNull())
        .groupBy(unhex(sha2("msg_value", 256)))
        .agg(F.min(send_order())["msg_partition"].alias("msg_partition"))
        .select("msg_partition", lit(1).alias("originals"))
    )
    return (
        union_all([word_stats, first_occurrences])
        .groupBy("msg_partition")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            F.min("lowest").alias("first_offset"),
            F.max("highest").alias("last_offset"),
            (F.max("highest") - F.min("lowest") + 1 - F.sum("messages")).alias(
                "missing_offsets"
            ),
            (F.sum("stretches") - 1).alias("gaps"),
            (F.sum("with_value") - count("originals")).alias("resent"),
        )
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Profile each feed's top-level fields: JSON types, counts, and first and last send times."""
    schema_json = to_json(transform_values("record", lambda _, value: json_type(value)))
    fields = explode(from_json("layout", "map<string,string>")).alias(
        "field", "json_type"
    )
    message_stats = [
        lit(1).alias("messages"),
        col("sent_at").alias("first_sent_at"),
        col("sent_at").alias("last_sent_at"),
    ]
    agg_exprs = [
        F.sum("messages").alias("messages"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    ]
    # A title's messages share a few schemas, so pre-aggregate by schema before exploding fields.
    return (
        deduplicate_accepted(
            messages, schema_json.alias("layout"), *message_stats, keys=None
        )
        .groupBy(*TITLE_KEY, "layout")
        .agg(*agg_exprs)
        .repartition(*TITLE_KEY)
        .select("*", fields)
        .groupBy(*TITLE_KEY, "field", "json_type")
        .agg(*agg_exprs)
        .groupBy("source", "field", "json_type")
        .agg(agg_exprs[0], count("*").alias("titles"), *agg_exprs[1:])
    )


def reconcile(messages: DataFrame, lake: DataFrame, media: DataFrame) -> DataFrame:
    """Return the ids that are present in some but not all of the three layers."""
    prefixed_id = media_id(col("source"), col("id")).alias("id")
    layers = {
        "in_topic": decode(messages).filter(is_accepted()).select(prefixed_id),
        "in_lake": lake.select(prefixed_id),
        "in_media": media.select("id"),
    }
    return (
        union_all([ids.withColumn(name, lit(True)) for name, ids in layers.items()])
        .groupBy("id")
        .agg(*[(count(name) > 0).alias(name) for name in layers])
        .filter(~least(*layers))
    )
