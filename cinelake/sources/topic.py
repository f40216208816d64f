"""File-backed topics of compressed messages, plus Kafka source and sink adapters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from cinelake import schemas
from cinelake.sources.appends import AppendTable
from cinelake.sources.parquet import max_batch_size, stream_parquet

TOPIC_SCHEMA = schemas.MESSAGES.replace("msg_partition int", "msg_partition bigint")
MESSAGES_PER_CORE_SECOND = 1_500

# Require acks from all in-sync replicas, and retry a failed send up to three times.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.compression.type": "gzip",
}


class Topic(AppendTable):
    """A file-backed topic that stores UTF-8 JSON messages in gzip-compressed Parquet.

    The producer derives each message's partition and offset deterministically from its origin,
    so a retry can detect already published messages from the topic alone.
    """

    def __init__(self, spark: SparkSession, path: str, name: str = "raw_data"):
        super().__init__(spark, path, TOPIC_SCHEMA, schemas.MESSAGE_KEY)
        self.name = name

    def subscribe(self, budget: float | None = None) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""
        if not self.folder.exists():
            self.folder.make_folder()
        return stream_parquet(self.spark, self.folder.path, TOPIC_SCHEMA, budget)

    def send(self, messages: DataFrame) -> None:
        """Append messages to the topic. Writes are atomic per task."""
        envelopes = messages.select(
            col("msg_offset").cast("bigint"),
            col("msg_partition").cast("bigint"),
            lit(self.name).alias("topic"),
            current_timestamp().alias("sent_at"),
            "msg_key",
            col("msg_value").cast("binary"),
        )
        self.append(envelopes, compression="gzip", maxRecordsPerFile=0)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the topic schema."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("msg_partition"),
        "topic",
        col("timestamp").alias("sent_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages to the schema expected by Spark's Kafka sink."""
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def subscribe_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, budget: float | None = None
) -> DataFrame:
    """Stream a Kafka topic from its earliest offset. Requires Spark's Kafka connector."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": str(
            max_batch_size(spark, budget, MESSAGES_PER_CORE_SECOND)
        ),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def send_to_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send a batch of messages with at-least-once delivery. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, **KAFKA_PRODUCER_OPTIONS}
    to_kafka_records(messages).write.format("kafka").options(**options).save()
