"""Read and write topics in Kafka (``kafka://host:port``) or in a directory partitioned by topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream import schemas
from tillstream.shapes import PAYMENT_TOPICS
from tillstream.sources.files import stream_files
from tillstream.sources.tables import append_new_rows, read_table

KAFKA_SCHEME = "kafka://"
# Session configs with this prefix are passed to the Kafka connector as options.
KAFKA_OPTION_PREFIX = "spark.tillstream.topics."

# Maps Kafka connector columns to their names in the message schema.
_KAFKA_COLUMNS = {
    "partition": "msg_partition",
    "offset": "msg_offset",
    "key": "msg_key",
    "value": "msg_value",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
}


def read_topics(
    spark: SparkSession, source: str, topics: Sequence[str] = PAYMENT_TOPICS
) -> DataFrame:
    """Read topics as a message stream. Offsets missing from the broker do not fail the query."""
    if source.startswith(KAFKA_SCHEME):
        options = build_kafka_options(spark, source, topics)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )
    # Spark puts partition columns last, even if the partition directory is created later.
    fields = sorted(schemas.MESSAGES, key=lambda field: field.name == "topic")
    messages = stream_files(spark, source, StructType(fields))
    return subscribe(messages.select(*schemas.MESSAGES.names), topics)


def read_retained_messages(
    spark: SparkSession, source: str, topics: Sequence[str] = PAYMENT_TOPICS
) -> DataFrame:
    """Read all messages still retained in the topics as a batch."""
    if source.startswith(KAFKA_SCHEME):
        options = build_kafka_options(spark, source, topics) | {
            "startingOffsets": "earliest"
        }
        return from_kafka_records(spark.read.format("kafka").options(**options).load())
    return subscribe(read_table(spark, source, schemas.MESSAGES), topics)


def subscribe(messages: DataFrame, topics: Sequence[str] = PAYMENT_TOPICS) -> DataFrame:
    """Filter messages to the given topics, using an exact, case-sensitive match."""
    return messages.filter(F.col("topic").isin(*topics))


def build_kafka_options(
    spark: SparkSession, source: str, topics: Sequence[str]
) -> dict[str, str]:
    """Build the Kafka connector options for subscribing to ``topics``."""
    return {
        "kafka.bootstrap.servers": source.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics),
        "failOnDataLoss": "false",
        # A first availableNow run would ingest nothing if it started from the latest offsets.
        "startingOffsets": "earliest",
        # Lets Spark split a high-volume partition's offset range across multiple tasks.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    } | _get_configured_options(spark)


def _get_configured_options(spark: SparkSession) -> dict[str, str]:
    return {
        key.removeprefix(KAFKA_OPTION_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(KAFKA_OPTION_PREFIX)
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*schemas.MESSAGES.names)


def to_kafka_records(outgoing_df: DataFrame) -> DataFrame:
    """Convert outgoing messages to unkeyed Kafka records with an ``origin_id`` header."""
    origin_header = F.struct(
        F.lit("origin_id").alias("key"),
        F.col("origin_id").cast("binary").alias("value"),
    )
    value = F.col("message").cast("binary")
    return outgoing_df.select(
        "topic", value.alias("value"), F.array(origin_header).alias("headers")
    )


def publish_messages(outgoing_df: DataFrame, sink: str) -> None:
    """Publish each ``message`` to its ``topic`` as an unkeyed UTF-8 record.

    ``origin_id`` identifies the message's source record. A Kafka sink assigns its own offsets and
    provides at-least-once delivery. A directory sink writes the message to partition 0 with the
    given ``msg_offset`` and stores each ``origin_id`` exactly once.
    """
    if sink.startswith(KAFKA_SCHEME):
        writer = to_kafka_records(outgoing_df).write.format("kafka")
        writer = writer.options(**_get_configured_options(outgoing_df.sparkSession))
        writer.option("kafka.bootstrap.servers", sink.removeprefix(KAFKA_SCHEME)).save()
        return
    messages = outgoing_df.withColumns(
        {
            "msg_partition": F.lit(0),
            "msg_key": F.lit(None).cast("binary"),
            "msg_value": F.col("message").cast("binary"),
            "msg_time": F.current_timestamp(),
            "msg_time_type": F.lit(0),
        }
    ).select(*schemas.PUBLISHED_MESSAGES.names)
    append_new_rows(messages, sink, ["origin_id"], partition_by=["topic"])


def read_published_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read all messages in a directory sink as a batch."""
    return read_table(spark, path, schemas.PUBLISHED_MESSAGES)
