"""Streaming queries over the live topics. Each takes messages as returned by ``read_topics``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import (
    to_epoch_day,
    to_micros,
    micros_between,
    time_bucket,
)
from tillstream.functions.values import finite_sum, is_known_id
from tillstream.operators.landing import OFFSET_KEY_COLUMNS, to_landing_rows
from tillstream.operators.normalize import (
    is_accepted,
    validate_payloads,
    normalize_transactions,
)
from tillstream.primitives.keyed import earliest_per_key, join_lookup
from tillstream.schemas import (
    BYTES,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    layout,
)
from tillstream.session import materialize
from tillstream.shapes import has_shape, case_by_shape
from tillstream.sources.sinks import append_stream, upsert_stream
from tillstream.sources.tables import KeyedTable, PartitionedTable

_MESSAGE_POSITION_SCHEMA = layout(topic=TEXT, msg_partition=INT, msg_offset=LONG)
RISK_ALERTS_SCHEMA = layout(
    _MESSAGE_POSITION_SCHEMA, user_id=TEXT, merchant_id=TEXT, amount=DOUBLE, reason=TEXT
)
RETAINED_MESSAGES_SCHEMA = layout(
    _MESSAGE_POSITION_SCHEMA, msg_time=TIMESTAMP, msg_value=BYTES
)


def feed_quality_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`stream_feed_quality`."""
    schema = layout(
        topic=TEXT,
        hour_start=TIMESTAMP,
        message_count=LONG,
        payload_bytes=LONG,
        rejected_count=LONG,
        misrouted_count=LONG,
        unknown_id_count=LONG,
    )
    return KeyedTable(spark, path, schema, ["topic", "hour_start"])


def stream_feed_quality(
    messages: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly metrics per topic: volume, rejects, misrouted payloads and unknown IDs.

    The state is one small row per topic and hour, so late messages never need to be dropped.
    """
    validated_df = validate_payloads(
        to_landing_rows(messages, size=F.length("msg_value"))
    )
    is_misrouted = F.col("source_topic") != case_by_shape(
        has_shape, lambda shape: shape.topic
    )
    has_unknown_id = ~(is_known_id("user_id") & is_known_id("merchant_id"))
    metrics_df = validated_df.groupBy(
        F.col("source_topic").alias("topic"),
        F.date_trunc("hour", "event_time").alias("hour_start"),
    ).agg(
        F.count("*").alias("message_count"),
        F.sum(F.zeroifnull("size")).alias("payload_bytes"),
        F.count("reject_reason").alias("rejected_count"),
        F.count_if(is_accepted() & is_misrouted).alias("misrouted_count"),
        F.count_if(is_accepted() & has_unknown_id).alias("unknown_id_count"),
    )
    table = feed_quality_table(messages.sparkSession, output)
    return upsert_stream(metrics_df, table, checkpoint, every)


def user_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`stream_user_totals`."""
    schema = layout(
        user_id=TEXT,
        tx_count=LONG,
        total_amount=DOUBLE,
        last_event=TIMESTAMP,
        last_merchant_id=TEXT,
        last_amount=DOUBLE,
    )
    return KeyedTable(spark, path, schema, ["user_id"])


def stream_user_totals(
    messages: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each user's running totals and latest payment, upserting changed users per batch."""
    latest_payment = F.max(
        F.struct("event_time", *OFFSET_KEY_COLUMNS, "merchant_id", "amount")
    )
    totals_df = (
        normalize_transactions(to_landing_rows(messages))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("tx_count"),
            finite_sum("amount").alias("total_amount"),
            latest_payment["event_time"].alias("last_event"),
            latest_payment["merchant_id"].alias("last_merchant_id"),
            latest_payment["amount"].alias("last_amount"),
        )
    )
    table = user_totals_table(messages.sparkSession, output)
    return upsert_stream(totals_df, table, checkpoint, every)


def stream_risky_transactions(
    messages: DataFrame,
    watchlist: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append an alert for each payment by a customer on the watchlist as of query start."""
    watched_users_df = materialize(
        watchlist.withColumnRenamed("customer_id", "user_id")
    )
    alerts_df = (
        normalize_transactions(to_landing_rows(messages))
        .join(watched_users_df, "user_id")
        .select(*OFFSET_KEY_COLUMNS, "user_id", "merchant_id", "amount", "reason")
    )
    return append_stream(
        alerts_df.toDF(*RISK_ALERTS_SCHEMA.names), output, checkpoint, every
    )


def _get_dedup_state_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the deduplication state table, with one row per payload and time bucket.

    Each row holds the first message, whether it is a retry, and the last message's timestamp.
    """
    schema = layout(
        RETAINED_MESSAGES_SCHEMA,
        digest=TEXT,
        slot=LONG,
        last_time=TIMESTAMP,
        retry=BOOLEAN,
    )
    keys = ["topic", "digest", "slot"]
    return PartitionedTable(spark, path, schema, keys, part=to_epoch_day(F.col("slot")))


def read_kept_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated messages written by :func:`stream_drop_retries`."""
    return (
        _get_dedup_state_table(spark, path)
        .read()
        .filter(~F.col("retry"))
        .select(*RETAINED_MESSAGES_SCHEMA.names)
    )


def stream_drop_retries(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    pause: timedelta = timedelta(minutes=2),
    every: str | None = None,
) -> StreamingQuery:
    """Drop retries: messages that repeat a payload on the same topic within ``pause``.

    In a time bucket of length ``pause``, only the first occurrence can be an original, so
    duplicates collapse to one row per bucket. A late original reclassifies a previously retained
    message as a retry, so the output is upserted rather than appended.
    """
    table = _get_dedup_state_table(messages.sparkSession, output)
    payload_keys = ["topic", "digest"]
    pause_micros = to_micros(pause)
    order_columns = ["msg_time", "msg_partition", "msg_offset"]

    def deduplicate_per_bucket(df: DataFrame) -> DataFrame:
        max_last_time = F.max("last_time").alias("latest")
        earliest_df = earliest_per_key(df, table.keys, order_columns, max_last_time)
        return earliest_df.drop("last_time").withColumnRenamed("latest", "last_time")

    def expand_bucket_keys(df: DataFrame, offsets: list[int]) -> DataFrame:
        buckets = F.array(
            *(F.col("slot") + offset * pause_micros for offset in offsets)
        )
        return df.select(*payload_keys, F.explode(buckets).alias("slot"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(deduplicate_per_bucket(batch_df))
        # A bucket's retry flag depends on the previous bucket, and its last time affects the next
        # bucket's flag, so load both adjacent buckets.
        lookup_keys_df = expand_bucket_keys(incoming_df, [-1, 0, 1])
        stored_df = table.read(batch_id, table.parts_of(lookup_keys_df))
        matched_df = join_lookup(stored_df, lookup_keys_df, table.keys, "left_semi")
        previous_time = F.lag("last_time").over(
            Window.partitionBy(*payload_keys).orderBy("slot")
        )
        is_retry = F.coalesce(
            micros_between(previous_time, "msg_time") <= pause_micros, F.lit(False)
        )
        flagged_df = deduplicate_per_bucket(
            matched_df.drop("retry").unionByName(incoming_df)
        ).withColumn("retry", is_retry)
        table.upsert(
            join_lookup(
                flagged_df, expand_bucket_keys(incoming_df, [0, 1]), table.keys, "semi"
            ),
            batch_id,
        )

    # NULL payloads fall back to partition and offset, so they never match another message.
    digest = F.coalesce(
        F.sha2("msg_value", 256), F.concat_ws("_", "msg_partition", "msg_offset")
    )
    keyed_messages_df = messages.select(
        *RETAINED_MESSAGES_SCHEMA.names,
        digest.alias("digest"),
        time_bucket("msg_time", pause).alias("slot"),
        F.col("msg_time").alias("last_time"),
    )
    return upsert_stream(keyed_messages_df, table, checkpoint, every, process_batch)
