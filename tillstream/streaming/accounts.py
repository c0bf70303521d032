"""Streaming jobs for the account session-write and access logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import to_epoch_day
from tillstream.operators.identity import has_customer_time_and_ip
from tillstream.operators.sessions import WRITE_ORDER
from tillstream.primitives.keyed import latest_per_key
from tillstream.schemas import LONG, SESSION_WRITES, TEXT, TIMESTAMP, layout
from tillstream.session import state_on_disk
from tillstream.sources.sinks import upsert_stream
from tillstream.sources.tables import TOMBSTONE_COLUMN, KeyedTable, PartitionedTable
from tillstream.streaming.windows import WATERMARK_COLUMN, deduplicate_stream


def session_store_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`stream_session_store`."""
    return KeyedTable(spark, path, SESSION_WRITES, ["session_key"])


def stream_session_store(
    writes: DataFrame, output: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert session writes into a keyed table: the last write wins and NULL deletes the key.

    Tombstones are kept in the streaming state, so a late write never restores a deleted key.
    """
    latest_writes = latest_per_key(writes, ["session_key"], WRITE_ORDER)
    changes = latest_writes.withColumn(TOMBSTONE_COLUMN, F.isnull("session_value"))
    table = session_store_table(writes.sparkSession, output)
    return upsert_stream(changes, table, checkpoint, every)


def shared_ip_alerts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of :func:`stream_shared_ip_alerts`."""
    schema = layout(
        ip_address=TEXT, window_start=TIMESTAMP, customer_count=LONG, access_count=LONG
    )
    day = to_epoch_day(F.unix_micros("window_start"))
    return PartitionedTable(
        spark, path, schema, ["ip_address", "window_start"], part=day
    )


def stream_shared_ip_alerts(
    accesses: DataFrame,
    output: str,
    checkpoint: str,
    span: str = "10 minutes",
    min_customers: int = 3,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each IP address and window with at least ``min_customers`` customers.

    Streams do not support distinct counts, and a collected set would grow without bound for a
    proxy. Each access is therefore exploded into an access ID row and a customer ID row, which are
    deduplicated and counted. ``lateness`` sets a watermark that evicts state for older windows.
    """
    ids_by_kind = F.create_map(
        F.lit("access"),
        F.col("access_id").cast("string"),
        F.lit("customer"),
        "customer_id",
    )
    exploded_ids = (
        accesses.filter(has_customer_time_and_ip())
        .withColumn("window", F.window("accessed_at", span))
        .select("ip_address", "window.*", F.explode(ids_by_kind).alias("kind", "mark"))
    )
    alerts = (
        deduplicate_stream(exploded_ids, "end", lateness)
        .groupBy("ip_address", F.col("start").alias("window_start"), WATERMARK_COLUMN)
        .agg(
            F.count_if(F.col("kind") == "customer").alias("customer_count"),
            F.count_if(F.col("kind") == "access").alias("access_count"),
        )
        .filter(F.col("customer_count") >= min_customers)
    )
    table = shared_ip_alerts_table(accesses.sparkSession, output)
    with state_on_disk(accesses.sparkSession):
        return upsert_stream(alerts, table, checkpoint, every)
