"""Streaming payment velocity audits. Each takes a stream of history rows."""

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
from tillstream.functions.values import finite_or_zero, finite_sum
from tillstream.operators.audit import VELOCITY_THRESHOLD, has_time_and_known_user
from tillstream.primitives.keyed import earliest_per_key
from tillstream.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, layout
from tillstream.session import materialize, state_on_disk
from tillstream.sources.sinks import upsert_stream
from tillstream.sources.tables import TOMBSTONE_COLUMN, PartitionedTable
from tillstream.streaming.windows import (
    WATERMARK_COLUMN,
    deduplicate_stream,
    with_window_bounds,
)

BURST_GAP = timedelta(minutes=10)
# The bucket is part of the state key, so changing this value requires a new checkpoint.
_NUM_USER_BUCKETS = 32


def _deduplicate_payments(
    history: DataFrame, lateness: str | None, keep_time: bool = True
) -> DataFrame:
    """Return deduplicated payments that have an event time and a known user."""
    # State keys are compared as bytes, so normalize NaNs and signed zeros to one bit pattern each.
    amount = F.nanvl(F.col("amount") + 0.0, F.lit(float("nan"))).alias("amount")
    payments_df = history.filter(has_time_and_known_user()).select(
        "raw_ref_id", "user_id", amount, "event_time"
    )
    # Cap the times that drive the watermark: a payment cannot occur after it was curated.
    trusted_times_df = history.select(F.least("event_time", "structured_at"))
    return deduplicate_stream(
        payments_df, "event_time", lateness, trusted_times_df, keep_time
    )


def velocity_alerts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the output table of :func:`stream_velocity_alerts`."""
    schema = layout(
        user_id=TEXT,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        tx_count=LONG,
        total_amount=DOUBLE,
    )
    day = to_epoch_day(F.unix_micros("window_start"))
    return PartitionedTable(spark, path, schema, ["user_id", "window_start"], part=day)


def stream_velocity_alerts(
    history: DataFrame,
    output: str,
    checkpoint: str,
    lateness: str | None = None,
    span: str = "1 hour",
    slide: str = "15 minutes",
    min_count: int = VELOCITY_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each user and sliding window with at least ``min_count`` payments.

    An alert is emitted as soon as the threshold is reached and updated as more payments arrive.
    With ``lateness`` (such as "7 days"), windows that far behind the latest payment are evicted
    and their late rows are dropped; without it, nothing is dropped and state grows unbounded. A
    payment dated after its curation time still counts in its windows, but advances the watermark
    based on its curation time.

    Most per-user windows contain a single payment, and state store cost scales with row count.
    Each state row therefore holds a window's payments for a whole hash bucket of users, and each
    batch computes per-user counts from the state rows it updated.
    """
    table = velocity_alerts_table(history.sparkSession, output)

    def process_batch(updated_windows_df: DataFrame, batch_id: int) -> None:
        alerts_df = (
            updated_windows_df.select("window_time", "bucket", F.inline("payments"))
            .groupBy("window_time", "bucket", "user_id")
            .agg(F.count("*").alias("tx_count"), F.sum("amount").alias("total_amount"))
            .filter(F.col("tx_count") >= min_count)
        )
        table.upsert(with_window_bounds(alerts_df, span), batch_id)

    # Spark sorts rows to compute collect_list. Using time as the first key makes the sort fast and
    # gives adjacent rows nearly identical keys, which compress well in the shuffle.
    user_bucket = F.pmod(F.xxhash64("user_id"), F.lit(_NUM_USER_BUCKETS))
    payment = F.struct("user_id", finite_or_zero("amount").alias("amount"))
    windows_df = (
        _deduplicate_payments(history, lateness, keep_time=False)
        .select("user_id", "amount", F.window(WATERMARK_COLUMN, span, slide))
        .groupBy(
            F.window_time("window").alias("window_time"), user_bucket.alias("bucket")
        )
        .agg(F.collect_list(payment).alias("payments"))
    )
    with state_on_disk(history.sparkSession):
        return upsert_stream(windows_df, table, checkpoint, every, process_batch)


def _get_bursts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of bursts, split at day boundaries.

    Bursts of all sizes are stored because a late payment may bring one up to the threshold.
    """
    schema = layout(
        user_id=TEXT,
        burst_start=TIMESTAMP,
        burst_end=TIMESTAMP,
        tx_count=LONG,
        total_amount=DOUBLE,
    )
    day = to_epoch_day(F.unix_micros("burst_start"))
    return PartitionedTable(spark, path, schema, ["user_id", "burst_start"], part=day)


def read_spend_bursts(
    spark: SparkSession,
    path: str,
    min_count: int = VELOCITY_THRESHOLD,
    gap: timedelta = BURST_GAP,
) -> DataFrame:
    """Read bursts with at least ``min_count`` payments, including those still open.

    ``gap`` should match the value passed to :func:`stream_spend_bursts`.
    """
    return _merge_intervals(_get_bursts_table(spark, path).read(), gap).filter(
        F.col("tx_count") >= min_count
    )


def stream_spend_bursts(
    history: DataFrame,
    output: str,
    checkpoint: str,
    gap: timedelta = BURST_GAP,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each user's payments into bursts of consecutive payments at most ``gap`` apart.

    Spark's session windows emit nothing until they close and sort all of a user's rows in one
    task. Instead, each batch is pre-aggregated to one row per user and time bucket, then merged
    with the stored bursts in the same day partitions. A late payment may merge two bursts.
    """
    table = _get_bursts_table(history.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        day = to_epoch_day(F.unix_micros("event_time"))
        intervals_df = materialize(
            batch_df.groupBy("user_id", day, time_bucket("event_time", gap))
            .agg(
                F.min("event_time").alias("burst_start"),
                F.max("event_time").alias("burst_end"),
                F.count("*").alias("tx_count"),
                finite_sum("amount").alias("total_amount"),
            )
            .select(*table.schema.names)
        )
        cutoffs_df = intervals_df.groupBy("user_id").agg(
            (F.min("burst_start") - F.lit(gap)).alias("since")
        )
        existing_bursts_df = (
            table.read(batch_id, table.parts_of(intervals_df))
            .join(cutoffs_df, "user_id")
            .filter(F.col("burst_end") >= F.col("since"))
            .drop("since")
        )
        merged_df = _merge_intervals(
            existing_bursts_df.union(intervals_df), gap
        ).withColumn(TOMBSTONE_COLUMN, F.lit(False))
        changes_df = merged_df.union(
            existing_bursts_df.withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )
        table.upsert(
            earliest_per_key(changes_df, table.keys, [TOMBSTONE_COLUMN]), batch_id
        )

    with state_on_disk(history.sparkSession):
        return upsert_stream(
            _deduplicate_payments(history, lateness),
            table,
            checkpoint,
            every,
            process_batch,
        )


def _merge_intervals(intervals_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``gap`` apart.

    The input has at most two intervals per user and time bucket.
    """
    user_window = Window.partitionBy("user_id").orderBy("burst_start", "burst_end")
    previous_max_end = F.max("burst_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", micros_between(previous_max_end, "burst_start") > to_micros(gap)
        )
        .withColumn("burst", F.count_if("opens").over(user_window))
        .groupBy("user_id", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("tx_count").alias("tx_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .drop("burst")
    )
