"""Match the order stream against the payment stream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.functions.times import to_epoch_day, floor_to_multiple, to_micros
from tillstream.functions.values import is_finite
from tillstream.operators.orders import PAYMENT_TOLERANCE, flatten_orders
from tillstream.schemas import DOUBLE, INT, LONG, TEXT, layout
from tillstream.session import materialize
from tillstream.sources.sinks import upsert_stream
from tillstream.sources.tables import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    append_rows,
    read_table,
)

_PAIRS_SCHEMA = layout(insert_id=LONG, raw_ref_id=TEXT, order_id=TEXT)
# Order events have an insert_id; payment events have a raw_ref_id.
_EVENTS_SCHEMA = layout(_PAIRS_SCHEMA, customer_id=TEXT, amount=DOUBLE, moment=LONG)


def order_payments_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of :func:`stream_order_payments`."""
    return KeyedTable(spark, path, _PAIRS_SCHEMA, ["insert_id", "raw_ref_id"])


def stream_order_payments(
    documents: DataFrame,
    history: DataFrame,
    output: str,
    checkpoint: str,
    tolerance: timedelta = PAYMENT_TOLERANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Match order documents to payments by customer and amount, within a time ``tolerance``.

    An unpaid order is written immediately with a NULL ``raw_ref_id``; that row is deleted when a
    matching payment arrives, however late. A stream-stream outer join supports neither behavior.
    Past events are stored in a table in the checkpoint directory, and each batch reads only the
    day partitions within ``tolerance`` of its events.
    """
    spark = documents.sparkSession
    tolerance_micros = to_micros(tolerance)
    table = order_payments_table(spark, output)
    events_path = f"{checkpoint}/events"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(batch_df.distinct())
        day_range = F.sequence(
            *(
                to_epoch_day(F.col("moment") + offset)
                for offset in (-tolerance_micros, tolerance_micros)
            )
        )
        days = [
            day
            for (day,) in incoming_df.select(F.explode(day_range)).distinct().collect()
        ]
        stored_df = read_table(spark, events_path, layout(_EVENTS_SCHEMA, day=INT))
        past_events_df = stored_df.filter(F.col("day").isin(days)).drop("day")
        past_order_pairs_df = _pairs(past_events_df, incoming_df, tolerance_micros)
        new_order_pairs_df = _pairs(
            incoming_df, past_events_df.union(incoming_df), tolerance_micros
        )
        pairs_df = materialize(past_order_pairs_df.union(new_order_pairs_df).distinct())
        placeholders_df = (
            pairs_df.union(
                incoming_df.filter(F.isnotnull("insert_id")).select(
                    *_PAIRS_SCHEMA.names
                )
            )
            .groupBy("insert_id", "order_id")
            .agg((F.count("raw_ref_id") > 0).alias(TOMBSTONE_COLUMN))
        )
        matched_df = pairs_df.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        table.upsert(
            matched_df.unionByName(placeholders_df, allowMissingColumns=True), batch_id
        )
        # A replayed batch appends these events again. This is safe because pairs are deduplicated
        # and upserted by key.
        new_events_df = incoming_df.dropna(subset="moment").withColumn(
            "day", to_epoch_day(F.col("moment"))
        )
        append_rows(new_events_df.hint("rebalance", "day"), events_path, ["day"])

    orders_df = flatten_orders(documents).withColumn(
        "moment", F.unix_micros("created_at")
    )
    payments_df = history.withColumns(
        {"customer_id": F.col("user_id"), "moment": F.unix_micros("event_time")}
    )
    events_df = orders_df.unionByName(payments_df, allowMissingColumns=True).select(
        *_EVENTS_SCHEMA.names
    )
    return upsert_stream(
        events_df, table, f"{checkpoint}/progress", every, process_batch
    )


def _pairs(
    order_events_df: DataFrame, payment_events_df: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Join orders to payments on customer, amount and time bucket.

    Each order's tolerance window spans exactly two buckets.
    """
    join_keys = ["customer_id", "amount", "slot"]
    event_micros = F.col("moment")
    buckets = F.array(
        *(
            floor_to_multiple(event_micros + offset, 2 * tolerance_micros)
            for offset in (-tolerance_micros, tolerance_micros)
        )
    )
    orders_df = order_events_df.filter(F.isnotnull("insert_id")).withColumn(
        "slot", F.explode(buckets)
    )
    payments_df = (
        payment_events_df.filter(F.isnotnull("raw_ref_id") & is_finite("amount"))
        .withColumn("slot", floor_to_multiple(event_micros, 2 * tolerance_micros))
        .select(*join_keys, "raw_ref_id", event_micros.alias("paid_at"))
    )
    return (
        orders_df.drop("raw_ref_id")
        .join(payments_df, join_keys)
        .filter(F.abs(F.col("paid_at") - event_micros) <= tolerance_micros)
        .select(*_PAIRS_SCHEMA.names)
    )
