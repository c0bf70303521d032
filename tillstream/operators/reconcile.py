"""Reconcile messages in the landing zone against the history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import finite_or_zero, is_non_empty, is_finite
from tillstream.operators.history import run_outcome
from tillstream.operators.history_lines import parse_history_lines
from tillstream.operators.landing import deduplicate_messages
from tillstream.operators.normalize import (
    is_accepted,
    validate_payloads,
    normalize_transactions,
)


def classify_message_states(landing: DataFrame, history: DataFrame) -> DataFrame:
    """Return each landed message with its ``state``: curated, pending or rejected.

    ``appends`` counts its rows in the history. Payloads already in the history are not parsed.
    """
    append_counts = history.groupBy("raw_ref_id").agg(F.count("*").alias("appends"))
    is_curated = F.isnotnull("appends")
    messages = (
        deduplicate_messages(landing)
        .join(append_counts, "raw_ref_id", "left")
        .withColumn("raw_payload", F.when(~is_curated, F.col("raw_payload")))
    )
    state = (
        F.when(is_curated, "curated")
        .when(is_accepted(), "pending")
        .otherwise("rejected")
    )
    return validate_payloads(messages).withColumn("state", state)


def hourly_run_reports(landing: DataFrame, history: DataFrame) -> DataFrame:
    """Report the curation backlog and expected run outcome for each landing hour."""
    state = F.col("state")
    return (
        classify_message_states(landing, history)
        .groupBy(F.date_trunc("hour", "landed_at").alias("landing_hour"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(state != "curated").alias("pending_count"),
            F.count_if(state == "pending").alias("accepted_count"),
            F.count_if(state == "rejected").alias("rejected_count"),
        )
        .withColumn("outcome", run_outcome())
    )


def reconcile_landing_history(landing: DataFrame, history: DataFrame) -> DataFrame:
    """Count messages in each state, and duplicate writes, per landing date and topic."""
    state = F.col("state")
    pending_amount = F.when(state == "pending", finite_or_zero("amount")).otherwise(0.0)
    return (
        classify_message_states(landing, history)
        .groupBy(F.to_date("landed_at").alias("landing_date"), "source_topic")
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.col("landings") - 1).alias("repeated_landings"),
            F.count_if(state == "curated").alias("curated_count"),
            F.sum(F.zeroifnull(F.col("appends") - 1)).alias("repeated_appends"),
            F.count_if(state == "pending").alias("pending_count"),
            F.count_if(state == "rejected").alias("rejected_count"),
            F.sum(pending_amount).alias("pending_amount"),
        )
    )


def legacy_duplicate_report(
    legacy_landing: DataFrame, history_lines: DataFrame
) -> DataFrame:
    """Find payments whose counts differ between the legacy CSV history and the landing zone.

    Legacy fingerprints were unstable, so payments are matched by user, merchant and amount.
    """
    payment_keys = ["user_id", "merchant_id", "amount"]
    landed = normalize_transactions(legacy_landing).select(
        *payment_keys, F.lit(True).alias("landed")
    )
    recorded = parse_history_lines(history_lines).filter(F.col("status") == "ok")
    return (
        landed.union(recorded.select(*payment_keys, F.lit(False)))
        .filter(
            is_finite("amount") & is_non_empty("user_id") & is_non_empty("merchant_id")
        )
        .groupBy(*payment_keys)
        .agg(
            F.count_if("landed").alias("landed_count"),
            F.count_if(~F.col("landed")).alias("recorded_count"),
        )
        .withColumn("surplus", F.col("recorded_count") - F.col("landed_count"))
        .filter(F.col("surplus") != 0)
    )
