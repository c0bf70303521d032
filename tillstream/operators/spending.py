"""Spending aggregations. Inputs must have one row per payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import finite_sum, is_known_id


def spend_rollup(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, distinct users and spend by day and shape.

    Includes subtotals and a grand total. Payments are pre-aggregated per user so that the cube
    expands far fewer rows.
    """
    per_user = payments.groupBy(
        F.coalesce(F.date_format("event_time", "yyyy-MM-dd"), F.lit("undated")).alias(
            "tx_day"
        ),
        F.coalesce("shape", F.lit("unknown")).alias("shape"),
        F.when(is_known_id("user_id"), F.col("user_id")).alias("user_id"),
    ).agg(F.count("*").alias("tx_count"), finite_sum("amount").alias("total_amount"))
    grain = F.get(
        F.lit(["day_shape", "day", "shape", "total"]), F.grouping_id().cast("int")
    )
    return (
        per_user.cube("tx_day", "shape")
        .agg(
            grain.alias("grain"),
            F.sum("tx_count").alias("tx_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("total_amount").alias("total_amount"),
        )
        .fillna("all", ["tx_day", "shape"])
        .select("grain", "tx_day", "shape", "tx_count", "user_count", "total_amount")
    )


def payment_edges(payments: DataFrame) -> DataFrame:
    """Build the payment graph, with one weighted edge per pair of known user and merchant."""
    return (
        payments.filter(is_known_id("user_id") & is_known_id("merchant_id"))
        .groupBy("user_id", "merchant_id")
        .agg(
            F.count("*").alias("tx_count"),
            finite_sum("amount").alias("total_amount"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )


def customer_spend(payments: DataFrame) -> DataFrame:
    """Aggregate payment count, spend and last payment time per user, keyed by ``customer_id``."""
    return payments.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.count("*").alias("tx_count"),
        finite_sum("amount").alias("tx_amount"),
        F.max("event_time").alias("last_payment_at"),
    )
