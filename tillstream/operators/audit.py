"""Compliance audit: amount anomalies, transaction velocity, and batches and samples for review.

The input has one row per payment, as returned by :func:`tillstream.operators.history.transactions`.
Payments with default ids are counted but never scored, as they mix unrelated users. Where an
operator takes ``within``, those columns are used as grouping keys in addition to the user.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import HISTORY_TIME_FORMAT
from tillstream.functions.values import (
    MISSING_ID,
    finite_or_zero,
    finite_sum,
    is_finite,
    is_known_id,
    coalesce_unknown,
)
from tillstream.primitives.keyed import join_lookup, top_n_per_key
from tillstream.primitives.ordered import (
    RunningAggregate,
    with_rolling_aggregates,
    number_rows,
)

Z_SCORE_THRESHOLD = 3.0
MIN_BASELINE_ROWS = 5
VELOCITY_WINDOW = timedelta(hours=1)
VELOCITY_THRESHOLD = 3


def has_time_and_known_user() -> Column:
    """Return whether a payment has an event time and a known user id."""
    return F.isnotnull("event_time") & is_known_id("user_id")


def detect_amount_anomalies(
    payments: DataFrame,
    z_threshold: float = Z_SCORE_THRESHOLD,
    min_rows: int = MIN_BASELINE_ROWS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Find finite amounts at least ``z_threshold`` sample standard deviations from the user mean."""
    eligible = payments.filter(is_finite("amount") & is_known_id("user_id"))
    baselines = (
        eligible.groupBy("user_id", *within)
        .agg(
            F.avg("amount").alias("user_mean"),
            F.stddev_samp("amount").alias("user_stddev"),
            ((F.count("*") >= min_rows) & (F.min("amount") < F.max("amount"))).alias(
                "usable"
            ),
        )
        .filter("usable")
    )
    z_score = F.try_divide(F.col("amount") - F.col("user_mean"), "user_stddev")
    return (
        join_lookup(eligible, baselines, ["user_id", *within])
        .withColumn("z_score", z_score)
        .filter(~F.isnan("z_score") & (F.abs("z_score") >= z_threshold))
        .select(
            "raw_ref_id", "user_id", "amount", "user_mean", "user_stddev", "z_score"
        )
    )


def transaction_velocity(
    payments: DataFrame,
    window_duration: timedelta = VELOCITY_WINDOW,
    min_count: int = VELOCITY_THRESHOLD,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each payment with its user's count and spend over an inclusive trailing window."""
    eligible = payments.filter(has_time_and_known_user())
    key_columns = ["raw_ref_id", "user_id", "event_time", *within]
    return with_rolling_aggregates(
        eligible.select(*key_columns),
        eligible.select(*key_columns, "amount"),
        ["user_id", *within],
        "event_time",
        window_duration,
        hour_count=RunningAggregate("sum", F.lit(1)),
        hour_amount=RunningAggregate("sum", finite_or_zero("amount")),
    ).withColumn("high_velocity", F.col("hour_count") >= min_count)


def audit_summary(payments: DataFrame) -> DataFrame:
    """Summarize each user's volume and their anomalous, high-velocity and defaulted payments."""
    filled = payments.withColumns(
        {name: coalesce_unknown(name) for name in ("user_id", "merchant_id")}
    )
    defaulted = (
        (F.col("user_id") == MISSING_ID)
        | (F.col("merchant_id") == MISSING_ID)
        | (F.col("amount") == 0)
    )
    known_merchant = F.when(is_known_id("merchant_id"), F.col("merchant_id"))
    is_payment = F.lit(True).alias("is_payment")
    signal_dfs = [
        filled.select(
            "user_id", "merchant_id", "amount", defaulted.alias("defaulted"), is_payment
        ),
        detect_amount_anomalies(payments).select("user_id", "z_score"),
        transaction_velocity(payments).select("user_id", "high_velocity"),
    ]
    signals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), signal_dfs
    )
    return signals.groupBy("user_id").agg(
        F.count("is_payment").alias("tx_count"),
        finite_sum("amount").alias("total_amount"),
        F.count_distinct(known_merchant).alias("merchant_count"),
        F.count("z_score").alias("anomaly_count"),
        F.count_if("high_velocity").alias("high_velocity_count"),
        F.count_if("defaulted").alias("defaulted_count"),
    )


def assign_audit_batches(
    payments: DataFrame, batch_size: int = 10, within: Sequence[str] = ()
) -> DataFrame:
    """Add each payment's ``owner`` (its user, or "Unknown"), ``position`` and ``batch_no``."""
    with_owner = payments.withColumn("owner", coalesce_unknown("user_id"))
    numbered = number_rows(
        with_owner, ["structured_at", "raw_ref_id"], ["owner", *within], "position"
    )
    return numbered.withColumn("batch_no", F.expr(f"position div {batch_size:d}"))


def pack_audit_batches(
    payments: DataFrame,
    batch_size: int = 10,
    within: Sequence[str] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Serialize each user's payments, in curation order, as JSON arrays of up to ``batch_size``.

    ``extra_aggs`` are additional aggregates computed over each batch.
    """
    record = F.struct(
        "raw_ref_id",
        "user_id",
        "merchant_id",
        F.when(is_finite("amount"), F.col("amount")).alias("amount"),
        F.date_format("structured_at", HISTORY_TIME_FORMAT).alias("structured_at"),
    )
    batches = (
        assign_audit_batches(payments, batch_size, within)
        .groupBy(*within, "owner", "batch_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", record.alias("record")))
            ).alias("all"),
            *(agg.alias(name) for name, agg in extra_aggs.items()),
        )
    )
    return batches.select(
        *within,
        F.col("owner").alias("user_id"),
        "batch_no",
        F.size("all").alias("tx_count"),
        F.col("all.record.raw_ref_id").alias("raw_ref_ids"),
        F.to_json("all.record", {"ignoreNullFields": "false"}).alias("batch_json"),
        *extra_aggs,
    )


def audit_sample(
    payments: DataFrame, sample_size: int = 10, seed: str = "audit_"
) -> DataFrame:
    """Sample deterministically per curation day and shape; ``weight`` is 1 / sampling fraction."""
    strata_keys = ["run_date", "shape"]
    population = payments.withColumn("run_date", F.to_date("structured_at")).fillna(
        "unknown", "shape"
    )
    sample_hash = F.md5(F.concat(F.lit(seed), "raw_ref_id"))
    sampled = top_n_per_key(
        population, strata_keys, [sample_hash, "raw_ref_id"], sample_size
    )
    weight = F.col("count") / F.least("count", F.lit(sample_size))
    return sampled.join(population.groupBy(*strata_keys).count(), strata_keys).select(
        "raw_ref_id", *strata_keys, "user_id", "amount", weight.alias("weight")
    )
