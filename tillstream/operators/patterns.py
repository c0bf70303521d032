"""Detect fraud patterns in a user's sequence of payments."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import seconds_between
from tillstream.functions.values import is_finite, is_known_id
from tillstream.operators.audit import has_time_and_known_user
from tillstream.primitives.ordered import (
    RunningAggregate,
    with_rolling_aggregates,
    with_previous_row,
)
from tillstream.session import materialize


def duplicate_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find charges within ``max_gap`` of a previous one with the same user, merchant and amount."""
    keys = ["user_id", "merchant_id", "amount"]
    charges = payments.filter(
        has_time_and_known_user()
        & is_known_id("merchant_id")
        & is_finite("amount")
        & (F.col("amount") > 0)
    ).select("raw_ref_id", *keys, "event_time")
    return (
        with_previous_row(charges, keys, ["event_time", "raw_ref_id"])
        .select(
            "raw_ref_id",
            F.col("previous.raw_ref_id").alias("previous_ref_id"),
            *keys,
            seconds_between("previous.event_time", "event_time").alias("gap_seconds"),
        )
        .filter(F.col("gap_seconds") <= max_gap.total_seconds())
    )


def card_probing(
    payments: DataFrame,
    max_probe_amount: float = 2.0,
    min_large_amount: float = 100.0,
    lookback: timedelta = timedelta(minutes=30),
    min_probes: int = 3,
) -> DataFrame:
    """Find large payments made shortly after several very small ones, a sign of card testing."""
    amount = F.col("amount")
    is_large = is_finite(amount) & (amount >= min_large_amount)
    is_probe = (amount > 0) & (amount <= max_probe_amount)
    filtered = payments.filter(has_time_and_known_user() & (is_large | is_probe))
    candidates = materialize(
        filtered.select("raw_ref_id", "user_id", "amount", "event_time")
    )
    return with_rolling_aggregates(
        candidates.filter(is_large),
        candidates.filter(is_probe),
        ["user_id"],
        "event_time",
        lookback,
        include_now=False,
        probe_count=RunningAggregate("sum", F.lit(1)),
        first_probe_at=RunningAggregate("min", F.col("event_time")),
    ).filter(F.col("probe_count") >= min_probes)
