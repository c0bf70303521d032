"""Approximate aggregations using fixed-size sketches, built per task and merged in the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.values import is_finite, is_known_id, coalesce_unknown
from tillstream.operators.audit import has_time_and_known_user
from tillstream.schemas import BYTES, DATE, LONG, TEXT, layout

DAILY_REACH_SCHEMA = layout(merchant_id=TEXT, tx_date=DATE, tx_count=LONG, users=BYTES)


def daily_reach(payments: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of paying users per merchant and day.

    At the default precision, a sketch takes at most 16 kB and has a relative error of about 0.8%.
    """
    # Hash the IDs because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), precision)
    return (
        payments.filter(has_time_and_known_user() & is_known_id("merchant_id"))
        .groupBy("merchant_id", F.to_date("event_time").alias("tx_date"))
        .agg(F.count("*").alias("tx_count"), user_sketch.alias("users"))
    )


def merchant_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per merchant, by week (labeled by its Monday) and overall."""
    week_start = F.trunc("tx_date", "week").cast("string")
    return (
        daily_sketches.withColumn(
            "period", F.explode(F.array(week_start, F.lit("all")))
        )
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("tx_count").alias("tx_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def amount_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p95 and p99 amounts per merchant, with rank error at most ``1/accuracy``."""
    quantiles = F.percentile_approx("amount", [0.5, 0.95, 0.99], accuracy)
    return (
        payments.filter(is_finite("amount") & is_known_id("merchant_id"))
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("tx_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(["p50", "p95", "p99"])
            ),
        )
    )


def find_heavy_hitters(history: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and merchants that appear in at least ``min_share`` of the rows.

    Builds two frequent-items sketches in a single pass. Counts are accurate to a few percent of
    ``min_share``. IDs below ``min_share`` may be returned, but none below half of it.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(100 / min_share)
    sketches = [
        F.struct(
            F.lit(id_kind).alias("id_kind"),
            F.call_function(
                "approx_top_k",
                coalesce_unknown(f"{id_kind}_id"),
                F.lit(top_k),
                F.lit(max_items_tracked),
            ).alias("top"),
        )
        for id_kind in ("user", "merchant")
    ]
    return (
        history.agg(
            F.count("*").alias("total_rows"), F.array(*sketches).alias("sketches")
        )
        .select("total_rows", F.inline("sketches"))
        .select(
            "id_kind", F.inline("top").alias("id_value", "approx_count"), "total_rows"
        )
        .filter(F.col("approx_count") >= F.col("total_rows") * (0.75 * min_share))
    )
