"""Merchant-level audits: amount outliers, volume spikes, and misspelled names."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.values import finite_sum, is_finite, is_known_id
from tillstream.primitives.keyed import join_lookup, top_n_per_key
from tillstream.primitives.quantiles import median_per_key
from tillstream.session import materialize, shuffle_partitions

# Scales the median absolute deviation so that scores are comparable to z-scores for normal data.
_NORMAL_QUARTILE = 0.6745
_SPLITS_PER_STEP = 64


def merchant_amount_outliers(
    payments: DataFrame, score_threshold: float = 3.5, min_rows: int = 20
) -> DataFrame:
    """Find outlier payments per merchant using the exact median and median absolute deviation.

    Unlike the mean and standard deviation, these statistics are robust to the outliers themselves.
    """
    keys = ["merchant_id"]
    valid_payments = payments.filter(is_finite("amount") & is_known_id("merchant_id"))
    medians = materialize(
        median_per_key(valid_payments, keys, "amount", "median_amount").filter(
            F.col("size") >= min_rows
        )
    )
    residual = F.col("amount") - F.col("median_amount")
    deviations = join_lookup(valid_payments, medians.drop("size"), keys).withColumn(
        "deviation", F.abs(residual)
    )
    median_deviations = median_per_key(
        deviations, keys, "deviation", "median_deviation"
    )
    return (
        join_lookup(deviations, median_deviations, keys)
        .withColumn(
            "score", F.try_divide(_NORMAL_QUARTILE * residual, "median_deviation")
        )
        .filter(F.abs("score") > score_threshold)
        .select(
            "raw_ref_id",
            "merchant_id",
            "amount",
            "median_amount",
            "median_deviation",
            "score",
        )
    )


def daily_volume(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and total amount per known merchant and UTC payment date."""
    return (
        payments.filter(F.isnotnull("event_time") & is_known_id("merchant_id"))
        .groupBy("merchant_id", F.to_date("event_time").alias("tx_date"))
        .agg(F.count("*").alias("tx_count"), finite_sum("amount").alias("total_amount"))
    )


def merchant_volume_spikes(
    payments: DataFrame, lookback_days: int = 7, factor: int = 3, min_count: int = 10
) -> DataFrame:
    """Find days when a merchant's payment count is at least ``factor`` times its trailing mean.

    The mean covers the preceding ``lookback_days``, and merchants with less history are skipped.
    The window functions run over one row per merchant and day.
    """
    merchant_window = Window.partitionBy("merchant_id").orderBy(F.unix_date("tx_date"))
    scaled_count = F.col("tx_count") * lookback_days
    return (
        daily_volume(payments)
        .withColumns(
            {
                "prior_count": F.zeroifnull(
                    F.sum("tx_count").over(
                        merchant_window.rangeBetween(-lookback_days, -1)
                    )
                ),
                "age": F.datediff("tx_date", F.min("tx_date").over(merchant_window)),
            }
        )
        .filter(F.col("tx_count") >= min_count)
        .filter(
            (scaled_count >= F.col("prior_count") * factor)
            & (F.col("age") >= lookback_days)
        )
        .withColumn("ratio", F.try_divide(scaled_count, "prior_count"))
        .select("merchant_id", "tx_date", "tx_count", "prior_count", "ratio")
    )


def top_merchants_daily(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top merchants by payment count, with their share of the daily total."""
    volume = materialize(daily_volume(payments))
    daily_totals = volume.groupBy("tx_date").agg(F.sum("tx_count").alias("day_count"))
    top_merchants = top_n_per_key(
        volume, ["tx_date"], [F.desc("tx_count"), "merchant_id"], top_n
    )
    share = F.col("tx_count") / F.col("day_count")
    return top_merchants.join(daily_totals, "tx_date").select(
        "tx_date",
        "place",
        "merchant_id",
        "tx_count",
        "total_amount",
        share.alias("tx_share"),
    )


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters and remove non-alphanumeric ASCII characters."""
    lowercased = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lowercased, r"[\p{ASCII}&&[^a-z0-9]]", "")


def merchant_name_variants(payments: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each name to the most frequent name within edit distance 1 after normalization.

    To avoid pairwise comparison, names are indexed by their single-wildcard patterns. Two names
    match if and only if they share a pattern, so aggregating by pattern finds the preferred name.
    """
    names = materialize(
        payments.filter(is_known_id("merchant_id"))
        .groupBy("merchant_id")
        .agg(F.count("*").alias("tx_count"))
        .withColumn("form", normalize_name(F.col("merchant_id")))
        .filter(F.length("form") >= min_length)
        .withColumn("name_key", F.unhex(F.md5("merchant_id")))
    )
    pattern_index = _wildcard_patterns(names)
    shared_patterns = (
        pattern_index.groupBy("pattern").count().filter(F.col("count") > 1)
    )
    candidate_keys = join_lookup(
        pattern_index, shared_patterns, ["pattern"], "left_semi"
    )
    candidates = materialize(candidate_keys.join(names, "name_key"))

    sort_key = F.struct(
        (-F.col("tx_count")).alias("rank"), "merchant_id", "tx_count", "form"
    )
    best_per_pattern = candidates.groupBy("pattern").agg(F.min(sort_key).alias("best"))
    return (
        join_lookup(candidates, best_per_pattern, ["pattern"])
        .groupBy("merchant_id", "tx_count", "form")
        .agg(F.min("best").alias("best"))
        .filter(F.col("best.merchant_id") != F.col("merchant_id"))
        .select(
            "merchant_id",
            "tx_count",
            F.col("best.merchant_id").alias("preferred_name"),
            F.col("best.tx_count").alias("preferred_count"),
            (F.col("best.form") != F.col("form")).cast("int").alias("edit_distance"),
        )
    )


def _wildcard_patterns(names: DataFrame) -> DataFrame:
    """Hash every pattern formed by substituting or inserting one wildcard in a normalized name.

    The wildcard position is narrowed down in steps. Each step hashes the text outside the current
    chunk into the digest, so the cost is nearly linear in the name length.
    """
    max_length = names.agg(F.zeroifnull(F.max(F.length("form")))).first()[0]
    chunk_sizes = [1]
    while chunk_sizes[0] * _SPLITS_PER_STEP <= max_length:
        chunk_sizes.insert(0, chunk_sizes[0] * _SPLITS_PER_STEP)

    inserted = F.col("inserted")
    start = F.col("start")
    # Each name explodes into many rows, so use more partitions than the input size suggests.
    repartitioned = names.repartition(
        shuffle_partitions(names.sparkSession), "name_key"
    )
    patterns = repartitioned.select("name_key", "form", F.lit("").alias("pattern"))
    patterns = patterns.withColumn("inserted", F.explode(F.lit([0, 1])))
    for chunk_size in chunk_sizes:
        starts = F.sequence(
            F.lit(0), F.length("form") + inserted - 1, F.lit(chunk_size)
        )
        prefix = F.left("form", start)
        suffix = F.substr("form", start + chunk_size - inserted + 1)
        patterns = patterns.withColumn("start", F.explode(starts)).withColumns(
            {
                "pattern": F.md5(F.concat_ws("*", "pattern", prefix, suffix)),
                "form": F.substr("form", start + 1, chunk_size - inserted),
            }
        )
    return patterns.select("name_key", F.unhex("pattern").alias("pattern"))
