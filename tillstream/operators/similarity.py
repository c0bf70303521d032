"""Jaccard similarity join on merchant sets, to find accounts that may belong to one person."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.primitives.keyed import join_lookup
from tillstream.primitives.ordered import number_rows
from tillstream.session import materialize, materialize_as_table, shuffle_partitions

_CROWD = 200
_USERS_PER_SHARD = 1_000


def similar_spenders(
    edges: DataFrame, threshold: float = 0.7, min_merchants: int = 5
) -> DataFrame:
    """Return all user pairs whose merchant sets meet the Jaccard similarity ``threshold``.

    Uses prefix filtering: with each set sorted by ascending merchant frequency, two similar sets
    must share a merchant in their prefixes (Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection", 2008). If the prefix merchants are also frequent, users are compared only
    when they share several. Candidate overlaps are counted exactly, so no pair is missed, and no
    set is collected into a single row.
    """
    exact_threshold = Fraction(str(threshold))
    user_merchants = materialize(edges.select("user_id", "merchant_id"))
    prefix_blocks = materialize(
        _build_prefix_blocks(user_merchants, exact_threshold, min_merchants)
    )
    pair_columns = ["user_a", "user_b", "size_a", "size_b"]
    candidates = (
        _generate_candidate_pairs(prefix_blocks, exact_threshold)
        .select(*pair_columns)
        .distinct()
    )

    intersection_size = F.col("shared_merchants")
    union_size = F.col("size_a") + F.col("size_b") - intersection_size
    return (
        candidates.join(user_merchants.withColumnRenamed("user_id", "user_a"), "user_a")
        .join(
            user_merchants.withColumnRenamed("user_id", "user_b"),
            ["user_b", "merchant_id"],
        )
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared_merchants"))
        .filter(_meets_threshold(intersection_size, union_size, exact_threshold))
        .select(
            F.least("user_a", "user_b").alias("user_a"),
            F.greatest("user_a", "user_b").alias("user_b"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    """Check ``part / total >= threshold`` using exact integer arithmetic."""
    return part * threshold.denominator >= total * threshold.numerator


def _build_prefix_blocks(
    user_merchants: DataFrame, threshold: Fraction, min_merchants: int
) -> DataFrame:
    """Build a blocking key for each possible prefix of a set's overlap with a similar set.

    ``block`` is a hash of the first merchants in the overlap, and ``remaining`` is an upper bound
    on the overlap size given that prefix. Oversized blocks are split by extending the prefix one
    merchant at a time, up to the minimum overlap of any two similar sets.
    """
    merchant_bit = F.expr("shiftleft(1L, pmod(hash(merchant_id), 64))")
    set_stats = (
        user_merchants.groupBy("user_id")
        .agg(F.count("*").alias("size"), F.bit_xor(merchant_bit).alias("signature"))
        .filter(F.col("size") >= min_merchants)
    )
    popularity = user_merchants.groupBy("merchant_id").agg(
        F.count("*").alias("popularity")
    )
    with_popularity = materialize(
        join_lookup(user_merchants, popularity, ["merchant_id"])
    )
    ranked = number_rows(
        with_popularity, ["popularity", "merchant_id"], ["user_id"], "rank"
    )
    min_overlap = math.ceil(threshold * min_merchants)
    suffix_length = F.col("size") - F.col("rank")
    prefix_merchants = materialize_as_table(
        join_lookup(ranked, set_stats, ["user_id"])
        .filter(
            _meets_threshold(suffix_length + min_overlap - 1, F.col("size"), threshold)
        )
        .select(
            F.col("user_id").alias("user"), "size", "signature", "merchant_id", "rank"
        )
    )

    def extend_blocks(df: DataFrame, prefix_length: int) -> DataFrame:
        return (
            df.withColumn("block", F.xxhash64("block", "merchant_id"))
            .withColumn("remaining", suffix_length + prefix_length)
            .filter(_meets_threshold(F.col("remaining"), F.col("size"), threshold))
        )

    final_blocks = []
    blocks = extend_blocks(prefix_merchants.withColumn("block", F.lit(0)), 0)
    for prefix_length in range(1, min_overlap):
        oversized = materialize(
            blocks.groupBy("block").count().filter(F.col("count") > _CROWD)
        )
        if oversized.isEmpty():
            break
        final_blocks.append(join_lookup(blocks, oversized, ["block"], "left_anti"))
        to_split = join_lookup(blocks, oversized, ["block"], "left_semi")
        extended = prefix_merchants.join(
            to_split.selectExpr("user", "block", "rank AS last_rank"), "user"
        )
        extended = extended.filter("rank > last_rank").drop("last_rank")
        blocks = materialize_as_table(extend_blocks(extended, prefix_length))
    return reduce(DataFrame.unionByName, final_blocks, blocks).drop(
        "merchant_id", "rank"
    )


def _generate_candidate_pairs(
    prefix_blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return user pairs that share a block and pass the cheap positional and signature filters.

    User ``a`` has the smaller set. Blocks that are still large are sharded to spread the join
    across tasks.
    """

    def add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
        columns = ("user", "size", "remaining", "signature")
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in columns})

    last_shard = F.expr(f"count(*) div {_USERS_PER_SHARD}").alias("last_shard")
    sharded = join_lookup(
        prefix_blocks, prefix_blocks.groupBy("block").agg(last_shard), ["block"]
    )
    join_keys = ["block", "shard"]
    remaining = F.col("remaining")
    index_side = sharded.filter(
        _meets_threshold(remaining, 2 * F.col("size") - remaining, threshold)
    ).withColumn("shard", F.pmod(F.xxhash64("user"), F.col("last_shard") + 1))
    # Repartition explicitly: Spark sizes tasks by input size, a poor estimate of this join's cost.
    probe_side = sharded.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), "last_shard"))
    )
    probe_side = probe_side.repartition(
        shuffle_partitions(prefix_blocks.sparkSession), *join_keys
    )

    combined_size = F.col("size_a") + F.col("size_b")
    max_overlap = F.least("remaining_a", "remaining_b")
    # Each differing signature bit implies at least one merchant in the symmetric difference.
    hamming_distance = F.bit_count(
        F.col("signature_a").bitwiseXOR(F.col("signature_b"))
    )
    return (
        add_column_suffix(index_side, "a")
        .join(add_column_suffix(probe_side, "b"), join_keys)
        .filter(F.struct("size_a", "user_a") < F.struct("size_b", "user_b"))
        .filter(_meets_threshold(max_overlap, combined_size - max_overlap, threshold))
        .filter(
            _meets_threshold(
                combined_size - hamming_distance,
                combined_size + hamming_distance,
                threshold,
            )
        )
    )
