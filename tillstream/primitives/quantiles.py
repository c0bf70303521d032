"""Exact order statistics per key, without holding any key's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.primitives.ordered import (
    RunningAggregate,
    number_rows,
    with_running_aggregates,
)
from tillstream.session import materialize


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct value, with the value's rank within the key.

    ``copies`` is its frequency, ``below`` counts smaller values, and ``size`` counts all values.
    """
    counts_df = materialize(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    )
    frequency = F.col("copies")
    ranked_df = with_running_aggregates(
        counts_df,
        keys,
        [value_col],
        below=RunningAggregate("sum", frequency),
        above=RunningAggregate("sum", frequency, backward=True),
    ).fillna(0, ["below", "above"])
    return ranked_df.withColumn(
        "size", F.col("below") + frequency + F.col("above")
    ).drop("above")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate :func:`rank_values` output to the value at a 1-based ascending rank."""
    return F.max(F.when(F.col("below") < rank, F.col(value_col)))


def percentile_position(percent: int) -> Column:
    """Return a percentile's nearest rank among ``size`` values, using integer arithmetic."""
    return F.expr(f"({percent:d} * size + 99) div 100")


def median_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return ``size`` and the exact median per key, averaging the middle pair for even counts."""
    lower = value_at_rank(value_col, F.expr("(size + 1) div 2"))
    upper = value_at_rank(value_col, F.expr("size div 2 + 1"))
    return (
        rank_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("size").alias("size"), (lower / 2 + upper / 2).alias(output_col))
    )


def flag_top_percent(
    df: DataFrame, score_col: str, tiebreaker_col: str, percent: int, output_col: str
) -> DataFrame:
    """Flag exactly the top ``percent`` percent of rows by score, rounding the row count up.

    An approximate percentile, lowered by its error bound, excludes most rows. Only the remaining
    candidates are ranked.
    """
    accuracy = 10_000
    cutoff_quantile = max(0.0, 1 - percent / 100 - 2 / accuracy)
    cutoff_expr = F.percentile_approx(score_col, cutoff_quantile, accuracy)
    total_rows, cutoff = df.agg(F.count("*"), cutoff_expr).first()
    is_candidate = F.col(score_col) >= F.lit(cutoff)
    candidates_df = df.filter(is_candidate).withColumn("_descending", -F.col(score_col))
    ranked_df = number_rows(
        candidates_df, ["_descending", tiebreaker_col], name="_rank"
    )
    flagged_df = ranked_df.select(
        *df.columns, (F.col("_rank") * 100 < total_rows * percent).alias(output_col)
    )
    return flagged_df.union(
        df.filter(~is_candidate).withColumn(output_col, F.lit(False))
    )
