"""Per-key row selection and joins that avoid shuffling all of a hot key's rows to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MAX_BROADCAST_HASHES = 2_000_000


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any ``aggregates`` over the key's rows.

    This uses an aggregation, so each task partially aggregates its rows before the shuffle.
    """
    return _select_per_key(F.min_by, df, keys, order_by, aggregates)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``; see :func:`earliest_per_key`."""
    return _select_per_key(F.max_by, df, keys, order_by, aggregates)


def _select_per_key(
    agg_func: Callable[[str, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    # One aggregate per column, rather than one struct, lets Spark prune unused columns.
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    selected_cols = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*selected_cols, *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups are never fully shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table aggregated by the join keys.

    Spark splits a skewed join only when both sides come directly from a shuffle, and a plain
    join would reuse the aggregate's partitioning instead. Null-safe equality hashes differently,
    which reshuffles the lookup table and enables the split. NULL keys match each other.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def hint_shuffle_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per key, regardless of its size.

    Spark would otherwise broadcast it if its size estimate is small. Broadcasts go through the
    driver, which in a loop would collect the whole table for every join of every iteration.
    """
    return lookup_df.hint("shuffle_hash")


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, prefiltering before the shuffle if ``keys_df`` is small.

    ``keys_df`` is read up to three times, so materialize it first if it is expensive to compute.
    """
    keys_df = keys_df.select(*keys)
    if keys_df.count() <= _MAX_BROADCAST_HASHES:
        hashes_df = F.broadcast(keys_df.select(F.xxhash64(*keys).alias("_hash")))
        df = df.join(hashes_df, F.xxhash64(*keys) == F.col("_hash"), "left_semi")
    return join_lookup(df, keys_df.distinct(), keys, "left_semi")
