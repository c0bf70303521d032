"""Running aggregates over ordered rows, for groups of any size.

A window function processes each group in one task. :func:`with_running_aggregates` uses a plain
window only if the partitions are not skewed. Otherwise it range-partitions the rows into even
slices, applies the window within each slice, and carries each slice's subtotal across boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.evaluation import with_columns_no_pushdown
from tillstream.functions.times import to_micros
from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize, shuffle_partitions

# A partition is skewed if it exceeds both this row count and this multiple of the mean size.
TASK_ROWS_SETTING = "spark.tillstream.comfortableTaskRows"
DEFAULT_TASK_ROWS = 50_000
SKEW_FACTOR = 2

_SLICES_PER_TASK = 8
_MAX_SLICES = 2**15
_SAMPLES_PER_SLICE = 8
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding rows, or over all following rows if ``backward`` is set."""

    how: Literal["sum", "min", "max"]
    value: Column
    backward: bool = False

    def total(self) -> Column:
        """Return the aggregate expression for a whole group."""
        return _AGGREGATES[self.how](self.value)

    def over(self, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a single-pass window expression."""
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.total().over(window.rowsBetween(Window.unboundedPreceding, -1))

    def merge(self, left: str, right: str) -> Column:
        """Merge two partial aggregates, either of which may be NULL if it covers no rows."""
        if self.how == "sum":
            return F.coalesce(F.col(left) + F.col(right), left, right)
        return F.least(left, right) if self.how == "min" else F.greatest(left, right)


def get_task_row_threshold(df: DataFrame) -> int:
    """Return the per-task row count up to which skew is ignored."""
    return int(df.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, excluding the current row. An empty frame yields NULL.

    ``order_by`` should be unique within a key, since tied rows cannot be split across slices.
    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    # Sorting on a leading integer is much faster than on strings with a common prefix. With no
    # keys it is 0, but not a literal, which Spark would constant-fold out of the joins below.
    hashed_df = df.withColumn(
        "_group", F.hash(*keys) if keys else F.hash(order_by[0]) % 1
    )
    group_keys = ["_group", *keys]
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_sizes_df = hashed_df.groupBy(
        F.pmod(F.hash(*group_keys), F.lit(num_partitions))
    ).count()
    max_rows, total_rows = partition_sizes_df.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    if keys and max_rows <= max(
        get_task_row_threshold(df), SKEW_FACTOR * total_rows / num_partitions
    ):
        return hashed_df.withColumns(
            _window_columns(aggregates, group_keys, order_by)
        ).drop("_group")
    boundaries_df = _sample_slice_boundaries(
        hashed_df,
        [*group_keys, *order_by],
        total_rows,
        min(_SLICES_PER_TASK * num_partitions, _MAX_SLICES),
    )
    return _running_aggregates_by_slice(
        hashed_df, group_keys, order_by, aggregates, boundaries_df
    ).drop("_group")


def _window_columns(
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_by: Sequence[str],
) -> dict[str, Column]:
    return {name: agg.over(keys, order_by) for name, agg in aggregates.items()}


def _sample_slice_boundaries(
    df: DataFrame, columns: Sequence[str], total_rows: int, num_slices: int
) -> DataFrame:
    """Return one row whose sorted ``cuts`` split ``df`` into about ``num_slices`` even slices.

    The boundaries come from a sample whose size depends only on the number of slices.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE * num_slices / max(total_rows, 1))
    sample = F.sort_array(F.collect_set(F.struct(*columns)))
    boundaries = F.filter(
        sample, lambda _, index: F.pmod(index + 1, _SAMPLES_PER_SLICE) == 0
    )
    return materialize(df.sample(fraction, seed=0).agg(boundaries.alias("cuts")))


def _with_slice(
    df: DataFrame, columns: Sequence[str], boundaries_df: DataFrame
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, by bitwise binary search."""
    boundaries = boundaries_df.scalar()
    slice_index = F.col("_slice")
    df = df.withColumns({"_place": F.struct(*columns), "_slice": F.lit(0)})
    for bit in reversed(
        range(boundaries_df.select(F.size("cuts")).first()[0].bit_length())
    ):
        reached_boundary = F.get(boundaries, slice_index + (2**bit - 1)) <= F.col(
            "_place"
        )
        df = df.withColumn(
            "_slice",
            F.when(reached_boundary, slice_index + 2**bit).otherwise(slice_index),
        )
        if bit % 4 == 0:
            # Spark traces a join key back through projections, tripling the expression each step.
            df = with_columns_no_pushdown(df, _slice=slice_index)
    return df.drop("_place")


def _running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    boundaries_df: DataFrame,
) -> DataFrame:
    sliced_df = _with_slice(df, [*keys, *order_by], boundaries_df)
    slice_keys = [*keys, "_slice"]

    # Only keys containing a boundary span slices, so neither broadcast exceeds 2 rows per boundary.
    boundary_keys_df = boundaries_df.select(F.inline("cuts")).select(*keys)
    subtotals_df = (
        join_lookup(sliced_df, F.broadcast(boundary_keys_df), keys, "left_semi")
        .groupBy(*slice_keys)
        .agg(*(agg.total().alias(name) for name, agg in aggregates.items()))
    )
    carry_aggs = {
        f"_carry_{name}": replace(agg, value=F.col(name))
        for name, agg in aggregates.items()
    }
    carry_df = subtotals_df.withColumns(
        _window_columns(carry_aggs, keys, ["_slice"])
    ).drop(*aggregates)

    partial_df = sliced_df.withColumns(
        _window_columns(aggregates, slice_keys, order_by)
    )
    return (
        join_lookup(partial_df, F.broadcast(carry_df), slice_keys, "left")
        .withColumns(
            {
                name: agg.merge(f"_carry_{name}", name)
                for name, agg in aggregates.items()
            }
        )
        .drop("_slice", *carry_aggs)
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    name: str = "ordinal",
) -> DataFrame:
    """Add consecutive 0-based row numbers, per key or across the whole table."""
    numbered_df = with_running_aggregates(
        df, keys, order_by, **{name: RunningAggregate("sum", F.lit(1))}
    )
    return numbered_df.fillna(0, [name])


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``extra_cols`` from the key's previous row."""
    return with_running_aggregates(
        df,
        keys,
        order_by,
        previous=RunningAggregate("max", F.struct(*order_by, *extra_cols)),
    )


def with_rolling_aggregates(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    *,
    include_now: bool = True,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add per-key aggregates of the events in the ``lookback`` window ending at each row's time.

    Time is bucketed into slots as wide as the window, so each window is a prefix of one slot plus
    a suffix of the previous slot. Two running aggregates compute these parts. The cost is linear
    regardless of event density, and sums avoid the precision loss caused by subtraction.
    """
    slot_micros = to_micros(lookback) + (1 if include_now else 0)
    current_slot_role = 0
    previous_slot_role = 1
    query_role = 2
    role = F.col("_role")

    def build_slot_columns(time_micros: Column, source_df: DataFrame) -> list[Column]:
        offset = F.pmod(time_micros, F.lit(slot_micros))
        tiebreaker = F.hash(*source_df.columns)
        return [
            (time_micros - offset).alias("_slot"),
            offset.alias("_phase"),
            tiebreaker.alias("_tie"),
        ]

    slotted_events_df = events_df.withColumn(
        "_role", F.explode(F.lit([current_slot_role, previous_slot_role]))
    ).select(
        *keys,
        role,
        *build_slot_columns(
            F.unix_micros(time_col) + role.cast("long") * slot_micros, events_df
        ),
        *(agg.value.alias(name) for name, agg in aggregates.items()),
    )
    window_end = F.unix_micros(time_col) - (0 if include_now else 1)
    queries_df = df.select(
        "*", F.lit(query_role).alias("_role"), *build_slot_columns(window_end, df)
    )

    partial_aggs = {}
    for name, agg in aggregates.items():
        partial_aggs[f"_head_{name}"] = RunningAggregate(
            agg.how, F.when(role == current_slot_role, F.col(name))
        )
        partial_aggs[f"_tail_{name}"] = RunningAggregate(
            agg.how, F.when(role == previous_slot_role, F.col(name)), backward=True
        )
    timeline_df = queries_df.unionByName(slotted_events_df, allowMissingColumns=True)
    aggregated_df = with_running_aggregates(
        timeline_df, [*keys, "_slot"], ["_phase", "_role", "_tie"], **partial_aggs
    )
    return aggregated_df.filter(role == query_role).select(
        *df.columns,
        *(
            agg.merge(f"_tail_{name}", f"_head_{name}").alias(name)
            for name, agg in aggregates.items()
        ),
    )


def replicate_rows(df: DataFrame, count_col: str, name: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, numbering the copies from 0.

    Large counts are first split into blocks, which are repartitioned across tasks to avoid skew.
    """
    block_size = get_task_row_threshold(df)
    num_copies = F.col(count_col)
    block_start = F.col("_start")
    single_block_df = df.filter(num_copies <= block_size).withColumn(
        "_start", F.lit(0).cast("long")
    )
    multi_block_df = (
        df.filter(num_copies > block_size)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(block_size)))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "_start")
    )
    copy_indices = F.sequence(
        block_start, F.least(block_start + block_size, num_copies) - 1
    )
    return (
        single_block_df.unionByName(multi_block_df)
        .withColumn(name, F.explode(copy_indices))
        .drop("_start")
    )
