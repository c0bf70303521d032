"""Helpers to avoid evaluating expensive expressions more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, blocking predicate pushdown so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, which
    would parse a payload once per reference. It cannot push the filter below a generator.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(columns).select(
        *other_cols, F.inline(F.array(F.struct(*columns)))
    )
