"""Event-time deduplication and windowing with an optional watermark.

Spark's watermark starts at the Unix epoch and drops earlier rows, such as payments with a
zero-value timestamp, regardless of the allowed lateness. Event times are shifted forward to
avoid this.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATERMARK_COLUMN = "_clock"
_WATERMARK_TIME_SHIFT = timedelta(weeks=105_000)


def deduplicate_stream(
    df: DataFrame,
    time_column: str,
    lateness: str | None,
    trusted_times_df: DataFrame | None = None,
    keep_time: bool = True,
) -> DataFrame:
    """Deduplicate a stream and add ``WATERMARK_COLUMN``, the shifted event time to window by.

    With ``lateness``, state older than the watermark is evicted. A single far-future row would
    then make all other rows late, so ``trusted_times_df`` can supply a stream of timestamps that
    holds the watermark back.

    Spark shuffles all duplicates of a row to the task that holds its state, so each task first
    deduplicates locally. The state has one entry per distinct row: start the query under
    ``state_on_disk``. If ``keep_time`` is false, ``WATERMARK_COLUMN`` replaces ``time_column`` so
    that only one of them is shuffled.
    """

    def with_watermark_column(stream_df: DataFrame) -> DataFrame:
        shifted_df = stream_df.withColumn(
            WATERMARK_COLUMN, F.col(time_column) + F.lit(_WATERMARK_TIME_SHIFT)
        )
        return (
            shifted_df.withWatermark(WATERMARK_COLUMN, lateness)
            if lateness
            else shifted_df
        )

    locally_deduped_df = with_watermark_column(
        df.mapInArrow(_deduplicate_per_batch, df.schema.simpleString())
    )
    if lateness and trusted_times_df is not None:
        # A union uses the minimum watermark of its inputs. This input only contributes a
        # watermark; all of its rows are filtered out.
        watermark_only_df = with_watermark_column(
            trusted_times_df.toDF(time_column)
        ).filter(F.col(WATERMARK_COLUMN) < F.col(time_column))
        locally_deduped_df = locally_deduped_df.unionByName(
            watermark_only_df, allowMissingColumns=True
        )
    return (
        locally_deduped_df if keep_time else locally_deduped_df.drop(time_column)
    ).dropDuplicates()


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def with_window_bounds(windows_df: DataFrame, span: str) -> DataFrame:
    """Add unshifted ``window_start`` and ``window_end`` from the shifted ``window_time``."""
    # window_time is the last microsecond in the window, so add one to get the exclusive end.
    end = (
        F.col("window_time")
        - F.lit(_WATERMARK_TIME_SHIFT)
        + F.lit(timedelta(microseconds=1))
    )
    start = end - F.lit(span).cast("interval")
    return windows_df.withColumns({"window_start": start, "window_end": end})
