"""The curated history, stored as Parquet partitioned by curation date or as five-column CSV."""

from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import HISTORY_TIME_FORMAT, in_period
from tillstream.sources import storage
from tillstream.sources.files import stream_files
from tillstream.sources.tables import (
    append_rows,
    partition_by_day,
    empty_table,
    read_table,
)

HistoryFormat = Literal["parquet", "csv"]
RUN_DATE_COLUMN = "run_date"

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": HISTORY_TIME_FORMAT,
}
# A multiline CSV file is not splittable across tasks, so limit the rows per file.
_CSV_ROWS_PER_FILE = 1_000_000


def read_history(
    spark: SparkSession, path: str, file_format: HistoryFormat = "parquet"
) -> DataFrame:
    """Read the history with its declared schema, or return an empty DataFrame if it is missing."""
    if file_format == "parquet":
        return read_table(spark, path, schemas.HISTORY)
    if not storage.exists(spark, path):
        return empty_table(spark, schemas.CSV_HISTORY)
    reader = spark.read.schema(schemas.CSV_HISTORY).options(**_CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        mode="FAILFAST",
        positiveInf="inf",
        negativeInf="-inf",
        # With Windows (CRLF) line endings, the last field ends with a carriage return.
        timestampFormat=f"{HISTORY_TIME_FORMAT}['\r']",
    )


def read_period(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read the rows curated in a time range, pruning partitions outside it."""
    history_df = read_table(spark, path, schemas.DATED_HISTORY)
    return history_df.filter(
        in_period("structured_at", RUN_DATE_COLUMN, since, before)
    ).drop(RUN_DATE_COLUMN)


def read_latest_partitions(spark: SparkSession, path: str, min_rows: int) -> DataFrame:
    """Read just enough of the latest partitions to reach ``min_rows``, or else the full history."""
    child_names = storage.list_children(spark, storage.resolve_table_path(spark, path))
    run_dates = [
        name.partition("=")[2]
        for name in child_names
        if name.startswith(f"{RUN_DATE_COLUMN}=")
    ]
    history_df = read_table(spark, path, schemas.DATED_HISTORY)
    for run_date in reversed(run_dates[1:]):
        recent_df = history_df.filter(
            F.col(RUN_DATE_COLUMN) >= F.lit(run_date).try_cast("date")
        )
        if recent_df.limit(min_rows).count() == min_rows:
            return recent_df.drop(RUN_DATE_COLUMN)
    return history_df.drop(RUN_DATE_COLUMN)


def stream_history(spark: SparkSession, path: str) -> DataFrame:
    """Stream history rows as they are appended.

    A merge rewrites every payment to new files. The stream then redelivers them as duplicate
    appends, and may skip files that the merge deleted before they were read.
    """
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    return stream_files(spark, path, schemas.HISTORY, **options)


def partition_by_run_date(df: DataFrame) -> DataFrame:
    """Prepare history rows for a write partitioned by run date."""
    return partition_by_day(df, "structured_at", RUN_DATE_COLUMN)


def append_history(
    df: DataFrame, path: str, file_format: HistoryFormat = "parquet"
) -> None:
    """Append rows to the history, creating it if needed. An empty batch is a no-op."""
    if df.isEmpty():
        return
    if file_format == "parquet":
        append_rows(
            partition_by_run_date(df.select(*schemas.HISTORY.names)),
            path,
            [RUN_DATE_COLUMN],
        )
        return
    amount_str = F.replace(
        F.col("amount").cast("string"), F.lit("Infinity"), F.lit("inf")
    )
    formatted_df = df.withColumn("amount", F.when(~F.isnan("amount"), amount_str))
    writer = formatted_df.select(*schemas.CSV_HISTORY.names).write.options(
        **_CSV_OPTIONS
    )
    writer.option("maxRecordsPerFile", _CSV_ROWS_PER_FILE).csv(
        path, mode="append", emptyValue=""
    )
