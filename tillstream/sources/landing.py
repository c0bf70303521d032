"""Landing zone: raw messages in an append-only Parquet table, partitioned by day.

In a streaming sink directory, Spark reads only the files listed in the sink's manifest. Rows
appended by a batch job would be ignored there, so they are written to an ``_annex`` subdirectory,
which the readers in this module include.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.functions.times import in_period
from tillstream.sources import storage
from tillstream.sources.files import (
    to_literal_glob,
    stream_files,
    stream_matching_files,
)
from tillstream.sources.sinks import MANIFEST, append_stream, migrate_manifest
from tillstream.sources.tables import append_rows, partition_by_day, read_table

_PARTITION_COLUMN = "landing_date"


def _annex_path(spark: SparkSession, path: str) -> str:
    return f"{storage.resolve_table_path(spark, path)}/_annex/rows"


def _partition_by_landing_date(df: DataFrame) -> DataFrame:
    return partition_by_day(
        df.select(*schemas.LANDING.names), "landed_at", _PARTITION_COLUMN
    )


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    """Return whether a streaming query has written to this landing directory."""
    return storage.exists(
        spark, f"{storage.resolve_table_path(spark, path)}/{MANIFEST}"
    )


def write_landing(
    df: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a stream of landing rows exactly once; readers see only committed writes."""
    spark = df.sparkSession
    storage.recover_swap(spark, path)
    if not is_stream_sink(spark, path):
        for name in storage.list_children(spark, path):
            if name.startswith(f"{_PARTITION_COLUMN}=") or name.endswith(".parquet"):
                storage.move(
                    spark, f"{path}/{name}", f"{_annex_path(spark, path)}/{name}"
                )
    dated_df = df.select(
        *schemas.LANDING.names, F.to_date("landed_at").alias(_PARTITION_COLUMN)
    )
    return append_stream(dated_df, path, checkpoint, every, [_PARTITION_COLUMN])


def append_landing(df: DataFrame, path: str) -> None:
    """Append a batch of landing rows."""
    spark = df.sparkSession
    append_rows(
        _partition_by_landing_date(df),
        _annex_path(spark, path) if is_stream_sink(spark, path) else path,
        [_PARTITION_COLUMN],
    )


def replace_landing(df: DataFrame, path: str) -> None:
    """Overwrite the landing table. Stop any stream writing to it first; it can resume afterwards."""
    spark, (parent, name) = df.sparkSession, storage.split(path)
    with storage.replacing(spark, parent) as staging_dir:
        _partition_by_landing_date(df).write.partitionBy(_PARTITION_COLUMN).parquet(
            f"{staging_dir}/{name}"
        )
        if is_stream_sink(spark, path):
            migrate_manifest(spark, path, f"{staging_dir}/{name}")


def read_landing(
    spark: SparkSession,
    path: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Read landing rows, optionally filtered by landing time. A missing directory reads as empty."""
    landing_df = read_table(spark, path, schemas.DATED_LANDING).union(
        read_table(spark, _annex_path(spark, path), schemas.DATED_LANDING)
    )
    return landing_df.filter(
        in_period("landed_at", _PARTITION_COLUMN, since, before)
    ).drop(_PARTITION_COLUMN)


def read_legacy_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing directory with the legacy schema, which has no offsets."""
    return read_table(spark, path, schemas.LEGACY_LANDING)


def stream_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing table as a stream that processes each file once.

    Compaction and archiving rewrite retained rows into new files. The stream reads those too, so
    it is safe to ignore files that were removed before being read.
    """
    landing_df = stream_files(
        spark, path, schemas.DATED_LANDING, ignoreMissingFiles=True
    )
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    annex_glob = to_literal_glob(_annex_path(spark, path))
    return landing_df.drop(_PARTITION_COLUMN).union(
        stream_matching_files(spark, annex_glob, schemas.LANDING, **options)
    )
