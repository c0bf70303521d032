"""Streaming sources for Parquet files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.sources import storage

BATCH_BYTES_SETTING = "spark.tillstream.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 64 * 2**30
# By default Spark skips files over a week older than the newest one, such as restored files.
_MAX_FILE_AGE = "36500d"


def stream_files(
    spark: SparkSession, path: str, schema: StructType, **options: bool
) -> DataFrame:
    """Stream one file, or a table's files as they arrive, creating the directory if missing."""
    if storage.is_file(spark, path):
        return stream_matching_files(spark, to_literal_glob(path), schema, **options)
    if storage.resolve_table_path(spark, path) != path:
        raise FileNotFoundError(
            f"{path} is being replaced; run that job to its end first."
        )
    storage.make_folder(spark, path)
    return stream_matching_files(spark, path, schema, **options)


def to_literal_glob(path: str) -> str:
    """Return a glob matching only ``path``, so Spark also accepts a file or missing directory."""
    parent, name = storage.split(path)
    return f"{parent}/{{{name}}}"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a file stream reads per micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))


def stream_matching_files(
    spark: SparkSession, pattern: str, schema: StructType, **options: bool
) -> DataFrame:
    """Stream each matching file once regardless of age, oldest first, in size-limited batches."""
    limits = {
        "maxBytesPerTrigger": get_max_batch_bytes(spark),
        "maxFileAge": _MAX_FILE_AGE,
    }
    return spark.readStream.schema(schema).options(**limits, **options).parquet(pattern)
