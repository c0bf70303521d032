"""Required Spark session settings and helpers for the shared checkpoint directory."""

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Dates, hours and fingerprints are all defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value for duplicate JSON keys; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Let AQE split skewed joins at runtime, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_LOCAL_FS_SETTINGS = {
    "fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure a session for the library. Call this once before using any operator or job."""
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    if (
        _is_local_mode(spark)
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            _SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        # The executor and its Python worker hold several off-heap copies of each Arrow batch.
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, "4m")
    # Pickle task helpers by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streaming queries started in this context.

    The default store keeps all state on the executor heap, which cannot fit one row per event.
    A provider already set by the session or an existing checkpoint is not overridden.
    """
    defaults = {_STATE_STORE_SETTING: _ROCKSDB_PROVIDER}
    if spark.conf.get("spark.hadoop.fs.file.impl", "").endswith(".RawLocalFileSystem"):
        # RocksDB cannot copy its files to the checkpoint through RawLocalFileSystem.
        defaults |= _LOCAL_FS_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillstream-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> str:
    """Return a unique workspace path under the checkpoint directory, without creating it."""
    return f"{shared_folder(spark)}/workspace-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so the optimizer gets accurate size statistics.

    A checkpoint inherits its plan's size estimate. In a loop that joins its own result twice,
    the number of digits in that estimate multiplies with each iteration until planning stalls.
    """
    spark = df.sparkSession
    path = new_workspace(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
