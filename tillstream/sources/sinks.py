"""Checkpointed streaming sinks.

By default a query processes all available data and stops, which suits scheduled jobs. Pass a
trigger interval as ``every`` (such as "1 minute") to keep it running.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.sources import storage
from tillstream.sources.tables import KeyedTable

# The metadata log in which Spark's file sink lists its committed files.
MANIFEST = "_spark_metadata"
_ADD_FILE_ENTRY_DEFAULTS = {
    "isDir": False,
    "blockReplication": 1,
    "blockSize": 1 << 27,
    "action": "add",
}


def append_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet directory exactly once."""
    spark = df.sparkSession
    if storage.exists(spark, f"{path}/{MANIFEST}"):
        _require_checkpoint(spark, checkpoint, path)
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return _start(writer, checkpoint, every)


def migrate_manifest(spark: SparkSession, path: str, staging_dir: str) -> None:
    """Write a manifest for the partitioned staging directory that will replace a streaming sink.

    The old manifest's batch IDs are preserved, so the stream can resume from its checkpoint.
    """
    entries = []
    for partition in storage.list_children(spark, staging_dir):
        for name in storage.list_children(spark, f"{staging_dir}/{partition}"):
            size, mtime = storage.get_size_and_mtime(
                spark, f"{staging_dir}/{partition}/{name}"
            )
            target_uri = storage.to_uri(spark, f"{path}/{partition}/{name}")
            entries.append(
                {"path": target_uri, "size": size, "modificationTime": mtime}
                | _ADD_FILE_ENTRY_DEFAULTS
            )
    batch_files = storage.list_children(
        spark, f"{storage.resolve_table_path(spark, path)}/{MANIFEST}"
    )
    batch_files.sort(key=lambda name: int(name.removesuffix(".compact")))
    for name in batch_files:
        lines = ["v1", *map(json.dumps, entries if name == batch_files[-1] else [])]
        storage.write_text(spark, f"{staging_dir}/{MANIFEST}/{name}", "\n".join(lines))


def upsert_stream(
    df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
    absorb: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's new or changed rows; ``absorb`` overrides the batch handler."""
    if storage.list_versions(table.spark, table.path):
        _require_checkpoint(table.spark, checkpoint, table.path)
    return for_each_batch(df, absorb or table.upsert, checkpoint, every)


def _require_checkpoint(spark: SparkSession, checkpoint: str, output: str) -> None:
    """Reject a new checkpoint: batch IDs would restart at 0 and be skipped as replays."""
    if not storage.exists(spark, f"{checkpoint}/metadata"):
        raise ValueError(
            f"{output} was written under another checkpoint; use a new output folder."
        )


def for_each_batch(
    df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or changed rows to ``batch_handler``, which must be idempotent."""
    return _start(
        df.writeStream.outputMode("update").foreachBatch(batch_handler),
        checkpoint,
        every,
    )


def _start(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
