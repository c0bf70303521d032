"""An index of a store's fingerprints, bucketed so that joins shuffle only the other side.

The index lives in the store's directory and keeps a manifest of indexed files. New files are
indexed on open, so writers need not know about it and an interrupted job cannot leave it stale.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.schemas import TEXT, layout
from tillstream.session import shuffle_partitions
from tillstream.sources import storage
from tillstream.sources.tables import append_rows, read_table

BUCKETS_SETTING = "spark.tillstream.fingerprintBuckets"

_CREATE_TABLE_SQL = """
CREATE TABLE {name} (raw_ref_id STRING) USING parquet
CLUSTERED BY (raw_ref_id) INTO {buckets} BUCKETS LOCATION '{location}'
"""


@contextmanager
def bucketed_fingerprints(store: DataFrame, path: str) -> Iterator[DataFrame]:
    """Yield the ``raw_ref_id`` of every row in ``store``, which must be the full table at ``path``.

    Spark only supports bucketing for catalog tables, so an external table exists for this context.
    """
    spark = store.sparkSession
    table_name = f"tillstream_fingerprints_{uuid.uuid4().hex}"
    if not store.inputFiles() or storage.is_file(spark, path):
        yield store.select("raw_ref_id")
        return
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(shuffle_partitions(spark))))
    index_dir = f"{storage.resolve_table_path(spark, path)}/_fingerprints/{num_buckets}"
    storage.make_folder(spark, f"{index_dir}/ids")
    location = (
        storage.qualify_path(spark, f"{index_dir}/ids")
        .replace("\\", r"\\")
        .replace("'", r"\'")
    )
    spark.sql(
        _CREATE_TABLE_SQL.format(
            name=table_name, buckets=num_buckets, location=location
        )
    )
    try:
        _index_new_files(store, table_name, f"{index_dir}/files", num_buckets)
        # A sort-merge join can spill; a hash join would need each bucket to fit in memory.
        yield spark.table(table_name).hint("merge")
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _index_new_files(
    store: DataFrame, table_name: str, manifest_path: str, num_buckets: int
) -> None:
    spark = store.sparkSession
    schema = layout(file_name=TEXT)
    indexed_files = {
        name for (name,) in read_table(spark, manifest_path, schema).collect()
    }
    if (
        new_files := {storage.split(file)[1] for file in store.inputFiles()}
        - indexed_files
    ):
        ids_df = store.filter(F.col("_metadata.file_name").isin(new_files)).select(
            "raw_ref_id"
        )
        ids_df.repartition(num_buckets, "raw_ref_id").write.insertInto(table_name)
        append_rows(
            spark.createDataFrame(zip(new_files), schema).coalesce(1), manifest_path
        )
