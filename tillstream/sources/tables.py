"""Parquet tables that support append, full overwrite, or upsert by key."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.primitives.keyed import join_lookup, latest_per_key
from tillstream.schemas import BOOLEAN, LONG, layout
from tillstream.session import materialize
from tillstream.sources import storage

TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"
_PARTITION_COLUMN = "_part"
_DATA_FILE_GLOB = "[!._]*.parquet"
_PARTITION_MANIFEST = "_parts.json"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*columns).filter(F.lit(False))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with the given schema. A missing directory reads as empty; other errors raise."""
    if not storage.exists(spark, storage.resolve_table_path(spark, path)):
        return empty_table(spark, schema)
    return read_required(spark, path, schema)


def read_required(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table that must exist, e.g. when a mistyped path would otherwise empty a store."""
    table_dir = storage.resolve_table_path(spark, path)
    if storage.list_versions(spark, table_dir):
        raise ValueError(
            f"{path} is kept in versions; read it as a KeyedTable, or reload it."
        )
    unpartitioned_file = storage.find_child(spark, table_dir, _DATA_FILE_GLOB)
    if unpartitioned_file and storage.find_child(spark, table_dir, "*=*"):
        raise ValueError(
            f"Spark would overlook {table_dir}/{unpartitioned_file}; move it into a partition folder."
        )
    return spark.read.schema(schema).parquet(table_dir).select(*schema.names)


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table, creating it if needed.

    An unpartitioned table stays unpartitioned, since Spark would otherwise ignore its older files.
    """
    spark = df.sparkSession
    table_dir = storage.resolve_table_path(spark, path)
    if partition_by and storage.find_child(spark, table_dir, _DATA_FILE_GLOB):
        partition_by = ()
    df.write.mode("append").partitionBy(*partition_by).parquet(table_dir)
    if table_dir != path:
        storage.recover_swap(spark, path)


def append_new_rows(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Append only rows whose keys are not in the table yet, so that reruns are idempotent."""
    spark = df.sparkSession
    if storage.exists(spark, storage.resolve_table_path(spark, path)):
        existing_keys = read_table(spark, path, df.schema).select(*keys)
        df = materialize(join_lookup(df, existing_keys, keys, "left_anti"))
        if df.isEmpty():
            return
    append_rows(df, path, partition_by)


def partition_by_day(
    df: DataFrame, timestamp_col: str, partition_col: str
) -> DataFrame:
    """Add a date partition column and rebalance: small days get one file, large days several."""
    return df.withColumn(partition_col, F.to_date(timestamp_col)).hint(
        "rebalance", partition_col
    )


def replace_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite a table. Any Parquet reader sees either the old rows or the new ones.

    ``df`` may be derived from the table being overwritten.
    """
    parent, name = storage.split(path)
    with storage.replacing(df.sparkSession, parent) as staging_dir:
        df.write.partitionBy(*partition_by).parquet(f"{staging_dir}/{name}")


def replace_tables_atomically(
    spark: SparkSession, parent: str, **tables: DataFrame
) -> None:
    """Overwrite several tables under ``parent`` without exposing a mix of old and new tables."""
    with storage.replacing(spark, parent) as staging_dir:
        for name, df in tables.items():
            df.write.parquet(f"{staging_dir}/{name}")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key and atomic, versioned upserts and deletes.

    Each version stores only the changed rows, and readers take the latest change per key. Every
    ``fold_every`` versions the table is compacted into a full snapshot, which keeps reads cheap.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    fold_every: int = 32

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        return self._resolve(self._chain(before))

    def upsert(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert ``changes`` (one row per key); a true ``_removed`` column deletes the key.

        Streams pass their batch ID as ``version``, so a batch replayed after a restart is skipped.
        """
        next_version = storage.get_next_version(self.spark, self.path)
        version = next_version if version is None else version
        if version < next_version - 1:
            raise ValueError(
                f"{self.path} is past step {version}: it belongs to another checkpoint."
            )
        if version == next_version - 1:
            # A stateful stream commits its state only when its output is consumed.
            changes.write.format("noop").mode("append").save()
            return
        tombstone_col = (
            F.col(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in changes.columns
            else F.lit(False).alias(TOMBSTONE_COLUMN)
        )
        version_col = F.lit(version).cast("long").alias(_VERSION_COLUMN)
        self._write(
            changes.select(*self.schema.names, tombstone_col, version_col), version
        )

    def _write(self, changes: DataFrame, version: int) -> None:
        chain = self._chain()
        should_compact = not 0 < len(chain) < self.fold_every
        if should_compact:
            # Merging into existing rows reads the changes twice, so materialize them.
            changes = self._apply(
                self._resolve(chain), materialize(changes) if chain else changes
            )
        with storage.new_version(
            self.spark, self.path, version, full=should_compact
        ) as version_dir:
            changes.write.parquet(version_dir)

    def _chain(self, before: int | None = None) -> list[storage.Version]:
        """Return the latest full snapshot and the deltas that follow it."""
        chain = []
        for version in storage.list_versions(self.spark, self.path):
            if before is None or version.number < before:
                chain = [] if version.full else chain
                chain.append(version)
        return chain

    def _resolve(self, chain: Sequence[storage.Version]) -> DataFrame:
        base_df = self._load([version for version in chain if version.full])
        base_df = base_df.filter(~F.coalesce(TOMBSTONE_COLUMN, F.lit(False)))
        deltas = [version for version in chain if not version.full]
        if not deltas:
            return base_df.select(*self.schema.names)
        return self._apply(
            base_df, latest_per_key(self._load(deltas), self.keys, [_VERSION_COLUMN])
        )

    def _load(self, versions: Sequence[storage.Version]) -> DataFrame:
        file_schema = layout(
            self.schema, **{TOMBSTONE_COLUMN: BOOLEAN, _VERSION_COLUMN: LONG}
        )
        if not versions:
            return empty_table(self.spark, file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *(version.folder for version in versions)
        )

    def _apply(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = join_lookup(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        upserts = changes.filter(~F.col(TOMBSTONE_COLUMN))
        return unchanged_df.select(*self.schema.names).union(
            upserts.select(*self.schema.names)
        )


@dataclass(frozen=True, kw_only=True)
class PartitionedTable(KeyedTable):
    """A keyed table whose partitions are read and compacted independently.

    ``part`` is a low-cardinality integer, such as a day or bucket, that never changes for a key.
    Each commit records the versions that make up each partition and writes only affected ones.

    Changes are shuffled by partition to avoid small files. Without ``rebalance`` only compaction
    does so; other commits write a file per task and partition, which suits few partitions and
    well-sized tasks.
    """

    part: Column
    rebalance: bool = True

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in ``df``."""
        return [partition for (partition,) in df.select(self.part).distinct().collect()]

    def read(
        self, before: int | None = None, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read all or selected partitions, optionally as they were prior to version ``before``."""
        manifest = self._makeup(before)
        return self._resolve(
            self._pieces(manifest, manifest if parts is None else parts)
        )

    def _makeup(self, before: int | None = None) -> dict[int, list[int]]:
        if not (chain := self._chain(before)):
            return {}
        return dict(
            json.loads(
                storage.read_text(
                    self.spark, f"{chain[-1].folder}/{_PARTITION_MANIFEST}"
                )
            )
        )

    def _pieces(
        self, manifest: dict[int, list[int]], parts: Iterable[int]
    ) -> list[storage.Version]:
        version_dirs = {version.number: version.folder for version in self._chain()}
        return [
            storage.Version(
                version,
                index == 0,
                f"{version_dirs[version]}/{_PARTITION_COLUMN}={partition}",
            )
            for partition in set(parts)
            for index, version in enumerate(manifest.get(partition, []))
        ]

    def _write(self, changes: DataFrame, version: int) -> None:
        changes = materialize(changes)
        manifest = self._makeup()
        affected_partitions = self.parts_of(changes)
        if to_compact := [
            p
            for p in affected_partitions
            if len(manifest.get(p, [])) >= self.fold_every
        ]:
            existing_df = self._resolve(self._pieces(manifest, to_compact))
            unchanged_df = join_lookup(
                existing_df, changes.select(*self.keys), self.keys, "left_anti"
            )
            changes = changes.unionByName(unchanged_df, allowMissingColumns=True)
        for partition in affected_partitions:
            manifest[partition] = (
                [version]
                if partition in to_compact
                else [*manifest.get(partition, []), version]
            )
        with storage.new_version(
            self.spark, self.path, version, full=False
        ) as version_dir:
            partitioned_df = changes.withColumn(_PARTITION_COLUMN, self.part)
            if self.rebalance or to_compact:
                partitioned_df = partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(version_dir)
            storage.write_text(
                self.spark,
                f"{version_dir}/{_PARTITION_MANIFEST}",
                json.dumps([*manifest.items()]),
            )
