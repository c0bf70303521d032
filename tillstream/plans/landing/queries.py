"""Landing zone ingestion, maintenance and monitoring queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.jobs import curation, maintenance
from tillstream.operators import feed_health, landing
from tillstream.operators.landing import OFFSET_KEY_COLUMNS
from tillstream.plans.inputs import RUN_TIME, messages, prepare_workspace
from tillstream.sources.dataset import load, table_path
from tillstream.sources.landing import append_landing, read_landing, read_legacy_landing
from tillstream.sources.tables import read_table
from tillstream.streaming import ingest

_ARCHIVE_BEFORE = datetime(2025, 4, 22, tzinfo=UTC)


def land_topics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three payment topics into the landing zone, and return the landing table."""
    workspace = prepare_workspace(spark)
    source_path = table_path(data_dir, "topic_messages")
    query = ingest.land_topics_stream(
        spark, source_path, f"{workspace}/landing", f"{workspace}/checkpoint"
    )
    query.awaitTermination()
    landing_rows = read_landing(spark, f"{workspace}/landing")
    return landing_rows.select(
        *OFFSET_KEY_COLUMNS, "raw_payload", "event_time", "landed_at"
    )


def union_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy landing tables without deduplicating."""
    return landing.union_landings(
        read_landing(spark, table_path(data_dir, "landing_zone")),
        read_legacy_landing(spark, table_path(data_dir, "legacy_landing")),
    ).select("layout", *schemas.LANDING.names)


def ordinal_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the legacy landing rows and compute the legacy history's position-based IDs."""
    fingerprinted = landing.fingerprint_rows(
        load(spark, data_dir, "legacy_landing"), "ordinal"
    )
    return fingerprinted.select("ordinal", "raw_ref_id", "source_topic", "landed_at")


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landing zone into a deduplicated, date-partitioned table, and return it."""
    output_path = f"{prepare_workspace(spark)}/compacted"
    maintenance.compact_landing(
        spark, table_path(data_dir, "landing_zone"), output_path
    )
    return read_table(spark, output_path, schemas.DATED_LANDING).select(
        "landing_date", *OFFSET_KEY_COLUMNS, "landed_at", "raw_payload", "event_time"
    )


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old messages that curation has processed, and return every row with its location."""
    workspace = prepare_workspace(spark)
    history_path = table_path(data_dir, "tx_history")
    landing_path, quarantine_path, archive_path = (
        f"{workspace}/{name}" for name in ("landing", "quarantine", "archive")
    )
    append_landing(load(spark, data_dir, "landing_zone"), landing_path)
    curation.quarantine_rejects(spark, landing_path, quarantine_path)
    maintenance.archive_landing(
        spark,
        landing_path,
        history_path,
        quarantine_path,
        archive_path,
        _ARCHIVE_BEFORE,
    )
    retained, archived = (
        read_landing(spark, f"{workspace}/{name}").withColumn("store", F.lit(name))
        for name in ("landing", "archive")
    )
    return landing.fingerprint_rows(retained.union(archived)).select(
        "store",
        "raw_ref_id",
        *OFFSET_KEY_COLUMNS,
        "raw_payload",
        "event_time",
        "landed_at",
    )


def backfill_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill broker messages missing from the landing zone, and return them with the cause."""
    landing_path = f"{prepare_workspace(spark)}/landing"
    source_path = table_path(data_dir, "topic_messages")
    append_landing(load(spark, data_dir, "landing_zone"), landing_path)
    causes = maintenance.backfill_landing(
        spark, source_path, landing_path, RUN_TIME
    ).select(*OFFSET_KEY_COLUMNS, "cause")
    backfilled = read_landing(spark, landing_path).join(
        causes, list(OFFSET_KEY_COLUMNS)
    )
    return backfilled.select(
        *OFFSET_KEY_COLUMNS, "raw_payload", "event_time", "landed_at", "cause"
    )


def landing_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in the landing zone, and count the messages recoverable from the broker."""
    return feed_health.find_offset_gaps(
        load(spark, data_dir, "landing_zone"), load(spark, data_dir, "topic_messages")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late out-of-order events arrive on each topic, to choose a watermark delay."""
    return feed_health.late_arrival_profile(load(spark, data_dir, "topic_messages"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON paths and types on each topic, and when each was first and last seen."""
    return feed_health.payload_schema_drift(messages(spark, data_dir))


def repeated_tx_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs, and report whether their payments differ."""
    return feed_health.find_duplicate_tx_ids(messages(spark, data_dir))


def misrouted_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover payments sent to the wrong topic, which curation attributes to an unknown user."""
    return feed_health.misrouted_payments(messages(spark, data_dir))
