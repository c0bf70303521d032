"""Queries that curate landed messages into the history table and run data quality checks."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import timestamp_literal
from tillstream.jobs import chains, curation, maintenance
from tillstream.jobs.prose_audit import RecordedCalls
from tillstream.operators import feed_health, history, normalize, reconcile
from tillstream.operators.normalize import PAYMENT_COLUMNS
from tillstream.plans.inputs import (
    RUN_TIME,
    messages,
    payments,
    split_into_periods,
    prepare_workspace,
)
from tillstream.sources.dataset import load, table_path
from tillstream.sources.history import (
    append_history,
    read_history,
    read_latest_partitions,
    read_period,
)
from tillstream.sources.landing import append_landing
from tillstream.sources.tables import read_table
from tillstream.streaming import audit_runs, ingest


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each landed message, validate its JSON and detect its payload shape."""
    classified = normalize.detect_shape(
        normalize.parse_payloads(messages(spark, data_dir))
    )
    return classified.select(
        "raw_ref_id", "source_topic", "landed_at", "event_time", "json_kind", "shape"
    )


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all three payload shapes into one typed payments table."""
    return normalize.normalize_transactions(messages(spark, data_dir)).select(
        *PAYMENT_COLUMNS
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that cannot be curated, and return them with their rejection reasons."""
    quarantine_path = f"{prepare_workspace(spark)}/quarantine"
    curation.quarantine_rejects(
        spark, table_path(data_dir, "landing_zone"), quarantine_path
    )
    return read_table(spark, quarantine_path, schemas.QUARANTINE)


def _load_pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    processed_ids = history.processed_ids(load(spark, data_dir, "tx_history"))
    return history.filter_unprocessed(messages(spark, data_dir), processed_ids)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a curation run would append and reject, without writing anything."""
    return history.run_report(
        normalize.validate_payloads(_load_pending_messages(spark, data_dir))
    )


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ten messages that a throttled curation run would process."""
    pending = _load_pending_messages(spark, data_dir).select(
        "raw_ref_id", *schemas.LEGACY_LANDING.names
    )
    return history.sort_and_number_rows(
        history.next_batch(pending), history.QUEUE_ORDER
    )


def _copy_history(spark: SparkSession, data_dir: str, workspace: str) -> str:
    """Create a writable copy of the dataset's history in the workspace, and return its path."""
    append_history(load(spark, data_dir, "tx_history"), f"{workspace}/history")
    return f"{workspace}/history"


def _read_appended_rows(
    spark: SparkSession, data_dir: str, history_path: str, since: datetime
) -> DataFrame:
    """Read the rows appended to the history copy. The time filter avoids scanning older rows."""
    existing = load(spark, data_dir, "tx_history").filter(
        F.col("structured_at") >= timestamp_literal(since)
    )
    return read_period(spark, history_path, since).join(
        existing, "raw_ref_id", "left_anti"
    )


def curate_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one incremental curation pass over the landing zone, and return the appended rows."""
    workspace = prepare_workspace(spark)
    landing_path = table_path(data_dir, "landing_zone")
    history_path = _copy_history(spark, data_dir, workspace)
    curation.curate_increment(
        spark, landing_path, history_path, f"{workspace}/quarantine", RUN_TIME
    )
    return _read_appended_rows(spark, data_dir, history_path, RUN_TIME)


def curate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the landing zone backlog in two streaming runs, and return the appended rows."""
    workspace = prepare_workspace(spark)
    start_time = datetime.now(UTC).replace(microsecond=0)
    history_path = _copy_history(spark, data_dir, workspace)
    landing_path = f"{workspace}/landing"
    for batch in split_into_periods(
        load(spark, data_dir, "landing_zone"), "landed_at", 2
    ):
        append_landing(batch, landing_path)
        ingest.curate_stream(
            spark,
            landing_path,
            history_path,
            f"{workspace}/quarantine",
            f"{workspace}/checkpoint",
        )
    return _read_appended_rows(spark, data_dir, history_path, start_time).drop(
        "event_time"
    )


def curate_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the pending messages, and return the audit findings for that batch only."""
    workspace = prepare_workspace(spark)
    landing_path = table_path(data_dir, "landing_zone")
    history_path = _copy_history(spark, data_dir, workspace)
    result = curation.curate_and_audit(
        spark,
        landing_path,
        history_path,
        f"{workspace}/quarantine",
        f"{workspace}/findings",
        RUN_TIME,
    )
    if result.findings is None:
        raise RuntimeError(f"There are no findings to return: {result}")
    return result.findings.drop("merchant_count", "defaulted_count")


def scheduled_audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate and review all landing hours in two streaming runs, and return each batch's review."""
    workspace = prepare_workspace(spark)
    model = RecordedCalls(load(spark, data_dir, "audit_calls"))
    landing_path = f"{workspace}/landing"
    reports_path = f"{workspace}/reports"
    output_paths = [
        _copy_history(spark, data_dir, workspace),
        f"{workspace}/quarantine",
        reports_path,
    ]
    with model.read_once():
        for batch in split_into_periods(
            load(spark, data_dir, "landing_zone"), "landed_at", 2
        ):
            append_landing(batch, landing_path)
            audit_runs.scheduled_audit_runs(
                spark, landing_path, *output_paths, f"{workspace}/checkpoint", model
            )
    return (
        audit_runs.get_reviews_table(spark, reports_path).read().drop("prompt_digest")
    )


def curate_legacy_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the legacy landing table into a CSV history, and return that history."""
    history_path = f"{prepare_workspace(spark)}/history_csv"
    curation.curate_legacy_to_csv(
        spark, table_path(data_dir, "legacy_landing"), history_path, RUN_TIME
    )
    return read_history(spark, history_path, "csv")


def recurate_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess all messages with the current curation rules, and return the merged history."""
    history_path = _copy_history(spark, data_dir, prepare_workspace(spark))
    curation.recurate_merge(
        spark, table_path(data_dir, "landing_zone"), history_path, RUN_TIME
    )
    return read_table(spark, history_path, schemas.MERGED_HISTORY)


def latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recently appended rows for the dashboard, oldest first."""
    recent_rows = read_latest_partitions(
        spark, table_path(data_dir, "tx_history"), history.VIEW_ROW_LIMIT
    )
    return history.latest_history(recent_rows.drop("shape")).drop("event_time")


def topics_to_latest_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and curate the live feed, and return its 15 latest payments."""
    source_path = table_path(data_dir, "topic_messages")
    view = chains.topics_to_latest_view(
        spark, source_path, prepare_workspace(spark), RUN_TIME
    )
    return view.select("row_no", *PAYMENT_COLUMNS)


def hourly_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the curation backlog and expected run outcome for each landing hour."""
    return reconcile.hourly_run_reports(
        load(spark, data_dir, "landing_zone"), load(spark, data_dir, "tx_history")
    )


def reconcile_landing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed messages per day and topic as curated, pending or rejected."""
    return reconcile.reconcile_landing_history(
        load(spark, data_dir, "landing_zone"), load(spark, data_dir, "tx_history")
    )


def legacy_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments whose row counts differ between the legacy CSV history and landing table."""
    return reconcile.legacy_duplicate_report(
        load(spark, data_dir, "legacy_landing"), load(spark, data_dir, "history_lines")
    )


def curation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily latency of payments reaching the history table."""
    return feed_health.curation_latency(payments(spark, data_dir))


def import_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the legacy CSV history into a typed table, and return each line's parse result."""
    workspace = prepare_workspace(spark)
    source_path = table_path(data_dir, "history_lines")
    parsed = maintenance.import_history_csv(
        spark, source_path, f"{workspace}/history", f"{workspace}/quarantine"
    )
    return parsed.drop("csv_line")


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to CSV in two appends, and read the result back."""
    output_path = f"{prepare_workspace(spark)}/history_csv"
    for batch in split_into_periods(
        load(spark, data_dir, "tx_history"), "structured_at", 2
    ):
        append_history(batch, output_path, "csv")
    return read_history(spark, output_path, "csv")
