"""Curation jobs that load landed messages into the history table exactly once.

A history table does not support concurrent writers.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.fingerprints import offset_fingerprint
from tillstream.operators.audit import audit_summary
from tillstream.operators.history import (
    merge_history,
    next_batch,
    processed_ids,
    run_report,
    filter_unprocessed,
)
from tillstream.operators.landing import fingerprint_rows, deduplicate_messages
from tillstream.operators.normalize import (
    PAYMENT_COLUMNS,
    is_accepted,
    validate_payloads,
    normalize_transactions,
    split_rejects,
    add_batch_timestamp,
)
from tillstream.session import materialize
from tillstream.sources.fingerprints import bucketed_fingerprints
from tillstream.sources.history import (
    RUN_DATE_COLUMN,
    HistoryFormat,
    append_history,
    partition_by_run_date,
    read_history,
)
from tillstream.sources.landing import read_landing, read_legacy_landing
from tillstream.sources.tables import (
    append_new_rows,
    append_rows,
    read_table,
    replace_snapshot,
)

log = logging.getLogger(__name__)

_SMALL_BATCH_ROWS = 2_000_000


@dataclass(frozen=True)
class RunReport:
    """Counts of the messages appended and rejected by a run."""

    appended: int = 0
    rejected: int = 0

    @property
    def outcome(self) -> str:
        """The run status: ``success``, ``nothing_parsed`` or ``nothing_new``."""
        if self.appended:
            return "success"
        return "nothing_parsed" if self.rejected else "nothing_new"

    def __add__(self, other: "RunReport") -> "RunReport":
        return RunReport(self.appended + other.appended, self.rejected + other.rejected)

    def __str__(self) -> str:
        return f"{self.outcome}: {self.appended} appended, {self.rejected} rejected"


@dataclass(frozen=True)
class AuditedRun:
    """A run report with either the audit findings or the reason the audit was skipped."""

    report: RunReport
    findings: DataFrame | None = None
    audit_error: str | None = None

    def __str__(self) -> str:
        audit_status = (
            f"skipped ({self.audit_error})" if self.findings is None else "done"
        )
        return f"{self.report}; audit {audit_status}"


@contextmanager
def pending_messages(
    landed: DataFrame,
    history: str,
    quarantine: str,
    history_format: HistoryFormat = "parquet",
    landed_count: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the landed messages absent from both history and quarantine, with no lookback limit.

    Neither table is shuffled. A small batch is broadcast against a scan of their fingerprints,
    and a larger one is joined to their bucketed fingerprint indexes. Pass ``landed_count``, if
    known, to avoid counting the batch.
    """
    spark = landed.sparkSession
    pending = deduplicate_messages(landed)
    tables = {
        history: read_history(spark, history, history_format),
        quarantine: read_table(spark, quarantine, schemas.QUARANTINE),
    }
    if (landed.count() if landed_count is None else landed_count) <= _SMALL_BATCH_ROWS:
        hashes = F.broadcast(
            landed.select(F.xxhash64(offset_fingerprint()).alias("hash"))
        )
        hash_matches = F.xxhash64("raw_ref_id") == F.col("hash")
        candidates = (
            table.join(hashes, hash_matches, "left_semi") for table in tables.values()
        )
        yield filter_unprocessed(pending, processed_ids(*candidates))
        return
    with ExitStack() as stack:
        for path, table in tables.items():
            fingerprints = stack.enter_context(bucketed_fingerprints(table, path))
            pending = filter_unprocessed(pending, fingerprints)
        yield pending


def parse_pending_batch(pending: DataFrame) -> DataFrame:
    """Parse and materialize pending messages, since writing them changes what is pending."""
    rejected_payload = F.when(~is_accepted(), F.col("raw_payload")).alias("raw_payload")
    columns = [
        *PAYMENT_COLUMNS,
        "landed_at",
        "source_topic",
        rejected_payload,
        "reject_reason",
    ]
    return materialize(validate_payloads(pending).select(*columns))


def store_batch(
    judged: DataFrame,
    history: str,
    quarantine: str,
    run_time: datetime | None = None,
    history_format: HistoryFormat = "parquet",
) -> tuple[RunReport, DataFrame]:
    """Append validated messages to history or quarantine; return the report and new payments."""
    counts = run_report(judged).first()
    report = RunReport(counts.accepted_count, counts.rejected_count)
    accepted, rejected = split_rejects(judged)
    batch = add_batch_timestamp(accepted, run_time).select(*schemas.HISTORY.names)
    append_history(batch, history, history_format)
    if report.rejected:
        append_rows(rejected.select(*schemas.QUARANTINE.names), quarantine)
    log.info("Curation into %s ended with %s", history, report)
    return report, batch


def curate_rows(
    landed: DataFrame,
    history: str,
    quarantine: str,
    run_time: datetime | None = None,
    limit: int | None = None,
    history_format: HistoryFormat = "parquet",
) -> tuple[RunReport, DataFrame]:
    """Curate landed rows not yet in history or quarantine; return the report and the new rows.

    Each message is written to exactly one table, and both are checked first. If a run fails
    between the two writes, a retry performs only the missing write.
    """
    with pending_messages(landed, history, quarantine, history_format) as pending:
        validated = parse_pending_batch(
            pending if limit is None else next_batch(pending, limit)
        )
    return store_batch(validated, history, quarantine, run_time, history_format)


def curate_increment(
    spark: SparkSession,
    landing: str,
    history: str,
    quarantine: str,
    run_time: datetime | None = None,
    limit: int | None = None,
    history_format: HistoryFormat = "parquet",
    since: datetime | None = None,
) -> RunReport:
    """Curate all unprocessed landed messages, or only the oldest ``limit`` of them.

    If ``since`` is set, messages that landed before it are not read.
    """
    landed = read_landing(spark, landing, since)
    report, _ = curate_rows(
        landed, history, quarantine, run_time, limit, history_format
    )
    return report


def curate_and_audit(
    spark: SparkSession,
    landing: str,
    history: str,
    quarantine: str,
    findings: str,
    run_time: datetime | None = None,
    audit: Callable[[DataFrame], DataFrame] = audit_summary,
) -> AuditedRun:
    """Curate the pending messages, then audit that batch and append its findings to a table.

    The audit runs after the write. A failed audit is reported as skipped and causes no rollback.
    """
    run_time = run_time or datetime.now(UTC)
    report, batch = curate_rows(
        read_landing(spark, landing), history, quarantine, run_time
    )
    try:
        batch_findings = materialize(audit(batch))
        if report.appended:
            append_rows(add_batch_timestamp(batch_findings, run_time), findings)
    except Exception as error:
        log.exception("The audit was skipped; the appended rows stay in %s", history)
        return AuditedRun(report, audit_error=f"{type(error).__name__}: {error}")
    return AuditedRun(report, batch_findings)


def quarantine_rejects(spark: SparkSession, landing: str, quarantine: str) -> None:
    """Idempotently quarantine every invalid landed message with its reject reason."""
    _, rejected = split_rejects(
        validate_payloads(deduplicate_messages(read_landing(spark, landing)))
    )
    append_new_rows(
        rejected.select(*schemas.QUARANTINE.names), quarantine, ["raw_ref_id"]
    )


def curate_legacy_to_csv(
    spark: SparkSession,
    landing: str,
    csv_history: str,
    run_time: datetime | None = None,
) -> RunReport:
    """Curate legacy landing data, which has no offsets, into the five-column CSV history."""
    messages = fingerprint_rows(read_legacy_landing(spark, landing), "occurrence")
    pending = filter_unprocessed(
        messages, processed_ids(read_history(spark, csv_history, "csv"))
    )
    timestamped = add_batch_timestamp(validate_payloads(pending), run_time)
    validated = materialize(
        timestamped.select(*schemas.CSV_HISTORY.names, "reject_reason")
    )
    append_history(validated.filter(is_accepted()), csv_history, "csv")
    counts = run_report(validated).first()
    return RunReport(counts.accepted_count, counts.rejected_count)


def recurate_merge(
    spark: SparkSession, landing: str, history: str, run_time: datetime | None = None
) -> None:
    """Reprocess the whole landing zone and upsert it into history, fixing stale and duplicate rows.

    The merged table atomically replaces the old one and records each row's ``merge_action``.
    Streams reading the history table are not interrupted.
    """
    curated = normalize_transactions(deduplicate_messages(read_landing(spark, landing)))
    merged = merge_history(
        read_history(spark, history), add_batch_timestamp(curated, run_time)
    )
    replace_snapshot(
        partition_by_run_date(merged.select(*schemas.MERGED_HISTORY.names)),
        history,
        [RUN_DATE_COLUMN],
    )
