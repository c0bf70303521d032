"""Data lake maintenance: compaction, archiving, recovery, and CSV history import and export."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.history import processed_ids
from tillstream.operators.history_lines import (
    assemble_multiline_records,
    parse_history_lines,
)
from tillstream.operators.landing import (
    deduplicate_landings,
    fingerprint_rows,
    find_missing_messages,
    to_landing_rows,
)
from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize, materialize_as_table
from tillstream.sources import storage
from tillstream.sources.history import (
    RUN_DATE_COLUMN,
    append_history,
    partition_by_run_date,
    read_history,
    read_period,
)
from tillstream.sources.landing import (
    append_landing,
    is_stream_sink,
    read_landing,
    replace_landing,
)
from tillstream.sources.lines import read_numbered_lines
from tillstream.sources.tables import append_new_rows, read_table
from tillstream.sources.topics import read_retained_messages


def compact_landing(spark: SparkSession, landing: str, output: str) -> None:
    """Deduplicate the landing zone and compact it into fewer files, partitioned by landing date."""
    if not storage.exists(spark, storage.resolve_table_path(spark, landing)):
        raise FileNotFoundError(landing)
    if is_stream_sink(spark, output):
        raise ValueError(
            f"A stream writes to {output}; compact into a folder of its own."
        )
    replace_landing(deduplicate_landings(read_landing(spark, landing)), output)


def archive_landing(
    spark: SparkSession,
    landing: str,
    history: str,
    quarantine: str,
    archive: str,
    before: datetime,
) -> int:
    """Move curated or quarantined rows that landed earlier than ``before`` to an archive.

    Pending rows are retained regardless of age, and all copies of a duplicate row are archived.
    The archive is written first and receives only the copies it is missing, so an interrupted run
    is safe to retry. Nothing else may write to the landing zone during the run. Returns the number
    of rows removed from the landing zone.
    """
    processed = processed_ids(
        read_history(spark, history), read_table(spark, quarantine, schemas.QUARANTINE)
    )
    candidates = fingerprint_rows(read_landing(spark, landing, before=before))
    flagged = join_lookup(
        candidates, processed.withColumn("is_done", F.lit(True)), ["raw_ref_id"], "left"
    )
    flagged = materialize_as_table(flagged.select(*schemas.LANDING.names, "is_done"))
    to_archive = flagged.filter("is_done").drop("is_done")
    count, min_date = to_archive.agg(
        F.count("*"), F.min(F.to_date("landed_at"))
    ).first()
    if count:
        since = datetime.fromordinal(min_date.toordinal())
        append_landing(
            to_archive.exceptAll(read_landing(spark, archive, since, before)), archive
        )
        pending = flagged.filter(F.isnull("is_done")).drop("is_done")
        undated = read_landing(spark, landing).filter(F.isnull("landed_at"))
        retained = (
            read_landing(spark, landing, since=before).union(pending).union(undated)
        )
        replace_landing(retained, landing)
    return count


def backfill_landing(
    spark: SparkSession, source: str, landing: str, run_time: datetime | None = None
) -> DataFrame:
    """Backfill messages that are still retained in the topics but missing from the landing zone.

    Returns the backfilled messages with a ``cause`` column explaining why each was missing.
    """
    retained = to_landing_rows(read_retained_messages(spark, source), run_time)
    missing = materialize(find_missing_messages(retained, read_landing(spark, landing)))
    if not missing.isEmpty():
        append_landing(missing, landing)
    return missing


def _import_records(records: DataFrame, history: str, quarantine: str) -> DataFrame:
    """Import records idempotently, keyed by origin, and return all of them with their status."""
    parsed = materialize(parse_history_lines(records))
    with_digest = parsed.withColumn("line_digest", F.md5("csv_line"))
    origin_keys = schemas.ORIGIN.names
    valid = with_digest.filter("status = 'ok'").select(*schemas.IMPORTED_HISTORY.names)
    append_new_rows(
        partition_by_run_date(valid), history, origin_keys, [RUN_DATE_COLUMN]
    )
    malformed = with_digest.filter("status = 'malformed'").select(
        *schemas.MALFORMED_LINES.names
    )
    append_new_rows(malformed, quarantine, origin_keys)
    return parsed


def import_history_csv(
    spark: SparkSession, lines: str, history: str, quarantine: str
) -> DataFrame:
    """Load a table of legacy CSV history lines into a typed table, quarantining malformed lines.

    Lines are keyed by source, line number and text, so a different source loads in full and a
    rerun adds nothing. Returns every line with its status.
    """
    records = read_table(spark, lines, schemas.HISTORY_LINES)
    with_source = records.withColumn("source", F.lit(storage.to_uri(spark, lines)))
    return _import_records(with_source, history, quarantine).drop("source")


def salvage_history_files(
    spark: SparkSession, files: Sequence[str], history: str, quarantine: str
) -> DataFrame:
    """Recover records from CSV history files of any size that were corrupted by unsafe appends.

    Every complete record is loaded, including those with line breaks in a quoted field, and all
    other lines are quarantined. Idempotent, like ``import_history_csv``. Returns every record with
    its ``source`` file, starting ``line_no`` and status.
    """
    records = assemble_multiline_records(read_numbered_lines(spark, files))
    return _import_records(records, history, quarantine)


def export_history_csv(
    spark: SparkSession,
    history: str,
    csv_history: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> None:
    """Append the history rows curated in a time range (all rows by default) to a CSV history."""
    append_history(read_period(spark, history, since, before), csv_history, "csv")
