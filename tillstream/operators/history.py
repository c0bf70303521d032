"""Query the curated history, find unprocessed messages and upsert new payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.normalize import is_accepted
from tillstream.primitives.keyed import top_n_per_key

QUEUE_ORDER = ("landed_at", "raw_ref_id")
VIEW_ROW_LIMIT = 15
_CURATED_COLUMNS = ("user_id", "merchant_id", "amount", "shape", "event_time")


def transactions(history: DataFrame) -> DataFrame:
    """Deduplicate the history to one row per payment, keeping the earliest curated row."""
    return top_n_per_key(history, ["raw_ref_id"], ["structured_at"], 1).drop("place")


def processed_ids(history: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Return the processed fingerprints, including rejects so that they do not block the queue."""
    ids = history.select("raw_ref_id")
    if quarantine is not None:
        ids = ids.union(quarantine.select("raw_ref_id"))
    return ids.dropna().distinct()


def filter_unprocessed(messages: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the messages whose fingerprint is not in ``ids``."""
    return messages.join(ids, "raw_ref_id", "left_anti")


def next_batch(pending: DataFrame, batch_size: int = 10) -> DataFrame:
    """Return the ``batch_size`` oldest pending messages."""
    return pending.orderBy(*QUEUE_ORDER).limit(batch_size)


def latest_history(history: DataFrame, limit: int = VIEW_ROW_LIMIT) -> DataFrame:
    """Return the most recently appended rows, oldest first, numbered from 1 in ``row_no``."""
    order_by = [
        c for c in ("structured_at", "event_time", "raw_ref_id") if c in history.columns
    ]
    return sort_and_number_rows(
        history.orderBy(*map(F.desc, order_by)).limit(limit), order_by
    )


def sort_and_number_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows and number them from 1 in ``row_no``. Only for small inputs, e.g. after a limit."""
    row = F.struct(*order_by, *(name for name in df.columns if name not in order_by))
    indexed = df.agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        F.posexplode("rows")
    )
    return indexed.select(
        (F.col("pos") + 1).alias("row_no"), *(f"col.{c}" for c in df.columns)
    )


def run_outcome() -> Column:
    """Derive a run's outcome from its ``pending_count`` and ``accepted_count``."""
    return (
        F.when(F.col("pending_count") == 0, "nothing_new")
        .when(F.col("accepted_count") == 0, "nothing_parsed")
        .otherwise("success")
    )


def run_report(validated: DataFrame) -> DataFrame:
    """Summarize a validated batch as one row with its counts and outcome."""
    return validated.agg(
        F.count("*").alias("pending_count"),
        F.count_if(is_accepted()).alias("accepted_count"),
        F.count("reject_reason").alias("rejected_count"),
    ).withColumn("outcome", run_outcome())


def merge_history(history: DataFrame, curated: DataFrame) -> DataFrame:
    """Upsert timestamped payments into the history, leaving one row per ``raw_ref_id``.

    ``merge_action`` indicates whether a row was inserted, updated or unchanged. An unchanged row
    keeps its ``structured_at``.
    """
    record = F.struct("structured_at", F.struct(*_CURATED_COLUMNS).alias("values"))
    existing = transactions(history).select("raw_ref_id", record.alias("old"))
    joined = existing.join(
        curated.select("raw_ref_id", record.alias("new")), "raw_ref_id", "full"
    )
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new") | F.equal_null("old.values", "new.values"), "unchanged")
        .otherwise("updated")
    )
    merged_record = F.when(
        F.col("merge_action") == "unchanged", F.col("old")
    ).otherwise(F.col("new"))
    return (
        joined.withColumn("merge_action", action)
        .withColumn("row", merged_record)
        .select("raw_ref_id", "row.values.*", "row.structured_at", "merge_action")
    )
