"""End-to-end hourly job: curate landed messages, review them with the model, and report each run.

Each message is assigned to the run for the hour in which it first landed, so backfilling several
runs at once gives the same results as processing them individually.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import to_epoch_day
from tillstream.jobs.curation import (
    RunReport,
    parse_pending_batch,
    pending_messages,
    store_batch,
)
from tillstream.jobs.prose_audit import (
    AUDIT_SCHEMA,
    Model,
    ask_model,
    build_audit_briefs,
    get_configured_model,
)
from tillstream.operators.history import run_outcome
from tillstream.operators.normalize import is_accepted
from tillstream.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, layout
from tillstream.session import materialize
from tillstream.sources import storage
from tillstream.sources.landing import stream_landing
from tillstream.sources.sinks import upsert_stream
from tillstream.sources.tables import (
    KeyedTable,
    PartitionedTable,
    append_rows,
    read_table,
)

_JOURNAL_SCHEMA = layout(
    run_hour=TIMESTAMP,
    raw_ref_id=TEXT,
    user_id=TEXT,
    merchant_id=TEXT,
    amount=DOUBLE,
    event_time=TIMESTAMP,
    reject_reason=TEXT,
    day=INT,
)
_FINDING_COLUMNS = (
    "anomaly_count",
    "high_velocity_count",
    "reviewed_batches",
    "skipped_batches",
)


def get_reviews_table(spark: SparkSession, reports: str) -> PartitionedTable:
    """Return the table of findings and model summaries for each run's audit batches."""
    schema = layout(layout(run_hour=TIMESTAMP), AUDIT_SCHEMA)
    keys = ["run_hour", "user_id", "batch_no"]
    day = to_epoch_day(F.unix_micros("run_hour"))
    return PartitionedTable(spark, f"{reports}/reviews", schema, keys, part=day)


def get_runs_table(spark: SparkSession, reports: str) -> KeyedTable:
    """Return the table of counts, outcomes and finding totals for each hour with landed data."""
    count_fields = dict.fromkeys(
        ("appended_count", "rejected_count", *_FINDING_COLUMNS), LONG
    )
    schema = layout(run_hour=TIMESTAMP, outcome=TEXT, **count_fields)
    return KeyedTable(spark, f"{reports}/runs", schema, ["run_hour"])


def scheduled_audit_runs(
    spark: SparkSession,
    landing: str,
    history: str,
    quarantine: str,
    reports: str,
    checkpoint: str,
    model: Model | None = None,
) -> RunReport:
    """Curate unprocessed landing files, review only their payments, then stop.

    The review runs after the append and cannot roll it back. Each run's messages are first written
    to a journal in the checkpoint directory, so a restart still reviews rows appended before an
    interruption. If more data lands in a reviewed hour, only its changed audit batches are resent
    to the model.
    """
    reviews_table = get_reviews_table(spark, reports)
    runs_table = get_runs_table(spark, reports)
    journal_path, model, batch_reports = (
        f"{checkpoint}/journal",
        model or get_configured_model(spark),
        [],
    )
    run_hour = F.date_trunc("hour", "landed_at").alias("run_hour")

    def process_batch(landed_df: DataFrame, batch_id: int) -> None:
        hours_df = materialize(landed_df.groupBy(run_hour).count())
        counts_by_hour = dict(
            hours_df.select(F.unix_micros("run_hour"), "count").collect()
        )
        days = reviews_table.parts_of(hours_df)
        landed_count = sum(counts_by_hour.values())
        with pending_messages(
            landed_df, history, quarantine, landed_count=landed_count
        ) as pending:
            parsed_df = parse_pending_batch(pending)
        # Read the journal before appending so the scan excludes the files this batch writes.
        journal_df = read_table(spark, journal_path, _JOURNAL_SCHEMA).filter(
            F.col("day").isin(days)
        )
        new_entries_df = (
            parsed_df.select("*", run_hour)
            .withColumn("day", reviews_table.part)
            .select(*_JOURNAL_SCHEMA.names)
        )
        append_rows(new_entries_df, journal_path, ["day"])
        batch_reports.append(store_batch(parsed_df, history, quarantine)[0])

        messages_df = _get_run_messages(
            new_entries_df, journal_df, list(counts_by_hour)
        )
        payments_df = messages_df.filter(is_accepted()).withColumn(
            "structured_at", F.col("run_hour")
        )
        briefs_df = build_audit_briefs(payments_df, ["run_hour"])
        unreviewed_df = briefs_df.join(
            reviews_table.read(batch_id, days),
            [*reviews_table.keys, "prompt_digest"],
            "anti",
        )
        if storage.get_next_version(spark, reviews_table.path) <= batch_id:
            reviews_table.upsert(ask_model(unreviewed_df, model), batch_id)
        runs_table.upsert(
            _build_run_reports(hours_df, messages_df, reviews_table.read(parts=days)),
            batch_id,
        )

    landing_stream = stream_landing(spark, landing)
    upsert_stream(
        landing_stream, reviews_table, f"{checkpoint}/progress", absorb=process_batch
    ).awaitTermination()
    return sum(batch_reports, RunReport())


def _get_run_messages(
    new_entries_df: DataFrame, journal_df: DataFrame, hours: list[int]
) -> DataFrame:
    """Return the distinct new and journaled messages for the run ``hours`` (epoch microseconds)."""
    in_run_hours = F.unix_micros("run_hour").isin(hours)
    # distinct() normalizes -0.0 to 0.0. Do the same here so prompts match whether or not it runs.
    messages_df = new_entries_df.filter(in_run_hours).withColumn(
        "amount", F.col("amount") + 0.0
    )
    existing_df = journal_df.filter(in_run_hours)
    return (
        messages_df
        if existing_df.isEmpty()
        else materialize(existing_df.unionByName(messages_df).distinct())
    )


def _build_run_reports(
    hours: DataFrame, messages: DataFrame, reviews: DataFrame
) -> DataFrame:
    counts_df = messages.groupBy("run_hour").agg(
        F.count("*").alias("pending_count"),
        F.count_if(is_accepted()).alias("accepted_count"),
        F.count("reject_reason").alias("rejected_count"),
    )
    findings_df = reviews.groupBy("run_hour").agg(
        F.sum("anomaly_count"),
        F.sum("high_velocity_count"),
        F.count("summary"),
        F.count("error_text"),
    )
    return (
        hours.join(counts_df, "run_hour", "left")
        .join(findings_df.toDF("run_hour", *_FINDING_COLUMNS), "run_hour", "left")
        .fillna(0)
        .withColumns(
            {"outcome": run_outcome(), "appended_count": F.col("accepted_count")}
        )
    )
