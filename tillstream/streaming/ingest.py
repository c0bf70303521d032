"""Streaming ingestion into the data lake: topics to landing, and landing to history."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.jobs.curation import RunReport, curate_rows
from tillstream.operators.landing import to_landing_rows
from tillstream.shapes import PAYMENT_TOPICS
from tillstream.sources.landing import stream_landing, write_landing
from tillstream.sources.sinks import for_each_batch
from tillstream.sources.topics import read_topics

log = logging.getLogger(__name__)


def land_topics_stream(
    spark: SparkSession,
    source: str,
    landing: str,
    checkpoint: str,
    topics: Sequence[str] = PAYMENT_TOPICS,
    every: str | None = None,
) -> StreamingQuery:
    """Write every raw message from the topics to the landing zone exactly once."""
    return write_landing(
        to_landing_rows(read_topics(spark, source, topics)), landing, checkpoint, every
    )


def curate_stream(
    spark: SparkSession, landing: str, history: str, quarantine: str, checkpoint: str
) -> RunReport:
    """Run the scheduled incremental load: curate unprocessed landing files, then stop."""
    batch_reports = []

    def process_batch(landed_df: DataFrame, _batch_id: int) -> None:
        report, _ = curate_rows(landed_df, history, quarantine)
        batch_reports.append(report)

    for_each_batch(
        stream_landing(spark, landing), process_batch, checkpoint
    ).awaitTermination()
    combined_report = sum(batch_reports, RunReport())
    log.info("The catch-up of %s ended with %s", landing, combined_report)
    return combined_report
