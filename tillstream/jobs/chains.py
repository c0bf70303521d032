"""Multi-stage pipelines. Each stage reads the previous stage's output and is safe to rerun."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.jobs.curation import RunReport, curate_increment
from tillstream.jobs.publishing import publish_replies
from tillstream.operators.history import VIEW_ROW_LIMIT, latest_history
from tillstream.sources.history import read_latest_partitions
from tillstream.streaming.ingest import land_topics_stream


def topics_to_history(
    spark: SparkSession, source: str, lake: str, run_time: datetime | None = None
) -> RunReport:
    """Ingest the topics into the lake's ``landing``, then curate to ``history``/``quarantine``."""
    landing = f"{lake}/landing"
    land_topics_stream(
        spark, source, landing, f"{lake}/checkpoints/landing"
    ).awaitTermination()
    return curate_increment(
        spark, landing, f"{lake}/history", f"{lake}/quarantine", run_time
    )


def topics_to_latest_view(
    spark: SparkSession, source: str, lake: str, run_time: datetime | None = None
) -> DataFrame:
    """Load new topic messages into the lake and return the latest payments for the dashboard."""
    topics_to_history(spark, source, lake, run_time)
    return latest_history(
        read_latest_partitions(spark, f"{lake}/history", VIEW_ROW_LIMIT)
    )


def replies_to_history(
    spark: SparkSession, replies: str, lake: str, run_time: datetime | None = None
) -> RunReport:
    """Publish model replies to the lake's ``topics``, then ingest and curate them."""
    publish_replies(spark, replies, f"{lake}/topics", f"{lake}/failed_replies")
    return topics_to_history(spark, f"{lake}/topics", lake, run_time)
