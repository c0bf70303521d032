"""Queries that validate model replies and publish replies or curated payments to topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.jobs import chains, publishing
from tillstream.operators import replies
from tillstream.operators.landing import fingerprint_rows, to_landing_rows
from tillstream.operators.normalize import validate_payloads
from tillstream.plans.inputs import RUN_TIME, prepare_workspace
from tillstream.sources.dataset import load, table_path
from tillstream.sources.history import read_history
from tillstream.sources.landing import read_landing
from tillstream.sources.topics import read_published_messages


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly validate that each stored reply contains a payment in the requested shape."""
    return replies.validate_replies(load(spark, data_dir, "model_replies"))


def reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reply validation outcomes per shape to identify prompts that need improvement."""
    return replies.reply_outcomes(load(spark, data_dir, "model_replies"))


def render_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each valid reply as a graph edge, a document or a flat record."""
    return replies.render_previews(load(spark, data_dir, "model_replies"))


def publish_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid replies, and return the messages as a consumer reads them."""
    workspace = prepare_workspace(spark)
    source_path = table_path(data_dir, "model_replies")
    publishing.publish_replies(
        spark, source_path, f"{workspace}/topics", f"{workspace}/failed_replies"
    )
    return _read_published_messages(spark, f"{workspace}/topics", "reply_id", "long")


def replay_history_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the curated payments, and return the messages as a consumer reads them."""
    topics_path = f"{prepare_workspace(spark)}/topics"
    publishing.replay_history_to_topics(
        spark, table_path(data_dir, "tx_history"), topics_path
    )
    return _read_published_messages(spark, topics_path, "raw_ref_id", "string")


def _read_published_messages(
    spark: SparkSession, topics_path: str, origin_column: str, origin_type: str
) -> DataFrame:
    landing_rows = to_landing_rows(
        read_published_messages(spark, topics_path), origin=F.col("origin_id")
    )
    return validate_payloads(landing_rows).select(
        F.col("origin").cast(origin_type).alias(origin_column),
        F.col("source_topic").alias("topic"),
        F.col("raw_payload").alias("message"),
        "user_id",
        "merchant_id",
        "amount",
    )


def replies_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from replies to history, and return each row with its reply ID."""
    workspace = prepare_workspace(spark)
    chains.replies_to_history(
        spark, table_path(data_dir, "model_replies"), workspace, RUN_TIME
    )
    landing_rows = fingerprint_rows(read_landing(spark, f"{workspace}/landing"))
    lineage = landing_rows.select(
        F.col("source_offset").alias("reply_id"), "raw_ref_id"
    )
    return lineage.join(
        read_history(spark, f"{workspace}/history"), "raw_ref_id"
    ).select(
        "reply_id",
        "raw_ref_id",
        "user_id",
        "merchant_id",
        "amount",
        "structured_at",
        "shape",
    )
