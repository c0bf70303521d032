"""Publish payments to their topics or export them in batches for an external auditor."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.operators.audit import pack_audit_batches
from tillstream.operators.encode import replay_messages
from tillstream.operators.history import transactions
from tillstream.operators.replies import judge_replies, build_reply_messages
from tillstream.session import materialize
from tillstream.sources.history import read_history
from tillstream.sources.tables import (
    append_new_rows,
    read_required,
    read_table,
    replace_snapshot,
)
from tillstream.sources.topics import publish_messages


def publish_replies(
    spark: SparkSession, replies: str, topics: str, failures: str
) -> None:
    """Publish valid model replies to their payload format's topic; store the rest with errors."""
    validated = build_reply_messages(
        judge_replies(read_table(spark, replies, schemas.REPLIES))
    )
    results = materialize(
        validated.select(
            *schemas.FAILED_REPLIES.names, "origin_id", "msg_offset", "topic", "message"
        )
    )
    publish_messages(results.filter(F.isnull("error_message")), topics)
    failed = results.filter(F.isnotnull("error_message")).select(
        *schemas.FAILED_REPLIES.names
    )
    append_new_rows(failed, failures, ["reply_id"])


def replay_history_to_topics(spark: SparkSession, history: str, topics: str) -> None:
    """Republish curated payments in their original payload formats to backfill a new consumer."""
    publish_messages(
        replay_messages(transactions(read_history(spark, history))), topics
    )


def export_audit_batches(
    spark: SparkSession, history: str, output: str, size: int = 10
) -> None:
    """Overwrite the audit export with each user's payments in JSON batches of ``size``."""
    payments = transactions(read_required(spark, history, schemas.CSV_HISTORY))
    replace_snapshot(pack_audit_batches(materialize(payments), size), output)
