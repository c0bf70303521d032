"""Input loaders and helpers shared across queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.history import transactions
from tillstream.operators.identity import identifier_uses, shared_identifier_links
from tillstream.operators.landing import deduplicate_messages
from tillstream.operators.orders import current_orders, flatten_orders
from tillstream.operators.sessions import latest_active_sessions
from tillstream.session import (
    configure,
    materialize,
    materialize_as_table,
    new_workspace,
)
from tillstream.sources.dataset import load

# Batch jobs use a fixed run timestamp so that query results depend only on the dataset.
RUN_TIME = datetime(2025, 6, 1, tzinfo=UTC)


def prepare_workspace(spark: SparkSession) -> str:
    """Configure the session and return a new workspace path for a job's output."""
    return new_workspace(configure(spark))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed messages, fingerprinted and deduplicated."""
    return deduplicate_messages(load(spark, data_dir, "landing_zone"))


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the curated history with one row per payment."""
    return transactions(load(spark, data_dir, "tx_history"))


def materialize_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize the payment ID and given columns for queries that read them repeatedly."""
    return materialize(payments(spark, data_dir).select("raw_ref_id", *columns))


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and flatten the current version of each order."""
    return flatten_orders(current_orders(load(spark, data_dir, "order_documents")))


def load_active_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's active session."""
    return latest_active_sessions(load(spark, data_dir, "session_writes"))


def load_identifier_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the IP addresses and devices used by each customer."""
    return identifier_uses(load(spark, data_dir, "account_accesses"))


def links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customers who share an IP address or device."""
    return shared_identifier_links(load_identifier_uses(spark, data_dir))


def split_into_periods(
    df: DataFrame, time_column: str, max_periods: int
) -> list[DataFrame]:
    """Split rows into up to ``max_periods`` equal periods of whole hours, for ordered replay."""
    epoch_hour = F.floor(F.unix_seconds(time_column) / 3600)
    min_hour, max_hour = df.agg(
        F.zeroifnull(F.min(epoch_hour)), F.zeroifnull(F.max(epoch_hour))
    ).first()
    period_hours = (max_hour - min_hour) // max_periods + 1
    with_period = df.withColumn(
        "period", F.floor((epoch_hour - min_hour) / period_hours)
    )
    if max_periods > 2:
        # Range-partition by time so each period can skip files by statistics and avoid a full scan.
        with_period = materialize_as_table(with_period.repartitionByRange(time_column))
    period_ids = range((max_hour - min_hour) // period_hours + 1)
    return [
        with_period.filter(F.col("period") == period_id).drop("period")
        for period_id in period_ids
    ]
