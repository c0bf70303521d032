"""Queries that run the streaming jobs against a dataset's files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream.operators.rings import watchlist
from tillstream.plans.inputs import links, split_into_periods, prepare_workspace
from tillstream.sources import storage
from tillstream.sources.dataset import load, load_stream, table_path
from tillstream.sources.files import get_max_batch_bytes
from tillstream.sources.history import stream_history
from tillstream.sources.tables import append_rows, read_table
from tillstream.sources.topics import subscribe
from tillstream.streaming import accounts, anomalies, feed, orders, velocity

# Dataset files are not ordered by event time, so a replay's watermark must wait for all of them.
_REPLAY_WATERMARK_DELAY = "36500 days"


def _run_to_completion(
    job: Callable[..., StreamingQuery], *sources: DataFrame, **options: str
) -> str:
    """Run a job in a new workspace until all input is processed, and return its output path."""
    workspace = prepare_workspace(sources[0].sparkSession)
    job(
        *sources, f"{workspace}/output", f"{workspace}/checkpoint", **options
    ).awaitTermination()
    return f"{workspace}/output"


def _load_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscribe(load_stream(spark, data_dir, "topic_messages"))


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users with three or more payments in a one-hour sliding window."""
    history_df = load_stream(spark, data_dir, "tx_history")
    output_path = _run_to_completion(
        velocity.stream_velocity_alerts, history_df, lateness=_REPLAY_WATERMARK_DELAY
    )
    return velocity.velocity_alerts_table(spark, output_path).read()


def stream_spend_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's bursts of three or more payments in quick succession."""
    output_path = _run_to_completion(
        velocity.stream_spend_bursts, load_stream(spark, data_dir, "tx_history")
    )
    return velocity.read_spend_bursts(spark, output_path)


def stream_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous amounts relative to each user's payments in earlier curation runs."""
    workspace = prepare_workspace(spark)
    input_path = f"{workspace}/history"
    output_path = f"{workspace}/output"
    # Out-of-order runs are expensive to process, so replay the history one period at a time.
    size_bytes, _ = storage.get_size_and_mtime(
        spark, table_path(data_dir, "tx_history")
    )
    num_periods = 1 + 2 * size_bytes // get_max_batch_bytes(spark)
    for period_df in split_into_periods(
        load(spark, data_dir, "tx_history"), "structured_at", num_periods
    ):
        append_rows(period_df, input_path)
        history_df = stream_history(spark, input_path)
        anomalies.stream_amount_anomalies(
            history_df, output_path, f"{workspace}/checkpoint"
        ).awaitTermination()
    return anomalies.anomaly_alerts_table(spark, output_path).read()


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly metrics per topic: volume, rejects, misrouted shapes and defaulted IDs."""
    output_path = _run_to_completion(
        feed.stream_feed_quality, _load_message_stream(spark, data_dir)
    )
    return feed.feed_quality_table(spark, output_path).read()


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages resent by producer retries."""
    output_path = _run_to_completion(
        feed.stream_drop_retries, _load_message_stream(spark, data_dir)
    )
    return feed.read_kept_messages(spark, output_path).drop("msg_value")


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals and the latest payment per user directly from the topics."""
    output_path = _run_to_completion(
        feed.stream_user_totals, _load_message_stream(spark, data_dir)
    )
    return feed.user_totals_table(spark, output_path).read()


def stream_risky_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on payments by high-risk accounts and by accounts directly linked to one."""
    watchlist_df = watchlist(
        links(spark, data_dir), load(spark, data_dir, "account_holders")
    )
    output_path = _run_to_completion(
        feed.stream_risky_transactions,
        _load_message_stream(spark, data_dir),
        watchlist_df,
    )
    return read_table(spark, output_path, feed.RISK_ALERTS_SCHEMA)


def stream_session_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the changelog of session upserts and deletes to a key-value store."""
    writes_df = load_stream(spark, data_dir, "session_writes")
    output_path = _run_to_completion(accounts.stream_session_store, writes_df)
    return accounts.session_store_table(spark, output_path).read()


def stream_shared_ip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when three or more accounts use the same IP address in a ten-minute window."""
    accesses_df = load_stream(spark, data_dir, "account_accesses")
    output_path = _run_to_completion(accounts.stream_shared_ip_alerts, accesses_df)
    return accounts.shared_ip_alerts_table(spark, output_path).read()


def stream_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order stream to the payment stream and report unpaid orders."""
    orders_df = load_stream(spark, data_dir, "order_documents")
    history_df = load_stream(spark, data_dir, "tx_history")
    output_path = _run_to_completion(
        orders.stream_order_payments, orders_df, history_df
    )
    return orders.order_payments_table(spark, output_path).read()
