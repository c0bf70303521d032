"""Audit queries over the full transaction history."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.jobs import prose_audit as prose
from tillstream.jobs.publishing import export_audit_batches
from tillstream.operators import audit, merchants, patterns
from tillstream.plans.inputs import materialize_payments, payments, prepare_workspace
from tillstream.sources.dataset import load, table_path
from tillstream.sources.tables import read_table

_TIMED_PAYMENT_COLUMNS = ("user_id", "amount", "event_time")


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments at least three standard deviations from their user's mean."""
    return audit.detect_amount_anomalies(payments(spark, data_dir))


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the user's payment count and spend over a trailing one-hour window to each payment."""
    return audit.transaction_velocity(
        materialize_payments(spark, data_dir, *_TIMED_PAYMENT_COLUMNS)
    )


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, anomalies, high velocity and defaulted values per user."""
    return audit.audit_summary(
        materialize_payments(spark, data_dir, *_TIMED_PAYMENT_COLUMNS, "merchant_id")
    )


def pack_audit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's payments as JSON batches of ten, and return the batches."""
    output_path = f"{prepare_workspace(spark)}/audit_batches"
    export_audit_batches(spark, table_path(data_dir, "tx_history"), output_path)
    return read_table(spark, output_path, schemas.AUDIT_BATCHES)


def prose_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's findings with a summary from the configured model or recorded calls."""
    audits_path = f"{prepare_workspace(spark)}/prose_audits"
    model = prose.get_configured_model(spark) or prose.RecordedCalls(
        load(spark, data_dir, "audit_calls")
    )
    prose.prose_audit(spark, table_path(data_dir, "tx_history"), audits_path, model)
    return prose.audit_table(spark, audits_path).read().drop("prompt_digest")


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic weighted sample of ten payments per day and shape."""
    return audit.audit_sample(payments(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges with the same user, merchant and amount within one minute."""
    return patterns.duplicate_charges(
        materialize_payments(spark, data_dir, *_TIMED_PAYMENT_COLUMNS, "merchant_id")
    )


def card_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect card testing: large payments preceded by several very small ones."""
    return patterns.card_probing(payments(spark, data_dir))


def merchant_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that are outliers relative to their merchant's median amount."""
    amounts = materialize_payments(spark, data_dir, "merchant_id", "amount")
    return merchants.merchant_amount_outliers(amounts)


def merchant_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a merchant's payment count reaches 3x its prior-week daily baseline."""
    return merchants.merchant_volume_spikes(payments(spark, data_dir))
