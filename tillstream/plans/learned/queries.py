"""Each query fits a model on the dataset, saves it in its workspace and returns its scores."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.learning import audit_flags, habits, risk_scores, segments
from tillstream.plans.inputs import materialize_payments, payments, prepare_workspace
from tillstream.sources.dataset import load

_TIMED_PAYMENT_COLUMNS = ("user_id", "amount", "event_time")


def learn_audit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the audit verdicts, and predict each payment's probability of being flagged."""
    return audit_flags.learn_audit_flags(
        materialize_payments(spark, data_dir, *_TIMED_PAYMENT_COLUMNS),
        load(spark, data_dir, "audit_verdicts"),
        prepare_workspace(spark),
    )


def learn_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an unsupervised model of per-user behavior, and flag the most anomalous 2%."""
    return habits.learn_outlier_scores(
        materialize_payments(spark, data_dir, *_TIMED_PAYMENT_COLUMNS),
        prepare_workspace(spark),
    )


def learn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on link and payment features, and predict a risk score for every customer."""
    return risk_scores.learn_risk_scores(
        load(spark, data_dir, "account_holders"),
        load(spark, data_dir, "account_accesses"),
        payments(spark, data_dir),
        prepare_workspace(spark),
    )


def learn_spending_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by spending behavior."""
    return segments.learn_spending_segments(
        payments(spark, data_dir), prepare_workspace(spark)
    )
