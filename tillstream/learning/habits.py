"""Unsupervised anomaly detection based on each user's baseline payment amount and velocity.

Log amounts are modelled as normally distributed and payment times as a Poisson process. Per-user
statistics are shrunk towards a population prior, which dominates for users with few or no payments.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import seconds_between
from tillstream.functions.values import is_finite, is_known_id
from tillstream.operators.audit import has_time_and_known_user
from tillstream.primitives.keyed import join_lookup
from tillstream.primitives.ordered import RunningAggregate, with_rolling_aggregates
from tillstream.primitives.quantiles import flag_top_percent
from tillstream.session import materialize

# Payments within this interval before or after a payment count towards its velocity.
_VELOCITY_WINDOW = timedelta(minutes=10)
# Prior strength: a pseudo-count for amount statistics, and extra observation time for the rate.
_PRIOR_PAYMENTS = 3
_PRIOR_TIME = timedelta(days=7)
_MIN_VARIANCE = 0.01


def log_amount() -> Column:
    """Return ``log1p(abs(amount))``, or NULL if the amount is not finite."""
    return F.when(is_finite("amount"), F.log1p(F.abs("amount")))


@dataclass(frozen=True)
class HabitModel:
    """Per-user payment statistics, plus the population mean and variance of log amounts."""

    users: DataFrame
    population: Row

    @classmethod
    def fit(cls, payments: DataFrame) -> "HabitModel":
        """Compute baseline statistics for every user with a known id."""
        user_stats_df = (
            payments.filter(is_known_id("user_id"))
            .groupBy("user_id")
            .agg(
                F.count(log_amount()).alias("amounts"),
                F.avg(log_amount()).alias("mean"),
                F.var_pop(log_amount()).alias("variance"),
                F.count("event_time").alias("events"),
                seconds_between(F.min("event_time"), F.max("event_time")).alias(
                    "seconds"
                ),
            )
        )
        return cls._of(materialize(user_stats_df))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "HabitModel":
        """Read a saved model."""
        return cls._of(spark.read.parquet(f"{model_dir}/habits"))

    @classmethod
    def _of(cls, user_stats_df: DataFrame) -> "HabitModel":
        population_df = user_stats_df.agg(
            F.zeroifnull(F.avg("mean")).alias("mean"),
            F.greatest(F.avg("variance"), F.lit(_MIN_VARIANCE)).alias("variance"),
        )
        return cls(user_stats_df, population_df.first())

    def save(self, model_dir: str) -> None:
        """Write the model to a new directory."""
        self.users.write.parquet(f"{model_dir}/habits")

    def compare(self, payments: DataFrame) -> DataFrame:
        """Add ``amount_z`` and ``pace_surprise``, each 0 where it cannot be computed.

        ``pace_surprise`` is the Poisson log-likelihood ratio of the user's observed velocity
        against their baseline rate.
        """
        stat_cols = [name for name in self.users.columns if name != "user_id"]
        joined_df = join_lookup(
            _with_velocity_count(payments), self.users, ["user_id"], "left"
        )

        def smooth_stat(name: str) -> Column:
            weighted_sum = (
                F.col("amounts") * F.col(name) + _PRIOR_PAYMENTS * self.population[name]
            )
            return weighted_sum / (F.col("amounts") + _PRIOR_PAYMENTS)

        observed = F.col("nearby")
        rate = (F.col("events") + 1) / (F.col("seconds") + _PRIOR_TIME.total_seconds())
        expected = rate * (2 * _VELOCITY_WINDOW.total_seconds())
        log_likelihood_ratio = (
            observed * F.log(observed / expected) - observed + expected
        )
        z_score = (log_amount() - smooth_stat("mean")) / F.sqrt(smooth_stat("variance"))
        return joined_df.fillna(0, stat_cols).select(
            *payments.columns,
            F.zeroifnull(F.when(is_known_id("user_id"), z_score)).alias("amount_z"),
            F.when(observed > expected, log_likelihood_ratio)
            .otherwise(0.0)
            .alias("pace_surprise"),
        )


def _with_velocity_count(payments: DataFrame) -> DataFrame:
    """Add the count of the user's other payments within ``_VELOCITY_WINDOW`` of each payment."""
    has_time_and_user = F.coalesce(has_time_and_known_user(), F.lit(False))
    valid_df = payments.filter(has_time_and_user)
    counts_df = with_rolling_aggregates(
        valid_df.withColumn("until", F.col("event_time") + F.lit(_VELOCITY_WINDOW)),
        valid_df.select("raw_ref_id", "user_id", F.col("event_time").alias("until")),
        ["user_id"],
        "until",
        2 * _VELOCITY_WINDOW,
        nearby=RunningAggregate("sum", F.lit(1)),
    )
    velocity_df = counts_df.select(
        *payments.columns, (F.col("nearby") - 1).alias("nearby")
    )
    return velocity_df.union(
        payments.filter(~has_time_and_user).withColumn("nearby", F.lit(0))
    )


def _with_anomaly_scores(
    payments: DataFrame, model: HabitModel, percent: int
) -> DataFrame:
    """Score payments by negative log-likelihood (amount + velocity); flag the top ``percent``."""
    features_df = model.compare(
        payments.filter(has_time_and_known_user() & is_finite("amount"))
    )
    score = F.pow("amount_z", 2) / 2 + F.col("pace_surprise")
    scored_df = materialize(
        features_df.select("raw_ref_id", "user_id", score.alias("outlier_score"))
    )
    return flag_top_percent(
        scored_df, "outlier_score", "raw_ref_id", percent, "for_review"
    )


def learn_outlier_scores(
    payments: DataFrame, model_dir: str, percent: int = 2
) -> DataFrame:
    """Fit and save user baselines, then flag the most anomalous payments ``for_review``."""
    model = HabitModel.fit(payments)
    model.save(model_dir)
    return _with_anomaly_scores(payments, model, percent)


def score_outliers(payments: DataFrame, model_dir: str, percent: int = 2) -> DataFrame:
    """Score new payments against saved baselines and flag the most anomalous ``for_review``."""
    return _with_anomaly_scores(
        payments, HabitModel.load(payments.sparkSession, model_dir), percent
    )
