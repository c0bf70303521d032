"""Train a classifier on auditor verdicts to detect suspicious payments."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.learning.habits import HabitModel, log_amount
from tillstream.learning.holdout import data_split, in_split, report_metrics
from tillstream.session import materialize

_SCORE_BINS = 10_000


def _features() -> list[Column]:
    """Return a velocity feature and hinge features for velocity, amount z-score and log amount."""

    def hinge(value: Column, threshold: float) -> Column:
        return F.greatest(value - threshold, F.lit(0.0))

    velocity_score = F.log1p("pace_surprise")
    z_score = F.col("amount_z")
    return [
        velocity_score,
        hinge(velocity_score, 2),
        hinge(z_score, 1.5),
        hinge(-z_score, 1.5),
        hinge(log_amount(), 4.5),
    ]


def _with_features(payments: DataFrame, habit_model: HabitModel) -> DataFrame:
    return habit_model.compare(payments).select(
        "raw_ref_id", F.array(*_features()).alias("values")
    )


def _with_feature_vector(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector("values"))


def _with_scores(model: LogisticRegressionModel, features_df: DataFrame) -> DataFrame:
    flag_probability = vector_to_array("probability")[1]
    return model.transform(_with_feature_vector(features_df)).withColumn(
        "score", flag_probability
    )


def _compute_auc(scored_df: DataFrame) -> dict[str, float | None]:
    """Approximate ROC AUC from a score histogram and return it with the row counts."""
    histogram_df = scored_df.groupBy(F.floor(F.col("score") * _SCORE_BINS)).agg(
        F.count_if("flagged"), F.count_if(~F.col("flagged"))
    )
    concordant_pairs = positives = negatives = 0
    for _, bin_positives, bin_negatives in sorted(histogram_df.collect()):
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return {
        "test_rows": positives + negatives,
        "flagged_rows": positives,
        "area_under_roc": auc,
    }


def learn_audit_flags(
    payments: DataFrame, verdicts: DataFrame, model_dir: str
) -> DataFrame:
    """Fit a logistic regression on the training verdicts and score every payment.

    The model and its test metrics are saved to the new directory ``model_dir``.
    """
    spark = payments.sparkSession
    habit_model = HabitModel.fit(payments)
    labels_df = verdicts.groupBy("raw_ref_id").agg(
        F.bool_or("flagged").alias("flagged")
    )
    features_df = materialize(
        _with_features(payments, habit_model)
        .join(labels_df, "raw_ref_id", "left")
        .withColumn("data_split", data_split("flagged", F.col("raw_ref_id")))
    ).withColumn("label", F.col("flagged").cast("double"))

    # Laplace smoothing: one all-zero example per class keeps the fit defined for any label set.
    prior_df = spark.range(2, numPartitions=1).select(
        F.lit([0.0] * len(_features())), "id"
    )
    train_df = (
        features_df.filter(in_split("train")).select("values", "label").union(prior_df)
    )
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(
        _with_feature_vector(train_df)
    )
    habit_model.save(model_dir)
    model.save(f"{model_dir}/classifier")

    scored_df = _with_scores(model, features_df)
    report_metrics(spark, model_dir, **_compute_auc(scored_df.filter(in_split("test"))))
    return scored_df.select("raw_ref_id", "data_split", "flagged", "score")


def score_audit_flags(payments: DataFrame, model_dir: str) -> DataFrame:
    """Predict the audit flag probability of new payments using a saved model."""
    features_df = _with_features(
        payments, HabitModel.load(payments.sparkSession, model_dir)
    )
    model = LogisticRegressionModel.load(f"{model_dir}/classifier")
    return _with_scores(model, features_df).select("raw_ref_id", "score")
