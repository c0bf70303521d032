"""K-means segmentation of users by payment frequency, average amount and amount variability."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstream.functions.values import is_finite, is_known_id
from tillstream.session import materialize

FEATURE_COLUMNS = ("log_count", "log_mean", "log_spread")


def build_spending_features(payments: DataFrame, min_payments: int = 5) -> DataFrame:
    """Compute log-scale count, mean and stddev for each user with enough positive payments."""
    return (
        payments.filter(
            is_known_id("user_id") & is_finite("amount") & (F.col("amount") > 0)
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("payments"),
            F.avg(F.log("amount")).alias("log_mean"),
            F.stddev_pop(F.log("amount")).alias("log_spread"),
        )
        .filter(F.col("payments") >= min_payments)
        .select(
            "user_id", F.log("payments").alias("log_count"), "log_mean", "log_spread"
        )
    )


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.col(name) - mean) * scale
        for name, mean, scale in zip(FEATURE_COLUMNS, means, scales)
    ]


def learn_spending_segments(
    payments: DataFrame, model_dir: str, segments: int = 5, attempts: int = 3
) -> DataFrame:
    """Run k-means on standardised features, keeping the lowest-cost fit of ``attempts`` runs.

    The scaling parameters and centroids are saved to the new directory ``model_dir``.
    """
    spark = payments.sparkSession
    features_df = materialize(build_spending_features(payments))
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    means, scales = features_df.agg(
        F.array(*map(F.avg, FEATURE_COLUMNS)),
        F.array(
            *(
                F.zeroifnull(F.try_divide(F.lit(1), F.stddev_pop(name)))
                for name in FEATURE_COLUMNS
            )
        ),
    ).first()
    if any(scales):
        scaled_df = features_df.select(
            array_to_vector(F.array(*_scale_features(means, scales))).alias("features")
        )
        centroids = _fit_centroids(scaled_df, segments, attempts)
    else:
        # All users have identical features, which Spark's k-means cannot handle.
        centroids = [[0.0] * len(FEATURE_COLUMNS)]
    model = Row(means=means, factors=scales, centres=centroids)
    columns = [F.lit(value).alias(name) for name, value in model.asDict().items()]
    spark.range(1, numPartitions=1).select(*columns).write.parquet(
        f"{model_dir}/segments"
    )
    return _assign_segments(features_df, model)


def _fit_centroids(
    scaled_df: DataFrame, segments: int, attempts: int
) -> list[list[float]]:
    @inheritable_thread_target(scaled_df.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=30, tol=0.01).fit(scaled_df)

    with ThreadPoolExecutor(attempts) as pool:
        best_model = min(
            pool.map(fit_kmeans, range(attempts)), key=lambda m: m.summary.trainingCost
        )
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def assign_segments(payments: DataFrame, model_dir: str) -> DataFrame:
    """Assign the users in ``payments`` to segments using a saved model."""
    model = payments.sparkSession.read.parquet(f"{model_dir}/segments").first()
    return _assign_segments(build_spending_features(payments), model)


def _assign_segments(features_df: DataFrame, model: Row) -> DataFrame:
    scaled_cols = _scale_features(model.means, model.factors)
    squared_distances = F.transform(
        F.lit(model.centres),
        lambda centroid: sum(
            F.pow(value - centroid[i], 2) for i, value in enumerate(scaled_cols)
        ),
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    distances_df = features_df.withColumn("distances", squared_distances)
    return distances_df.select(
        *features_df.columns, nearest_index.cast("int").alias("segment")
    )
