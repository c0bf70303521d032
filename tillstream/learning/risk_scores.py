"""Predict risk for unscored customers from identity graph and payment features."""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import symmetrize_edges
from tillstream.learning.habits import log_amount
from tillstream.learning.holdout import data_split, in_split, report_metrics
from tillstream.operators.identity import (
    ADDRESS,
    DEVICE,
    customer_risk_scores,
    identifier_uses,
    shared_identifier_links,
)
from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize

log = logging.getLogger(__name__)

_OUTPUT_COLUMNS = ("customer_id", "data_split", "known_risk", "predicted_risk")
_DEFAULT_RISK = 0.5


def build_customer_features(
    customers_df: DataFrame,
    labels_df: DataFrame,
    accesses: DataFrame,
    payments: DataFrame,
) -> DataFrame:
    """Add ``values``, an array of identifier, neighbour and payment features for each customer.

    ``labels_df`` supplies the ``known_risk`` used in neighbour features. A customer's features
    never include their own label.
    """
    usage_df = materialize(identifier_uses(accesses))
    kind = F.col("kind")
    identifier_stats_df = usage_df.groupBy("customer_id").agg(
        F.log1p(F.count_if(kind == ADDRESS)).alias("addresses"),
        F.log1p(F.count_if(kind == DEVICE)).alias("devices"),
    )
    edges_df = shared_identifier_links(usage_df).toDF(
        "src", "dst", "shared_ips", "shared_devices"
    )
    neighbour_labels_df = labels_df.select(
        F.col("customer_id").alias("dst"), "known_risk"
    )
    neighbour_stats_df = (
        join_lookup(symmetrize_edges(edges_df), neighbour_labels_df, ["dst"], "left")
        .groupBy(F.col("src").alias("customer_id"))
        .agg(
            F.log1p(F.count("*")).alias("links"),
            F.log1p(F.count_if(F.col("shared_devices") > 0)).alias("device_links"),
            (F.count("known_risk") / (F.count("known_risk") + 1)).alias("evidence"),
            (F.sum("known_risk") / (F.count("known_risk") + 1)).alias("linked_risk"),
        )
    )
    payment_stats_df = payments.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.log1p(F.count("*")).alias("payments"),
        F.avg(log_amount()).alias("usual_amount"),
        F.stddev_pop(log_amount()).alias("amount_spread"),
    )
    joined_df = customers_df
    for stats_df in (identifier_stats_df, neighbour_stats_df, payment_stats_df):
        joined_df = joined_df.join(stats_df, "customer_id", "left")
    features = [
        F.zeroifnull(name)
        for name in joined_df.columns
        if name not in customers_df.columns
    ]
    return joined_df.select(*customers_df.columns, F.array(*features).alias("values"))


def _with_feature_vector(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector("values"))


def _with_predictions(
    model: LinearRegressionModel, features_df: DataFrame
) -> DataFrame:
    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
    return model.transform(_with_feature_vector(features_df)).withColumn(
        "predicted_risk", clipped
    )


def learn_risk_scores(
    holders: DataFrame, accesses: DataFrame, payments: DataFrame, model_dir: str
) -> DataFrame:
    """Fit a ridge regression on the training customers and predict every customer's risk.

    The model and its test metrics are saved to the new directory ``model_dir``.
    """
    spark = holders.sparkSession
    customers_df = (
        customer_risk_scores(holders)
        .withColumnRenamed("risk_score", "known_risk")
        .withColumn("data_split", data_split("known_risk", F.md5("customer_id")))
    )
    features_df = materialize(
        build_customer_features(
            customers_df, customers_df.filter(in_split("train")), accesses, payments
        )
    )
    train_df = features_df.filter(in_split("train"))
    train_mean = train_df.agg(F.avg("known_risk")).first()[0]
    if train_mean is None:
        log.warning(
            "No training customer has a score, so no model is saved in %s", model_dir
        )
        return features_df.withColumn("predicted_risk", F.lit(_DEFAULT_RISK)).select(
            *_OUTPUT_COLUMNS
        )
    model = LinearRegression(labelCol="known_risk", regParam=0.002).fit(
        _with_feature_vector(train_df)
    )
    model.save(f"{model_dir}/regression")

    predictions_df = _with_predictions(model, features_df)
    metrics_df = predictions_df.filter(in_split("test")).agg(
        F.count("*").alias("test_rows"),
        F.avg(F.pow(F.col("predicted_risk") - F.col("known_risk"), 2)).alias(
            "squared_error"
        ),
        F.avg(F.pow(train_mean - F.col("known_risk"), 2)).alias(
            "squared_error_of_mean"
        ),
    )
    report_metrics(spark, model_dir, **metrics_df.first().asDict())
    return predictions_df.select(*_OUTPUT_COLUMNS)


def score_risks(
    holders: DataFrame, accesses: DataFrame, payments: DataFrame, model_dir: str
) -> DataFrame:
    """Predict risk for all customers in ``holders``, including new ones, using a saved model."""
    customers_df = customer_risk_scores(holders).withColumnRenamed(
        "risk_score", "known_risk"
    )
    features_df = build_customer_features(
        customers_df, customers_df, accesses, payments
    )
    model = LinearRegressionModel.load(f"{model_dir}/regression")
    return _with_predictions(model, features_df).select("customer_id", "predicted_risk")
