"""Deterministic train/test splitting and reporting of model evaluation metrics."""

import logging

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

_TEST_SPLIT_HEX_DIGITS = ("c", "d", "e", "f")


def data_split(label_col: str, digest: Column) -> Column:
    """Assign ``unlabelled``, ``test`` (25%, by the first hex digit of ``digest``) or ``train``."""
    return (
        F.when(F.isnull(label_col), "unlabelled")
        .when(F.substring(digest, 1, 1).isin(*_TEST_SPLIT_HEX_DIGITS), "test")
        .otherwise("train")
    )


def in_split(name: str) -> Column:
    """Return a predicate that matches rows in the named split."""
    return F.col("data_split") == name


def report_metrics(
    spark: SparkSession, model_dir: str, **metrics: float | None
) -> None:
    """Log a model's test metrics and write them as JSON under ``model_dir``."""
    log.info("Quality of the model in %s: %s", model_dir, metrics)
    columns = [F.lit(value).alias(name) for name, value in metrics.items()]
    spark.range(1, numPartitions=1).select(*columns).write.json(f"{model_dir}/quality")
