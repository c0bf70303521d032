"""Spark helpers shared by the corpus operators."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays

# Maximum number of document keys to broadcast to the executors.
BROADCAST_KEYS_SETTING = "spark.tillstream.broadcastKeys"
DEFAULT_BROADCAST_KEYS = 1_000_000

T = TypeVar("T")


def clean_text(column: Column | str) -> Column:
    """Replace NULL with an empty string and malformed UTF-8 with U+FFFD, as tasks expect."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def select_clean_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the cleaned ``text`` to avoid column name collisions."""
    return documents.select(
        F.col("doc_id").cast("long"), clean_text("text").alias("text")
    )


def score_texts(scorer: Callable[[pa.Array], np.ndarray], text: Column | str) -> Column:
    """Score each cleaned text by applying ``scorer`` to one slice of an Arrow batch at a time."""

    @F.arrow_udf("double")
    def scores(batch: pa.Array) -> pa.Array:
        ranges = arrays.iter_chunk_ranges(
            arrays.flatten_bytes(batch)[1], arrays.SLICE_BYTES
        )
        return pa.array(
            np.concatenate([[], *(scorer(batch[start:stop]) for start, stop in ranges)])
        )

    return scores(clean_text(text))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if its row count is within the limit.

    Broadcasting avoids shuffling the texts joined to it; above the limit, they are shuffled.
    Counting scans ``keys`` an extra time, so materialize it first if it is expensive to compute.
    """
    limit = keys.sparkSession.conf.get(
        BROADCAST_KEYS_SETTING, str(DEFAULT_BROADCAST_KEYS)
    )
    return F.broadcast(keys) if keys.count() <= int(limit) else keys


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for ``factory()``, computed once per Python worker and reused by tasks."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create
