"""Test the primitives against brute-force results, using both plain windows and sliced groups."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, collect_sorted_tuples
from tillstream.primitives.keyed import join_lookup
from tillstream.primitives.ordered import (
    RunningAggregate,
    replicate_rows,
    with_rolling_aggregates,
    number_rows,
    with_running_aggregates,
)
from tillstream.primitives.quantiles import flag_top_percent, median_per_key

KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b"]


@pytest.fixture(params=["windows", "slices"])
def method(request):
    if request.param == "slices":
        request.getfixturevalue("as_if_large")


@pytest.mark.usefixtures("method")
def test_running_aggregates_match_brute_force(spark):
    rng = random.Random(1)
    rows = [(rng.choice(KEYS), n, rng.choice([None, *range(9)])) for n in range(600)]
    value_col = F.col("value")
    actual_df = with_running_aggregates(
        create_df(spark, "key string, n int, value int", rng.sample(rows, len(rows))),
        ["key"],
        ["n"],
        total=RunningAggregate("sum", value_col),
        high=RunningAggregate("max", value_col),
        low_after=RunningAggregate("min", value_col, backward=True),
    )

    def compute_expected(key, n):
        preceding = [v for k, _, v in rows[:n] if k == key and v is not None]
        following = [v for k, _, v in rows[n + 1 :] if k == key and v is not None]
        return (
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert_same_rows(
        collect_sorted_tuples(actual_df),
        [(key, n, v, *compute_expected(key, n)) for key, n, v in rows],
    )


@pytest.mark.usefixtures("method")
@pytest.mark.parametrize("include_now", [True, False])
def test_rolling_sum_is_exact_with_ties_huge_values_and_pre_epoch_timestamps(
    spark, include_now
):
    rng = random.Random(2)
    window_duration = timedelta(seconds=10)

    def generate_timestamp():
        seconds = rng.choice([0, rng.randrange(-90, 90)]) - int(at().timestamp())
        return at(seconds, microseconds=rng.choice([0, 0, 1]))

    rows = [
        (n, rng.choice(KEYS), generate_timestamp(), 1e300 if n % 97 == 0 else 0.1)
        for n in range(400)
    ]
    df = create_df(spark, "n int, key string, time timestamp, value double", rows)
    total = RunningAggregate("sum", F.col("value"))
    actual_df = with_rolling_aggregates(
        df, df, ["key"], "time", window_duration, include_now=include_now, total=total
    )

    def compute_expected(key, window_end):
        window_rows = [
            (t, v)
            for _, k, t, v in rows
            if k == key and window_end - window_duration <= t <= window_end
        ]
        return (
            math.fsum(v for t, v in window_rows if include_now or t < window_end)
            or None
        )

    assert_same_rows(
        collect_sorted_tuples(actual_df, "n", "total"),
        [(n, compute_expected(k, t)) for n, k, t, _ in rows],
    )


@pytest.mark.usefixtures("method")
def test_median_per_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice(KEYS), float(rng.randrange(200))) for _ in range(400)]
    rows += [("one", 5.0), ("two", 1.0), ("two", 2.0)]
    groups = {key: [value for k, value in rows if k == key] for key, _ in rows}
    assert_same_rows(
        collect_sorted_tuples(
            median_per_key(
                create_df(spark, "key string, value double", rows),
                ["key"],
                "value",
                "median",
            )
        ),
        [
            (key, len(values), statistics.median(values))
            for key, values in groups.items()
        ],
    )


@pytest.mark.usefixtures("method")
def test_replicate_rows_emits_indexed_copies(spark):
    counts = [(1,), (4,), (5,), (30,)]
    actual_df = replicate_rows(
        create_df(spark, "copies long", counts), "copies", "copy"
    )
    assert collect_sorted_tuples(actual_df) == [
        (count, index) for (count,) in counts for index in range(count)
    ]


def test_number_rows_handles_cluster_scale_slice_count(spark, monkeypatch):
    monkeypatch.setattr("tillstream.primitives.ordered._SLICES_PER_TASK", 2**15)
    numbered_df = number_rows(spark.range(300_000), ["id"])
    assert numbered_df.filter("ordinal = id").count() == 300_000


def test_flag_top_percent_is_exact_with_ties(spark):
    df = spark.range(1001).withColumn("score", (F.col("id") % 3).cast("double"))
    flagged_df = flag_top_percent(df, "score", "id", 2, "picked")
    assert flagged_df.count() == 1001
    assert collect_sorted_tuples(flagged_df.filter("picked"), "id") == [
        (2 + 3 * n,) for n in range(21)
    ]


def max_partition_fraction(df, column: str) -> float:
    """Return the fraction of rows in the largest partition, forcing evaluation of `column`."""
    partition_stats = (
        df.groupBy(F.spark_partition_id()).agg(F.count("*"), F.max(column)).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


@pytest.fixture
def half_on_one_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    return spark.range(60_000, numPartitions=8).select(
        key.alias("key"), F.hash("id").alias("n")
    )


@pytest.mark.usefixtures("as_if_large")
def test_number_rows_spreads_hot_key_across_partitions(half_on_one_key):
    assert (
        max_partition_fraction(number_rows(half_on_one_key, ["n"], ["key"]), "ordinal")
        < 0.2
    )


@pytest.mark.usefixtures("as_if_large")
def test_join_lookup_avoids_skew_of_plain_join(half_on_one_key, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = half_on_one_key
    lookup_df = half_on_one_key.groupBy("key").count()
    assert max_partition_fraction(skewed_df.join(lookup_df, "key"), "n") > 0.5
    assert max_partition_fraction(join_lookup(skewed_df, lookup_df, ["key"]), "n") < 0.2
