"""Test that sketch estimates stay within their error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from tests.support import (
    at,
    get_expected_rows,
    collect_dicts,
    sql,
    collect_sorted_tuples,
)
from tillstream.operators import sketches
from tillstream.plans.spending import queries

PLACEHOLDER_IDS = (None, "Unknown", "None")


def test_approx_merchant_reach_is_within_error_bounds(spark, dataset):
    users_by_key = defaultdict(list)
    for row in get_expected_rows(dataset, "timed_payments"):
        day = row["event_time"].date()
        if row["merchant_id"] not in PLACEHOLDER_IDS:
            for period in ("all", str(day - timedelta(days=day.weekday()))):
                users_by_key[row["merchant_id"], period].append(row["user_id"])

    actual = collect_sorted_tuples(queries.approx_merchant_reach(spark, str(dataset)))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in users_by_key.items()
    )
    for merchant, period, _, estimate in actual:
        exact = len(set(users_by_key[merchant, period]))
        assert estimate >= 1 and abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_rank_error_bounds(spark, dataset):
    amounts = defaultdict(list)
    for row in get_expected_rows(dataset, "transactions"):
        amount = row["amount"]
        if (
            row["merchant_id"] not in PLACEHOLDER_IDS
            and amount is not None
            and math.isfinite(amount)
        ):
            amounts[row["merchant_id"]].append(amount)

    actual = collect_sorted_tuples(queries.approx_amount_quantiles(spark, str(dataset)))
    assert [row[:2] for row in actual] == sorted(
        (key, len(values)) for key, values in amounts.items()
    )
    for merchant, num_rows, *estimates in actual:
        sorted_amounts = sorted(amounts[merchant])
        tolerance = 0.002 * num_rows + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * num_rows <= max_rank + tolerance
            )


def test_approx_heavy_hitters_are_within_error_bounds(spark, dataset):
    history = sql(dataset, "FROM tx_history")
    actual = collect_dicts(queries.approx_heavy_hitters(spark, str(dataset)))
    assert {row["total_rows"] for row in actual} == {len(history)}
    for id_kind in ("user", "merchant"):
        ids = (row[f"{id_kind}_id"] for row in history)
        exact_counts = Counter("Unknown" if value is None else value for value in ids)
        approx_counts = {
            row["id_value"]: row["approx_count"]
            for row in actual
            if row["id_kind"] == id_kind
        }
        assert {
            value for value, n in exact_counts.items() if n >= 0.01 * len(history)
        } <= set(approx_counts)
        for value, estimate in approx_counts.items():
            assert (
                exact_counts[value]
                >= 0.005 * len(history)
                >= abs(estimate - exact_counts[value])
            )


def test_error_bounds_hold_when_input_exceeds_sketch_capacity(spark):
    num_rows = 300_000
    user_id = F.when(F.col("id") % 100 == 0, "regular").otherwise(
        F.col("id").cast("string")
    )
    payments_df = spark.range(num_rows).select(
        user_id.alias("user_id"),
        F.lit("shop").alias("merchant_id"),
        (F.col("id") * 7919 % num_rows).cast("double").alias("amount"),
        F.timestamp_add("day", F.col("id") % 2, F.lit(at())).alias("event_time"),
    )
    for row in sketches.merchant_reach(sketches.daily_reach(payments_df)).collect():
        assert math.isclose(row.approx_users, 0.99 * num_rows, rel_tol=0.05)
    assert (
        abs(sketches.amount_quantiles(payments_df).first().p95 - 0.95 * num_rows)
        <= 0.002 * num_rows
    )
    assert collect_sorted_tuples(
        sketches.find_heavy_hitters(payments_df), "id_value"
    ) == [("regular",), ("shop",)]
