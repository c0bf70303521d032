"""Test model accuracy on held-out labels, absence of label leakage and reuse of saved models."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_expected_rows,
    create_df,
    sql,
    collect_sorted_tuples,
)
from tillstream.learning import audit_flags, habits, risk_scores, segments
from tillstream.plans import inputs
from tillstream.plans.learned import queries
from tillstream.sources.dataset import load


@pytest.fixture(scope="module")
def payments(spark, awkward):
    return inputs.materialize_payments(
        spark, str(awkward), "user_id", "amount", "event_time"
    )


def area_under_roc(scored_pdf) -> float:
    test = scored_pdf[scored_pdf.data_split == "test"]
    flagged = test.flagged.astype(bool)
    margins = np.subtract.outer(
        test.score[flagged].to_numpy(), test.score[~flagged].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def test_audit_flag_model_meets_auc_threshold_on_test_split(spark, sample):
    scored_pdf = queries.learn_audit_flags(spark, str(sample)).toPandas()
    expected_ids = [
        row["raw_ref_id"] for row in get_expected_rows(sample, "transactions")
    ]
    assert sorted(scored_pdf.raw_ref_id) == sorted(expected_ids)
    assert area_under_roc(scored_pdf) >= 0.7


def test_audit_flag_model_ignores_test_labels_and_can_be_reloaded(
    spark, awkward, payments, tmp_path
):
    labels_df = load(spark, str(awkward), "audit_verdicts")
    flipped_labels_df = labels_df.withColumn(
        "flagged", F.col("flagged") != (F.col("raw_ref_id") >= "c")
    )
    baseline_df = audit_flags.learn_audit_flags(
        payments, labels_df, str(tmp_path / "first")
    )
    retrained_df = audit_flags.learn_audit_flags(
        payments, flipped_labels_df, str(tmp_path / "second")
    )

    scores = collect_sorted_tuples(baseline_df, "raw_ref_id", "score")
    assert len(scores) == payments.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert_same_rows(collect_sorted_tuples(retrained_df, "raw_ref_id", "score"), scores)
    rescored_df = audit_flags.score_audit_flags(payments, str(tmp_path / "first"))
    assert_same_rows(collect_sorted_tuples(rescored_df), scores)
    metrics = spark.read.json(str(tmp_path / "first" / "quality")).first()
    assert metrics.area_under_roc == pytest.approx(
        area_under_roc(baseline_df.toPandas()), abs=0.01
    )


def test_risk_model_beats_mean_baseline_on_test_split(spark, sample):
    scored_pdf = queries.learn_risk_scores(spark, str(sample)).toPandas()
    train, test = (
        scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
    )
    assert sorted(scored_pdf.customer_id) == sorted(
        row["customer_id"] for row in get_expected_rows(sample, "risks")
    )
    mse = ((test.predicted_risk - test.known_risk) ** 2).mean()
    assert mse <= 0.85 * ((train.known_risk.mean() - test.known_risk) ** 2).mean()


def test_risk_model_ignores_test_labels_and_can_be_reloaded(
    spark, awkward, payments, tmp_path
):
    holders_df = load(spark, str(awkward), "account_holders")
    feature_sources = (load(spark, str(awkward), "account_accesses"), payments)
    is_test_row = (F.md5("customer_id") >= "c") & F.col("risk_score").between(0, 1)

    def with_test_scores(score):
        updated_score = F.when(is_test_row, score).otherwise(holders_df.risk_score)
        return holders_df.withColumn("risk_score", updated_score)

    def collect_predictions(job, df, model_name):
        return collect_sorted_tuples(
            job(df, *feature_sources, str(tmp_path / model_name)),
            "customer_id",
            "predicted_risk",
        )

    baseline = collect_predictions(risk_scores.learn_risk_scores, holders_df, "first")
    assert all(0 <= risk <= 1 for _, risk in baseline)
    retrained = collect_predictions(
        risk_scores.learn_risk_scores, with_test_scores(1), "second"
    )
    assert_same_rows(retrained, baseline)
    assert_same_rows(
        collect_predictions(risk_scores.score_risks, with_test_scores(None), "first"),
        baseline,
    )


def test_top_outliers_have_at_least_3x_lift_in_flag_rate(spark, sample):
    scored_rows = collect_sorted_tuples(
        queries.learn_outlier_scores(spark, str(sample))
    )
    verdicts = sql(
        sample, "SELECT raw_ref_id, bool_or(flagged) FROM audit_verdicts GROUP BY ALL"
    )
    flag_by_id = dict(row.values() for row in verdicts)
    labeled_rows = [
        (is_outlier, flag_by_id[ref_id])
        for ref_id, _, _, is_outlier in scored_rows
        if ref_id in flag_by_id
    ]
    outlier_flag_rate = np.mean(
        [flag for is_outlier, flag in labeled_rows if is_outlier]
    )
    assert outlier_flag_rate >= 3 * np.mean([flag for _, flag in labeled_rows])


def test_outlier_model_selects_top_two_percent_and_can_be_reloaded(
    awkward, payments, tmp_path
):
    scored_rows = collect_sorted_tuples(
        habits.learn_outlier_scores(payments, str(tmp_path))
    )
    amounts = [row["amount"] for row in get_expected_rows(awkward, "timed_payments")]
    assert len(scored_rows) == sum(
        amount is not None and math.isfinite(amount) for amount in amounts
    )
    assert all(math.isfinite(row[2]) for row in scored_rows)
    outlier_flags = [
        row[3] for row in sorted(scored_rows, key=lambda row: (-row[2], row[0]))
    ]
    assert outlier_flags == [
        rank < math.ceil(len(scored_rows) / 50) for rank in range(len(scored_rows))
    ]
    assert_same_rows(
        collect_sorted_tuples(habits.score_outliers(payments, str(tmp_path))),
        scored_rows,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, data_root, scale):
    users_pdf = queries.learn_spending_segments(
        spark, str(data_root / scale)
    ).toPandas()
    features = users_pdf[list(segments.FEATURE_COLUMNS)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(users_pdf.segment).transform("mean")
    assert set(users_pdf.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.45 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("amounts", [[5.0], [5.0, 5.0, 9.0]])
def test_handles_fewer_distinct_feature_vectors_than_segments(spark, tmp_path, amounts):
    rows = [(f"user{i}", amount) for i, amount in enumerate(amounts)] * 5
    payments_df = create_df(spark, "user_id string, amount double", rows)
    segments_df = segments.learn_spending_segments(payments_df, str(tmp_path))
    assert len(set(collect_sorted_tuples(segments_df, "segment"))) == len(set(amounts))


def test_saved_segment_model_reproduces_assignments(awkward, payments, tmp_path):
    assignments = collect_sorted_tuples(
        segments.learn_spending_segments(payments, str(tmp_path))
    )
    assert_same_rows(
        collect_sorted_tuples(segments.assign_segments(payments, str(tmp_path))),
        assignments,
    )
    amounts = [
        row["amount"]
        for row in get_expected_rows(awkward, "transactions")
        if row["user_id"] == "hot"
    ]
    log_amounts = np.log(
        [amount for amount in amounts if amount and 0 < amount < math.inf]
    )
    (hot_user_features,) = (row[1:4] for row in assignments if row[0] == "hot")
    assert hot_user_features == pytest.approx(
        (math.log(len(log_amounts)), log_amounts.mean(), log_amounts.std())
    )
