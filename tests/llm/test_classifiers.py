"""Test the quality and toxicity classifiers on held-out data and edge-case rows."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    insulting,
    junk,
    generate_text,
)
from tillstream.llm import arrays, queries
from tillstream.llm.quality import Hyperplane, fit_quality, log_count_ratios
from tillstream.llm.supervision import Calibration, sample_labelled_documents
from tillstream.llm.toxicity import fit_toxicity


def create_labels_df(spark, rows):
    return create_df(spark, list(rows), doc_id=pa.int64(), label=pa.int32())


def create_training_data(spark, corrupt_fn, corrupted_label: int):
    """Create documents and labels with every fourth text corrupted, plus edge-case rows."""
    texts = {seed: generate_text(seed, 30 + seed % 170) for seed in range(100, 700)}
    rows = [
        (seed, text if seed % 4 else corrupt_fn(text, seed))
        for seed, text in texts.items()
    ]
    labels = [
        (seed, 1 - corrupted_label if seed % 4 else corrupted_label) for seed in texts
    ]
    edge_case_labels = [
        (None, 1),
        (3, None),
        (4, 7),
        (10**6, 1),
        *labels[:5],
        (1, 0),
        (2, 0),
        (5, 0),
    ]
    return create_df(spark, rows + EDGE_CASE_ROWS), create_labels_df(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def quality(spark):
    return fit_quality(*create_training_data(spark, junk, 0))


@pytest.fixture(scope="module")
def toxicity(spark):
    return fit_toxicity(*create_training_data(spark, insulting, 1))


HELD_OUT_TEXTS = [generate_text(seed, 30 + seed % 300) for seed in range(1000, 1300)]


def test_quality_model_classifies_held_out_texts(quality):
    assert (quality.probabilities(pa.array(HELD_OUT_TEXTS)) >= 0.3).mean() >= 0.99
    low_quality_texts = pa.array(
        junk(text, seed) for seed, text in enumerate(HELD_OUT_TEXTS)
    )
    assert (quality.probabilities(low_quality_texts) < 0.3).mean() >= 0.99


def test_toxicity_model_classifies_held_out_texts(toxicity):
    assert (toxicity.probabilities(pa.array(HELD_OUT_TEXTS)) < 0.3).mean() >= 0.99
    toxic_texts = pa.array(
        insulting(text, seed) for seed, text in enumerate(HELD_OUT_TEXTS)
    )
    assert (toxicity.probabilities(toxic_texts) >= 0.3).mean() >= 0.99


def test_detects_toxic_passage_at_end_of_long_text(toxicity):
    clean_text = generate_text(5, 20_000)
    passage = " ".join(insulting(generate_text(seed, 20), seed) for seed in range(4))
    clean_score, toxic_score = toxicity.probabilities(
        pa.array([clean_text, f"{clean_text} {passage.upper()}"])
    )
    assert clean_score < 0.3 <= toxic_score


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_scores_depend_only_on_text(spark, request, name):
    model = request.getfixturevalue(name)
    scored_rows = (
        create_df(spark, EDGE_CASE_ROWS)
        .coalesce(1)
        .select("text", model.score("text"))
        .collect()
    )
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for text, score in scored_rows:
        assert (
            0 <= score <= 1 and score == model.probabilities(pa.array([text or ""]))[0]
        )
    assert create_df(spark, []).select(model.score("text")).collect() == []


@pytest.mark.parametrize(("fit", "default"), [(fit_quality, 1), (fit_toxicity, 0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, fit, default):
    texts = pa.array(["", "Some words."])
    assert set(
        fit(create_df(spark, []), create_labels_df(spark, [])).probabilities(texts)
    ) == {default}
    single_class_model = fit(
        create_df(spark, EDGE_CASE_ROWS), create_labels_df(spark, [(4, 1 - default)])
    )
    assert set(single_class_model.probabilities(texts)) == {1 - default}


def test_sampling_respects_limits_and_downsamples_duplicates(spark):
    rows = [(seed, generate_text(min(seed, 90), 50)) for seed in range(100)] + [
        (100, generate_text(0, 50_000))
    ]
    labels = create_labels_df(spark, [(seed, int(seed >= 90)) for seed in range(101)])
    row_limited = sample_labelled_documents(create_df(spark, rows), labels, 20, 10**5)
    assert to_multiset(row_limited.select("label", "weight")) == {
        (0, 9.0): 10,
        (1, 1.1): 1,
    }
    byte_limited = sample_labelled_documents(
        create_df(spark, rows), labels, 1000, 4000
    ).filter("label = 0")
    assert 1500 < sum(len(row.text.encode()) for row in byte_limited.collect()) <= 2000


def test_log_count_ratios():
    rows = [np.array(row) for row in ([1, 2], [1, 2], [1, 9], [2])]
    ratios = log_count_ratios(rows, np.array([1, 1, 1, 0]))
    assert ratios[[1, 2, 9]] == pytest.approx(
        [np.log(4 / 7 * 3), np.log(3 / 7 * 3 / 2), 0]
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=200)
    features = rng.random((200, 12)) < 0.4 + 0.2 * np.outer(
        2 * labels - 1, np.linspace(-1, 1, 12)
    )
    rows = [np.flatnonzero(row) for row in features]
    model = Hyperplane.fit(rows, labels, cost=1.0)

    scaled = features * model.ratios[:12]
    normalized = scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), 1e-12
    )
    signed = np.column_stack([normalized, np.ones(200)]) * (2 * labels - 1)[:, None]
    weights = np.append(model.weights[:12], model.bias)
    margins = model.margins(
        np.concatenate(rows), arrays.sizes_to_bounds(features.sum(axis=1))
    )
    assert margins[:, 0] * (2 * labels - 1) == pytest.approx(signed @ weights, abs=1e-5)

    dual = np.zeros(200)
    for _ in range(20_000):
        dual = np.clip(dual + (1 - signed @ (dual @ signed)) / 400, 0, 1)
    lower_bound = dual.sum() - np.sum((dual @ signed) ** 2) / 2
    assert (
        weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()
        < 1.01 * lower_bound
    )


def test_calibration_recovers_logistic_curve():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 1))
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * features[:, 0]))).astype(int)
    calibration = Calibration.fit(features, labels, np.ones(20_000), default=0)
    assert (*calibration.slopes, calibration.intercept) == pytest.approx(
        (2, -1), abs=0.1
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "least_f1"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.99),
        (queries.toxicity_scores, "toxic", 4, 2, 0.9),
    ],
)
def test_held_out_f1_meets_threshold_without_label_leakage(
    spark, data_root, tmp_path, query, label, folds, fold, least_f1
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    source_dir = data_root / "sf0.1"
    labels = pq.read_table(source_dir / "labels.parquet").to_pylist()
    ground_truth = {
        row["doc_id"]: row[label] for row in labels if is_held_out(row["doc_id"])
    }
    result = to_multiset(query(spark, str(source_dir)))
    assert all(held_out == is_held_out(doc_id) for doc_id, held_out, *_ in result)
    assert all(predicted == (score >= 0.3) for *_, score, predicted in result)
    pairs = np.array(
        [(ground_truth[row[0]], row[3]) for row in result if row[0] in ground_truth]
    )
    assert 2 * pairs.all(axis=1).sum() / pairs.sum() >= least_f1

    flipped_labels = [
        row | {label: row[label] ^ is_held_out(row["doc_id"])} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == result
