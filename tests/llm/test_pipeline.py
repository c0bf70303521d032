"""Tests for the corpus pipeline on a synthetic dataset with a known outcome per document."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    apply_random_edits,
    create_df,
    insulting,
    junk,
    generate_text,
)
from tillstream.llm.__main__ import main

BENCHMARK_ITEM = generate_text(9000, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 120 + doc_id) for doc_id in range(300)}
REJECTED_DOCS_BY_STAGE = {
    "quality": {n: junk(generate_text(n, 100), n) for n in range(1000, 1100)},
    "toxicity": {n: insulting(generate_text(n, 150), n) for n in range(2000, 2100)},
    "near_duplicates": {
        3000 + n: apply_random_edits(CLEAN_DOCS[n // 3], n % 3, n) for n in range(30)
    },
    "decontamination": {
        n: f"{generate_text(n, 90)} {apply_random_edits(BENCHMARK_ITEM, n % 3)}"
        for n in range(4000, 4010)
    },
}
ROWS = [
    row
    for texts in (CLEAN_DOCS, *REJECTED_DOCS_BY_STAGE.values())
    for row in texts.items()
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*ROWS)
    quality_labels = [
        int(doc_id not in REJECTED_DOCS_BY_STAGE["quality"]) for doc_id in ids
    ]
    toxicity_labels = [
        int(doc_id in REJECTED_DOCS_BY_STAGE["toxicity"]) for doc_id in ids
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "labels": {"doc_id": ids, "quality": quality_labels, "toxic": toxicity_labels},
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_encodes_only_clean_documents(spark, folder):
    result = corpus_pipeline.run(spark, folder).collect()
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in CLEAN_DOCS.items()
    }
    assert {row.doc_id: row.decoded_sha256 for row in result} == digests
    assert all(len(row.ids) == row.n_tokens > 0 for row in result)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_drops_expected_documents_and_leaves_others_unchanged(
    spark, folder, name, stage
):
    edge_case_rows = [
        (doc_id and doc_id + 5000, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    input_df = create_df(spark, ROWS + edge_case_rows)
    filtered_df = stage(spark, input_df, folder)
    rows = to_multiset(filtered_df)
    assert filtered_df.dtypes == input_df.dtypes and rows <= to_multiset(input_df)
    assert (
        dict(ROWS).keys() - {row[0] for row in rows}
        == REJECTED_DOCS_BY_STAGE[name].keys()
    )


def test_encode_stage_keeps_all_edge_case_rows(spark, folder):
    assert corpus_pipeline.encode(
        spark, create_df(spark, EDGE_CASE_ROWS), folder
    ).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, create_df(spark, []), folder).collect() == []


def test_cli_saves_query_result(spark, folder, tmp_path):
    main(["bpe_round_trip", "--data-dir", folder, "--save-to", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(ROWS)
