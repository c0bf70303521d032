"""Tests for the command-line interface."""

import inspect
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import at, get_expected_rows, collect_sorted_tuples
from tillstream import cli
from tillstream.plans.catalog import get_all_queries
from tillstream.sources.history import read_history
from tillstream.streaming.feed import user_totals_table


def run(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{key.replace('_', '-')}={value}" for key, value in options.items()),
        ]
    )


def test_batch_job_prints_report(spark, awkward, tmp_path, capsys):
    run(
        "curate-increment",
        landing=awkward / "landing_zone.parquet",
        history=tmp_path / "history",
        quarantine=tmp_path / "quarantine",
        run_time="2025-03-01T00:00:07.9",
        limit=10,
    )
    assert capsys.readouterr().out.startswith("success: ")
    history_df = read_history(spark, str(tmp_path / "history"))
    assert set(collect_sorted_tuples(history_df, "structured_at")) == {(at(7),)}


def test_streaming_job_processes_all_available_input(spark, awkward, tmp_path):
    source_path = awkward / "topic_messages.parquet"
    output_path = tmp_path / "totals"
    run(
        "stream-user-totals",
        messages=source_path,
        output=output_path,
        checkpoint=tmp_path / "checkpoint",
    )
    totals_df = user_totals_table(spark, str(output_path)).read()
    assert totals_df.count() == len(get_expected_rows(awkward, "stream_user_totals"))


def test_queries_can_be_listed_and_saved(spark, awkward, tmp_path, capsys):
    run("list-queries")
    assert "latest_history" in capsys.readouterr().out
    run("query", name="latest_history", data_dir=awkward, save_to=tmp_path / "view")
    assert spark.read.parquet(str(tmp_path / "view")).count() == 15


def test_documentation_lists_every_query():
    docs_path = Path(__file__).parents[1] / "docs" / "queries.md"
    assert re.findall(r"^\| `(\w+)`", docs_path.read_text(), re.MULTILINE) == list(
        get_all_queries()
    )


@pytest.mark.parametrize(
    ("jobs", "readers"),
    [(cli.BATCH_JOBS, cli.BATCH_READERS), (cli.STREAM_JOBS, cli.STREAM_READERS)],
)
def test_every_dataframe_parameter_has_reader(jobs, readers):
    parameters = [p for job in jobs for p in inspect.signature(job).parameters.values()]
    assert {p.name for p in parameters if p.annotation is DataFrame} == set(readers)
