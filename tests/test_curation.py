"""Tests for curation jobs: run reports, idempotency, failure recovery and CSV history."""

import csv
import io
import json
import random
from pathlib import Path

import pytest

from tests.csv_records import parse_records
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    create_df,
    collect_dicts,
    sql,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs import curation, maintenance
from tillstream.jobs.curation import RunReport
from tillstream.operators.history import latest_history
from tillstream.plans.curation import queries
from tillstream.plans.statements import build_statement
from tillstream.shapes import KEYVALUE
from tillstream.sources.history import (
    append_history,
    read_history,
    read_latest_partitions,
    read_period,
)
from tillstream.sources.landing import append_landing, read_landing
from tillstream.sources.tables import append_rows, read_table
from tillstream.streaming.ingest import curate_stream


class LakeHarness:
    """Test harness with landing, history and quarantine tables under one directory."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.folders = [
            str(base_dir / name) for name in ("landing", "history", "quarantine")
        ]
        self.landing, self.history, self.quarantine = self.folders

    def land(self, *offsets: int, broken: bool = False) -> None:
        rows = [
            (
                KEYVALUE.topic,
                "{" if broken else json.dumps({"amount": n}),
                at(n),
                0,
                n,
                at(n),
            )
            for n in offsets
        ]
        append_landing(create_df(self.spark, schemas.LANDING, rows), self.landing)

    def curate(self, **options) -> RunReport:
        return curation.curate_increment(self.spark, *self.folders, **options)

    def amounts(self) -> list[float]:
        return [
            amount
            for (amount,) in collect_sorted_tuples(
                read_history(self.spark, self.history), "amount"
            )
        ]

    def rejects(self) -> int:
        return read_table(self.spark, self.quarantine, schemas.QUARANTINE).count()

    def fail_quarantine_writes(self, patch: pytest.MonkeyPatch) -> None:
        def failing_append(df, path):
            if path == self.quarantine:
                raise OSError("storage is away")
            append_rows(df, path)

        patch.setattr(curation, "append_rows", failing_append)


@pytest.fixture
def lake(spark, tmp_path):
    return LakeHarness(spark, tmp_path)


def test_curation_reports_outcome_and_deduplicates_messages(lake):
    assert lake.curate().outcome == "nothing_new"
    lake.land(1, broken=True)
    assert lake.curate().outcome == "nothing_parsed"
    assert not Path(lake.history).exists()
    for offsets in ([4], [3, 4], [2, 2]):
        lake.land(*offsets)
        assert str(lake.curate()) == "success: 1 appended, 0 rejected"
    assert lake.curate().outcome == "nothing_new"
    assert (lake.amounts(), lake.rejects()) == ([2, 3, 4], 1)


def test_curates_batch_above_broadcast_threshold(lake, monkeypatch):
    monkeypatch.setattr(curation, "_SMALL_BATCH_ROWS", 0)
    lake.land(1)
    lake.land(2, broken=True)
    assert [lake.curate(), lake.curate()] == [RunReport(1, 1), RunReport()]


def test_large_batch_deduplicates_against_old_runs_without_shuffling_history(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(curation, "_SMALL_BATCH_ROWS", 0)
    for month, offsets in enumerate([(1, 2), (3,), (1, 4)]):
        lake.land(*offsets)
        lake.curate(run_time=at(days=31 * month))
    assert lake.amounts() == [1, 2, 3, 4]

    lake.land(2, 5)
    with curation.pending_messages(
        read_landing(spark, lake.landing), *lake.folders[1:]
    ) as pending_df:
        assert collect_sorted_tuples(pending_df, "source_offset") == [(5,)]
        plan = pending_df._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_recent_history_reads_prune_earlier_partitions(spark, lake):
    for day in range(3):
        lake.land(day)
        lake.curate(run_time=at(days=day))
    # Corrupt the first day's partition so that reads fail unless it is pruned.
    next(Path(lake.history).glob("run_date=2025-03-01/*.parquet")).write_text(
        "not a table"
    )
    assert collect_sorted_tuples(
        read_latest_partitions(spark, lake.history, 2), "amount"
    ) == [(1,), (2,)]
    assert collect_sorted_tuples(
        read_period(spark, lake.history, at(days=1), at(days=2)), "amount"
    ) == [(1,)]


def test_curation_preserves_unpartitioned_history_rows(spark, lake):
    append_rows(
        create_df(spark, schemas.HISTORY, [("old", "u", "m", 7.0, at())]), lake.history
    )
    lake.land(1)
    lake.curate()
    assert lake.amounts() == [1, 7]


@pytest.mark.parametrize("small_batch_rows", [0, 100])
def test_curation_supports_csv_history(spark, lake, monkeypatch, small_batch_rows):
    monkeypatch.setattr(curation, "_SMALL_BATCH_ROWS", small_batch_rows)
    for offset in (1, 2):
        lake.land(offset)
        assert lake.curate(history_format="csv") == RunReport(1, 0)
    assert collect_sorted_tuples(
        read_history(spark, lake.history, "csv"), "amount"
    ) == [(1,), (2,)]


def test_rejected_rows_do_not_block_throttled_run(lake):
    lake.land(*range(10), broken=True)
    lake.land(10)
    assert [lake.curate(limit=10), lake.curate(limit=10)] == [
        RunReport(0, 10),
        RunReport(1, 0),
    ]


def test_retry_after_partial_write_is_idempotent(lake, monkeypatch):
    lake.land(1)
    lake.land(2, broken=True)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        lake.fail_quarantine_writes(patch)
        lake.curate()
    assert lake.curate() == RunReport(0, 1)
    assert (lake.amounts(), lake.rejects()) == ([1], 1)


def test_rows_without_offsets_raise_instead_of_being_deduplicated(spark, lake):
    append_rows(
        create_df(spark, schemas.LEGACY_LANDING, [("t", "{}", at())] * 2), lake.landing
    )
    with pytest.raises(Exception, match="no offset"):
        lake.curate()


def test_corrupt_file_fails_run(lake):
    lake.land(1)
    # Simulate a corrupt Parquet file.
    Path(lake.landing, "part-torn.parquet").write_text("not a table")
    with pytest.raises(Exception, match="part-torn"):
        lake.curate()


def test_stream_resumes_after_failed_batch(spark, lake, tmp_path, monkeypatch):
    def run_stream():
        return curate_stream(spark, *lake.folders, str(tmp_path / "checkpoint"))

    assert run_stream().outcome == "nothing_new"
    lake.land(1, 2)
    lake.land(3, broken=True)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="storage is away"
    ):
        lake.fail_quarantine_writes(patch)
        run_stream()
    lake.land(0, 2)
    assert run_stream() == RunReport(1, 1)
    assert run_stream().outcome == "nothing_new"
    assert (lake.amounts(), lake.rejects()) == ([0, 1, 2], 1)


def test_stream_output_matches_batch(spark, dataset):
    appended_df = queries.curate_stream(spark, str(dataset))
    expected_sql = f"SELECT * EXCLUDE (structured_at, event_time) FROM ({build_statement('curate_increment')})"
    assert_same_rows(
        collect_dicts(appended_df.drop("structured_at")), sql(dataset, expected_sql)
    )
    assert all(
        timestamp.microsecond == 0
        for (timestamp,) in collect_sorted_tuples(appended_df, "structured_at")
    )


def test_audit_failure_does_not_roll_back_append(spark, lake, tmp_path):
    lake.land(1)
    run = curation.curate_and_audit(
        spark,
        *lake.folders,
        str(tmp_path / "findings"),
        audit=lambda batch_df: batch_df.selectExpr("raise_error('no auditor today')"),
    )
    assert run.findings is None
    assert "audit skipped" in str(run) and "no auditor today" in run.audit_error
    assert lake.amounts() == [1]


def test_merge_is_idempotent_and_supports_later_appends(spark, lake):
    lake.land(1)
    lake.curate()
    append_history(read_history(spark, lake.history).checkpoint(), lake.history)
    lake.land(2)
    snapshots = []
    for hour in (1, 2):
        curation.recurate_merge(spark, lake.landing, lake.history, at(hours=hour))
        snapshots.append(collect_sorted_tuples(read_history(spark, lake.history)))
    assert snapshots[0] == snapshots[1]
    lake.land(3)
    assert lake.curate().appended == 1
    assert collect_sorted_tuples(spark.read.parquet(lake.history), "amount") == [
        (1,),
        (2,),
        (3,),
    ]


def test_incremental_and_full_legacy_loads_produce_same_csv_history(spark, tmp_path):
    rows = [
        (KEYVALUE.topic, payload, at())
        for payload in ("{}", "{", "{}", '{"user_id": "007"}', "{}")
    ]

    def curate_batches(name, batches):
        landing_path = str(tmp_path / name / "landing")
        history_path = str(tmp_path / name / "history")
        for batch in batches:
            append_rows(create_df(spark, schemas.LEGACY_LANDING, batch), landing_path)
            curation.curate_legacy_to_csv(spark, landing_path, history_path, at())
        return collect_sorted_tuples(read_history(spark, history_path, "csv"))

    full_load_rows = curate_batches("at_once", [rows])
    assert len(full_load_rows) == 4
    assert curate_batches("stepwise", [rows[:2], rows[2:], []]) == full_load_rows


def test_history_csv_export_round_trips(spark, dataset):
    expected_sql = """
        SELECT raw_ref_id, nullif(user_id, '') AS user_id, nullif(merchant_id, '') AS merchant_id,
               if(isnan(amount), NULL, amount) AS amount, structured_at
        FROM tx_history"""
    assert_same_rows(
        collect_dicts(queries.export_history_csv(spark, str(dataset))),
        sql(dataset, expected_sql),
    )


EDGE_CASE_STRINGS = [
    *(
        "007",
        "None",
        "NULL",
        "raw_ref_id",
        " ",
        " outer ",
        "\ttab",
        "#hash",
        "a,b",
        "é商\U0001f6d2",
    ),
    *(
        '"',
        '""',
        'a"b',
        '"quoted"',
        ' "q" ',
        '",',
        "\\",
        'a\\"b',
        "\\N",
        "a\x00b",
        "\x00",
    ),
    *("a\nb", "a\rb", "a\r\nb", "\n", "\r", "end\r", "\n\n", "\ufeffa", "x" * 70_000),
]


def test_csv_round_trips_edge_case_strings_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    rows = [(text, text, text, 1.0, at()) for text in EDGE_CASE_STRINGS]
    append_history(create_df(spark, schemas.CSV_HISTORY, rows), str(tmp_path), "csv")
    assert collect_sorted_tuples(read_history(spark, str(tmp_path), "csv")) == sorted(
        rows
    )

    written_rows = []
    for file in tmp_path.glob("*.csv"):
        header, *records = csv.reader(
            io.StringIO(file.read_bytes().decode(), newline="")
        )
        assert header == schemas.CSV_HISTORY.names
        written_rows += records
    assert sorted(written_rows) == sorted(
        [*[text] * 3, "1.0", "2025-03-01 00:00:00"] for text in EDGE_CASE_STRINGS
    )


def test_reads_single_csv_file_with_crlf_line_endings(spark, tmp_path):
    lines = [",".join(schemas.CSV_HISTORY.names), "a,007,m,1.5,2025-03-01 00:00:00", ""]
    (tmp_path / "history.csv").write_bytes("\r\n".join(lines).encode())
    history_df = read_history(spark, str(tmp_path / "history.csv"), "csv")
    assert collect_sorted_tuples(latest_history(history_df)) == [
        (1, "a", "007", "m", 1.5, at())
    ]


def test_csv_serializes_special_values(spark, tmp_path):
    rows = [
        ("a", "", None, NAN, at(0.9)),
        ("b", "u", "m", INF, at()),
        ("c", "u", "m", -INF, at()),
    ]
    append_history(
        create_df(spark, schemas.CSV_HISTORY, rows).coalesce(1), str(tmp_path), "csv"
    )
    assert next(tmp_path.glob("*.csv")).read_text().splitlines()[1:] == [
        "a,,,,2025-03-01 00:00:00",
        "b,u,m,inf,2025-03-01 00:00:00",
        "c,u,m,-inf,2025-03-01 00:00:00",
    ]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_empty_batch_writes_no_files_and_reads_back_empty(spark, tmp_path, fmt):
    path = tmp_path / "history"
    append_history(create_df(spark, schemas.HISTORY, []), str(path), fmt)
    assert not path.exists()
    assert latest_history(read_history(spark, str(path), fmt)).isEmpty()


def test_export_by_period_covers_every_row_once(spark, awkward, tmp_path):
    source_path = str(awkward / "tx_history.parquet")
    cutoff = at(hours=20)
    maintenance.export_history_csv(spark, source_path, str(tmp_path), before=cutoff)
    maintenance.export_history_csv(spark, source_path, str(tmp_path), since=cutoff)
    assert (
        read_history(spark, str(tmp_path), "csv").count()
        == read_history(spark, source_path).count()
    )


def test_csv_import_is_idempotent(spark, awkward, lake):
    lines_path = str(awkward / "history_lines.parquet")
    for _ in range(2):
        parsed_df = maintenance.import_history_csv(
            spark, lines_path, lake.history, lake.quarantine
        )
    assert collect_sorted_tuples(
        read_history(spark, lake.history), *schemas.CSV_HISTORY.names
    ) == collect_sorted_tuples(
        parsed_df.filter("status = 'ok'"), *schemas.CSV_HISTORY.names
    )
    assert collect_sorted_tuples(
        read_table(spark, lake.quarantine, schemas.HISTORY_LINES)
    ) == collect_sorted_tuples(
        parsed_df.filter("status = 'malformed'"), "line_no", "csv_line"
    )


def test_csv_import_loads_sources_with_overlapping_line_numbers(spark, lake, tmp_path):
    for amount in (1, 2, 2):
        source_path = str(tmp_path / f"lines{amount}")
        lines = [(1, f"id,u,m,{amount},2025-03-01 00:00:00"), (2, "torn")]
        create_df(spark, schemas.HISTORY_LINES, lines).write.parquet(
            source_path, mode="ignore"
        )
        maintenance.import_history_csv(
            spark, source_path, lake.history, lake.quarantine
        )
    assert (lake.amounts(), lake.rejects()) == ([1, 2], 2)


def test_corrupt_csv_recovery_matches_sequential_parser(
    spark, lake, tmp_path, as_if_large, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    # Synthetic input: valid, truncated and concatenated lines, plus fragments of multiline records.
    suffix = ",1.5,2025-03-01 00:00:00"
    fragments = [
        ",".join(schemas.CSV_HISTORY.names),
        f"a,007,é{suffix}",
        f'a,"u,""",m{suffix}',
        "",
        "a,u",
    ]
    fragments += [
        'a,u,"one',
        'say ""hi""',
        f'two"{suffix}',
        f'",u,m{suffix}',
        '"',
        'x","y',
        f"a,u,m{suffix}\r",
    ]
    fragments += [
        'a,"u',
        f'a,u,"one\n\ntwo"{suffix}',
        f'"\n",u,m{suffix}\n",u,m{suffix}\n",u,m{suffix}',
    ]
    file_contents = [
        ("\n".join(random.Random(seed).choices(fragments, k=600))) for seed in range(2)
    ]
    files = [tmp_path / f"history {seed}.csv" for seed in range(2)]
    for file, text in zip(files, file_contents):
        file.write_bytes(f"{text}\n".encode())

    for input_files in (files[:1], files, files):
        result_df = maintenance.salvage_history_files(
            spark, [*map(str, input_files)], *lake.folders[1:]
        )
    expected = [
        record for text in file_contents for record in parse_records(text.split("\n"))
    ]
    assert_same_rows(collect_sorted_tuples(result_df.drop("source")), expected)
    valid_rows = [record[3:] for record in expected if record[2] == "ok"]
    assert_same_rows(
        collect_sorted_tuples(
            read_history(spark, lake.history), *schemas.CSV_HISTORY.names
        ),
        valid_rows,
    )
    malformed_rows = [record[:2] for record in expected if record[2] == "malformed"]
    assert_same_rows(
        collect_sorted_tuples(
            spark.read.parquet(lake.quarantine), "line_no", "csv_line"
        ),
        malformed_rows,
    )
