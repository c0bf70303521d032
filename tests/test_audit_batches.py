"""Tests for external audit batches and their LLM summaries. Model responses are stubbed."""

import io
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    get_expected_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs import prose_audit
from tillstream.jobs.curation import RunReport
from tillstream.plans.audit import queries
from tillstream.shapes import KEYVALUE
from tillstream.sources.history import append_history, read_history
from tillstream.sources.landing import append_landing
from tillstream.streaming import audit_runs


def check_batches(spark, data_dir):
    records_by_user = defaultdict(list)
    payments = get_expected_rows(data_dir, "transactions")
    for row in sorted(
        payments, key=lambda row: (row["structured_at"], row["raw_ref_id"])
    ):
        record = {name: row[name] for name in schemas.CSV_HISTORY.names}
        record["structured_at"] = f"{row['structured_at']:%Y-%m-%d %H:%M:%S}"
        if not math.isfinite(row["amount"] or 0):
            record["amount"] = None
        records_by_user["Unknown" if row["user_id"] is None else row["user_id"]].append(
            record
        )
    expected_batches = {
        (user, start // 10): rows[start : start + 10]
        for user, rows in records_by_user.items()
        for start in range(0, len(rows), 10)
    }

    for user, batch_number, count, ids, batch_json in collect_sorted_tuples(
        queries.pack_audit_batches(spark, str(data_dir))
    ):
        batch = expected_batches.pop((user, batch_number))
        assert json.loads(batch_json, parse_constant=pytest.fail) == batch
        assert (count, ids) == (len(batch), [row["raw_ref_id"] for row in batch])
    assert not expected_batches


def test_each_payment_is_batched_once_in_order(spark, dataset):
    check_batches(spark, dataset)


@pytest.mark.usefixtures("as_if_large")
def test_batching_handles_skewed_user(spark, awkward):
    check_batches(spark, awkward)


def test_prose_audit_replays_recorded_calls_and_matches_summary_totals(spark, sample):
    audits = collect_dicts(queries.prose_audit(spark, str(sample)))
    recorded_outcomes = {
        row.pop("batch_ref"): (*row.values(),)
        for row in get_expected_rows(sample, "recorded_reviews")
    }
    for row in audits:
        expected = recorded_outcomes.get(
            row["batch_ref"], (None, "no call was recorded")
        )
        assert (row["summary"], row["error_text"]) == expected
    assert sum(row["status"] == "done" for row in audits) > len(audits) / 2
    user_summaries = get_expected_rows(sample, "audit_summary")
    for column in ("tx_count", "anomaly_count", "high_velocity_count"):
        assert sum(row[column] for row in audits) == sum(
            row[column] for row in user_summaries
        )


def test_records_failed_calls_and_retries_only_pending_batches(spark, tmp_path):
    history_path = str(tmp_path / "history")
    audits_path = str(tmp_path / "audits")

    def append_payments(hour, *users):
        rows = [
            (f"{user}{hour}", user, "m", 1.0, at(hours=hour), None, at())
            for user in users
        ]
        append_history(create_df(spark, schemas.HISTORY, rows), history_path)

    def run_audit(model):
        prose_audit.prose_audit(spark, history_path, audits_path, model)
        audits_df = prose_audit.audit_table(spark, audits_path).read()
        return collect_sorted_tuples(
            audits_df, "user_id", "status", "summary", "error_text"
        )

    call_count = spark.sparkContext.accumulator(0)

    def flaky_model(prompt):
        call_count.add(1)
        if '"bob"' in prompt:
            raise TimeoutError("no answer")
        return " first "

    append_payments(0, "ann", "bob", "cy")
    assert run_audit(flaky_model) == [
        ("ann", "done", "first", None),
        ("bob", "skipped", None, "TimeoutError: no answer"),
        ("cy", "done", "first", None),
    ]
    assert call_count.value == 3
    append_payments(1, "cy")
    assert [row[2] for row in run_audit(lambda prompt: "second")] == [
        "first",
        "second",
        "second",
    ]


def create_briefs_df(spark, *batch_refs):
    schema = schemas.layout(prose_audit.BRIEF_SCHEMA, prompt=schemas.TEXT)
    return create_df(
        spark, schema, [("u", 0, 1, 0, 0, ref, "digest", "?") for ref in batch_refs]
    )


def test_remaining_batches_are_processed_after_model_recovers(spark):
    calls = []

    def recovering_model(prompt):
        calls.append(prompt)
        if len(calls) <= 30:
            raise ConnectionError("refused")
        return "fine"

    result_df = prose_audit.ask_model(
        create_briefs_df(spark, *"r" * 100), recovering_model, 1, longest_pause=0.01
    )
    assert collect_sorted_tuples(result_df.groupBy("status").count()) == [
        ("done", 70),
        ("skipped", 30),
    ]


def test_recorded_calls_use_first_non_blank_response_or_last_error(spark):
    calls = [
        ("a", None, "busy"),
        ("a", " ", None),
        ("a", " one\n", "late"),
        ("a", "two", None),
    ]
    calls += [("b", None, "busy"), ("b", None, "down"), ("c", "", None)]
    calls_df = create_df(
        spark, schemas.AUDIT_CALLS, [(n, *call) for n, call in enumerate(calls)] * 2
    )
    result_df = prose_audit.ask_model(
        create_briefs_df(spark, *"abcd"), prose_audit.RecordedCalls(calls_df)
    )
    assert collect_sorted_tuples(
        result_df, "batch_ref", "status", "summary", "error_text"
    ) == [
        ("a", "done", "one", None),
        ("b", "skipped", None, "down"),
        ("c", "skipped", None, "there was no reply"),
        ("d", "skipped", None, "no call was recorded"),
    ]
    no_model_df = prose_audit.ask_model(create_briefs_df(spark, "a"), None)
    assert collect_sorted_tuples(no_model_df, "status", "error_text") == [
        ("skipped", "no model is configured")
    ]


def test_hourly_runs_review_their_rows_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    paths = [
        str(tmp_path / name)
        for name in "landing history quarantine reports state".split()
    ]
    call_count = spark.sparkContext.accumulator(0)

    def model(prompt):
        call_count.add(1)
        return 1 / 0 if '"bob"' in prompt else "fine"

    def append_messages(hour, payload, *offsets):
        rows = [
            (KEYVALUE.topic, payload, at(hours=hour), 0, offset, at(offset))
            for offset in offsets
        ]
        append_landing(create_df(spark, schemas.LANDING, rows), paths[0])

    append_messages(0, '{"user_id": "ann"}', *range(11))
    append_messages(1, '{"user_id": "bob"}', 20)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="division"):
        patch.setattr(audit_runs, "ask_model", lambda *_: 1 / 0)
        audit_runs.scheduled_audit_runs(spark, *paths, model)
    assert read_history(spark, paths[1]).count() == 12

    append_messages(1.5, '{"user_id": "ann"}', 21)
    append_messages(2, "{", 22)
    append_messages(3, '{"user_id": "ann"}', 0)
    assert audit_runs.scheduled_audit_runs(spark, *paths, model) == RunReport(1, 1)
    assert (call_count.value, read_history(spark, paths[1]).count()) == (4, 13)
    assert collect_sorted_tuples(audit_runs.get_runs_table(spark, paths[3]).read()) == [
        (at(hours=0), "success", 11, 0, 0, 9, 2, 0),
        (at(hours=1), "success", 2, 0, 0, 0, 1, 1),
        (at(hours=2), "nothing_parsed", 0, 1, 0, 0, 0, 0),
        (at(hours=3), "nothing_new", 0, 0, 0, 0, 0, 0),
    ]


def with_read_counter(df, column, accumulator):
    """Add a pass-through filter that increments the accumulator each time a row is read."""
    count_read = F.udf(lambda _: accumulator.add(1) or True, "boolean", useArrow=False)
    return df.filter(count_read(column))


def test_lookups_share_single_scan_of_recorded_calls(spark, tmp_path):
    calls = [(1, "a", "one", None), (2, None, "two", None)]
    read_count = spark.sparkContext.accumulator(0)
    create_df(spark, schemas.AUDIT_CALLS, calls * 2).write.parquet(
        str(tmp_path / "calls")
    )
    calls_df = with_read_counter(
        spark.read.parquet(str(tmp_path / "calls")), "call_id", read_count
    )
    model = prose_audit.RecordedCalls(calls_df)

    def get_summaries(*batch_refs):
        return collect_sorted_tuples(
            prose_audit.ask_model(create_briefs_df(spark, *batch_refs), model),
            "summary",
        )

    with model.read_once():
        assert (get_summaries("a"), get_summaries("b", None)) == (
            [("one",)],
            [(None,), (None,)],
        )
    assert read_count.value == 4
    assert get_summaries("a") == [("one",)] and read_count.value > 4


def test_new_hour_scans_input_at_most_three_times_without_reading_journal(
    spark, tmp_path, monkeypatch
):
    paths = [
        str(tmp_path / name)
        for name in "landing history quarantine reports state".split()
    ]
    rows = [
        (KEYVALUE.topic, '{"user_id": "ann"}', at(), 0, offset, at(offset))
        for offset in range(5)
    ]
    append_landing(create_df(spark, schemas.LANDING, rows), paths[0])
    append_history(
        create_df(spark, schemas.HISTORY, [("old", "ann", "m", 1.0, at())]), paths[1]
    )
    read_count = spark.sparkContext.accumulator(0)
    landing_df = with_read_counter(
        audit_runs.stream_landing(spark, paths[0]), "source_offset", read_count
    )
    store_batch = audit_runs.store_batch

    def corrupt_journal_and_store(*args):
        # Corrupt the journal so the run fails if it reads back what it just wrote.
        for file in (tmp_path / "state" / "journal").rglob("*.parquet"):
            file.write_text("not a table")
        return store_batch(*args)

    monkeypatch.setattr(audit_runs, "stream_landing", lambda *_: landing_df)
    monkeypatch.setattr(audit_runs, "store_batch", corrupt_journal_and_store)
    assert audit_runs.scheduled_audit_runs(spark, *paths) == RunReport(5, 0)
    assert collect_sorted_tuples(
        audit_runs.get_reviews_table(spark, paths[3]).read(), "tx_count"
    ) == [(5,)]
    assert read_count.value <= 3 * len(rows)


def test_edge_case_messages_are_reviewed_consistently_in_new_and_resumed_hours(
    spark, tmp_path
):
    paths = [
        str(tmp_path / name)
        for name in "landing history quarantine reports state".split()
    ]

    def ingest_and_audit(response, *messages):
        rows = [
            (KEYVALUE.topic, payload, timestamp, 0, offset, None)
            for offset, payload, timestamp in messages
        ]
        append_landing(create_df(spark, schemas.LANDING, rows * 2), paths[0])
        return audit_runs.scheduled_audit_runs(spark, *paths, lambda prompt: response)

    negative_zero_message = (0, '{"user_id": "ann", "amount": "-0.0"}', at())
    assert ingest_and_audit(
        "first", negative_zero_message, (1, None, at()), (2, '{"user_id": "cy"}', None)
    ) == RunReport(1, 2)
    assert ingest_and_audit(
        "second", negative_zero_message, (3, '{"user_id": null}', at(minutes=5))
    ) == RunReport(1, 0)
    reviews_df = audit_runs.get_reviews_table(spark, paths[3]).read()
    actual = collect_sorted_tuples(reviews_df, "user_id", "tx_count", "summary")
    assert actual == [("None", 1, "second"), ("ann", 1, "first")]
    assert collect_sorted_tuples(audit_runs.get_runs_table(spark, paths[3]).read()) == [
        (None, "nothing_new", 0, 0, 0, 0, 0, 0),
        (at(), "success", 2, 1, 0, 0, 2, 0),
    ]


def test_configured_model_uses_chat_completions_api(spark, settings, monkeypatch):
    url = "http://model.invalid/v1/chat/completions"
    requests = []

    def fake_urlopen(request, timeout):
        requests.append((request.full_url, json.loads(request.data)))
        return io.BytesIO(b'{"choices": [{"message": {"content": "All quiet."}}]}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    settings(
        {prose_audit.MODEL_URL_SETTING: url, prose_audit.MODEL_NAME_SETTING: "small"}
    )
    assert prose_audit.get_configured_model(spark)("Anything?") == "All quiet."
    messages = [{"role": "user", "content": "Anything?"}]
    assert requests == [
        (url, {"model": "small", "temperature": 0.1, "messages": messages})
    ]
