"""Streams end with the same table however they are cut into batches, stopped and replayed."""

import random
import statistics
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    INF,
    NAN,
    create_arrow_table,
    assert_same_rows,
    at,
    get_expected_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs.curation import curate_increment, recurate_merge
from tillstream.operators.rings import watchlist
from tillstream.plans.inputs import links
from tillstream.plans.live import queries as live
from tillstream.primitives.ordered import TASK_ROWS_SETTING
from tillstream.sources.dataset import TABLES, load
from tillstream.sources.files import BATCH_BYTES_SETTING, stream_files
from tillstream.sources.history import stream_history
from tillstream.sources.landing import append_landing
from tillstream.sources.sinks import upsert_stream
from tillstream.sources.storage import list_versions
from tillstream.sources.tables import KeyedTable, read_table
from tillstream.sources.topics import subscribe
from tillstream.streaming import accounts, anomalies, feed, orders, velocity

# Each job's input tables, and the way to its output.
JOBS = {
    velocity.stream_velocity_alerts: (["tx_history"], velocity.velocity_alerts_table),
    velocity.stream_spend_bursts: (["tx_history"], velocity.read_spend_bursts),
    anomalies.stream_amount_anomalies: (["tx_history"], anomalies.anomaly_alerts_table),
    feed.stream_feed_quality: (["topic_messages"], feed.feed_quality_table),
    feed.stream_drop_retries: (["topic_messages"], feed.read_kept_messages),
    feed.stream_user_totals: (["topic_messages"], feed.user_totals_table),
    accounts.stream_session_store: (["session_writes"], accounts.session_store_table),
    accounts.stream_shared_ip_alerts: (
        ["account_accesses"],
        accounts.shared_ip_alerts_table,
    ),
    orders.stream_order_payments: (
        ["order_documents", "tx_history"],
        orders.order_payments_table,
    ),
}
STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"


class StreamHarness:
    """Runs a streaming job again and again while files arrive in its input folders."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")

    def deliver(self, table: str, rows) -> None:
        inbox = self.folder / table
        inbox.mkdir(exist_ok=True)
        name = f"part-{len(list(inbox.iterdir()))}.parquet"
        # A running stream must not see the file before it is complete.
        pq.write_table(create_arrow_table(TABLES[table], rows), inbox / f"_{name}")
        (inbox / f"_{name}").rename(inbox / name)

    def run(self, job, tables, *others, **options):
        streams = [
            stream_files(self.spark, str(self.folder / t), TABLES[t]) for t in tables
        ]
        streams = [
            subscribe(rows) if "topic" in rows.columns else rows for rows in streams
        ]
        query = job(
            *streams, *others, self.output, str(self.folder / "checkpoint"), **options
        )
        query.awaitTermination()
        return query

    def result(self, job):
        found = JOBS[job][1](self.spark, self.output)
        return found.read() if isinstance(found, KeyedTable) else found


@pytest.fixture
def rehearsal(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def split_into_thirds(data_dir: Path, table: str) -> list[list[dict]]:
    rows = pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    random.Random(3).shuffle(rows)
    return [
        rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3] for part in range(3)
    ]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_late_rows_restarts_and_replays_change_nothing(
    rehearsal, awkward, monkeypatch, job
):
    tables = JOBS[job][0]
    upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes, step):
        upsert(table, changes, step)
        raise OSError("stopped before the batch was recorded")

    for part in range(3):
        for table in tables:
            rehearsal.deliver(table, split_into_thirds(awkward, table)[part])
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped before"
            ):
                patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                rehearsal.run(job, tables)
        else:
            rehearsal.run(job, tables)
    found = rehearsal.result(job).drop("msg_value")
    assert_same_rows(collect_dicts(found), get_expected_rows(awkward, job.__name__))


def test_risk_alerts_survive_restarts(spark, rehearsal, awkward, settings):
    settings({BATCH_BYTES_SETTING: 1})
    watched = watchlist(
        links(spark, str(awkward)), load(spark, str(awkward), "account_holders")
    )
    for part, rows in enumerate(split_into_thirds(awkward, "topic_messages")):
        rehearsal.deliver("topic_messages", rows)
        if part:
            query = rehearsal.run(
                feed.stream_risky_transactions, ["topic_messages"], watched
            )
    assert query.lastProgress.batchId == 2
    alerts = read_table(spark, rehearsal.output, feed.RISK_ALERTS_SCHEMA)
    assert_same_rows(
        collect_dicts(alerts), get_expected_rows(awkward, "stream_risky_transactions")
    )


def payments(user: str, *times, run=None):
    return [
        (f"{user}{number}{time}", user, "m", 1.0, run or time, None, time)
        for number, time in enumerate(times)
    ]


def test_velocity_forgets_windows_beyond_the_allowed_lateness(rehearsal):
    job, kept = velocity.stream_velocity_alerts, []
    for rows in (
        payments("early", at(), at(), at()),
        payments("next", at(days=3)),
        payments("next", at(days=3, seconds=1)),
        payments("too late", at(), at(), at()),
    ):
        rehearsal.deliver("tx_history", rows)
        query = rehearsal.run(job, ["tx_history"], lateness="1 day")
        kept.append(
            sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        )
    assert (
        collect_sorted_tuples(rehearsal.result(job), "user_id", "tx_count")
        == [("early", 3)] * 4
    )
    windows, recent_payments = 4, 2
    assert kept[-1] == windows + recent_payments


def test_users_share_the_rows_of_window_state_but_are_counted_apart(rehearsal):
    job = velocity.stream_velocity_alerts
    users = [f"u{n}-" for n in range(1000)]
    first = [row for user in users for row in payments(user, at())]
    for rows in (first, first + payments(users[7], at(minutes=1), at(minutes=30))):
        rehearsal.deliver("tx_history", rows)
        query = rehearsal.run(job, ["tx_history"])
    found = collect_sorted_tuples(
        rehearsal.result(job), "user_id", "window_start", "tx_count", "total_amount"
    )
    assert found == [(users[7], at(minutes=start), 3, 3.0) for start in (-15, 0)]
    kept = {
        state.operatorName: state.numRowsTotal
        for state in query.lastProgress.stateOperators
    }
    assert kept["stateStoreSave"] < len(users) / 5


@pytest.mark.parametrize(
    "job",
    [
        velocity.stream_velocity_alerts,
        velocity.stream_spend_bursts,
        accounts.stream_shared_ip_alerts,
    ],
    ids=lambda job: job.__name__,
)
def test_streams_that_remember_every_event_keep_their_state_off_the_heap(
    spark, rehearsal, job
):
    rehearsal.deliver("tx_history", payments("u", at()))
    rehearsal.deliver("account_accesses", [(1, "u", "ip", None, at())])
    states = rehearsal.run(job, JOBS[job][0]).lastProgress.stateOperators
    assert states and all(
        "rocksdbSstFileSize" in state.customMetrics for state in states
    )
    assert spark.conf.get(STATE_STORE_PROVIDER_SETTING, None) is None


def test_a_state_store_that_the_session_names_is_used(rehearsal, settings):
    on_heap = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    settings({STATE_STORE_PROVIDER_SETTING: on_heap})
    rehearsal.deliver("tx_history", payments("u", at()))
    query = rehearsal.run(velocity.stream_spend_bursts, ["tx_history"])
    assert (
        "loadedMapCacheHitCount" in query.lastProgress.stateOperators[0].customMetrics
    )


def test_a_lateness_does_not_drop_times_before_1970(rehearsal):
    job = velocity.stream_velocity_alerts
    zero = at(-at().timestamp())
    rehearsal.deliver("tx_history", payments("u", zero, zero, zero))
    rehearsal.run(job, ["tx_history"], lateness="1 day")
    assert collect_sorted_tuples(rehearsal.result(job), "window_start", "tx_count")[
        -1
    ] == (zero, 3)


def test_address_alerts_forget_windows_beyond_the_allowed_lateness(rehearsal):
    job = accounts.stream_shared_ip_alerts
    for day, customers in ((0, "abc"), (3, "a")):
        rows = [
            (day * 9 + n, name, "ip", None, at(days=day))
            for n, name in enumerate(customers)
        ]
        rehearsal.deliver("account_accesses", rows)
        query = rehearsal.run(job, ["account_accesses"], lateness="1 day")
    assert collect_sorted_tuples(rehearsal.result(job)) == [("ip", at(), 3, 3)]
    windows, marks = 1, 2
    assert (
        sum(state.numRowsTotal for state in query.lastProgress.stateOperators)
        == windows + marks
    )


def test_folding_address_alerts_leaves_other_days_alone(spark, tmp_path):
    table = replace(accounts.shared_ip_alerts_table(spark, str(tmp_path)), fold_every=1)
    for day, count in ((0, 3), (1, 3), (1, 4)):
        table.upsert(
            create_df(spark, table.schema, [("ip", at(days=day), count, count)])
        )
    assert collect_sorted_tuples(table.read()) == [
        ("ip", at(), 3, 3),
        ("ip", at(days=1), 4, 4),
    ]
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 3
    )


def test_a_late_payment_unites_two_bursts(rehearsal):
    job = velocity.stream_spend_bursts
    rehearsal.deliver(
        "tx_history", payments("u", *(at(minutes=m) for m in (0, 1, 2, 22, 23, 24)))
    )
    rehearsal.run(job, ["tx_history"])
    assert collect_sorted_tuples(rehearsal.result(job), "tx_count") == [(3,), (3,)]
    rehearsal.deliver("tx_history", payments("u", at(minutes=12)))
    rehearsal.run(job, ["tx_history"])
    assert collect_sorted_tuples(rehearsal.result(job)) == [
        ("u", at(), at(minutes=24), 7, 7.0)
    ]


def test_a_payment_from_the_far_future_does_not_silence_alerts(rehearsal):
    job = velocity.stream_velocity_alerts
    for rows in (
        payments("wrong clock", at(days=30), run=at()),
        payments("other", at(minutes=1)),
        payments("u", *[at(minutes=2)] * 3),
    ):
        rehearsal.deliver("tx_history", rows)
        rehearsal.run(job, ["tx_history"], lateness="7 days")
    assert (
        collect_sorted_tuples(rehearsal.result(job), "user_id", "tx_count")
        == [("u", 3)] * 4
    )


@pytest.mark.parametrize(
    "every", [None, "200 milliseconds"], ids=["restarted", "running"]
)
@pytest.mark.parametrize(
    "job",
    [job for job in JOBS if "tx_history" in JOBS[job][0]],
    ids=lambda job: job.__name__,
)
def test_a_history_stream_carries_on_across_a_merge(
    spark, rehearsal, tmp_path, job, every
):
    landing, history, quarantine, checkpoint = (str(tmp_path / name) for name in "lhqc")
    order = {"insert_id": 1, "customer_id": "u", "txn": {"amount": 900.0}}
    created = {"metadata": {"created_at": "2025-03-01T00:00:00"}}
    rehearsal.deliver("order_documents", [order | created])
    documents = stream_files(
        spark, str(tmp_path / "order_documents"), schemas.ORDER_DOCUMENTS
    )

    def curate(hour, *amounts):
        rows = [
            ("t", f'{{"user_id": "u", "amount": {n}}}', at(), 0, n, at())
            for n in amounts
        ]
        append_landing(create_df(spark, schemas.LANDING, rows), landing)
        curate_increment(spark, landing, history, quarantine, at(hours=hour))

    def start():
        sources = [documents, stream_history(spark, history)][-len(JOBS[job][0]) :]
        return job(*sources, rehearsal.output, checkpoint, every=every)

    curate(1, 1, 2, 3, 4, 5)
    query = start()
    try:
        query.processAllAvailable()
        recurate_merge(spark, landing, history, at(hours=2))
        curate(3, 900)
        query = query if every else start()
        query.processAllAvailable()
    finally:
        query.stop()
    found = collect_dicts(rehearsal.result(job))
    if job is orders.stream_order_payments:
        assert [row["raw_ref_id"] is not None for row in found] == [True]
    elif job is anomalies.stream_amount_anomalies:
        assert [(row["amount"], row["baseline_count"]) for row in found] == [(900, 5)]
    else:
        assert {(row["tx_count"], row["total_amount"]) for row in found} == {(6, 915)}


def test_a_batch_of_bursts_leaves_other_days_alone_and_a_burst_may_pass_midnight(
    rehearsal,
):
    job = velocity.stream_spend_bursts
    rehearsal.deliver("tx_history", payments("u", at(), at(days=5, minutes=-1)))
    rehearsal.run(job, ["tx_history"])
    # Damaged on purpose for a while: the batch fails unless it leaves the first day alone.
    file = min(Path(rehearsal.output).rglob("*.parquet"))
    content = file.read_bytes()
    file.write_text("not a table")
    rehearsal.deliver(
        "tx_history", payments("u", at(days=-9), at(days=5), at(days=5, minutes=1))
    )
    rehearsal.run(job, ["tx_history"])
    file.write_bytes(content)
    assert collect_sorted_tuples(rehearsal.result(job), "burst_start", "tx_count") == [
        (at(days=5, minutes=-1), 3)
    ]


def get_shuffle_write_metrics(spark, query) -> tuple[int, int]:
    """The rows and the bytes that a finished stream wrote to shuffles."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    numbers = {number for job in jobs for number in job.stageIds}
    stages = [
        context.statusStore().lastStageAttempt(n)
        for n in numbers
        if tracker.getStageInfo(n)
    ]
    return sum(s.shuffleWriteRecords() for s in stages), sum(
        s.shuffleWriteBytes() for s in stages
    )


def test_anomalies_shuffle_a_payment_twice_and_keep_a_small_batch_in_few_files(
    spark, rehearsal
):
    rows = [
        (f"id{n}", f"u{n % 20}", "m", n % 7, at(hours=n // 20)) for n in range(4000)
    ]
    job = anomalies.stream_amount_anomalies
    first = 2000
    rehearsal.deliver("tx_history", rows[:first])
    moved, _ = get_shuffle_write_metrics(spark, rehearsal.run(job, ["tx_history"]))
    assert first <= moved < 2.5 * first
    rehearsal.deliver("tx_history", rows[first:])
    rehearsal.run(job, ["tx_history"])
    files = list((rehearsal.folder / "checkpoint" / "payments").rglob("*.parquet"))
    assert len(files) == len({file.parent for file in files})


@pytest.mark.parametrize(("task_rows", "tasks"), [(10, 1), (1000, 2)])
def test_only_users_with_many_payments_are_summed_up_first(
    spark, settings, task_rows, tasks
):
    settings({TASK_ROWS_SETTING: task_rows, "spark.sql.shuffle.partitions": tasks})
    users = create_df(spark, "user_id string", [("hot",)] * 11 + [("quiet",)] * 10)
    assert (
        collect_sorted_tuples(users.filter(anomalies._is_skewed_user(users)))
        == [("hot",)] * 11
    )


@pytest.mark.parametrize(
    "task_rows", [0, 4, 1000], ids=["crowded", "at first", "never"]
)
def test_odd_payments_are_judged_alike_whether_or_not_crowded(
    rehearsal, settings, task_rows
):
    settings({TASK_ROWS_SETTING: task_rows, "spark.sql.shuffle.partitions": 1})
    job = anomalies.stream_amount_anomalies
    usual = [
        (f"{user}{n}", user, "m", n, at())
        for user in ("u", None, "None")
        for n in range(5)
    ]
    odd = [(f"odd {amount}", "u", "m", amount, at()) for amount in (None, NAN, INF)]
    second_run = [(None, "u", 90), ("plain", "u", 2), ("nobody", None, 90)]
    second_run = [(key, user, "m", amount, at(1)) for key, user, amount in second_run]
    for rows in (
        [*usual, *usual, *odd, ("untimed", "u", "m", 5, None), *second_run],
        [],
        [("u0", "u", "m", 900, at(1)), ("low", "u", "m", -70, at(1))],
        [("last", "u", "m", 999, at(2))],
    ):
        rehearsal.deliver("tx_history", rows)
        rehearsal.run(job, ["tx_history"])

    def alert(key, amount, baseline):
        mean = statistics.fmean(baseline)
        return (
            key,
            "u",
            amount,
            len(baseline),
            mean,
            (amount - mean) / statistics.stdev(baseline),
        )

    wanted = [alert(None, 90.0, range(6)), alert("low", -70.0, range(6))]
    wanted.append(alert("last", 999.0, [*range(6), 90, 2, -70]))
    assert_same_rows(collect_sorted_tuples(rehearsal.result(job)), wanted)


def test_velocity_shuffles_few_bytes_for_a_payment(spark, rehearsal):
    rows = [
        (f"id{n}", f"u{n % 500}", "m", n % 7, at(n), None, at(n * 61.7))
        for n in range(5000)
    ]
    rehearsal.deliver("tx_history", rows)
    _, size = get_shuffle_write_metrics(
        spark, rehearsal.run(velocity.stream_velocity_alerts, ["tx_history"])
    )
    assert 0 < size / len(rows) < 120


@pytest.mark.parametrize(
    ("span", "slide", "minutes", "starts"),
    [
        ("25 minutes", "10 minutes", 25, (-20, -10, 0)),
        ("1 day", "12 hours", 1440, (-720, 0)),
    ],
)
def test_odd_payments_count_once_in_windows_of_any_span(
    rehearsal, span, slide, minutes, starts
):
    job = velocity.stream_velocity_alerts
    tick = at(microseconds=1)
    odd = [
        ("a", 2.0, at()),
        ("a", 2.0, tick),
        ("a", NAN, at()),
        (None, None, at()),
        ("b", 9, None),
    ]
    rows = [
        (key, user, "m", n, at(), None, time)
        for key, n, time in odd
        for user in ("u", None)
    ]
    for batch in (rows * 2, [], rows):
        rehearsal.deliver("tx_history", batch)
        rehearsal.run(job, ["tx_history"], span=span, slide=slide)
    wanted = [
        ("u", at(minutes=start), at(minutes=start + minutes), 4, 4.0)
        for start in starts
    ]
    assert collect_sorted_tuples(rehearsal.result(job)) == wanted


def test_a_large_history_is_fed_in_periods(spark, awkward, settings):
    settings({BATCH_BYTES_SETTING: (awkward / "tx_history.parquet").stat().st_size})
    found = live.stream_amount_anomalies(spark, str(awkward))
    assert_same_rows(
        collect_dicts(found), get_expected_rows(awkward, "stream_amount_anomalies")
    )


def test_a_stateful_stream_folds_its_table_and_refuses_a_new_checkpoint(
    spark, rehearsal, settings
):
    settings({BATCH_BYTES_SETTING: 1})
    for user in "abaca":
        rehearsal.deliver("tx_history", payments(user, at()))
    history = stream_files(spark, str(rehearsal.folder / "tx_history"), schemas.HISTORY)
    counts = history.groupBy("user_id").count()
    table = KeyedTable(
        spark, rehearsal.output, counts.schema, ["user_id"], fold_every=2
    )

    upsert_stream(
        counts, table, str(rehearsal.folder / "checkpoint")
    ).awaitTermination()
    assert collect_sorted_tuples(table.read()) == [("a", 3), ("b", 1), ("c", 1)]
    assert [version.full for version in list_versions(spark, table.path)] == [
        True,
        False,
    ] * 2 + [True]
    with pytest.raises(ValueError, match="another checkpoint"):
        upsert_stream(counts, table, str(rehearsal.folder / "other"))


def test_a_job_can_keep_running(spark, rehearsal, tmp_path):
    writes = stream_files(
        spark, str(tmp_path / "session_writes"), schemas.SESSION_WRITES
    )
    job = accounts.stream_session_store
    query = job(
        writes, rehearsal.output, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    try:
        for number, (value, stored) in enumerate([("first", [("first",)]), (None, [])]):
            rehearsal.deliver("session_writes", [("key", value, at(), number)])
            query.processAllAvailable()
            assert (
                collect_sorted_tuples(rehearsal.result(job), "session_value") == stored
            )
    finally:
        query.stop()
