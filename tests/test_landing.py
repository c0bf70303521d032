"""Tests for landing zone ingestion, recovery and compaction."""

import hashlib
import os
import time
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import at, get_expected_rows, create_df, collect_sorted_tuples
from tillstream import schemas
from tillstream.jobs import maintenance
from tillstream.jobs.curation import curate_increment
from tillstream.jobs.maintenance import (
    archive_landing,
    backfill_landing,
    compact_landing,
)
from tillstream.operators.feed_health import payload_schema_drift
from tillstream.operators.landing import (
    OFFSET_KEY_COLUMNS,
    fingerprint_rows,
    deduplicate_messages,
    union_landings,
)
from tillstream.plans.landing import queries
from tillstream.shapes import GRAPH, KEYVALUE
from tillstream.sources.history import read_history
from tillstream.sources.landing import append_landing, read_landing, read_legacy_landing
from tillstream.streaming.ingest import curate_stream, land_topics_stream


@dataclass
class LandingHarness:
    """Test harness that streams a file-based topic source into a landing zone."""

    spark: SparkSession
    source: str
    landing: str
    checkpoint: str

    def send(self, *offsets: int) -> None:
        rows = [
            (KEYVALUE.topic, 0, offset, None, b"{}", at(offset), 0)
            for offset in offsets
        ]
        create_df(self.spark, schemas.MESSAGES, rows).write.parquet(
            self.source, mode="append"
        )

    def land(self) -> list[int]:
        query = land_topics_stream(
            self.spark, self.source, self.landing, self.checkpoint
        )
        query.awaitTermination()
        return self.landed()

    def landed(self) -> list[int]:
        return [
            row[0]
            for row in collect_sorted_tuples(
                read_landing(self.spark, self.landing), "source_offset"
            )
        ]


@pytest.fixture
def broker(spark, tmp_path):
    return LandingHarness(
        spark, *(str(tmp_path / name) for name in ("topics", "landing", "checkpoint"))
    )


def test_every_subscribed_message_is_decoded_and_landed(spark, dataset):
    landed_df = queries.land_topics_stream(spark, str(dataset))
    columns = ("topic", "msg_partition", "msg_offset", "raw_payload", "msg_time")
    expected = sorted(
        tuple(row[name] for name in columns)
        for row in get_expected_rows(dataset, "feed")
    )
    assert (
        collect_sorted_tuples(
            landed_df, *OFFSET_KEY_COLUMNS, "raw_payload", "event_time"
        )
        == expected
    )
    ((landed_at,),) = collect_sorted_tuples(landed_df.select("landed_at").distinct())
    assert landed_at is not None


def test_landing_resumes_and_tolerates_offset_gaps(broker):
    broker.send(1, 2)
    assert broker.land() == [1, 2]
    broker.send(9)
    assert broker.land() == broker.land() == [1, 2, 9]


def test_files_of_any_age_are_landed_and_curated(spark, broker, tmp_path):
    copied_landing_path = tmp_path / "copied"
    curation_paths = [
        str(tmp_path / name) for name in ("history", "quarantine", "progress")
    ]
    for offset, age_seconds in enumerate([0, 30 * 86_400]):
        existing_files = set(tmp_path.rglob("*.parquet"))
        broker.send(offset)
        row = (KEYVALUE.topic, "{}", at(), 0, offset, at())
        append_landing(
            create_df(spark, schemas.LANDING, [row]), str(copied_landing_path)
        )
        for file in set(tmp_path.rglob("*.parquet")) - existing_files:
            os.utime(file, (time.time() - age_seconds,) * 2)
        assert broker.land()[-1] == offset
        assert (
            curate_stream(spark, str(copied_landing_path), *curation_paths).appended
            == 1
        )


def test_missing_checkpoint_raises_to_prevent_data_loss(broker):
    broker.send(1)
    broker.land()
    broker.checkpoint += "-new"
    with pytest.raises(ValueError, match="another checkpoint"):
        broker.land()


def test_readers_ignore_uncommitted_files(spark, broker):
    broker.send(1)
    broker.land()
    committed_file = next(Path(broker.landing).glob("landing_date=*/*.parquet"))
    committed_file.with_name("part-orphan.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert broker.landed() == [1]


def test_backfill_into_streaming_sink_is_visible_to_batch_and_stream_readers(
    spark, broker, tmp_path
):
    curation_paths = [
        str(tmp_path / name) for name in ("history", "quarantine", "progress")
    ]
    broker.send(1, 5)
    broker.land()
    assert curate_stream(spark, broker.landing, *curation_paths).appended == 2

    broker.send(3, 7)
    backfilled_df = backfill_landing(spark, broker.source, broker.landing)
    assert collect_sorted_tuples(backfilled_df, "source_offset", "cause") == [
        (3, "gap"),
        (7, "backlog"),
    ]
    assert backfill_landing(spark, broker.source, broker.landing).isEmpty()
    assert broker.landed() == [1, 3, 5, 7]
    assert curate_stream(spark, broker.landing, *curation_paths).appended == 2
    assert read_history(spark, curation_paths[0]).count() == 4


def test_backfilled_rows_are_plain_parquet_and_preserved_on_stream_start(spark, broker):
    broker.send(1)
    backfill_landing(spark, broker.source, broker.landing)
    assert spark.read.parquet(broker.landing).count() == 1
    broker.send(2)
    assert broker.land() == [1, 1, 2]


@pytest.mark.parametrize("stop_at", ["append_landing", "replace_landing"])
def test_archiving_moves_only_old_processed_rows_and_recovers_from_failure(
    spark, tmp_path, monkeypatch, stop_at
):
    paths = [
        str(tmp_path / name) for name in ("landing", "history", "quarantine", "archive")
    ]
    landing_path = paths[0]
    archive_path = paths[3]
    cutoff = at(days=2)

    def land_messages(*messages):
        rows = [
            (KEYVALUE.topic, payload, timestamp, 0, offset, at())
            for offset, payload, timestamp in messages
        ]
        append_landing(create_df(spark, schemas.LANDING, rows), landing_path)

    land_messages(
        (1, "{}", at()),
        (1, "{}", at()),
        (1, "{}", cutoff),
        (2, None, at(days=2, microseconds=-1)),
    )
    curate_increment(spark, *paths[:3])
    land_messages((3, "{}", at(days=-99)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(maintenance, stop_at, lambda *_: 1 / 0)
        archive_landing(spark, *paths, cutoff)
    assert [archive_landing(spark, *paths, cutoff) for _ in range(2)] == [3, 0]
    assert collect_sorted_tuples(spark.read.parquet(archive_path), "source_offset") == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_tuples(spark.read.parquet(landing_path), "source_offset") == [
        (1,),
        (3,),
    ]
    assert curate_increment(spark, *paths[:3]).appended == 1


def test_streams_resume_after_landing_zone_is_archived(
    spark, broker, tmp_path, settings
):
    settings({"spark.sql.streaming.fileSink.log.compactInterval": 2})
    history_path, quarantine_path, checkpoint_path, archive_path = (
        str(tmp_path / name) for name in "hqpa"
    )
    for offset in range(3):
        curate_stream(
            spark, broker.landing, history_path, quarantine_path, checkpoint_path
        )
        broker.send(offset)
        broker.land()
        archive_landing(
            spark,
            broker.landing,
            history_path,
            quarantine_path,
            archive_path,
            datetime.now(UTC),
        )
        assert collect_sorted_tuples(
            spark.read.parquet(broker.landing), "source_offset"
        ) == [(offset,)]
    broker.send(3)
    assert broker.land() == [2, 3]
    assert (
        curate_stream(
            spark, broker.landing, history_path, quarantine_path, checkpoint_path
        ).appended
        == 2
    )


def test_compaction_overwrites_output_and_preserves_every_message(
    spark, awkward, tmp_path
):
    source_path = str(awkward / "landing_zone.parquet")
    output_path = str(tmp_path / "compacted")
    compact_landing(spark, source_path, output_path)
    compact_landing(spark, output_path, output_path)

    def read_unique_messages(path):
        return collect_sorted_tuples(
            deduplicate_messages(read_landing(spark, path)).drop("landings")
        )

    assert read_unique_messages(output_path) == read_unique_messages(source_path)
    assert spark.read.parquet(output_path).count() == len(
        read_unique_messages(source_path)
    )
    files = sorted(Path(output_path).glob("*/*.parquet"))
    assert [file.parent.name for file in files] == [
        f"landing_date=2025-03-0{day}" for day in "12"
    ]


def test_since_filter_prunes_earlier_partitions_and_includes_appended_rows(
    spark, tmp_path
):
    path = str(tmp_path / "landing")

    def land_messages(*hours):
        rows = [("t", "{}", at(hours=hour), 0, hour, at()) for hour in hours]
        append_landing(create_df(spark, schemas.LANDING, rows), path)

    land_messages(1, 25, 30)
    compact_landing(spark, path, path)
    land_messages(2, 31)
    # Corrupt the first day's partition so that the read fails unless it is pruned.
    for file in tmp_path.rglob("landing_date=2025-03-01/*.parquet"):
        file.write_text("not a table")
    assert collect_sorted_tuples(
        read_landing(spark, path, since=at(hours=26)), "source_offset"
    ) == [(30,), (31,)]


def test_compaction_rejects_overwriting_streaming_sink(spark, broker):
    broker.send(1)
    broker.land()
    with pytest.raises(ValueError, match="stream"):
        compact_landing(spark, broker.landing, broker.landing)


def test_missing_and_empty_directories_return_no_rows(spark, tmp_path):
    combined_df = union_landings(
        read_legacy_landing(spark, str(tmp_path)),
        read_landing(spark, str(tmp_path / "absent")),
    )
    assert combined_df.isEmpty()
    assert set(combined_df.columns) == {"layout", *schemas.LANDING.names}


@pytest.mark.parametrize(
    ("scheme", "numbers"), [("ordinal", (0, 1, 2)), ("occurrence", (0, 0, 1))]
)
def test_numbered_fingerprints_serialize_nulls_and_fractional_seconds(
    spark, scheme, numbers
):
    rows = [("t", "é", at(0.24)), ("t", None, at()), ("t", "é", at(0.24))]
    suffixes = ["t_None_2025-03-01 00:00:00", *["t_é_2025-03-01 00:00:00.240000"] * 2]
    digests = [
        hashlib.md5(f"{n}_{suffix}".encode()).hexdigest()
        for n, suffix in zip(numbers, suffixes)
    ]
    result_df = fingerprint_rows(create_df(spark, schemas.LEGACY_LANDING, rows), scheme)
    assert collect_sorted_tuples(result_df, scheme, "raw_ref_id") == sorted(
        zip(numbers, digests)
    )


def test_ordinal_fingerprints_match_legacy_history_ids(spark):
    payload = (
        '{"payload": {"start": {"id": "ABC123"}, "end": {"id": "RetailerXYZ"}, '
        '"properties": {"amount": 1000.99}}}'
    )
    row = (GRAPH.topic, payload, datetime.fromisoformat("2026-08-02 18:31:15.240Z"))
    result_df = fingerprint_rows(
        create_df(spark, schemas.LEGACY_LANDING, [row] * 3), "ordinal"
    )
    # Known digests of this message at ordinals 0, 1 and 2.
    assert collect_sorted_tuples(result_df, "ordinal", "raw_ref_id") == [
        (0, "08ca9272fd00ab500ff6f44826f6129a"),
        (1, "e96dc0f89c6c18cdee8c65cd9aa96671"),
        (2, "7c74dc7712b57f8471632d0f7819c9f1"),
    ]


def test_schema_drift_traverses_deeply_nested_objects(spark):
    depth = 100
    payload = '{"a": ' * depth + "[{}]" + "}" * depth
    drift_df = payload_schema_drift(
        create_df(spark, schemas.LEGACY_LANDING, [("t", payload, at())])
    )
    expected_paths = [".".join("a" * level) for level in range(1, depth + 1)]
    expected_types = ["object"] * (depth - 1) + ["array"]
    assert collect_sorted_tuples(drift_df, "json_path", "json_type") == list(
        zip(expected_paths, expected_types)
    )
