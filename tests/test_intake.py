"""Tests for model replies, outgoing messages and topics. All model replies are synthetic."""

import json
import math
import re

from tests.support import (
    assert_same_rows,
    at,
    get_expected_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream import schemas
from tillstream.jobs import chains, publishing
from tillstream.operators import replies
from tillstream.plans.intake import queries
from tillstream.shapes import DOCUMENT, GRAPH, KEYVALUE, PAYMENT_TOPICS
from tillstream.sources import topics
from tillstream.sources.history import read_history
from tillstream.sources.tables import read_table

TOPIC_BY_SHAPE = {shape.name: shape.topic for shape in (GRAPH, DOCUMENT, KEYVALUE)}
PAYMENT_COLUMNS = ("user_id", "merchant_id", "amount")


def get_valid_replies(dataset):
    """Return the ID, shape and payment fields of each valid reply."""
    shape_by_reply_id = {
        row["reply_id"]: row["shape"]
        for row in get_expected_rows(dataset, "judged_replies")
    }
    return [
        (
            row["reply_id"],
            shape_by_reply_id[row["reply_id"]],
            *(row[name] for name in PAYMENT_COLUMNS),
        )
        for row in get_expected_rows(dataset, "validate_replies")
        if row["status"] == "success"
    ]


def test_every_valid_reply_is_published_to_its_topic(spark, dataset):
    published = collect_sorted_tuples(
        queries.publish_replies(spark, str(dataset)),
        "reply_id",
        "topic",
        *PAYMENT_COLUMNS,
    )
    expected = [
        (reply_id, TOPIC_BY_SHAPE[shape], *payment)
        for reply_id, shape, *payment in get_valid_replies(dataset)
    ]
    assert_same_rows(published, expected)


def test_every_valid_reply_is_written_to_history_exactly_once(spark, dataset):
    history_df = queries.replies_to_history(spark, str(dataset))
    assert_same_rows(
        collect_sorted_tuples(history_df, "reply_id", "shape", *PAYMENT_COLUMNS),
        get_valid_replies(dataset),
    )
    ref_ids = [ref_id for (ref_id,) in collect_sorted_tuples(history_df, "raw_ref_id")]
    assert len(set(ref_ids)) == len(ref_ids)
    assert all(re.fullmatch("[0-9a-f]{32}", ref_id) for ref_id in ref_ids)


def test_every_valid_reply_has_a_preview(spark, dataset):
    previews = collect_sorted_tuples(
        queries.render_previews(spark, str(dataset)), "reply_id", "shape"
    )
    assert previews == sorted(reply[:2] for reply in get_valid_replies(dataset))


def test_replayed_payments_round_trip(spark, dataset):
    replayed_df = queries.replay_history_to_topics(spark, str(dataset))
    expected = [
        (
            row["raw_ref_id"],
            TOPIC_BY_SHAPE.get(row["shape"], KEYVALUE.topic),
            str(row["user_id"]),
            str(row["merchant_id"]),
            row["amount"],
        )
        for row in get_expected_rows(dataset, "transactions")
        if row["amount"] is not None and math.isfinite(row["amount"])
    ]
    assert collect_sorted_tuples(
        replayed_df, "raw_ref_id", "topic", *PAYMENT_COLUMNS
    ) == sorted(expected)
    for row in collect_dicts(replayed_df.filter(replayed_df.topic == DOCUMENT.topic)):
        assert json.loads(row["message"])["tx_id"] == row["raw_ref_id"]


REPLIES = [
    (
        1,
        None,
        '```json\n{"user_id": 1.0, "merchant_id": null, "amount": 2.50e-05, "x": 1}```',
    ),
    (
        2,
        "Other",
        '{"user_id": "50%", "merchant_id": [7], "amount": " 1_0 ", "velocity_flag": 1}',
    ),
    (
        3,
        DOCUMENT.mode,
        ' {"tx_id": null, "user": {"id": true, "country": "DE"}, "merchant": {"name": "a\\"b"},'
        ' "amount": NaN}\u2003',
    ),
    (
        4,
        GRAPH.mode,
        '{"payload": {"start": {"id": "O\'Neil"}, "end": {"id": 9},'
        ' "properties": {"amount": true}}}',
    ),
    (5, None, '```JSON\n{"user_id": "u", "merchant_id": "m", "amount": 1}```'),
    (6, DOCUMENT.mode, '{"user": {"id": "u"}, "merchant": {"name": "m"}, "amount": 1}'),
    (7, GRAPH.mode, None),
]


def test_previews_preserve_original_amount_format(spark):
    assert collect_sorted_tuples(
        replies.render_previews(create_df(spark, schemas.REPLIES, REPLIES))
    ) == [
        (1, "keyvalue", "1.0 | None | $2.50e-05"),
        (2, "keyvalue", "50% | [7] | $ 1_0 "),
        (3, "document", REPLIES[2][2].strip()),
        (
            4,
            "graph",
            "(:User {id: 'O'Neil'}) -[:TRANSACTED {amount: True}]-> (:Merchant {id: '9'})",
        ),
    ]


def test_messages_preserve_json_types_and_drop_extra_keys(spark, tmp_path):
    source_path, sink_path, failures_path = (
        str(tmp_path / name) for name in ("replies", "topics", "failures")
    )
    create_df(spark, schemas.REPLIES, REPLIES).write.parquet(source_path)
    for _ in range(2):
        publishing.publish_replies(spark, source_path, sink_path, failures_path)

    published = collect_sorted_tuples(
        topics.read_published_messages(spark, sink_path),
        "msg_offset",
        "msg_key",
        "msg_value",
    )
    assert [key for _, key, _ in published] == [None] * 4
    assert [json.dumps(json.loads(value)) for _, _, value in published] == [
        '{"user_id": 1.0, "merchant_id": null, "amount": 2.5e-05, "velocity_flag": "false"}',
        '{"user_id": "50%", "merchant_id": [7], "amount": 10.0, "velocity_flag": "false"}',
        '{"tx_id": null, "user": {"id": true, "country": "US"}, "merchant": {"name": "a\\"b"},'
        ' "amount": "NaN"}',
        '{"payload": {"start": {"id": "O\'Neil"}, "end": {"id": 9},'
        ' "properties": {"amount": 1.0}}}',
    ]
    assert {
        partition_dir.name for partition_dir in (tmp_path / "topics").glob("topic=*")
    } == {f"topic={topic}" for topic in PAYMENT_TOPICS}
    errors = ["not valid JSON", "missing tx_id", "not valid JSON"]
    assert collect_sorted_tuples(
        read_table(spark, failures_path, schemas.FAILED_REPLIES)
    ) == [(*reply, error) for reply, error in zip(REPLIES[4:], errors)]


def test_pipeline_resumes_between_stages_and_processes_new_replies(spark, tmp_path):
    source_path = str(tmp_path / "replies")
    lake_path = str(tmp_path / "lake")
    assert (
        chains.replies_to_history(spark, source_path, lake_path).outcome
        == "nothing_new"
    )

    create_df(spark, schemas.REPLIES, REPLIES[:2]).write.parquet(source_path)
    publishing.publish_replies(
        spark, source_path, f"{lake_path}/topics", f"{lake_path}/failed_replies"
    )
    assert chains.replies_to_history(spark, source_path, lake_path).appended == 2

    create_df(spark, schemas.REPLIES, REPLIES[2:]).write.parquet(
        source_path, mode="append"
    )
    assert chains.replies_to_history(spark, source_path, lake_path).appended == 2
    assert (
        chains.replies_to_history(spark, source_path, lake_path).outcome
        == "nothing_new"
    )
    assert read_history(spark, f"{lake_path}/history").count() == 4


def test_kafka_records_map_to_messages_and_back(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int"
    )
    incoming_df = create_df(spark, kafka_schema, [(None, b"{}", "t", 1, 2, at(), 0)])
    assert collect_sorted_tuples(topics.from_kafka_records(incoming_df)) == [
        ("t", 1, 2, None, b"{}", at(), 0)
    ]

    outgoing_df = create_df(
        spark, "origin_id string, topic string, message string", [("7", "t", '"é"')]
    )
    assert collect_dicts(topics.to_kafka_records(outgoing_df)) == [
        {
            "topic": "t",
            "value": '"é"'.encode(),
            "headers": [{"key": "origin_id", "value": b"7"}],
        }
    ]
    assert topics.build_kafka_options(
        spark, "kafka://broker.invalid:9092", ["a", "b"]
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "a,b",
        "failOnDataLoss": "false",
        "startingOffsets": "earliest",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_session_config_is_passed_to_kafka_options(spark, settings):
    overrides = {"startingOffsets": "latest", "kafka.security.protocol": "SSL"}
    settings(
        {topics.KAFKA_OPTION_PREFIX + key: value for key, value in overrides.items()}
    )
    assert (
        topics.build_kafka_options(spark, "kafka://broker.invalid", ["a"]).items()
        >= overrides.items()
    )
