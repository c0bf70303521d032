"""Test the payload normalization and validation rules. The malformed payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import INF, NAN, create_df, collect_dicts, same
from tillstream.operators.normalize import (
    validate_payloads,
    parse_payloads,
    split_rejects,
)
from tillstream.shapes import DOCUMENT, GRAPH, KEYVALUE

G = GRAPH.topic
D = DOCUMENT.topic
K = KEYVALUE.topic
EDGE_PAYLOAD = '{"start": {"id": "u"}, "end": {"id": "m"}, "properties": {"amount": 5}}'
KEYVALUE_SHAPE = KEYVALUE.name
UNKNOWN_IDS = ("Unknown", "Unknown")

SHAPE_CASES = [
    (G, f'{{"payload": {EDGE_PAYLOAD}}}', ("graph", "u", "m", 5.0)),
    (G, EDGE_PAYLOAD, ("graph", "u", "m", 5.0)),
    (K, EDGE_PAYLOAD, ("keyvalue", *UNKNOWN_IDS, 0.0)),
    (G, '{"payload": {}, "start": 7}', ("graph", *UNKNOWN_IDS, 0.0)),
    (
        D,
        '{"payload": {"start": {"id": "u"}}, "amount": 9}',
        ("graph", "u", "Unknown", 0.0),
    ),
    (
        G,
        '{"tx_id": "t", "user": {"id": "u"}, "amount": 9}',
        ("graph", *UNKNOWN_IDS, 0.0),
    ),
    (
        D,
        '{"user": {"id": "u"}, "merchant": {"name": "m"}}',
        ("document", "u", "m", 0.0),
    ),
    (
        D,
        '{"user": {}, "user_id": "u", "merchant_id": 1.0}',
        ("document", "u", "1.0", 0.0),
    ),
    (D, '{"user": {"id": null}, "user_id": "u"}', ("document", "None", "Unknown", 0.0)),
    (
        K,
        '{"tx_id": null, "user": {"id": "u"}, "user_id": "x"}',
        ("document", "u", "Unknown", 0.0),
    ),
    (
        K,
        '{"user": "ignored", "User_Id": "u", "amount": -3}',
        ("keyvalue", *UNKNOWN_IDS, -3.0),
    ),
    (K, '{"trace": {"tx_id": 1, "payload": 2}}', ("keyvalue", *UNKNOWN_IDS, 0.0)),
    (D.upper(), '{"user": {"id": "u"}}', ("keyvalue", *UNKNOWN_IDS, 0.0)),
    (K, '{"amount": null, "amount": 2}', ("keyvalue", *UNKNOWN_IDS, 2.0)),
    (
        D,
        '{"user": 7, "user": {"id": 1, "id": 2.50}}',
        ("document", "2.5", "Unknown", 0.0),
    ),
    (K, ' {"\\u0061mount"\n: 4}\r\n', ("keyvalue", *UNKNOWN_IDS, 4.0)),
]
ID_CASES = {
    '"007"': "007",
    '""': "",
    '" a\\"b\\\\\\n\\ud83d\\uded2"': ' a"b\\\n\U0001f6d2',
    '"NaN +INF"': "NaN +INF",
    "null": "None",
    "true": "True",
    "false": "False",
    "12": "12",
    "1.0": "1.0",
    "100": "100",
    "10.00": "10.0",
    "1e3": "1000.0",
    "-15E-2": "-0.15",
    "1e20": "1e+20",
    "100000000000000000000.0": "1e+20",
    "0.000025": "2.5e-05",
    "0e0": "0.0",
    "2.5e-05": "2.5e-05",
    '"1.50"': "1.50",
    "12345678.5": "12345678.5",
    "1" * 45: "1" * 45,
    "NaN": "NaN",
    "-Infinity": "-Infinity",
    '[1, 2.0, "3"]': '[1,2.0,"3"]',
    '{"z": 1, "a": {}}': '{"z":1,"a":{}}',
}
AMOUNT_CASES = {
    "2.5e-05": 2.5e-05,
    "0.1234567890123456789012345": 0.1234567890123456789012345,
    "1e999": INF,
    "NaN": NAN,
    "-Infinity": -INF,
    "true": 1.0,
    "false": 0.0,
    '"\\t12.5\\u2003"': 12.5,
    '"+27"': 27.0,
    '"0016"': 16.0,
    '".5"': 0.5,
    '"5."': 5.0,
    '"1_000.0_1E0_1"': 10000.1,
    '"-nAn"': NAN,
    '"+INF"': INF,
    '"-infinity"': -INF,
}
BAD_AMOUNTS = [
    "null",
    "[5]",
    "{}",
    *map(json.dumps, ["", ".", "$5", "1d", "0x1p4", "1__0", "_1"]),
]
BAD_AMOUNTS += map(
    json.dumps, ["1_", "1_.5", "1,5", "1e", "- 1", "infinit", "true", "1\n2"]
)
REJECTION_CASES = {
    "bad_container": [
        (D, '{"user": "u", "amount": null}'),
        (D, '{"merchant": null}'),
        (K, '{"payload": null}'),
        (K, '{"payload": {"start": []}}'),
        (G, '{"properties": 5}'),
    ],
    "not_object": [(K, text) for text in ("[1]", '"text"', "7", "null", "NaN")],
    "invalid_json": [
        (K, text)
        for text in (
            *(
                None,
                "",
                " ",
                '{"amount":',
                "{'amount': 1}",
                "{amount: 1}",
                '{"a": 1,}',
                "{NaN: 1}",
            ),
            *(
                "{} x",
                "{}{}",
                "{}]",
                "{}, {}",
                "{}, 0]",
                "\ufeff{}",
                '{"a": 01}',
                '{"a": "\t"}',
            ),
            *(
                '{"a": nan}',
                '{"a": -NaN}',
                '{"a": +Infinity}',
                '{"a": -INF}',
                "{} // note",
            ),
        )
    ],
    "bad_amount": [(K, f'{{"amount": {text}}}') for text in BAD_AMOUNTS],
}

CASES = [
    *SHAPE_CASES,
    *(
        (K, f'{{"user_id": {raw}}}', (KEYVALUE_SHAPE, user_id, "Unknown", 0.0))
        for raw, user_id in ID_CASES.items()
    ),
    *(
        (K, f'{{"amount": {raw}}}', (KEYVALUE_SHAPE, *UNKNOWN_IDS, amount))
        for raw, amount in AMOUNT_CASES.items()
    ),
    *(
        (topic, text, reason)
        for reason, messages in REJECTION_CASES.items()
        for topic, text in messages
    ),
]
PAYLOAD_SCHEMA = "source_topic string, raw_payload string"


@pytest.fixture(scope="module")
def judged(spark):
    return validate_payloads(create_df(spark, PAYLOAD_SCHEMA, CASES))


@pytest.fixture(scope="module")
def verdicts(judged):
    payment = F.struct("shape", "user_id", "merchant_id", "amount").alias("payment")
    rows = judged.select(
        "source_topic", "raw_payload", "reject_reason", payment
    ).collect()
    return {
        (topic, text): reason or tuple(payment) for topic, text, reason, payment in rows
    }


@pytest.mark.parametrize(("topic", "text", "wanted"), CASES)
def test_payload_yields_expected_payment_or_reject_reason(
    verdicts, topic, text, wanted
):
    assert same(verdicts[topic, text], wanted), verdicts[topic, text]


def test_every_row_is_either_accepted_or_rejected(judged):
    accepted_df, rejected_df = split_rejects(judged)
    assert rejected_df.count() == sum(map(len, REJECTION_CASES.values()))
    assert accepted_df.count() + rejected_df.count() == len(CASES)


def test_json_kind_matches_stdlib_parser_on_fuzzed_payloads(spark):
    rng = random.Random(5)
    tokens = [
        *'{}[],:"\\ \n\t-+.e019',
        "NaN",
        "Infinity",
        "INF",
        "null",
        "true",
        '"k"',
        "\\u00e9",
    ]
    fuzzed_payloads = set()
    for text in rng.choices([text for _, text, _ in CASES if text], k=4000):
        position = rng.randrange(len(text) + 1)
        fuzzed_payloads.add(
            text[:position]
            + rng.choice(["", *tokens])
            + text[position + rng.randrange(2) :]
        )

    def classify_json(text):
        try:
            return "object" if isinstance(json.loads(text), dict) else "not_object"
        except ValueError:
            return "invalid"

    parsed_df = parse_payloads(
        create_df(spark, PAYLOAD_SCHEMA, [(K, text) for text in fuzzed_payloads])
    ).drop("document")
    assert [
        row
        for row in collect_dicts(parsed_df)
        if row["json_kind"] != classify_json(row["raw_payload"])
    ] == []


def test_long_payloads_are_not_truncated(spark):
    note = 'word "quoted" NaN 1.5 \\ ' * 20_000
    text = json.dumps(
        {"note": note, "user_id": 1.0, "merchant_id": note, "amount": NAN}
    )
    row = (
        validate_payloads(create_df(spark, PAYLOAD_SCHEMA, [(K, text)]))
        .drop("document")
        .first()
    )
    assert same((row.user_id, row.merchant_id, row.amount), ("1.0", note, NAN))


@pytest.mark.parametrize(
    ("member", "limit"),
    [
        (lambda size: f'"x": {"1" * size}', 1_000),
        (lambda size: f'"{"k" * size}": 1', 50_000),
        (lambda size: f'"x": {"[" * size}{"]" * size}', 998),
    ],
    ids=["digits", "key length", "nesting"],
)
def test_payload_exceeding_parser_limits_is_quarantined(spark, member, limit):
    payloads_df = create_df(
        spark,
        PAYLOAD_SCHEMA,
        [(K, f"{{{member(size)}}}") for size in (limit, limit + 1)],
    )
    reasons = collect_dicts(validate_payloads(payloads_df).select("reject_reason"))
    assert [row["reject_reason"] for row in reasons] == [None, "invalid_json"]
