"""A small edge-case dataset: hot keys, ties, duplicates, nulls and boundary timestamps.

All content is synthetic, including the malformed payloads and model replies.
"""

import hashlib
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import TimestampNTZType

from tests.support import INF, NAN, create_arrow_table, at
from tillstream.schemas import DOUBLE, INT, LONG, layout
from tillstream.shapes import DOCUMENT, GRAPH, KEYVALUE, PAYMENT_TOPICS
from tillstream.sources.dataset import TABLES

TABLE_SCHEMAS = TABLES | {
    "orders": layout(
        o_orderkey=LONG,
        o_custkey=LONG,
        o_totalprice=DOUBLE,
        o_orderdate=TimestampNTZType(),
    ),
    "lineitem": layout(
        l_orderkey=LONG,
        l_partkey=LONG,
        l_linenumber=INT,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
    ),
}

# The last two sort differently by code point than by UTF-16 code unit.
USERS = ["hot"] * 6 + [
    "007",
    "Ann",
    "ann",
    " ann",
    "",
    "Unknown",
    "None",
    "～",
    "\U0001f6d2",
]
LONG_NAME = "abcdefghij" * 15
MERCHANTS = [
    *["Corner Shop"] * 6,
    *[
        "corner-shop!",
        "Corner Shops",
        "Korner Shop",
        "orner Shop",
        "Cörner Shop",
        "CÖRNER SHOP",
    ],
    *[
        "Corner Shop \U0001f6d2",
        "Short",
        'Say "Hi", Ltd',
        " In\\Out\nUnit 2 ",
        "hot",
        "",
        "None",
    ],
    *[
        LONG_NAME,
        LONG_NAME[:63] + LONG_NAME[64:],
        LONG_NAME[:128] + "x" + LONG_NAME[128:],
    ],
]
AMOUNTS = [
    1.0,
    2.0,
    2.0,
    2.01,
    9.99,
    9.99,
    20.0,
    100.0,
    0.0,
    -0.0,
    -5.0,
    NAN,
    INF,
    -INF,
    None,
]
INVALID_UTF8 = b"?\xe7\xf0\x9f"
SKUS = ["a", "a", "b", "c", "", "é"]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{",
    "[1]",
    "null",
    "7",
    "{} x",
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": nan}',
    "{}",
]


def write_dataset(output_dir: Path, **tables: list) -> Path:
    """Write every table of the dataset as Parquet; omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def fingerprint(topic: str, partition: int, offset: int, payload: str | None) -> str:
    """Compute a message's ``raw_ref_id``."""
    return hashlib.md5(f"{topic}_{partition}_{offset}_{payload}".encode()).hexdigest()


class EdgeCaseGenerator(random.Random):
    """Random row generator for the edge-case dataset, deterministic for a given seed."""

    def maybe(self, value, null_probability: float = 0.05):
        return None if self.random() < null_probability else value

    def moment(self, minutes: int, step: int = 1) -> datetime:
        """Return a random timestamp on a minute boundary, or one microsecond before or after it."""
        jitter = self.choice([0, 0, 0, 1, -1])
        return at(minutes=self.randrange(0, minutes, step), microseconds=jitter)

    def with_copies(self, rows: list) -> list:
        return self.sample(
            rows + self.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
        )

    def payload(self) -> str | None:
        if self.random() < 0.12:
            return self.choice(MALFORMED_PAYLOADS)
        user = self.choice([*USERS, None, 12, 1.0, True, [1], {}])
        merchant = self.choice([*MERCHANTS, None, False])
        amount = self.choice([*AMOUNTS, " 1_0.5 ", "-inf", "1d", "", True, [5]])
        edge = {
            "start": {"id": user},
            "end": {"id": merchant},
            "properties": {"amount": amount},
        }
        flat = {"user_id": user, "merchant_id": merchant, "amount": amount}
        nested = {
            "tx_id": self.choice(["t1", "t1", "t2", "", None, 5]),
            "user": {"id": user, "country": "US"},
            "merchant": {"name": merchant},
            "amount": amount,
        }
        body = self.choice(
            [{"payload": edge}, edge, flat | {"velocity_flag": "false"}, nested]
        )
        if self.random() < 0.15:
            body.pop(self.choice(list(body)))
        if self.random() < 0.15:
            dotted = {"a.b": 1, "a": {"b": 2, "": {}}}
            body |= self.choice([{"user": None}, {"end": 7}, dotted, flat])
        return json.dumps(body, ensure_ascii=self.random() < 0.5)

    def feed(self) -> dict[str, list]:
        payloads = [self.payload() for _ in range(150)] + [
            '{"user_id": "hot", "amount": 3}'
        ] * 70
        messages, landing = [], []
        for topic in (*PAYMENT_TOPICS, "Redis-TX-topic"):
            for partition, base_offset in ((0, 2**18 - 40), (1, 2**33)):
                for offset in range(base_offset, base_offset + 80):
                    text = self.choice(payloads)
                    sent_at = self.moment(150)
                    value = (
                        None
                        if text is None
                        else text.encode().replace(b"Short", INVALID_UTF8)
                    )
                    if offset > base_offset + 20 and self.random() < 0.8:
                        messages.append(
                            (topic, partition, offset, None, value, sent_at, 0)
                        )
                    ingest_count = (
                        self.choice([0, 1, 1, 1, 2]) if offset < base_offset + 70 else 0
                    )
                    for hour in self.sample(range(20, 30), ingest_count):
                        landing.append(
                            (topic, text, at(hours=hour), partition, offset, sent_at)
                        )
        legacy = [
            (
                self.choice(PAYMENT_TOPICS),
                self.choice(payloads),
                at(self.choice([0, 0.24, 61])),
            )
            for _ in range(300)
        ]
        return {
            "topic_messages": messages,
            "landing_zone": self.with_copies(landing),
            "legacy_landing": legacy,
        }

    def history(self, landing: list) -> list:
        landing_ref_ids = {
            fingerprint(row[0], row[3], row[4], row[1]) for row in landing[::4]
        }
        rows = []
        for ref_id in sorted(landing_ref_ids) + [
            f"{self.getrandbits(128):032x}" for _ in range(1500)
        ]:
            for hour in self.sample(range(50), self.choice([1, 1, 1, 2])):
                day_offset = timedelta(days=self.choice([0, 7, 7, 7, 7, 8, 16]))
                rows.append(
                    (
                        ref_id,
                        self.maybe(self.choice(USERS)),
                        self.maybe(self.choice(MERCHANTS)),
                        (
                            self.choice(AMOUNTS)
                            if self.random() < 0.98
                            else self.choice([5e3, -4e3])
                        ),
                        at(hours=hour),
                        self.choice(
                            ["graph", "document", "keyvalue", "all", "unknown", None]
                        ),
                        self.maybe(
                            self.moment(300, self.choice([1, 5, 5])) + day_offset
                        ),
                    )
                )
        return self.with_copies(rows)

    def history_lines(self) -> list:
        texts = [
            "hot",
            "007",
            "NULL",
            "",
            '""',
            '"a,""b"""',
            '"x\ny"',
            'a"b',
            '"a"b',
            " c\\",
        ]
        amounts = [
            "3",
            "3.0",
            "-1e2",
            ".5",
            "",
            "inf",
            "-inf",
            "nan",
            '"2"',
            " 2",
            "1d",
        ]
        timestamps = ["2025-03-01 00:00:00"] * 4 + [
            "2025-02-30 00:00:00",
            "2025-3-1 00:00:00",
            "",
        ]
        lines = [
            ",".join(
                [
                    *self.choices(texts, k=3),
                    self.choice(amounts),
                    self.choice(timestamps),
                ]
            )
            for _ in range(200)
        ]
        header = "raw_ref_id,user_id,merchant_id,amount,structured_at"
        return list(enumerate([header, "", lines[0] + lines[1], lines[2][:9], *lines]))

    def replies(self) -> list:
        templates = [
            "%s",
            "%s",
            "```json\n%s\n```",
            "```JSON%s```",
            "\xa0%s ",
            "Sure: %s",
        ]
        modes = [GRAPH.mode, DOCUMENT.mode, KEYVALUE.mode, None, "Other"]
        return [
            (
                index,
                self.choice(modes),
                self.maybe(self.choice(templates) % self.payload()),
            )
            for index in range(500)
        ]

    def order_documents(self) -> list:
        def generate_line_item():
            values = (self.maybe(self.choice(SKUS)), self.maybe(self.randint(-1, 2)))
            return self.maybe(
                (*values, self.choice([1.0, 1.0, 2.0, 9.99, 9.99, NAN, None])), 0.02
            )

        def generate_created_at():
            timestamp = self.moment(300, 5) + timedelta(days=self.choice([0, 1, 7]))
            text = timestamp.replace(tzinfo=None).isoformat()
            return self.choice(
                [*[text] * 12, text + "Z", text.replace("T", " "), "", None]
            )

        return [
            (
                index,
                self.maybe(
                    self.choice(
                        ["same", *(f"o{self.randrange(900)}" for _ in range(2))]
                    )
                ),
                self.maybe(self.choice(USERS)),
                self.maybe(
                    (self.choice(AMOUNTS), self.choice(["USD", "usd", None]), "card")
                ),
                self.maybe([generate_line_item() for _ in range(self.randrange(4))]),
                self.maybe(
                    (generate_created_at(), self.choice(["east", "Unknown", None]))
                ),
            )
            for index in range(500)
        ]

    def session_writes(self, customers: list[str]) -> list:
        def generate_value():
            cart = json.dumps(self.choices([*SKUS, None, 7], k=self.randrange(4)))
            body = {
                "ip_address": self.choice(
                    ["proxy", "proxy", "ip1", "ip2", "", None, 5]
                ),
                "device_id": self.choice(["d1", "d2", "ip1", "", None, 5]),
                "items_in_cart": self.choice(
                    [*[cart] * 6, "[", '["a"] x', "{}", ["a"], None]
                ),
            }
            return (
                self.choice(MALFORMED_PAYLOADS[:8])
                if self.random() < 0.15
                else json.dumps(body)
            )

        prefixes = ["session:active:"] * 8 + ["session:idle:", "Session:active:"]
        keys = [
            self.choice(prefixes) + self.choice(USERS + customers[:12])
            for _ in range(300)
        ]
        return self.with_copies(
            [(k, generate_value(), self.moment(300, 30), n) for n, k in enumerate(keys)]
        )

    def accesses(self, customers: list[str]) -> list:
        chain = self.sample(customers[30:], 25)
        events = [
            (customer, None, f"link{index}")
            for index, pair in enumerate(zip(chain, chain[1:]))
            for customer in pair
        ]
        events += [(f"office{n}", "office", "") for n in range(20)]
        events += [(f"guest{n}", "", "office") for n in range(21)]
        for _ in range(250):
            ip_address = self.choice(
                [*["proxy"] * 6, f"ip{self.randrange(25)}", "", None]
            )
            device_id = self.choice([*[None] * 9, "", f"d{self.randrange(20)}", "ip1"])
            events.append(
                (self.maybe(self.choice(USERS + customers[:30])), ip_address, device_id)
            )
        day_offsets = [timedelta(days=days) for days in (0, 7, 7, 31)]
        return self.with_copies(
            [
                (
                    index,
                    *event,
                    self.maybe(self.moment(100, 5) + self.choice(day_offsets)),
                )
                for index, event in enumerate(events)
            ]
        )

    def tables(self) -> dict[str, list]:
        """Generate the dataset's rows, keyed by table name."""
        feed = self.feed()
        customers = [f"c{index}" for index in range(60)]
        history = self.history(feed["landing_zone"])
        all_users = USERS + customers
        scores = [0.0, 0.1, 0.1, 0.2, 0.3, 0.5, 0.79, 0.8, 1.0, 1.5, -1.0, NAN, None]
        quantities = [1.0, 2.5, -2.5, 0.0, NAN, INF, 2.0**63, -(2.0**63), None]
        return feed | {
            "tx_history": history,
            "history_lines": self.history_lines(),
            "audit_verdicts": [(row[0], self.random() < 0.2) for row in history[::5]],
            "model_replies": self.replies(),
            "order_documents": self.order_documents(),
            "session_writes": self.session_writes(customers),
            "account_accesses": self.accesses(customers),
            "account_holders": [
                (
                    self.choice(all_users),
                    self.maybe(self.choice(USERS)),
                    self.choice(scores),
                )
                for _ in range(70)
            ],
            "orders": [
                (
                    key,
                    self.maybe(key % 3),
                    self.choice(AMOUNTS),
                    self.maybe(datetime(1996, 1, 2)),
                )
                for key in range(20)
            ],
            "lineitem": [
                (
                    self.choice([5, self.randrange(3, 25)]),
                    self.maybe(self.choice([9, 10])),
                    self.maybe(self.randrange(2)),
                    self.choice(quantities),
                    self.choice(AMOUNTS),
                )
                for _ in range(90)
            ],
        }
