"""The three JSON formats (shapes) used for payment messages."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shape:
    """A message format: its topic, mode label, JSON field paths and payload template."""

    name: str
    topic: str
    mode: str
    user_path: str
    merchant_path: str
    amount_path: str
    template: str


# Topic names, mode labels, JSON paths and templates are the wire format that producers use.
GRAPH = Shape(
    name="graph",
    topic="neo4j-tx-topic",
    mode="Graph (Neo4j)",
    user_path="payload.start.id",
    merchant_path="payload.end.id",
    amount_path="payload.properties.amount",
    template=(
        '{"payload": {"start": {"id": <user>}, "end": {"id": <merchant>}, '
        '"properties": {"amount": <amount>}}}'
    ),
)
DOCUMENT = Shape(
    name="document",
    topic="mongo-tx-topic",
    mode="Document (MongoDB)",
    user_path="user.id",
    merchant_path="merchant.name",
    amount_path="amount",
    template=(
        '{"tx_id": <tx_id>, "user": {"id": <user>, "country": "US"}, '
        '"merchant": {"name": <merchant>}, "amount": <amount>}'
    ),
)
KEYVALUE = Shape(
    name="keyvalue",
    topic="redis-tx-topic",
    mode="Key-Value (Redis)",
    user_path="user_id",
    merchant_path="merchant_id",
    amount_path="amount",
    template=(
        '{"user_id": <user>, "merchant_id": <merchant>, "amount": <amount>, '
        '"velocity_flag": "false"}'
    ),
)

PAYMENT_TOPICS = (GRAPH.topic, DOCUMENT.topic, KEYVALUE.topic)


def case_by_shape(
    predicate: Callable[[Shape], Column], get_value: Callable[[Shape], Column | str]
) -> Column:
    """Build a CASE expression for the first matching shape's value, defaulting to ``KEYVALUE``."""
    return (
        F.when(predicate(GRAPH), get_value(GRAPH))
        .when(predicate(DOCUMENT), get_value(DOCUMENT))
        .otherwise(get_value(KEYVALUE))
    )


def has_shape(shape: Shape) -> Column:
    """Return whether the row's ``shape`` column matches the given shape."""
    return F.col("shape") == shape.name
