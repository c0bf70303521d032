"""Normalize JSON payloads of mixed shapes into typed payments.

Every step is a narrow projection of built-in expressions and works in batch and streaming. The
input requires ``source_topic`` and ``raw_payload``; other columns pass through. The larger
expressions are cached so that a stream does not rebuild them for every micro-batch.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import with_columns_no_pushdown
from tillstream.functions.json_text import is_object, member, with_parsed_json
from tillstream.functions.times import timestamp_literal
from tillstream.functions.values import display_text, extract_field, to_amount
from tillstream.shapes import DOCUMENT, GRAPH, KEYVALUE, Shape, has_shape, case_by_shape

PAYMENT_COLUMNS = (
    "raw_ref_id",
    "user_id",
    "merchant_id",
    "amount",
    "shape",
    "event_time",
)

_ENVELOPE_KEY = "payload"
# The top-level key that identifies each shape, regardless of the source topic.
_DISCRIMINATOR_KEYS = {GRAPH: _ENVELOPE_KEY, DOCUMENT: "tx_id"}


def parse_payloads(landing: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and its ``json_kind``: object, not_object or invalid."""
    kind = F.when(is_object(), "object").when(F.isnotnull("document"), "not_object")
    return with_parsed_json(landing, "raw_payload").withColumn(
        "json_kind", kind.otherwise("invalid")
    )


def detect_shape(parsed: DataFrame) -> DataFrame:
    """Add each object's ``shape`` from its topic or discriminator key; graph takes precedence."""

    def matches_shape(shape: Shape) -> Column:
        return (F.col("source_topic") == shape.topic) | _has_path(
            _DISCRIMINATOR_KEYS[shape]
        )

    shape = case_by_shape(matches_shape, lambda shape: shape.name)
    return parsed.withColumn("shape", F.when(F.col("json_kind") == "object", shape))


def _has_path(path: str) -> Column:
    return F.isnotnull(member(path))


@cache
def extract_graph() -> Column:
    """Extract a graph edge's endpoints and amount, with or without the envelope."""
    paths = (GRAPH.user_path, GRAPH.merchant_path, GRAPH.amount_path)
    unwrapped_paths = [path.removeprefix(f"{_ENVELOPE_KEY}.") for path in paths]
    return F.when(_has_path(_ENVELOPE_KEY), _raw_fields_struct(*paths)).otherwise(
        _raw_fields_struct(*unwrapped_paths)
    )


@cache
def extract_document() -> Column:
    """Extract a document's nested ids and amount.

    Missing ids fall back to the flat ids; explicit nulls do not.
    """
    return _raw_fields_struct(
        DOCUMENT.user_path, DOCUMENT.merchant_path, DOCUMENT.amount_path, KEYVALUE
    )


@cache
def extract_keyvalue() -> Column:
    """Extract the user, merchant and amount from a flat record."""
    return _raw_fields_struct(
        KEYVALUE.user_path, KEYVALUE.merchant_path, KEYVALUE.amount_path
    )


def _parent_paths(path: str) -> list[str]:
    """Return all ancestor paths of a dotted path."""
    return [path[:end] for end, char in enumerate(path) if char == "."]


def _raw_fields_struct(
    user_path: str, merchant_path: str, amount_path: str, fallback: Shape | None = None
) -> Column:
    """Build a struct of the raw values at three paths, flagging any non-object parent."""
    has_invalid_parent = F.lit(False)
    for parent_path in sorted(
        {
            *_parent_paths(user_path),
            *_parent_paths(merchant_path),
            *_parent_paths(amount_path),
        }
    ):
        has_invalid_parent |= ~is_object(parent_path) & _has_path(parent_path)
    return F.struct(
        extract_field(user_path, fallback and fallback.user_path).alias("user"),
        extract_field(merchant_path, fallback and fallback.merchant_path).alias(
            "merchant"
        ),
        member(amount_path).alias("amount"),
        has_invalid_parent.alias("broken"),
    )


def extract_fields(classified: DataFrame) -> DataFrame:
    """Add ``fields``: the raw user, merchant and amount, read from shape-specific paths."""
    extractors = {
        GRAPH: extract_graph,
        DOCUMENT: extract_document,
        KEYVALUE: extract_keyvalue,
    }
    return classified.withColumn(
        "fields", case_by_shape(has_shape, lambda shape: extractors[shape]())
    )


def coerce_fields(extracted: DataFrame) -> DataFrame:
    """Add ``user_id``, ``merchant_id`` and ``amount``, plus a ``reject_reason`` for invalid rows.

    Missing ids default to "Unknown" and missing amounts to 0, so a missing key never rejects a row.
    """
    reason = (
        F.when(F.isnull("document"), "invalid_json")
        .when(F.isnull("shape"), "not_object")
        .when(F.col("fields.broken"), "bad_container")
        .when(F.isnull("amount"), "bad_amount")
    )
    return with_columns_no_pushdown(
        extracted.withColumns(_coerced_columns()), reject_reason=reason
    ).drop("fields")


@cache
def _coerced_columns() -> dict[str, Column]:
    amount = F.col("fields.amount")
    return {
        "user_id": display_text("fields.user", "raw_payload"),
        "merchant_id": display_text("fields.merchant", "raw_payload"),
        "amount": F.when(amount.isNull(), 0.0).otherwise(to_amount(amount)),
    }


def validate_payloads(landing: DataFrame) -> DataFrame:
    """Parse, classify and coerce every payload, keeping rejected rows with their reason."""
    return coerce_fields(extract_fields(detect_shape(parse_payloads(landing))))


def is_accepted() -> Column:
    """Return a predicate for rows that passed validation."""
    return F.isnull("reject_reason")


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into accepted and rejected; every row is in exactly one output."""
    return validated.filter(is_accepted()), validated.filter(~is_accepted())


def normalize_transactions(landing: DataFrame) -> DataFrame:
    """Return the accepted payments with their user, merchant, amount and shape."""
    accepted, _ = split_rejects(validate_payloads(landing))
    return accepted.drop("document", "json_kind", "reject_reason")


def add_batch_timestamp(
    payments: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add the same ``structured_at`` UTC timestamp, truncated to seconds, to every row of a run."""
    return payments.withColumn(
        "structured_at", F.date_trunc("second", timestamp_literal(run_time))
    )
