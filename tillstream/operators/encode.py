"""Serialize payments as graph, document or key-value messages.

The encoders read ``tx_id_json``, ``user_json`` and ``merchant_json``, which hold JSON text so
that an id keeps its JSON type, and the double ``amount``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import to_json_number, to_json_string
from tillstream.functions.values import is_finite
from tillstream.shapes import DOCUMENT, GRAPH, KEYVALUE, Shape, has_shape, case_by_shape


def _fill_template(shape: Shape) -> Column:
    values = {
        f"<{name}>": F.col(f"{name}_json") for name in ("tx_id", "user", "merchant")
    }
    values["<amount>"] = to_json_number(F.col("amount"))
    parts = re.split(r"(<\w+>)", shape.template)
    return F.concat(
        *(values[part] if part in values else F.lit(part) for part in parts)
    )


def encode_graph() -> Column:
    """Encode a payment as a user-to-merchant edge in a message envelope."""
    return _fill_template(GRAPH)


def encode_document() -> Column:
    """Encode a payment as a nested document with a transaction id; the country is always "US"."""
    return _fill_template(DOCUMENT)


def encode_keyvalue() -> Column:
    """Encode a flat record; ``velocity_flag`` is always "false", as only the audit computes it."""
    return _fill_template(KEYVALUE)


def route_transactions(payments: DataFrame) -> DataFrame:
    """Add ``topic`` and ``message`` based on each payment's ``shape``, defaulting to key-value."""
    encoders = {
        GRAPH: encode_graph,
        DOCUMENT: encode_document,
        KEYVALUE: encode_keyvalue,
    }
    return payments.withColumns(
        {
            "topic": case_by_shape(has_shape, lambda shape: shape.topic),
            "message": case_by_shape(has_shape, lambda shape: encoders[shape]()),
        }
    )


def replay_messages(payments: DataFrame) -> DataFrame:
    """Re-encode curated payments with a finite amount as messages in their original shape.

    The offset is derived from the fingerprint, so replays are deterministic.
    """
    prepared = payments.filter(is_finite("amount")).withColumns(
        {
            "tx_id_json": to_json_string(F.col("raw_ref_id")),
            "user_json": to_json_string(F.col("user_id")),
            "merchant_json": to_json_string(F.col("merchant_id")),
            "origin_id": F.col("raw_ref_id"),
            "msg_offset": F.shiftrightunsigned(F.xxhash64("raw_ref_id"), 1),
        }
    )
    return route_transactions(prepared).select(
        "origin_id", "msg_offset", "topic", "message"
    )
