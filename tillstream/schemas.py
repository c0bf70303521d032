"""Explicit schemas for stored tables. Nothing is inferred, so IDs keep their leading zeros."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


REPLIES = layout(reply_id=LONG, data_mode=TEXT, reply_text=TEXT)
FAILED_REPLIES = layout(REPLIES, error_message=TEXT)

MESSAGES = layout(
    topic=TEXT,
    msg_partition=INT,
    msg_offset=LONG,
    msg_key=BYTES,
    msg_value=BYTES,
    msg_time=TIMESTAMP,
    msg_time_type=INT,
)
PUBLISHED_MESSAGES = layout(MESSAGES, origin_id=TEXT)

LEGACY_LANDING = layout(source_topic=TEXT, raw_payload=TEXT, landed_at=TIMESTAMP)
LANDING = layout(
    LEGACY_LANDING, source_partition=INT, source_offset=LONG, event_time=TIMESTAMP
)
DATED_LANDING = layout(LANDING, landing_date=DATE)

CSV_HISTORY = layout(
    raw_ref_id=TEXT,
    user_id=TEXT,
    merchant_id=TEXT,
    amount=DOUBLE,
    structured_at=TIMESTAMP,
)
HISTORY = layout(CSV_HISTORY, shape=TEXT, event_time=TIMESTAMP)
DATED_HISTORY = layout(HISTORY, run_date=DATE)
MERGED_HISTORY = layout(HISTORY, merge_action=TEXT)
QUARANTINE = layout(
    raw_ref_id=TEXT, source_topic=TEXT, raw_payload=TEXT, reject_reason=TEXT
)
HISTORY_LINES = layout(line_no=LONG, csv_line=TEXT)
# Lineage of an imported record: source file or table, first line number, and MD5 of its text.
ORIGIN = layout(source=TEXT, line_no=LONG, line_digest=TEXT)
IMPORTED_HISTORY = layout(CSV_HISTORY, ORIGIN)
MALFORMED_LINES = layout(ORIGIN, csv_line=TEXT)
AUDIT_BATCHES = layout(
    user_id=TEXT,
    batch_no=LONG,
    tx_count=INT,
    raw_ref_ids=ArrayType(TEXT),
    batch_json=TEXT,
)
AUDIT_CALLS = layout(call_id=LONG, batch_ref=TEXT, reply_text=TEXT, error_text=TEXT)
VERDICTS = layout(raw_ref_id=TEXT, flagged=BOOLEAN)

ORDER_DOCUMENTS = layout(
    insert_id=LONG,
    order_id=TEXT,
    customer_id=TEXT,
    txn=layout(amount=DOUBLE, currency=TEXT, payment_method=TEXT),
    line_items=ArrayType(layout(sku=TEXT, quantity=LONG, price=DOUBLE)),
    metadata=layout(created_at=TEXT, fulfillment_warehouse=TEXT),
)

HOLDERS = layout(customer_id=TEXT, holder_name=TEXT, risk_score=DOUBLE)
ACCESSES = layout(
    access_id=LONG,
    customer_id=TEXT,
    ip_address=TEXT,
    hardware_id=TEXT,
    accessed_at=TIMESTAMP,
)
VERTICES = layout(
    vertex_label=TEXT,
    vertex_id=TEXT,
    holder_name=TEXT,
    risk_score=DOUBLE,
    neighbour_count=LONG,
)
EDGES = layout(edge_type=TEXT, src=TEXT, dst=TEXT, accessed_at=TIMESTAMP)
IDENTIFIER_USES = layout(kind=TEXT, identifier=TEXT, customer_id=TEXT)
LINKS = layout(customer_a=TEXT, customer_b=TEXT, shared_ips=LONG, shared_devices=LONG)
HUBS = layout(kind=TEXT, identifier=TEXT, customer_count=LONG)
WATCHLIST = layout(customer_id=TEXT, reason=TEXT)
RINGS = layout(customer_id=TEXT, ring_id=TEXT, ring_size=LONG)

SESSION_STORE = layout(session_key=TEXT, session_value=TEXT, written_at=TIMESTAMP)
SESSION_WRITES = layout(SESSION_STORE, write_id=LONG)
