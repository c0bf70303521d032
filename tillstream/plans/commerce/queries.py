"""Queries that load and analyze the order and session stores."""

from pyspark.sql import DataFrame, SparkSession

from tillstream import schemas
from tillstream.jobs import stores
from tillstream.operators import orders, sessions
from tillstream.plans import inputs
from tillstream.sources.dataset import load, table_path
from tillstream.sources.tables import read_table


def build_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build nested order documents from the relational order and line item tables."""
    return orders.build_order_documents(
        load(spark, data_dir, "orders"), load(spark, data_dir, "lineitem")
    )


def reload_order_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the order store with every order's current version, and return it flattened."""
    store_path = f"{inputs.prepare_workspace(spark)}/orders"
    stores.reload_order_store(
        spark, table_path(data_dir, "order_documents"), store_path
    )
    documents = read_table(spark, store_path, schemas.ORDER_DOCUMENTS)
    return orders.flatten_orders(documents).drop("insert_id")


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose charged total does not match their line items."""
    return orders.order_total_mismatches(inputs.orders(spark, data_dir))


def warehouse_sku_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units and revenue per warehouse, currency and SKU."""
    return orders.warehouse_sku_sales(inputs.orders(spark, data_dir))


def order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its nearest payment to identify unpaid and double-paid orders."""
    return orders.order_payment_match(
        inputs.orders(spark, data_dir), inputs.payments(spark, data_dir)
    )


def reload_session_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the session store from its write log, and return the decoded sessions."""
    store_path = f"{inputs.prepare_workspace(spark)}/sessions"
    stores.reload_session_store(
        spark, table_path(data_dir, "session_writes"), store_path
    )
    return sessions.decode_sessions(
        read_table(spark, store_path, schemas.SESSION_STORE)
    ).select(
        "session_key",
        "customer_id",
        "ip_address",
        "device_id",
        "current_page",
        "cart",
        "written_at",
        "session_value",
    )


def active_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items in active carts, valued at the last price paid."""
    return sessions.active_cart_items(
        inputs.load_active_sessions(spark, data_dir), inputs.orders(spark, data_dir)
    )


def cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many customers ordered each SKU within a day of having it in their cart."""
    session_writes = load(spark, data_dir, "session_writes")
    return sessions.cart_conversion(session_writes, inputs.orders(spark, data_dir))


def session_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each active session for an unrecognized IP or device, or a shared IP."""
    accesses = load(spark, data_dir, "account_accesses")
    return sessions.check_session_identity(
        inputs.load_active_sessions(spark, data_dir), accesses
    )
