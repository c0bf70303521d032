"""Session store operators. Each customer has one JSON value, with a JSON-encoded cart string."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.json_text import (
    is_object,
    member,
    string_value,
    with_parsed_json,
)
from tillstream.functions.times import floor_to_multiple, to_micros
from tillstream.functions.values import is_non_empty, is_finite
from tillstream.operators.orders import explode_order_lines
from tillstream.primitives.keyed import join_lookup, latest_per_key
from tillstream.session import materialize

KEY_PREFIX = "session:active:"
WRITE_ORDER = ("written_at", "write_id")
_TEXT_FIELDS = ("ip_address", "device_id", "current_page")


def decode_sessions(entries: DataFrame) -> DataFrame:
    """Parse active-session entries into columns, dropping values that are not JSON objects.

    The customer id comes from the key. Non-string fields become NULL. ``cart`` holds the string
    elements of the nested JSON array, and is empty if that array is malformed.
    """
    active = entries.filter(F.col("session_key").startswith(KEY_PREFIX))
    parsed = with_parsed_json(active, "session_value", standard=True)
    extracted = parsed.filter(is_object()).select(
        *entries.columns,
        F.substr("session_key", F.lit(len(KEY_PREFIX) + 1)).alias("customer_id"),
        *(string_value(member(name)).alias(name) for name in _TEXT_FIELDS),
        string_value(member("items_in_cart")).alias("cart"),
    )
    skus = F.array_compact(F.transform(member(kind="array<variant>"), string_value))
    parsed_carts = with_parsed_json(extracted, "cart", standard=True)
    return parsed_carts.withColumn("cart", F.coalesce(skus, F.array())).drop("document")


def latest_active_sessions(writes: DataFrame) -> DataFrame:
    """Decode each customer's latest session write, omitting it if it is a delete or malformed."""
    return decode_sessions(latest_per_key(writes, ["session_key"], WRITE_ORDER))


def build_session_snapshot(writes: DataFrame) -> DataFrame:
    """Build a snapshot of the store with one key and reserialized value per active session."""
    value = F.struct(
        "customer_id", *_TEXT_FIELDS, F.to_json("cart").alias("items_in_cart")
    )
    return latest_active_sessions(writes).select(
        "session_key",
        F.to_json(value, {"ignoreNullFields": "false"}).alias("session_value"),
        "written_at",
    )


def active_cart_items(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate active cart items by SKU, valued at each SKU's latest order price."""
    latest_prices = (
        explode_order_lines(orders)
        .filter(is_finite("price"))
        .groupBy("sku")
        .agg(F.max(F.struct("insert_id", "price"))["price"].alias("last_price"))
    )
    return (
        sessions.select("customer_id", F.explode_outer("cart").alias("sku"))
        .dropna()
        .groupBy("sku")
        .agg(
            F.count_distinct("customer_id").alias("session_count"),
            F.count("*").alias("units"),
        )
        .join(latest_prices, "sku", "left")
        .withColumn("cart_value", F.col("units") * F.col("last_price"))
    )


def cart_conversion(
    writes: DataFrame,
    orders: DataFrame,
    conversion_window: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute the share of customers with each SKU in their cart who went on to order it.

    Events are grouped into time buckets of length ``conversion_window``. An order is a conversion
    if it is at or after the bucket's first cart event, or within the window of the previous
    bucket's last cart event. This needs only aggregations and avoids joining carts to orders.
    """
    window_micros = to_micros(conversion_window)
    event_micros = F.col("moment")

    def build_event(kind: str, micros: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), micros.alias("moment"))

    def get_event_time(kind: str) -> Column:
        return F.when(F.col("kind") == kind, event_micros)

    written_micros = F.unix_micros("written_at")
    cart_events = (
        decode_sessions(writes)
        .withColumn("sku", F.explode_outer("cart"))
        .select(
            "sku",
            "customer_id",
            F.inline(
                F.array(
                    build_event("carted", written_micros),
                    build_event("lapsed", written_micros + window_micros),
                )
            ),
        )
    )
    order_events = explode_order_lines(orders).select(
        "sku", "customer_id", F.lit("ordered"), F.unix_micros("created_at")
    )
    is_converted = (
        F.min(get_event_time("carted")) <= F.max(get_event_time("ordered"))
    ) | (F.min(get_event_time("ordered")) <= F.max(get_event_time("lapsed")))
    return (
        cart_events.union(order_events)
        .dropna()
        .groupBy("sku", "customer_id", floor_to_multiple(event_micros, window_micros))
        .agg(
            is_converted.alias("bought"),
            F.bool_or(F.col("kind") != "ordered").alias("carted"),
        )
        .filter("carted")
        .groupBy("sku", "customer_id")
        .agg(F.bool_or("bought").alias("bought"))
        .groupBy("sku")
        .agg(
            F.count("*").alias("cart_customers"),
            F.count_if("bought").alias("buying_customers"),
        )
        .withColumn("conversion", F.col("buying_customers") / F.col("cart_customers"))
    )


def check_session_identity(sessions: DataFrame, accesses: DataFrame) -> DataFrame:
    """Check each session's IP address and device against the customer's access history.

    Also count the other sessions on the same IP address.
    """
    session_identifiers = materialize(
        sessions.select("customer_id", "ip_address", "device_id")
    )
    access_history = accesses.select(
        "customer_id", F.col("ip_address").alias("seen_address"), "hardware_id"
    )
    match_flags = (
        join_lookup(access_history, session_identifiers, ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.bool_or(F.col("seen_address") == F.col("ip_address")).alias("ip_known"),
            F.bool_or(F.col("hardware_id") == F.col("device_id")).alias("device_known"),
        )
    )
    with_ip_counts = join_lookup(
        session_identifiers,
        session_identifiers.groupBy("ip_address").count(),
        ["ip_address"],
    )
    return (
        with_ip_counts.join(match_flags, "customer_id", "left")
        .fillna(False, ["ip_known", "device_known"])
        .select(
            *session_identifiers.columns,
            F.when(is_non_empty("ip_address"), F.col("ip_known")).alias("ip_known"),
            F.when(is_non_empty("device_id"), F.col("device_known")).alias(
                "device_known"
            ),
            F.when(is_non_empty("ip_address"), F.col("count") - 1).alias(
                "other_sessions_on_ip"
            ),
        )
    )
