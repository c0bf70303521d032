"""Build and validate nested order documents, and match them to payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import ISO_TIME_FORMAT, to_micros, parse_iso_time
from tillstream.functions.values import is_finite, coalesce_unknown
from tillstream.primitives.keyed import join_lookup, latest_per_key
from tillstream.primitives.ordered import RunningAggregate, with_running_aggregates
from tillstream.session import materialize

PAYMENT_TOLERANCE = timedelta(minutes=10)


def build_order_documents(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Nest relational order lines into their orders; an order without lines has an empty array."""
    quantity = F.col("l_quantity")
    null_string = F.lit(None).cast("string")
    item = F.struct(
        F.col("l_partkey").cast("string").alias("sku"),
        F.when(quantity < 2.0**63, quantity.try_cast("long")).alias("quantity"),
        F.try_divide("l_extendedprice", quantity).alias("price"),
    )
    line = F.struct(
        "l_linenumber", "l_partkey", quantity, "l_extendedprice", item.alias("item")
    )
    items_by_order = lines.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.sort_array(F.collect_list(line))["item"].alias("items")
    )
    created_at = F.date_format("o_orderdate", ISO_TIME_FORMAT)
    return orders.join(items_by_order, "o_orderkey", "left").select(
        F.col("o_orderkey").cast("string").alias("order_id"),
        F.col("o_custkey").cast("string").alias("customer_id"),
        F.struct(
            F.col("o_totalprice").alias("amount"),
            F.lit("USD").alias("currency"),
            null_string.alias("payment_method"),
        ).alias("txn"),
        F.coalesce("items", F.array()).alias("line_items"),
        F.struct(
            created_at.alias("created_at"), null_string.alias("fulfillment_warehouse")
        ).alias("metadata"),
    )


def current_orders(documents: DataFrame) -> DataFrame:
    """Return the most recently inserted nested document for each non-null order id."""
    return latest_per_key(
        documents.filter(F.isnotnull("order_id")), ["order_id"], ["insert_id"]
    )


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Flatten the transaction and metadata structs and parse ``created_at`` as a timestamp."""
    return documents.select(
        "insert_id",
        "order_id",
        "customer_id",
        "txn.*",
        "line_items",
        parse_iso_time(F.col("metadata.created_at")).alias("created_at"),
        F.col("metadata.fulfillment_warehouse").alias("warehouse"),
    )


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode flattened orders into one row per line, with ``sku``, ``quantity`` and ``price``."""
    return orders.select("*", F.inline("line_items")).drop("line_items")


def order_total_mismatches(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Find flattened orders whose amount differs from the line item total or cannot be verified."""

    def add_line_amount(total: Column, line: Column) -> Column:
        return total + F.when(
            is_finite(line["price"]), line["quantity"] * line["price"]
        )

    has_lines = F.zeroifnull(F.array_size("line_items")) > 0
    line_total = F.when(
        has_lines, F.aggregate("line_items", F.lit(0.0), add_line_amount)
    )
    failure_reason = (
        F.when(~has_lines, "no_lines")
        .when(F.isnull("line_total"), "bad_line")
        .when(F.isnull("amount") | ~is_finite("amount"), "no_amount")
        .when(F.abs(F.col("amount") - F.col("line_total")) > tolerance, "mismatch")
    )
    return (
        orders.withColumn("line_total", line_total)
        .select("order_id", failure_reason.alias("problem"), "amount", "line_total")
        .filter(F.isnotnull("problem"))
    )


def warehouse_sku_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by warehouse, currency and SKU, without FX conversion."""
    return (
        explode_order_lines(orders)
        .filter(F.isnotnull("sku") & F.isnotnull("quantity") & is_finite("price"))
        .groupBy(
            *(coalesce_unknown(name).alias(name) for name in ("warehouse", "currency")),
            "sku",
        )
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            F.sum(F.col("quantity") * F.col("price")).alias("revenue"),
        )
    )


def order_payment_match(
    orders: DataFrame, payments: DataFrame, tolerance: timedelta = PAYMENT_TOLERANCE
) -> DataFrame:
    """Match each flattened order to the nearest payment within ``tolerance`` and count candidates.

    Orders and payments are unioned into one timeline per customer and amount. Each payment emits
    three events: the start of its tolerance window, the payment itself, and the end of the window.
    Running aggregates over the timeline replace a range join, so no pairs are generated.
    """
    keys = ["customer_id", "amount"]
    tolerance_micros = to_micros(tolerance)
    event_micros = F.col("moment")
    created_micros = F.unix_micros("created_at").alias("moment")
    order_events = materialize(orders.select("order_id", *keys, created_micros))
    valid_payments = payments.filter(is_finite("amount")).select(
        "raw_ref_id",
        F.col("user_id").alias("customer_id"),
        "amount",
        F.unix_micros("event_time").alias("moment"),
    )
    # Events with equal timestamps sort as window start (-1), payment (0), order (0.5) and
    # window end (1), which makes both window bounds inclusive.
    payment_events = (
        join_lookup(
            valid_payments.dropna(),
            order_events.select(*keys).distinct(),
            keys,
            "left_semi",
        )
        .withColumn("turn", F.explode(F.lit([-1, 0, 1])))
        .withColumn(
            "moment", event_micros + F.col("turn").cast("long") * tolerance_micros
        )
        .withColumn("entering", -F.col("turn"))
    )
    timeline = order_events.withColumn("turn", F.lit(0.5)).unionByName(
        payment_events, allowMissingColumns=True
    )

    def build_nearest_payment_agg(direction: int) -> RunningAggregate:
        sort_key = F.struct(
            (event_micros * direction).alias("rank"), "raw_ref_id", "moment"
        )
        return RunningAggregate(
            "min", F.when(F.col("turn") == 0, sort_key), backward=direction > 0
        )

    def build_candidate(side: str) -> Column:
        delay = F.col(f"{side}.moment") - event_micros
        candidate = F.struct(
            F.abs(delay).alias("distance"), f"{side}.raw_ref_id", delay.alias("delay")
        )
        return F.when(F.abs(delay) <= tolerance_micros, candidate)

    aggregated = with_running_aggregates(
        materialize(timeline),
        keys,
        ["moment", "turn", "raw_ref_id", "order_id"],
        in_reach=RunningAggregate("sum", F.col("entering")),
        before=build_nearest_payment_agg(-1),
        after=build_nearest_payment_agg(1),
    )
    best_match = F.least(build_candidate("before"), build_candidate("after"))
    return aggregated.filter(F.isnotnull("order_id")).select(
        "order_id",
        F.zeroifnull("in_reach").alias("candidate_count"),
        best_match["raw_ref_id"].alias("raw_ref_id"),
        (best_match["delay"] / 1e6).alias("delay_seconds"),
    )
