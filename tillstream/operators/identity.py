"""The identity graph of customers and the IP addresses and devices they use."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import seconds_between
from tillstream.functions.values import is_non_empty
from tillstream.operators.audit import has_time_and_known_user
from tillstream.primitives.keyed import join_lookup, top_n_per_key
from tillstream.primitives.ordered import (
    RunningAggregate,
    with_rolling_aggregates,
    with_running_aggregates,
    with_previous_row,
)
from tillstream.session import materialize

# Vertex labels and edge types of the stored graph.
CUSTOMER = "Customer"
ADDRESS = "IPAddress"
DEVICE = "Device"
ACCESSED_FROM = "ACCESSED_FROM"
REGISTERED_DEVICE = "REGISTERED_DEVICE"

# An identifier with more customers is a hub, such as a proxy, and does not imply they are related.
MAX_CUSTOMERS_PER_IDENTIFIER = 20
HIGH_RISK_THRESHOLD = 0.8


def _explode_identifiers() -> Column:
    """Explode an access into ``kind`` and ``identifier`` rows for its IP address and device."""
    identifiers = F.create_map(
        F.lit(ADDRESS), "ip_address", F.lit(DEVICE), "hardware_id"
    )
    return F.explode(identifiers).alias("kind", "identifier")


def _with_identifiers(accesses: DataFrame) -> DataFrame:
    return accesses.select("*", _explode_identifiers()).filter(
        is_non_empty("identifier")
    )


def identifier_uses(accesses: DataFrame) -> DataFrame:
    """Return the distinct identifier-customer pairs."""
    pairs = _with_identifiers(accesses).select("kind", "identifier", "customer_id")
    return pairs.dropna().distinct()


def _valid_risk() -> Column:
    return F.when(F.col("risk_score").between(0.0, 1.0), F.col("risk_score"))


def customer_risk_scores(customers: DataFrame) -> DataFrame:
    """Return each customer's maximum ``risk_score`` within [0, 1], or NULL if there is none."""
    return customers.groupBy("customer_id").agg(
        F.max(_valid_risk()).alias("risk_score")
    )


def high_risk_customer_ids(
    customers: DataFrame, threshold: float = HIGH_RISK_THRESHOLD
) -> DataFrame:
    """Return the ids of customers with a valid risk score of at least ``threshold``."""
    return customers.filter(_valid_risk() >= threshold).select("customer_id").distinct()


def identity_vertices(customers: DataFrame, accesses: DataFrame) -> DataFrame:
    """Build customer (with name and risk), IP address and device vertices with their degrees."""

    def vertex_struct(label: Column, id_column: str, neighbour_column: str) -> Column:
        has_neighbour = F.isnotnull(neighbour_column).alias("linked")
        return F.struct(
            label.alias("vertex_label"),
            F.col(id_column).alias("vertex_id"),
            has_neighbour,
        )

    pairs = (
        accesses.select("customer_id", _explode_identifiers())
        .withColumn("identifier", F.nullif("identifier", F.lit("")))
        .distinct()
    )
    endpoints = F.array(
        vertex_struct(F.lit(CUSTOMER), "customer_id", "identifier"),
        vertex_struct(F.col("kind"), "identifier", "customer_id"),
    )
    customer_vertices = customers.withColumnRenamed("customer_id", "vertex_id")
    return (
        pairs.select(F.inline(endpoints))
        .unionByName(
            customer_vertices.withColumn("vertex_label", F.lit(CUSTOMER)),
            allowMissingColumns=True,
        )
        .filter(F.isnotnull("vertex_id"))
        .groupBy("vertex_label", "vertex_id")
        .agg(
            F.min("holder_name").alias("holder_name"),
            F.max(_valid_risk()).alias("risk_score"),
            F.count_if("linked").alias("neighbour_count"),
        )
    )


def identity_edges(accesses: DataFrame) -> DataFrame:
    """Build one edge per customer, IP address and access time, and one per customer and device."""
    is_ip_address = F.col("kind") == ADDRESS
    return (
        _with_identifiers(accesses.filter(F.isnotnull("customer_id")))
        .select(
            F.when(is_ip_address, ACCESSED_FROM)
            .otherwise(REGISTERED_DEVICE)
            .alias("edge_type"),
            F.col("customer_id").alias("src"),
            F.col("identifier").alias("dst"),
            F.when(is_ip_address, F.col("accessed_at")).alias("accessed_at"),
        )
        .distinct()
    )


def build_identity_graph(
    customers: DataFrame, accesses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the identity graph's vertices and edges."""
    return identity_vertices(customers, accesses), identity_edges(accesses)


def identifier_hubs(
    usage: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Return the identifiers shared too widely to link customers, with their customer counts."""
    customer_counts = usage.groupBy("kind", "identifier").agg(
        F.count("*").alias("customer_count")
    )
    return customer_counts.filter(F.col("customer_count") > max_customers)


def group_by_shared_identifier(
    usage: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Collect the sorted ``customers`` of each shared identifier, excluding hubs.

    ``max_customers + 1`` rows are enough to detect a hub, so the rest are never collected.
    """
    return (
        top_n_per_key(usage, ["kind", "identifier"], ["customer_id"], max_customers + 1)
        .groupBy("kind", "identifier")
        .agg(F.sort_array(F.collect_list("customer_id")).alias("customers"))
        .filter(F.size("customers").between(2, max_customers))
    )


def shared_identifier_links(
    usage: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Return pairs of customers who share an IP address or device, excluding hubs."""
    remaining_customers = F.slice("customers", F.col("position") + 2, max_customers)
    return (
        group_by_shared_identifier(usage, max_customers)
        .select("*", F.posexplode("customers").alias("position", "customer_a"))
        .select(
            "kind", "customer_a", F.explode(remaining_customers).alias("customer_b")
        )
        .groupBy("customer_a", "customer_b")
        .agg(
            F.count_if(F.col("kind") == ADDRESS).alias("shared_ips"),
            F.count_if(F.col("kind") == DEVICE).alias("shared_devices"),
        )
    )


def has_customer_time_and_ip() -> Column:
    """Return whether an access has a customer id, a timestamp and an IP address."""
    return (
        F.isnotnull("customer_id")
        & F.isnotnull("accessed_at")
        & is_non_empty("ip_address")
    )


def shared_ip_handovers(
    accesses: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find accesses that directly follow another customer's from the same IP within ``max_gap``."""
    valid_accesses = materialize(accesses.filter(has_customer_time_and_ip()).distinct())
    with_previous = with_previous_row(
        valid_accesses,
        ["ip_address"],
        ["accessed_at", "access_id"],
        "customer_id",
        "hardware_id",
    )
    same_device = is_non_empty("hardware_id") & (
        F.col("hardware_id") == F.col("previous.hardware_id")
    )
    return (
        with_previous.select(
            "access_id",
            "ip_address",
            "customer_id",
            F.col("previous.customer_id").alias("previous_customer_id"),
            seconds_between("previous.accessed_at", "accessed_at").alias("gap_seconds"),
            F.coalesce(same_device, F.lit(False)).alias("same_device"),
        )
        .filter(F.col("customer_id") != F.col("previous_customer_id"))
        .filter(F.col("gap_seconds") <= max_gap.total_seconds())
    )


def transaction_last_access(payments: DataFrame, accesses: DataFrame) -> DataFrame:
    """As-of join each payment to its user's latest access at or before it, with no age limit.

    Both inputs are unioned into one timeline, where a running maximum forward-fills the access.
    """
    access = F.struct("accessed_at", "access_id", "ip_address", "hardware_id")
    access_events = (
        accesses.dropna(subset=["customer_id", "accessed_at"])
        .distinct()
        .select(
            F.col("customer_id").alias("user_id"),
            F.col("accessed_at").alias("event_time"),
            "access_id",
            access.alias("access"),
        )
    )
    payment_events = payments.filter(has_time_and_known_user()).select(
        "raw_ref_id", "user_id", "event_time"
    )
    timeline = materialize(
        payment_events.unionByName(access_events, allowMissingColumns=True)
    )
    # An access has a NULL raw_ref_id, so it sorts before a payment with the same timestamp.
    order_by = ["event_time", "raw_ref_id", "access_id"]
    filled = with_running_aggregates(
        timeline, ["user_id"], order_by, last=RunningAggregate("max", F.col("access"))
    )
    return filled.filter(F.isnull("access")).select(
        "raw_ref_id",
        "user_id",
        "last.access_id",
        "last.ip_address",
        "last.hardware_id",
        seconds_between("last.accessed_at", "event_time").alias("age_seconds"),
    )


def new_device_payments(
    payments: DataFrame,
    accesses: DataFrame,
    max_device_age: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find payments made soon after an additional device appears, a sign of account takeover."""
    device_first_seen = (
        accesses.filter(is_non_empty("hardware_id") & F.isnotnull("accessed_at"))
        .groupBy(F.col("customer_id").alias("user_id"), "hardware_id")
        .agg(F.min("accessed_at").alias("event_time"))
    )
    user_first_seen = device_first_seen.groupBy("user_id").agg(
        F.min("event_time").alias("first_time")
    )
    new_devices = join_lookup(device_first_seen, user_first_seen, ["user_id"]).filter(
        "event_time > first_time"
    )
    payment_events = payments.select("raw_ref_id", "user_id", "amount", "event_time")
    enriched = with_rolling_aggregates(
        payment_events.filter(has_time_and_known_user()),
        materialize(new_devices),
        ["user_id"],
        "event_time",
        max_device_age,
        debut=RunningAggregate("max", F.struct("event_time", "hardware_id")),
    )
    device_age = seconds_between("debut.event_time", "event_time").alias(
        "device_age_seconds"
    )
    return enriched.filter(F.isnotnull("debut")).select(
        *payment_events.columns, "debut.hardware_id", device_age
    )
