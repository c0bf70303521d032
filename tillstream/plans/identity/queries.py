"""Identity resolution queries: shared IPs and devices, account rings and risk propagation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream import schemas
from tillstream.functions.times import timestamp_literal
from tillstream.jobs import stores
from tillstream.operators import identity, profiles, rings
from tillstream.plans import inputs
from tillstream.sources.dataset import load, table_path
from tillstream.sources.tables import read_table

RINGS_SNAPSHOT_TIME = datetime(2025, 4, 1, tzinfo=UTC)


def _load_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_holders")


def _load_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "account_accesses")


def identity_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the identity graph's vertices: customers, IP addresses and devices."""
    return identity.identity_vertices(
        _load_holders(spark, data_dir), _load_accesses(spark, data_dir)
    )


def reload_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the stored identity graph, and return its edges."""
    graph_path = f"{inputs.prepare_workspace(spark)}/identity_graph"
    holders_path = table_path(data_dir, "account_holders")
    stores.reload_identity_graph(
        spark, holders_path, table_path(data_dir, "account_accesses"), graph_path
    )
    return read_table(spark, f"{graph_path}/edges", schemas.EDGES)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per customer with risk, payments, orders, identifiers and cart."""
    return profiles.build_customer_profiles(
        _load_holders(spark, data_dir),
        inputs.payments(spark, data_dir),
        inputs.orders(spark, data_dir),
        _load_accesses(spark, data_dir),
        inputs.load_active_sessions(spark, data_dir),
    )


def shared_identifier_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer pairs that share an IP or device, plus a hub report, and return the pairs."""
    workspace = inputs.prepare_workspace(spark)
    stores.reload_links(spark, table_path(data_dir, "account_accesses"), workspace)
    return read_table(spark, f"{workspace}/links", schemas.LINKS)


def identifier_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List IP addresses and devices that are shared too widely to link their customers."""
    return identity.identifier_hubs(inputs.load_identifier_uses(spark, data_dir))


def shared_ip_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that use an IP address within five minutes of another account."""
    return identity.shared_ip_handovers(_load_accesses(spark, data_dir))


def transaction_last_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with the IP address and device of its user's latest access."""
    payments = inputs.payments(spark, data_dir)
    return identity.transaction_last_access(payments, _load_accesses(spark, data_dir))


def new_device_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments made within an hour of an additional device first accessing the account."""
    payments = inputs.materialize_payments(
        spark, data_dir, "user_id", "amount", "event_time"
    )
    return identity.new_device_payments(payments, _load_accesses(spark, data_dir))


def linked_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directly or transitively linked customers into rings (connected components)."""
    return rings.linked_account_rings(inputs.load_identifier_uses(spark, data_dir))


def update_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rings at a fixed date, apply later accesses, and return the changed customers."""
    workspace = inputs.prepare_workspace(spark)
    accesses = _load_accesses(spark, data_dir)
    is_before_snapshot = F.col("accessed_at") < timestamp_literal(RINGS_SNAPSHOT_TIME)
    stores.apply_accesses(accesses.filter(is_before_snapshot), workspace)
    return stores.apply_accesses(
        accesses.filter(~is_before_snapshot | F.isnull("accessed_at")), workspace
    )


def ring_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ring's members, risk, total spend and anomalous payments."""
    return rings.ring_exposure(
        linked_account_rings(spark, data_dir),
        _load_holders(spark, data_dir),
        inputs.payments(spark, data_dir),
    )


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-risk accounts and their linked accounts, whose payments trigger live alerts."""
    return rings.watchlist(
        inputs.links(spark, data_dir), _load_holders(spark, data_dir)
    )


def hops_to_risky_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from each customer to the nearest high-risk account."""
    return rings.hops_to_risky_account(
        inputs.links(spark, data_dir), _load_holders(spark, data_dir)
    )


def propagate_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk along links so that accounts near high-risk ones score higher."""
    return rings.propagate_risk(
        inputs.links(spark, data_dir), _load_holders(spark, data_dir)
    )


def ring_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-core numbers to separate each ring's dense core from its peripheral accounts."""
    return rings.ring_core_numbers(inputs.links(spark, data_dir))
