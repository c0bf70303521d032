"""Detect rings of linked accounts and propagate risk through links and payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import symmetrize_edges, find_connected_components
from tillstream.graph.cores import compute_core_numbers
from tillstream.graph.distances import find_nearest_sources
from tillstream.graph.smoothing import smooth, smooth_by_component
from tillstream.operators.audit import detect_amount_anomalies
from tillstream.operators.identity import (
    HIGH_RISK_THRESHOLD,
    MAX_CUSTOMERS_PER_IDENTIFIER,
    customer_risk_scores,
    high_risk_customer_ids,
    group_by_shared_identifier,
)
from tillstream.operators.spending import customer_spend
from tillstream.primitives.keyed import join_lookup, filter_by_keys
from tillstream.session import materialize


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert linked customer pairs to graph edges."""
    return links.select(
        F.col("customer_a").alias("src"), F.col("customer_b").alias("dst")
    )


def linked_account_rings(
    uses: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER
) -> DataFrame:
    """Assign each linked customer to a ring, a connected component of the shared-identifier graph.

    The ring id is its smallest customer id. Raises if the components do not converge.
    """
    return _build_rings(group_by_shared_identifier(uses, max_customers))


def _build_rings(groups: DataFrame) -> DataFrame:
    # A star graph per group gives the same connected components as generating all pairs.
    star_edges = groups.select(
        F.get("customers", 0).alias("src"), F.explode("customers").alias("dst")
    )
    members = find_connected_components(materialize(star_edges.filter("src != dst")))
    rings = members.groupBy("root").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return join_lookup(members, rings, ["root"]).select(
        F.col("node").alias("customer_id"), "ring_id", "ring_size"
    )


def compute_ring_changes(
    rings: DataFrame,
    existing_uses: DataFrame,
    new_uses: DataFrame,
    max_customers: int = MAX_CUSTOMERS_PER_IDENTIFIER,
) -> DataFrame:
    """Return customers whose ring changes when ``new_uses`` is added to ``existing_uses``.

    ``rings`` must reflect ``existing_uses``. Only rings affected by a changed identifier are
    recomputed, from their members' identifiers. Rings may merge, or split when an identifier
    becomes a hub by exceeding ``max_customers``.
    """
    identifier_keys = ["kind", "identifier"]
    all_uses = existing_uses.unionByName(new_uses)

    def get_identifier_groups(identifiers: DataFrame, uses: DataFrame) -> DataFrame:
        return group_by_shared_identifier(
            filter_by_keys(uses, identifiers, identifier_keys), max_customers
        )

    seed_customers = materialize(
        get_identifier_groups(new_uses, all_uses)
        .union(get_identifier_groups(new_uses, existing_uses))
        .select(F.explode("customers").alias("customer_id"))
        .distinct()
    )
    stale_ring_ids = materialize(filter_by_keys(rings, seed_customers, ["customer_id"]))
    stale_rings = materialize(filter_by_keys(rings, stale_ring_ids, ["ring_id"]))

    affected_customers = seed_customers.union(stale_rings.select("customer_id"))
    affected_uses = materialize(
        filter_by_keys(all_uses, affected_customers, ["customer_id"])
    )
    return compare_rings(
        stale_rings, _build_rings(get_identifier_groups(affected_uses, all_uses))
    )


def compare_rings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return customers whose ring id or size differs between two tables; NULL means no ring."""
    return (
        old.toDF("customer_id", "old_ring_id", "old_ring_size")
        .join(
            new.toDF("customer_id", "new_ring_id", "new_ring_size"),
            "customer_id",
            "full",
        )
        .filter(
            ~F.equal_null("old_ring_id", "new_ring_id")
            | ~F.equal_null("old_ring_size", "new_ring_size")
        )
    )


def ring_exposure(
    rings: DataFrame, account_holders: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate member risk, payment volume and anomaly counts per ring."""
    anomaly_counts = (
        detect_amount_anomalies(payments)
        .groupBy(F.col("user_id").alias("customer_id"))
        .count()
    )
    return (
        rings.join(customer_risk_scores(account_holders), "customer_id", "left")
        .join(customer_spend(payments), "customer_id", "left")
        .join(anomaly_counts, "customer_id", "left")
        .groupBy("ring_id", "ring_size")
        .agg(
            F.max("risk_score").alias("max_risk"),
            F.count_if(F.col("risk_score") >= HIGH_RISK_THRESHOLD).alias(
                "risky_members"
            ),
            F.sum(F.zeroifnull("tx_count")).alias("tx_count"),
            F.sum(F.zeroifnull("tx_amount")).alias("total_amount"),
            F.sum(F.zeroifnull("count")).alias("anomaly_count"),
        )
    )


def hops_to_risky_account(links: DataFrame, account_holders: DataFrame) -> DataFrame:
    """Compute each customer's hop count to the nearest high-risk customer, if one is reachable."""
    nearest = find_nearest_sources(
        links_to_edges(links), high_risk_customer_ids(account_holders).toDF("node")
    )
    return nearest.toDF("customer_id", "hops", "nearest_risky_id")


def ring_core_numbers(links: DataFrame) -> DataFrame:
    """Compute each linked customer's k-core number: 1 on a chain, higher in a dense subgraph."""
    return compute_core_numbers(links_to_edges(links)).toDF(
        "customer_id", "link_count", "core_number"
    )


def watchlist(links: DataFrame, account_holders: DataFrame) -> DataFrame:
    """Return high-risk customers and their direct neighbors, deduplicated, with a ``reason``."""
    high_risk = high_risk_customer_ids(account_holders)
    edges = symmetrize_edges(links_to_edges(links)).toDF("customer_id", "neighbour")
    high_risk_edges = join_lookup(edges, high_risk, ["customer_id"], "left_semi")
    reason = F.when(F.bool_or("risky"), "risky_account").otherwise("linked_account")
    return (
        high_risk.withColumn("risky", F.lit(True))
        .union(high_risk_edges.select("neighbour", F.lit(False)))
        .groupBy("customer_id")
        .agg(reason.alias("reason"))
    )


def propagate_risk(
    links: DataFrame, account_holders: DataFrame, neighbor_weight: float = 0.5
) -> DataFrame:
    """Smooth risk by blending each customer's own score with their neighbors' mean smoothed score."""
    edges = links_to_edges(links).withColumn("weight", F.lit(1))
    seeds = customer_risk_scores(account_holders).toDF("node", "seed")
    smoothed = smooth_by_component(
        edges, seeds, neighbor_weight, relative_error=1e-4, absolute_error=1e-9
    )
    return smoothed.select("node", "seed", "value", "degree").toDF(
        "customer_id", "own_risk", "linked_risk", "link_count"
    )


def merchant_risk_rank(
    edges: DataFrame, account_holders: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Score merchants by personalized PageRank on the payment graph, restarting at high-risk users.

    On an undirected graph, a node's rank divided by its weighted degree is a damped mean of the
    same ratio over its neighbors. This function solves that system of equations.
    """
    graph = materialize(
        edges.select(
            F.concat(F.lit("u"), "user_id").alias("src"),
            F.concat(F.lit("m"), "merchant_id").alias("dst"),
            F.col("tx_count").alias("weight"),
        )
    )
    high_risk = high_risk_customer_ids(account_holders).select(
        F.concat(F.lit("u"), "customer_id").alias("src")
    )
    users = materialize(
        graph.groupBy("src")
        .agg(F.sum("weight").alias("weight"))
        .join(high_risk.withColumn("risky", F.lit(True)), "src", "left")
    )
    source_count, total_weight = users.agg(F.count("risky"), F.sum("weight")).first()
    seed = 1 / (F.col("weight") * float(source_count))
    seeds = users.filter("risky").select(F.col("src").alias("node"), seed.alias("seed"))
    normalized_ranks = smooth(
        graph,
        seeds,
        damping,
        relative_error=1e-3,
        absolute_error=1e-12 / (total_weight or 1),
    )
    merchants = graph.groupBy(F.col("dst").alias("node")).agg(
        F.sum("weight").alias("tx_count")
    )
    return merchants.join(normalized_ranks, "node").select(
        F.substr("node", F.lit(2)).alias("merchant_id"),
        "tx_count",
        (F.col("value") * F.col("tx_count")).alias("score"),
    )
