"""Modularity-based community detection on the graph of users and merchants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import (
    ConvergenceError,
    symmetrize_edges,
    find_connected_components,
)
from tillstream.primitives.keyed import join_lookup, hint_shuffle_join
from tillstream.session import materialize, materialize_as_table


def detect_spending_communities(
    edges: DataFrame,
    links: DataFrame,
    link_weight: float = 5.0,
    min_gain: float = 0.01,
    max_sweeps: int = 100,
) -> DataFrame:
    """Assign every user and merchant in ``edges`` and ``links`` to one community.

    A payment has weight 1, and a link between two users has ``link_weight``. Linked users start
    in the same community, and each merchant in a separate one. Each sweep moves merchants, then
    users, to the community with the highest modularity gain, and merges pairs of communities
    where that improves modularity. The search stops at the first sweep that gains less than
    ``min_gain``, and raises ``ConvergenceError`` if none does within ``max_sweeps``. A community's
    id is its smallest member id.
    """
    payment_edges = edges.select(
        _node_struct("user", "user_id"),
        _node_struct("merchant", "merchant_id"),
        "tx_count",
    )
    link_edges = links.select(
        _node_struct("user", "customer_a"), _node_struct("user", "customer_b")
    )
    all_edges = payment_edges.union(link_edges.withColumn("weight", F.lit(link_weight)))
    all_edges = materialize(all_edges.toDF("src", "dst", "weight"))

    # Nodes are keyed by a hash of their kind and id; a collision would only group two together.
    hashed_ids = {"src": F.xxhash64("src"), "dst": F.xxhash64("dst")}
    is_link = F.col("src.node_kind") == F.col("dst.node_kind")
    hashed_edges = materialize_as_table(
        all_edges.withColumns({"is_link": is_link, **hashed_ids})
    )
    strengths = (
        symmetrize_edges(all_edges)
        .groupBy("src")
        .agg(F.sum("weight").alias("strength"))
    )
    node_lookup = materialize_as_table(
        strengths.select("src.*", hashed_ids["src"].alias("src"), "strength")
    )
    total_strength = node_lookup.agg(F.sum("strength")).first()[0] or 1.0

    # Each edge is stored once, with a user as src. A step shuffles only the moving nodes' edges.
    reversed_edges = hashed_edges.withColumns(
        {"src": F.col("dst"), "dst": F.col("src")}
    )
    merchant_edges = reversed_edges.filter("NOT is_link")
    user_edges = hashed_edges.union(reversed_edges.filter("is_link"))
    is_user = F.col("node_kind") == "user"
    nodes = _initialize_communities(
        hashed_edges, node_lookup.drop("node_id"), total_strength
    )
    prev_modularity = -1.0
    for _ in range(max_sweeps):
        moved = _move_nodes(
            user_edges,
            _move_nodes(merchant_edges, nodes, ~is_user, total_strength),
            is_user,
            total_strength,
        )
        gains = materialize(_modularity_gains(hashed_edges, moved, total_strength))
        modularity = (
            gains.filter("src = dst").agg(F.zeroifnull(F.sum("gain"))).first()[0]
            / total_strength
        )
        if modularity < prev_modularity + min_gain:
            best = (moved if modularity > prev_modularity else nodes).select(
                "src", "community"
            )
            return _add_community_stats(
                materialize(
                    node_lookup.join(hint_shuffle_join(best), "src").drop(
                        "src", "strength"
                    )
                )
            )
        nodes = _merge(moved, gains)
        prev_modularity = modularity
    raise ConvergenceError(
        f"Communities were still improving after {max_sweeps} sweeps."
    )


def _node_struct(kind: str, id_column: str) -> Column:
    return F.struct(F.lit(kind).alias("node_kind"), F.col(id_column).alias("node_id"))


def _community_volumes(nodes: DataFrame) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("strength").alias("volume"))


def _modularity_gains(
    edges: DataFrame, nodes: DataFrame, total_strength: float
) -> DataFrame:
    """Return observed minus expected edge weight within and between adjacent communities."""
    community_edges = edges.drop("is_link")
    volumes = _community_volumes(nodes)
    for endpoint in ("src", "dst"):
        joined = community_edges.join(
            hint_shuffle_join(nodes.select(F.col("src").alias(endpoint), "community")),
            endpoint,
        )
        community_edges = joined.withColumn(endpoint, F.col("community")).select(
            "src", "dst", "weight"
        )
    self_loops = nodes.select("community", "community", F.lit(0.0))
    community_edges = symmetrize_edges(community_edges).union(self_loops)
    pair_weights = community_edges.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight")
    )
    for endpoint in ("src", "dst"):
        pair_weights = join_lookup(
            pair_weights,
            hint_shuffle_join(volumes.toDF(endpoint, f"{endpoint}_volume")),
            [endpoint],
        )
    expected_weight = F.col("src_volume") * F.col("dst_volume") / total_strength
    return pair_weights.select(
        "src", "dst", (F.col("weight") - expected_weight).alias("gain")
    )


def _best_merge_targets(gains: DataFrame) -> DataFrame:
    best_target = F.max(F.struct("gain", "dst"))["dst"].alias("dst")
    return gains.filter("src != dst AND gain > 0").groupBy("src").agg(best_target)


def _relabel_communities(nodes: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = join_lookup(
        nodes,
        hint_shuffle_join(label_mapping.toDF("community", "new")),
        ["community"],
        "left",
    )
    relabelled = joined.withColumn("community", F.coalesce("new", "community"))
    return materialize_as_table(relabelled.select(nodes.columns))


def _initialize_communities(
    edges: DataFrame, nodes: DataFrame, total_strength: float
) -> DataFrame:
    """Group each component of linked users, and each other user, with its highest-gain merchant."""
    components = hint_shuffle_join(
        find_connected_components(edges.filter("is_link AND src != dst")).toDF(
            "src", "root"
        )
    )
    seeded = nodes.join(components, "src", "left").withColumn(
        "community", F.coalesce("root", "src")
    )
    seeded = materialize_as_table(seeded.drop("root"))
    merge_targets = _best_merge_targets(
        _modularity_gains(edges, seeded, total_strength)
    )
    users = hint_shuffle_join(nodes.filter("node_kind = 'user'"))
    return _relabel_communities(seeded, merge_targets.join(users, "src", "semi"))


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, is_active: Column, total_strength: float
) -> DataFrame:
    """Move each active node to its highest-gain community. Ties favour the current community."""
    active_nodes = nodes.filter(is_active).withColumnRenamed("community", "own")
    neighbours = edges.join(
        hint_shuffle_join(nodes.select(F.col("src").alias("dst"), "community")), "dst"
    )
    candidates = (
        neighbours.select("src", "community", "weight")
        .union(active_nodes.select("src", "own", F.lit(0.0)))
        .groupBy("src", "community")
        .agg(F.sum("weight").alias("pull"))
    )
    is_current = F.col("community") == F.col("own")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("pull") - F.col("strength") * volume_without_node / total_strength
    reassigned = (
        join_lookup(
            candidates.join(hint_shuffle_join(active_nodes), "src"),
            hint_shuffle_join(_community_volumes(nodes)),
            ["community"],
        )
        .groupBy("src", "node_kind", "strength")
        .agg(
            F.max(F.struct(gain, is_current, "community"))["community"].alias(
                "community"
            )
        )
    )
    return materialize_as_table(nodes.filter(~is_active).unionByName(reassigned))


def _merge(nodes: DataFrame, gains: DataFrame) -> DataFrame:
    """Merge pairs of communities that are each other's best merge target."""
    pairs = (
        _best_merge_targets(gains)
        .groupBy(F.greatest("src", "dst"), F.least("src", "dst"))
        .count()
    )
    return _relabel_communities(nodes, pairs.filter("count = 2").drop("count"))


def _add_community_stats(members: DataFrame) -> DataFrame:
    communities = members.groupBy("community").agg(
        F.min(F.concat_ws(":", "node_kind", "node_id")).alias("community_id"),
        F.count_if(F.col("node_kind") == "user").alias("user_count"),
        F.count_if(F.col("node_kind") == "merchant").alias("merchant_count"),
    )
    return join_lookup(members, hint_shuffle_join(communities), ["community"]).drop(
        "community"
    )
