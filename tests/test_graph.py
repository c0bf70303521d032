"""Tests for graph algorithms against closed-form and dense linear algebra solutions."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    get_expected_rows,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)
from tillstream.graph.components import ConvergenceError, find_connected_components
from tillstream.graph.cores import compute_core_numbers
from tillstream.graph.distances import find_nearest_sources
from tillstream.graph.smoothing import smooth
from tillstream.operators import similarity
from tillstream.operators.communities import detect_spending_communities
from tillstream.operators.similarity import similar_spenders
from tillstream.plans.identity.queries import propagate_risk
from tillstream.plans.spending import queries as spending
from tillstream.schemas import LINKS
from tillstream.session import materialize_as_table

EDGE_SCHEMA = "src string, dst string"
PAYMENT_EDGE_SCHEMA = "user_id string, merchant_id string, tx_count long"
CHAIN_NODES = [f"{n:04}" for n in range(1500)]


@pytest.fixture
def chain(spark):
    return create_df(spark, EDGE_SCHEMA, zip(CHAIN_NODES, CHAIN_NODES[1:]))


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_converge_in_few_passes_on_chain_and_star(spark, chain):
    star_df = create_df(spark, EDGE_SCHEMA, [("hub", f"leaf{n}") for n in range(700)])
    roots = collect_sorted_tuples(
        find_connected_components(chain.union(star_df), max_passes=10), "root"
    )
    assert sorted(Counter(roots).values()) == [701, len(CHAIN_NODES)]


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_raise_when_not_converged(chain):
    with pytest.raises(ConvergenceError):
        find_connected_components(chain, max_passes=1)


def test_distances_and_core_numbers_on_long_chain(spark, chain):
    sources_df = create_df(spark, "node string", [("0000",), ("1000",), ("alone",)])
    expected = [
        (node, *min((n, "0000"), (abs(n - 1000), "1000")))
        for n, node in enumerate(CHAIN_NODES)
    ]
    assert collect_sorted_tuples(find_nearest_sources(chain, sources_df)) == [
        *expected,
        ("alone", 0, "alone"),
    ]
    assert collect_sorted_tuples(compute_core_numbers(chain), "core") == [(1,)] * len(
        CHAIN_NODES
    )


def build_adjacency_matrix(nodes: list, edges) -> np.ndarray:
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = weight
    return weights


def check_linked_risk(spark, data_dir):
    links = get_expected_rows(data_dir, "shared_identifier_links")
    edges = [(link["customer_a"], link["customer_b"], 1) for link in links]
    risks = {
        row["customer_id"]: row["risk_score"]
        for row in get_expected_rows(data_dir, "risks")
    }
    nodes = sorted({*risks, *(node for edge in edges for node in edge[:2])})
    weights = build_adjacency_matrix(nodes, edges)
    base_risks = np.array([risks.get(node) or 0.0 for node in nodes])
    degrees = weights.sum(axis=1)
    transition_matrix = (weights + np.diag(degrees == 0)) / np.maximum(degrees, 1)[
        :, None
    ]
    solution = np.linalg.solve(
        np.eye(len(nodes)) - transition_matrix / 2, base_risks / 2
    )

    actual = collect_sorted_tuples(propagate_risk(spark, str(data_dir)))
    assert [(row[0], row[1], row[3]) for row in actual] == list(
        zip(nodes, base_risks, degrees)
    )
    assert [row[2] for row in actual] == pytest.approx(solution, rel=1e-4, abs=1e-9)


def test_linked_risk_matches_exact_solution(spark, dataset):
    check_linked_risk(spark, dataset)


@pytest.mark.usefixtures("as_if_large")
def test_linked_risk_with_sharded_high_degree_nodes(spark, awkward):
    check_linked_risk(spark, awkward)


def load_payment_edges(data_dir) -> list[tuple]:
    return [
        (("user", edge["user_id"]), ("merchant", edge["merchant_id"]), edge["tx_count"])
        for edge in get_expected_rows(data_dir, "transaction_graph_edges")
    ]


def test_merchant_rank_matches_exact_personalized_pagerank(spark, dataset):
    edges = load_payment_edges(dataset)
    risks = {
        ("user", row["customer_id"]): row["risk_score"]
        for row in get_expected_rows(dataset, "risks")
    }
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = build_adjacency_matrix(nodes, edges)
    seed_mask = np.array([(risks.get(node) or 0) >= 0.8 for node in nodes])
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weighted_degrees
    ranks = np.linalg.solve(coefficients, 0.15 * seed_mask / seed_mask.sum())

    node_ranks = zip(nodes, weighted_degrees, ranks)
    expected = [
        (node_id, degree, rank)
        for (kind, node_id), degree, rank in node_ranks
        if kind == "merchant"
    ]
    actual = collect_sorted_tuples(spending.merchant_risk_rank(spark, str(dataset)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-3, abs=1e-12
    )


def test_smoothing_raises_when_not_converged(spark, chain):
    seeds_df = create_df(spark, "node string, seed double", [("0000", 1.0)])
    with pytest.raises(ConvergenceError):
        smooth(
            chain.selectExpr("*", "1 AS weight"),
            seeds_df,
            0.99,
            1e-6,
            1e-12,
            max_steps=8,
        )


def test_communities_recover_planted_groups_and_keep_linked_users_together(spark):
    rng = random.Random(4)
    users = [(group, f"{group}-user{n}") for group in "abc" for n in range(20)]
    edges = [(user, "chain store", 1) for _, user in users]
    edges += [
        (user, f"{group}-shop{n}", 5)
        for group, user in users
        for n in rng.sample(range(4), 3)
    ]
    links = [("a-quiet", "a-user0"), ("d-one", "d-two")]

    result_df = detect_spending_communities(
        create_df(spark, PAYMENT_EDGE_SCHEMA, edges), create_df(spark, LINKS, links)
    )
    members = [
        row for row in collect_dicts(result_df) if row["node_id"] != "chain store"
    ]
    assert len(members) == 60 + 12 + 3
    assert len({(row["node_id"][0], row["community_id"]) for row in members}) == 4
    assert len({row["community_id"] for row in members}) == 4


def test_community_detection_does_not_broadcast(spark, settings):
    # With this limit, any broadcast fails.
    settings({"spark.sql.maxBroadcastTableSize": 1})
    edges = [(f"{group}{n}", f"{group}-shop", 3) for group in "ab" for n in range(4)]
    links_df = create_df(spark, LINKS, [("a0", "a-quiet")])
    result_df = detect_spending_communities(
        create_df(spark, PAYMENT_EDGE_SCHEMA, edges), links_df
    )
    assert Counter(
        collect_sorted_tuples(result_df, "community_id", "user_count", "merchant_count")
    ) == {
        ("merchant:a-shop", 5, 1): 6,
        ("merchant:b-shop", 4, 1): 5,
    }


def test_community_detection_keeps_large_components_intact_and_requires_convergence(
    spark,
):
    sizes = (1000, 1001)
    pairs = [
        (f"{size}-{n}", f"{size}-{n // 2}") for size in sizes for n in range(1, size)
    ]
    edges_df = create_df(spark, PAYMENT_EDGE_SCHEMA, [])
    links_df = create_df(spark, LINKS, pairs)
    result_df = (
        detect_spending_communities(edges_df, links_df)
        .select("community_id", "user_count")
        .distinct()
    )
    assert collect_sorted_tuples(result_df) == [
        ("user:1000-0", 1000),
        ("user:1001-0", 1001),
    ]
    with pytest.raises(ConvergenceError):
        detect_spending_communities(edges_df, links_df, max_sweeps=1)


@pytest.mark.usefixtures("as_if_large")
def test_cores_and_distances_converge_in_few_passes_on_clique_with_long_tail(
    spark, monkeypatch
):
    passes = []

    def materialize_spy(df):
        passes.append(df)
        return materialize_as_table(df)

    for module in ("cores", "distances"):
        monkeypatch.setattr(
            f"tillstream.graph.{module}.materialize_as_table", materialize_spy
        )
    clique = list(combinations([f"k{n}" for n in range(12)], 2))
    tail = list(pairwise(["k0", *(f"t{n}" for n in range(1, 201))]))
    edges_df = create_df(spark, EDGE_SCHEMA, clique + tail)
    core_numbers = dict(
        collect_sorted_tuples(compute_core_numbers(edges_df), "node", "core")
    )
    assert core_numbers == {
        node: 11 if node[0] == "k" else 1 for edge in clique + tail for node in edge
    }
    distances_df = find_nearest_sources(
        edges_df, create_df(spark, "node string", [("k5",)])
    )
    assert ("t200", 201, "k5") in collect_sorted_tuples(distances_df) and len(
        passes
    ) <= 10


def test_block_size_is_bounded_when_users_share_only_popular_merchants(spark):
    rng = random.Random(1)
    visits = [(f"u{n}", f"m{m}") for n in range(5000) for m in rng.sample(range(40), 8)]
    visits_df = create_df(spark, "user_id string, merchant_id string", visits)
    block_sizes_df = (
        similarity._build_prefix_blocks(visits_df, Fraction(7, 10), 5)
        .groupBy("block")
        .count()
    )
    assert max(count for _, count in collect_sorted_tuples(block_sizes_df)) <= 200


def modularity_matrix(weights: np.ndarray) -> np.ndarray:
    normalized_weights = weights / weights.sum()
    return normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )


def louvain_modularity(gains: np.ndarray) -> float:
    """Return the modularity reached by sequential Louvain (repeated local moves and aggregation)."""
    num_nodes = len(gains)
    labels = np.arange(num_nodes)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for node, row in enumerate(gains - np.diag(gains.diagonal())):
            community_gains = np.bincount(labels, row, num_nodes)
            if community_gains.max() > community_gains[labels[node]] + 1e-12:
                labels[node] = community_gains.argmax()
    membership = np.equal.outer(np.unique(labels), labels)
    return (
        gains.trace()
        if len(membership) == num_nodes
        else louvain_modularity(membership @ gains @ membership.T)
    )


def test_communities_cover_graph_and_approximate_sequential_louvain_modularity(
    spark, sample
):
    members = collect_dicts(spending.spending_communities(spark, str(sample)))
    community_by_node = {
        (row["node_kind"], row["node_id"]): row["community_id"] for row in members
    }
    links = [
        (("user", link["customer_a"]), ("user", link["customer_b"]), 1)
        for link in get_expected_rows(sample, "shared_identifier_links")
    ]
    assert len(community_by_node) == len(members)
    # Links are heavily weighted, so linked users are only split if one has many payments elsewhere.
    assert (
        np.mean(
            [community_by_node[src] == community_by_node[dst] for src, dst, _ in links]
        )
        >= 0.95
    )

    gains = modularity_matrix(
        build_adjacency_matrix(
            list(community_by_node), load_payment_edges(sample) + links
        )
    )
    labels = np.array(list(community_by_node.values()))
    assert gains[labels[:, None] == labels].sum() >= 0.9 * louvain_modularity(gains)


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_finds_all_similar_pairs_when_merchants_are_sharded(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_USERS_PER_SHARD", 5)
    monkeypatch.setattr(similarity, "_CROWD", 12)
    rng = random.Random(6)
    merchant_sets = {
        f"u{n}": set(rng.sample("abcdefghijkl", rng.randint(3, 11))) for n in range(120)
    }
    edges = [
        (user, merchant, 1)
        for user, merchants in merchant_sets.items()
        for merchant in merchants
    ]
    expected = [
        (a, b, len(merchant_sets[a] & merchant_sets[b]), jaccard)
        for a in sorted(merchant_sets)
        for b in sorted(merchant_sets)
        if a < b and min(len(merchant_sets[a]), len(merchant_sets[b])) >= 5
        if (
            jaccard := len(merchant_sets[a] & merchant_sets[b])
            / len(merchant_sets[a] | merchant_sets[b])
        )
        >= threshold
    ]
    assert expected
    assert (
        collect_sorted_tuples(
            similar_spenders(create_df(spark, PAYMENT_EDGE_SCHEMA, edges), threshold)
        )
        == expected
    )
