"""K-core decomposition: compute the core number of each node."""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.graph.components import symmetrize_edges, solve_by_component
from tillstream.graph.regions import find_low_degree_region_edges
from tillstream.session import materialize_as_table


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Return the ``degree`` and ``core`` number of each ``node`` in a simple graph with string IDs.

    The core number is the largest k such that the node is in a subgraph of minimum degree k.
    """
    return solve_by_component(
        edges.select("src", "dst"),
        _compute_cores_local,
        _compute_cores_distributed,
        "node string, degree long, core int",
    )


def _compute_cores_local(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute core numbers in memory by repeatedly removing the lowest-degree node."""
    neighbours = defaultdict(set)
    for src, dst in zip(edges["src"], edges["dst"]):
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    degrees = {node: len(adjacent) for node, adjacent in neighbours.items()}
    heap = sorted((degree, node) for node, degree in degrees.items())
    results, core = [], 0
    while heap:
        degree, node = heapq.heappop(heap)
        if node in neighbours:
            core = max(core, degree)
            results.append((node, degrees[node], core))
            for neighbour in neighbours.pop(node):
                neighbours[neighbour].remove(node)
                heapq.heappush(heap, (len(neighbours[neighbour]), neighbour))
    return pd.DataFrame(results, columns=["node", "degree", "core"])


def _compute_cores_distributed(edges: DataFrame) -> DataFrame:
    """Start from the degrees and lower each estimate to the h-index of its neighbours' estimates.

    Each iteration updates only the neighbours of nodes that just changed, then runs each affected
    low-degree region to convergence. Neighbour counts are pre-aggregated by estimate, so window
    partitions stay small even for high-degree nodes.
    """
    symmetric_edges = symmetrize_edges(edges)
    region_edges = find_low_degree_region_edges(symmetric_edges)
    cumulative_count = F.sum("count").over(
        Window.partitionBy("src").orderBy(F.desc("theirs"))
    )
    degrees = symmetric_edges.groupBy("src").agg(F.count("*").alias("degree"))
    estimates = changed = materialize_as_table(
        degrees.withColumn("core", F.col("degree"))
    )

    def join_neighbour_estimates(df: DataFrame) -> DataFrame:
        return df.join(estimates.selectExpr("src AS dst", "core AS theirs"), "dst")

    while not changed.isEmpty():
        frontier = symmetric_edges.join(changed, "src", "semi").select(
            F.col("dst").alias("src")
        )
        h_indexes = (
            join_neighbour_estimates(symmetric_edges.join(frontier, "src", "semi"))
            .groupBy("src", "theirs")
            .count()
            .select("src", F.least("theirs", cumulative_count).alias("bound"))
            .groupBy("src")
            .agg(F.max("bound").alias("bound"))
        )
        active_buckets = (
            region_edges.join(frontier, "src", "semi").select("bundle").distinct()
        )
        regions = join_neighbour_estimates(
            region_edges.join(active_buckets, "bundle")
        ).join(estimates, "src")
        refined = regions.groupBy("bundle").applyInPandas(
            _refine_region_estimates, "src string, bound long"
        )
        bounds = (
            h_indexes.union(refined).groupBy("src").agg(F.min("bound").alias("bound"))
        )
        update_exprs = {
            "fell": F.col("bound") < F.col("core"),
            "core": F.least("core", "bound"),
        }
        updated = estimates.join(bounds, "src", "left").withColumns(update_exprs)
        estimates = materialize_as_table(updated.drop("bound"))
        changed = estimates.where("fell")
    return estimates.select(
        F.col("src").alias("node"), "degree", F.col("core").cast("int")
    )


def _refine_region_estimates(steps: pd.DataFrame) -> pd.DataFrame:
    """Lower a region's core estimates until they converge, holding outside estimates fixed."""
    estimates = dict(zip(steps["dst"], steps["theirs"])) | dict(
        zip(steps["src"], steps["core"])
    )
    neighbours = defaultdict(list)
    for src, dst in zip(steps["src"], steps["dst"]):
        neighbours[src].append(dst)
    worklist = set(neighbours)
    while worklist:
        node = worklist.pop()
        neighbour_estimates = sorted(
            (estimates[dst] for dst in neighbours[node]), reverse=True
        )
        h_index = sum(
            estimate > rank for rank, estimate in enumerate(neighbour_estimates)
        )
        if h_index < estimates[node]:
            estimates[node] = h_index
            worklist.update(dst for dst in neighbours[node] if dst in neighbours)
    return pd.DataFrame(
        [(node, estimates[node]) for node in neighbours], columns=["src", "bound"]
    )
