"""Multi-source shortest paths: compute each node's distance to its nearest source."""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import symmetrize_edges, solve_by_component
from tillstream.graph.regions import find_low_degree_region_edges
from tillstream.primitives.keyed import earliest_per_key
from tillstream.session import materialize, materialize_as_table

_ORDER_COLUMNS = ["hops", "source"]
_CANDIDATE_SCHEMA = "src string, hops int, source string"


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source ID. ``sources`` has a string column ``node``. Sources are encoded
    as self-loops, which preserves isolated sources and groups each source with its component.
    """
    self_loops = sources.select(F.col("node").alias("src"), F.col("node").alias("dst"))
    non_loops = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    schema = "node string, hops int, source string"
    return solve_by_component(
        non_loops.union(self_loops), _search_local, _search_distributed, schema
    )


def _search_local(edges: pd.DataFrame) -> pd.DataFrame:
    neighbours = defaultdict(set)
    for src, dst in zip(edges["src"], edges["dst"]):
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    # Sort the sources so that breadth-first search breaks ties by the smallest source ID.
    queue = sorted(node for node, adjacent in neighbours.items() if node in adjacent)
    visited = {node: (node, 0, node) for node in queue}
    for node in queue:
        _, hops, source = visited[node]
        for neighbour in neighbours[node]:
            if neighbour not in visited:
                visited[neighbour] = (neighbour, hops + 1, source)
                queue.append(neighbour)
    return pd.DataFrame(list(visited.values()), columns=["node", "hops", "source"])


def _search_distributed(edges: DataFrame) -> DataFrame:
    """Iteratively propagate improved distances one hop, then across whole low-degree regions."""
    symmetric_edges = symmetrize_edges(edges.where("src != dst"))
    region_edges = find_low_degree_region_edges(symmetric_edges).select(
        "bundle", "src", "dst"
    )
    sources = (
        edges.where("src = dst")
        .selectExpr("src", "0 AS hops", "src AS source")
        .distinct()
    )
    distances = frontier = materialize_as_table(sources)
    while not frontier.isEmpty():
        next_hop = symmetric_edges.join(frontier, "src").selectExpr(
            "dst AS src", "hops + 1 AS hops", "source"
        )
        candidates = materialize(earliest_per_key(next_hop, ["src"], _ORDER_COLUMNS))
        entry_nodes = candidates.join(
            region_edges.select("src", "bundle").distinct(), "src"
        )
        active_edges = region_edges.join(
            entry_nodes.select("bundle").distinct(), "bundle"
        )
        regions = active_edges.unionByName(
            entry_nodes, allowMissingColumns=True
        ).groupBy("bundle")
        candidates = candidates.union(
            regions.applyInPandas(_propagate_region_distances, _CANDIDATE_SCHEMA)
        )

        existing = distances.select(*candidates.columns, F.lit(False).alias("is_new"))
        merged = existing.union(candidates.withColumn("is_new", F.lit(True)))
        distances = materialize_as_table(
            earliest_per_key(merged, ["src"], [*_ORDER_COLUMNS, "is_new"])
        )
        frontier = distances.where("is_new")
    return distances.select(F.col("src").alias("node"), *_ORDER_COLUMNS)


def _propagate_region_distances(rows: pd.DataFrame) -> pd.DataFrame:
    """Compute candidate distances for a region and its neighbours with Dijkstra's algorithm.

    ``rows`` holds both the region's edges and the incoming candidates, which have a null ``dst``.
    """
    edges = rows[rows["dst"].notna()]
    candidates = rows[rows["dst"].isna()]
    neighbours = defaultdict(list)
    for src, dst in zip(edges["src"], edges["dst"]):
        neighbours[src].append(dst)
    heap = sorted(
        zip(candidates["hops"].astype(int), candidates["source"], candidates["src"])
    )
    visited = {}
    while heap:
        hops, source, node = heapq.heappop(heap)
        if node not in visited:
            visited[node] = (node, hops, source)
            for neighbour in neighbours[node]:
                heapq.heappush(heap, (hops + 1, source, neighbour))
    return pd.DataFrame(list(visited.values()), columns=["src", *_ORDER_COLUMNS])
