"""Graph smoothing: solve for each node's value as a weighted average of its seed and neighbours."""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import (
    ConvergenceError,
    symmetrize_edges,
    solve_by_component,
)
from tillstream.primitives.ordered import get_task_row_threshold
from tillstream.session import materialize, shuffle_partitions

_STEPS_PER_CHECKPOINT = 7


def smooth(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    relative_error: float,
    absolute_error: float,
    max_steps: int = 350,
) -> DataFrame:
    """Solve ``value = (1 - damping) * seed + damping * weighted mean of the neighbours' values``.

    ``edges`` has a positive ``weight``; ``seeds`` has ``node`` and a ``seed`` from 0 to 1, which
    defaults to 0 for unlisted nodes. Isolated nodes keep their seed. Returns ``node``, ``seed``,
    ``degree`` and a ``value`` accurate to within the larger of the two error tolerances.

    Uses fixed-point iteration with Chebyshev acceleration. Nodes get numeric IDs and the edges are
    partitioned once, so each iteration shuffles only fixed-width partial sums.
    """
    nodes = materialize(
        symmetrize_edges(edges)
        .select(F.col("src").alias("node"), "weight")
        .unionByName(seeds.select("node", "seed"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.zeroifnull(F.max("seed")).alias("seed"), F.count("weight").alias("degree")
        )
        .withColumn("id", F.monotonically_increasing_id())
        .withColumn(
            "last_shard", F.expr(f"degree div {get_task_row_threshold(edges):d}")
        )
    )
    partitioned_edges = _partition_edges(edges, nodes)

    # Damping makes a residual negligible after at most ``decay_steps`` iterations.
    decay_steps = math.log(absolute_error / 4) / math.log(damping) + 1
    tolerance = (
        F.abs("blend") * (relative_error / 2 / decay_steps)
        + absolute_error * (1 - damping) / 4
    )
    state = nodes.withColumns(
        dict.fromkeys(["value", "earlier"], F.col("seed") * (1 - damping))
    )
    step_sizes = _chebyshev_step_sizes(damping)
    try:
        for _ in range(max_steps // _STEPS_PER_CHECKPOINT):
            for step_size in islice(step_sizes, _STEPS_PER_CHECKPOINT):
                state = _run_iteration(partitioned_edges, state, damping, step_size)
            state = materialize(state)
            if state.where(
                F.abs(F.col("blend") - F.col("earlier")) > tolerance
            ).isEmpty():
                values = state.select(
                    "id", F.greatest("blend", F.lit(0.0)).alias("value")
                )
                return nodes.join(values, "id").select(
                    "node", "seed", "degree", "value"
                )
    finally:
        partitioned_edges.unpersist()
    raise ConvergenceError(f"Values were still moving after {max_steps} steps.")


def smooth_by_component(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float,
    relative_error: float,
    absolute_error: float,
) -> DataFrame:
    """Compute the same result as :func:`smooth`, faster on graphs with many small components."""
    # Encode seeds as null-weight self-loops so that they are grouped with their component.
    self_loops = seeds.select(
        F.col("node").alias("src"), F.col("node").alias("dst"), "seed"
    )

    def smooth_distributed(graph: DataFrame) -> DataFrame:
        graph_seeds = graph.where(F.isnull("weight")).withColumnRenamed("src", "node")
        graph_edges = graph.where(F.isnotnull("weight")).drop("seed")
        return smooth(graph_edges, graph_seeds, damping, relative_error, absolute_error)

    return solve_by_component(
        edges.unionByName(self_loops, allowMissingColumns=True),
        lambda graph: _smooth_local(graph, damping, absolute_error),
        smooth_distributed,
        "node string, seed double, degree long, value double",
    )


def _smooth_local(
    graph: pd.DataFrame, damping: float, tolerance: float
) -> pd.DataFrame:
    nodes, endpoints = np.unique(graph[["src", "dst"]].to_numpy(), return_inverse=True)
    src = endpoints.ravel()
    dst = endpoints[:, ::-1].ravel()
    weight = graph["weight"].astype(float).fillna(0).to_numpy().repeat(2)
    seed = np.bincount(endpoints[:, 0], graph["seed"].fillna(0), len(nodes))
    total_weight = np.bincount(src, weight)
    value = seed
    for _ in range(math.ceil(math.log(tolerance / 2, damping))):
        weighted_sum = np.bincount(src, weight * value[dst])
        value = seed + damping * (
            np.divide(
                weighted_sum, total_weight, out=seed.copy(), where=total_weight > 0
            )
            - seed
        )
    degree = np.bincount(src[weight > 0], minlength=len(nodes))
    return pd.DataFrame({"node": nodes, "seed": seed, "degree": degree, "value": value})


def _chebyshev_step_sizes(damping: float) -> Iterator[float]:
    """Yield step sizes, rounded up to two decimals so that iterations can reuse generated code."""
    yield 1.0
    step_size = 2.0
    while True:
        step_size = 1 / (1 - damping**2 * step_size / 4)
        yield math.ceil(step_size * 100) / 100


def _partition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a zero-weight self-loop per node, then partition the edges by source and cache them.

    High-degree source nodes are salted with a ``shard`` key to reduce skew.
    """
    for endpoint in ("src", "dst"):
        node_ids = nodes.select(
            F.col("node").alias(endpoint), F.struct("id", "last_shard").alias("to")
        )
        edges = (
            edges.join(node_ids, endpoint).withColumn(endpoint, F.col("to")).drop("to")
        )
    adjacency = (
        symmetrize_edges(edges)
        .select("src.*", F.col("dst.id").alias("to"), F.col("weight").cast("double"))
        .union(nodes.select("id", "last_shard", "id", F.lit(0.0)))
    )
    partition_keys = ["id"]
    if not nodes.where(F.col("last_shard") > 0).isEmpty():
        adjacency = adjacency.withColumn(
            "shard", F.pmod(F.xxhash64("to"), F.col("last_shard") + 1)
        )
        partition_keys.append("shard")
    num_partitions = shuffle_partitions(adjacency.sparkSession)
    adjacency = (
        materialize(adjacency.drop("last_shard"))
        .repartition(num_partitions, *partition_keys)
        .persist()
    )
    adjacency.count()
    return adjacency


def _run_iteration(
    edges: DataFrame, state: DataFrame, damping: float, step_size: float
) -> DataFrame:
    """Run one update. Self-loops preserve each node's state, so the plan reads ``state`` once."""
    join_keys = ["id"]
    state_columns = ["seed", "value", "earlier"]
    if "shard" in edges.columns:
        state = state.withColumn("shard", F.explode(F.sequence(F.lit(0), "last_shard")))
        join_keys.append("shard")
        state_columns.append("last_shard")
    state_aggs = [
        F.expr(f"sum(if(weight = 0, {name}, 0)) AS {name}") for name in state_columns
    ]
    aggregated = (
        edges.join(state.hint("shuffle_hash"), join_keys)
        .groupBy(F.col("to").alias("id"))
        .agg(
            *state_aggs, F.expr("try_divide(sum(weight * value), sum(weight)) AS mean")
        )
    )
    return aggregated.selectExpr(
        "* EXCEPT (value, earlier, mean)",
        f"seed + {damping!r}D * coalesce(mean - seed, 0) AS blend",
        f"earlier + {step_size!r}D * (blend - earlier) AS value",
        "value AS earlier",
    )
