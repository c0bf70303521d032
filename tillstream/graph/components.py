"""Find connected components and process each small component within a single task."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.primitives.keyed import join_lookup, hint_shuffle_join
from tillstream.primitives.ordered import get_task_row_threshold
from tillstream.session import materialize, materialize_as_table

_MAX_EDGES_IN_MEMORY = 1_000_000


class ConvergenceError(RuntimeError):
    """Raised when an algorithm hits its iteration limit. No partial result is returned."""


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving other columns."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(
        F.inline(F.array(F.struct("src", "dst"), reversed_edge)), *other_cols
    )


def find_connected_components(edges: DataFrame, max_passes: int = 100) -> DataFrame:
    """Label each ``node`` with a ``root``, an arbitrary representative of its component.

    In each pass, every task finds the local components of its own edges and contracts each into
    the node with the lowest random priority. The graph never grows and loses a constant fraction
    of its nodes, so the number of passes is logarithmic even for a long chain (Lacki, Mirrokni and
    Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). The edges are read
    twice, so materialize them first if they are expensive to compute.
    """
    contractions = []
    edges = edges.select("src", "dst")
    for iteration in range(max_passes):
        contractions.append(materialize(_contract(edges, seed=iteration)))
        for endpoint in ("src", "dst"):
            joined_df = edges.join(
                hint_shuffle_join(contractions[-1].withColumnRenamed("node", endpoint)),
                endpoint,
            )
            edges = joined_df.withColumn(endpoint, F.col("root")).drop("root")
        sorted_endpoints = [
            F.least("src", "dst").alias("src"),
            F.greatest("src", "dst").alias("dst"),
        ]
        edges = materialize_as_table(
            edges.where("src != dst").select(*sorted_endpoints).distinct()
        )
        if edges.isEmpty():
            break
    else:
        raise ConvergenceError(
            f"Components were still merging after {max_passes} passes."
        )

    roots = contractions.pop()
    for contraction in reversed(contractions):
        resolved_df = contraction.join(
            hint_shuffle_join(roots.toDF("root", "final")), "root", "left"
        )
        roots = materialize(
            resolved_df.select("node", F.coalesce("final", "root").alias("root"))
        )
    return roots


def _contract(edges: DataFrame, seed: int) -> DataFrame:
    priorities = {
        f"{endpoint}_priority": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    node_type = edges.schema["src"].dataType.simpleString()
    # Rebalancing co-locates each node's edges but splits partitions skewed by high-degree nodes.
    return (
        symmetrize_edges(edges)
        .hint("rebalance", "src")
        .withColumns(priorities)
        .mapInArrow(_contract_partition, f"node {node_type}, root {node_type}")
        .groupBy("node")
        .agg(F.min_by("root", F.xxhash64("root", F.lit(seed))).alias("root"))
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_EDGES_IN_MEMORY:
            yield _find_local_roots(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_roots(pa.concat_batches(buffer))


def _find_local_roots(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the lowest-priority node in its component, using only the given edges."""
    endpoints = pa.concat_arrays([edges["src"], edges["dst"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate([edges["src_priority"], edges["dst_priority"]])
    priority_order = np.argsort(priority)
    src, dst = np.argsort(priority_order)[codes].reshape(2, -1)

    root = np.arange(len(priority))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    nodes = endpoints.dictionary.take(priority_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def solve_by_component(
    edges: DataFrame,
    local_solver: Callable[[pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply a local or distributed solver to each component, depending on its edge count.

    Running one join per hop is slow, and nearly all components are tiny. These are bucketed and
    passed to ``local_solver``. Components too large for one task go to ``distributed_solver``.
    """
    edges = materialize(edges)
    labeled_edges = materialize(
        edges.join(
            find_connected_components(edges).withColumnRenamed("node", "src"), "src"
        )
    )
    threshold = get_task_row_threshold(edges)
    component_sizes = labeled_edges.groupBy("root").count()
    max_size, total_edges = component_sizes.agg(
        F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count"))
    ).first()
    bucket = F.pmod(
        F.xxhash64("root"), F.lit(max(1, math.ceil(total_edges / threshold)))
    )
    if max_size <= threshold:
        return labeled_edges.groupBy(bucket).applyInPandas(local_solver, schema)

    large_components = materialize(component_sizes.where(F.col("count") > threshold))
    small_component_edges = join_lookup(
        labeled_edges, large_components, ["root"], "left_anti"
    )
    large_results = distributed_solver(
        materialize(
            join_lookup(labeled_edges, large_components, ["root"], "left_semi").drop(
                "root"
            )
        )
    )
    return (
        small_component_edges.groupBy(bucket)
        .applyInPandas(local_solver, schema)
        .unionByName(large_results)
    )
