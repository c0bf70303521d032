"""Find low-degree regions of a large graph that are small enough to process in a single task.

Join-based algorithms advance one hop per iteration. That suits a dense core, where all paths are
short, but converges slowly on the long chains attached to it.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.graph.components import find_connected_components
from tillstream.primitives.keyed import join_lookup
from tillstream.session import materialize, materialize_as_table

_LOW_DEGREE_THRESHOLDS = (8, 2)
_NODES_PER_TASK = 50_000


def find_low_degree_region_edges(steps: DataFrame) -> DataFrame:
    """Return the edges that start in a low-degree region, with its hash bucket as ``bundle``.

    ``steps`` must contain every edge in both directions. A region is a connected set of low-degree
    nodes whose size is within the per-task limit. Larger sets are retried with a stricter degree
    threshold to extract their simple chains.
    """
    nodes = steps.groupBy("src").count()
    regions = None
    for max_degree in _LOW_DEGREE_THRESHOLDS:
        nodes = materialize_as_table(nodes.filter(F.col("count") <= max_degree))
        subgraph = steps.join(nodes, "src", "semi").join(
            nodes.toDF("dst", "count"), "dst", "semi"
        )
        roots = find_connected_components(
            materialize(subgraph.filter("src < dst"))
        ).toDF("src", "root")
        components = join_lookup(
            roots, roots.groupBy("root").agg(F.count("*").alias("size")), ["root"]
        )
        components = materialize_as_table(components)
        small_components = components.filter(F.col("size") <= _NODES_PER_TASK)
        regions = (
            small_components if regions is None else regions.union(small_components)
        )
        nodes = nodes.join(
            components.filter(F.col("size") > _NODES_PER_TASK), "src", "semi"
        )
        if nodes.isEmpty():
            break
    bucket = F.pmod(
        F.xxhash64("root"), F.lit(math.ceil((regions.count() + 1) / _NODES_PER_TASK))
    )
    return materialize_as_table(
        steps.join(regions.select("src", bucket.alias("bundle")), "src")
    )
