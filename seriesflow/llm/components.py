"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.frames import eager_shuffle_cleanup, store
from seriesflow.workspace import materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the materialized `edges` (`node`, `other`) with its `component`.

    A component is identified by its smallest node. The iteration count is logarithmic in the length
    of the longest path. Neighbours of high-degree nodes are aggregated before the shuffle, and
    adaptive query execution splits the skewed joins.
    """
    node = F.col("node")
    other = F.col("other")
    component = F.col("component")
    edges = edges.select(node, other).filter(node != other)
    while True:
        symmetric_edges = edges.union(edges.select(other, node))
        node_stats = symmetric_edges.groupBy(node).agg(
            F.least(node, F.min(other)).alias("component"),
            F.max(other).alias("largest"),
        )
        is_unconverged = (component < node) & (component != F.col("largest"))
        with eager_shuffle_cleanup(edges.sparkSession):
            node_stats, n_unconverged = materialize_and_count(
                node_stats, "neighbours", is_unconverged
            )
        if not n_unconverged:
            return node_stats.select(node, component)

        large_star = symmetric_edges.filter(other > node).join(node_stats, "node")
        large_star = large_star.select(other.alias("node"), component.alias("other"))
        min_neighbours = large_star.groupBy(node).agg(F.min(other).alias("component"))
        small_star = (
            large_star.join(min_neighbours, "node")
            .filter(other != component)
            .select(other, component)
        )
        edges = store(
            min_neighbours.union(small_star).toDF("node", "other").distinct(), "links"
        )
