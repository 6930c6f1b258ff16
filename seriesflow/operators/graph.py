"""Graph traversal to arbitrary depth using iterative joins.

Each iteration is materialized to shared storage, which truncates the lineage and limits recomputation
after executor loss to one iteration. A node with a high in-degree is a hot join key; adaptive query
execution handles the resulting skew.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.workspace import materialize_and_count, run_concurrently

MAX_JUMPS_PER_EDGE = 2


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Return each `node` with the `end` of its `successor` chain and the distance in `hops`.

    Each node has at most one successor. A chain ends at a node whose successor is null, or at a
    successor that has no row. `end` and `hops` are null if the chain enters a cycle. Pointer jumping
    doubles the distance covered per iteration, so a chain of n edges takes about log2(n) iterations.
    """
    has_successor = F.col("successor").isNotNull()
    pointers = edges.select(
        "node",
        F.coalesce("successor", "node").alias("end"),
        has_successor.cast("bigint").alias("hops"),
        has_successor.alias("is_open"),
    )
    is_unresolved = F.col("is_open")
    n_unresolved = None
    while n_unresolved != 0:
        next_pointers = pointers.select(
            F.col("node").alias("end"),
            F.struct("end", "hops", "is_open").alias("ahead"),
        )
        updated_pointers = (
            pointers.filter(is_unresolved)
            .join(next_pointers, "end", "left")
            .select(
                "node",
                F.coalesce("ahead.end", "end").alias("end"),
                (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
                F.coalesce("ahead.is_open", F.lit(False)).alias("is_open"),
            )
        )
        prev_n_unresolved = n_unresolved
        pointers, n_unresolved = materialize_and_count(
            pointers.filter(~is_unresolved).unionByName(updated_pointers),
            "pointers",
            is_unresolved,
        )
        # Each iteration resolves at least one node of every unfinished acyclic chain, so no
        # progress means that all remaining nodes lead into cycles.
        if n_unresolved == prev_n_unresolved:
            break
    return pointers.select(
        "node",
        *(F.when(~is_unresolved, F.col(name)).alias(name) for name in ("end", "hops")),
    )


def _extend_paths(jumps: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend `paths` backwards by one jump."""
    return (
        jumps.withColumnRenamed("parent", "via")
        .join(paths.withColumnRenamed("node", "via"), "via")
        .select(paths.columns)
    )


def _estimate_self_join_rows(jumps: DataFrame) -> float:
    """Estimate the row count of a self-join of `jumps` from each node's in- and out-degree."""
    endpoints = jumps.select(
        F.posexplode(F.array("node", "parent")).alias("is_parent", "via")
    )
    degrees = endpoints.groupBy("via").agg(
        F.sum("is_parent").alias("n_in"), F.count("*").alias("n")
    )
    n_pairs = F.col("n_in").cast("double") * (F.col("n") - F.col("n_in"))
    return degrees.agg(F.sum(n_pairs)).first()[0]


def shortest_paths(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `node` to every `target` it reaches in one or more edges.

    `edges` are directed from `node` to `parent`. The search runs backwards from the targets and
    extends the frontier (the longest known paths) by multi-edge jumps. The jumps double in length,
    so a hierarchy of depth d takes about log2(d) iterations. Doubling stops if it would produce far
    more jumps than edges, as with a high-degree node or a dense graph.
    """
    jumps, n_edges = materialize_and_count(edges.distinct(), "jumps")
    paths = jumps.select(
        "node", F.col("parent").alias("target"), F.lit(1).alias("hops")
    )
    paths = paths.join(targets, "target", "semi")
    hops = F.col("hops")
    n_jumps = n_edges
    stride = 1
    depth = 1
    can_double = True
    while n_jumps:
        frontier = paths.filter(hops > depth - stride)
        extended_paths = _extend_paths(
            jumps, frontier.withColumn("hops", hops + stride)
        )
        merged_paths = (
            paths.union(extended_paths)
            .groupBy("node", "target")
            .agg(F.min(hops).alias("hops"))
        )
        depth += stride
        jobs = [partial(materialize_and_count, merged_paths, "paths", hops == depth)]
        can_double = (
            can_double
            and _estimate_self_join_rows(jumps) <= MAX_JUMPS_PER_EDGE * n_edges
        )
        if can_double:
            jobs.append(
                partial(
                    materialize_and_count,
                    _extend_paths(jumps, jumps).distinct(),
                    "jumps",
                )
            )
        (paths, n_at_depth), *doubling_results = run_concurrently(
            edges.sparkSession, *jobs
        )
        if not n_at_depth:
            break
        if doubling_results:
            [(jumps, n_jumps)], stride = doubling_results, 2 * stride
    return paths.select("node", "target", "hops")
