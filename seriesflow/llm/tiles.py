"""Find each group's connected components under a pairwise predicate, without listing all pairs.

Groups are processed in tiles of bounded size. Each tile skips pairs that are already connected and
emits only the edges of a spanning forest. A group too large for one tile is handled in two passes:

1. Split the group into blocks and replicate its most central member, the leader, to every block.
   Members connected to the leader are transitively connected to each other. For a group of
   near-duplicates, this covers almost all members at linear cost.
2. Compare the remaining unmatched members against every block, so that no connection is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import concat_ranges, run_start_mask, slabs
from seriesflow.llm.frames import store

# Takes row payloads and returns a predicate over row index pairs, sorted by left and then right.
PairPredicateFactory = Callable[
    [pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

BLOCKS_PER_BATCH = 4


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], max_weight: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a stream sorted by `tile` so that no tile spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_start_mask(combined["tile"].to_numpy()))
        weights = np.add.reduceat(combined["weight"].to_numpy(), starts)
        for chunk in slabs(weights[:-1], max_weight):
            yield combined[starts[chunk.start] : starts[chunk.stop]]
        pending = [combined[starts[-1] :]]
    yield from pending


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find, pointing each node directly at the smallest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        pair_roots = roots[left[is_disjoint]], roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _merge_tiles(batch: pa.RecordBatch, test: PairPredicateFactory) -> pa.RecordBatch:
    """Compare each pivot with the later rows in its tile that it is not yet connected to.

    Returns one row per edge found, plus a row with a null `other` for each unmatched member, that
    is, one not connected to the leader in the first row of its tile.
    """
    is_tile_start = run_start_mask(batch["tile"].to_numpy())
    tile_starts = np.flatnonzero(is_tile_start)
    tile_idx = np.cumsum(is_tile_start) - 1
    tile_ends = np.append(tile_starts[1:], len(batch))[tile_idx]
    is_pivot, is_leader = (
        np.asarray(batch[name]) for name in ("is_pivot", "is_leader")
    )
    nodes, node_idx = np.unique(batch["node"].to_numpy(), return_inverse=True)
    roots = np.arange(len(nodes))
    predicate = test(batch["payload"])

    pivots = tile_starts
    while len(pivots := pivots[is_pivot[pivots]]):
        n_candidates = tile_ends[pivots] - pivots - 1
        left = np.repeat(pivots, n_candidates)
        right = concat_ranges(pivots + 1, n_candidates)
        is_disjoint = roots[node_idx[left]] != roots[node_idx[right]]
        left = left[is_disjoint]
        right = right[is_disjoint]
        is_match = predicate(left, right)
        roots = _union_pairs(roots, node_idx[left[is_match]], node_idx[right[is_match]])
        # A tile is done once a pivot is connected to all its later rows.
        pivots = np.unique(left[~is_match]) + 1

    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    unmatched = np.flatnonzero(
        is_leader[tile_starts][tile_idx]
        & (roots[node_idx] != roots[node_idx[tile_starts]][tile_idx])
    )
    is_unmatched = np.arange(len(non_roots) + len(unmatched)) >= len(non_roots)
    groups = np.pad(batch["group"].to_numpy()[unmatched], (len(non_roots), 0))
    return pa.record_batch(
        {
            "node": nodes[np.append(non_roots, node_idx[unmatched])],
            "other": pa.array(
                np.pad(nodes[roots[non_roots]], (0, len(unmatched))), mask=is_unmatched
            ),
            "group": pa.array(groups, mask=~is_unmatched),
        }
    )


def _merged(
    tiled: DataFrame, test: PairPredicateFactory, block_weight: int
) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, BLOCKS_PER_BATCH * block_weight):
            yield _merge_tiles(batch, test)

    results = (
        tiled.select(
            "tile", "group", "node", "weight", "payload", "is_pivot", "is_leader"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("is_leader"), F.desc("is_pivot"))
        .mapInArrow(merge_partition, "node bigint, other bigint, group bigint")
    )
    return store(results.distinct(), "links")


def _node_block_id(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks))


def _all_block_ids(n_blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(n_blocks) - 1)


def spanning_links(
    members: DataFrame, test: PairPredicateFactory, block_weight: int
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connectivity as all matching in-group pairs.

    `members` is read several times. It must have the integer columns `group`, `node`, `centrality`
    and `weight`, plus the `payload` passed to `test`. Each block's total weight is about
    `block_weight`. A group whose rows have `is_small` set is known to fit in one block, so it is
    assigned a tile without computing its size.
    """
    n_blocks = F.least(F.ceil(F.sum("weight") / block_weight), F.count("*"))
    leader = F.max(F.struct("centrality", "node"))["node"]
    unsized_members = members.filter(~F.col("is_small"))
    groups = unsized_members.groupBy("group").agg(
        F.count("*").alias("n_members"),
        n_blocks.alias("n_blocks"),
        leader.alias("leader"),
    )
    # Singleton groups have no edges, so they need no tile.
    groups = store(groups.filter("n_members > 1").drop("n_members"), "groups")

    is_leader = F.col("node").eqNullSafe(F.col("leader"))
    block_ids = F.when(is_leader, _all_block_ids("n_blocks")).otherwise(
        F.array(_node_block_id("n_blocks"))
    )
    block_members = unsized_members.join(groups, "group").withColumn(
        "block", F.explode(block_ids)
    )
    block_members = block_members.unionByName(
        members.filter("is_small"), allowMissingColumns=True
    )
    tile_columns = {
        "tile": F.xxhash64("group", "block"),
        "is_pivot": F.lit(True),
        "is_leader": is_leader,
    }
    first_pass = _merged(block_members.withColumns(tile_columns), test, block_weight)
    edges = first_pass.filter("other IS NOT NULL")
    unmatched = first_pass.filter("other IS NULL")
    if unmatched.isEmpty():
        return edges.drop("group")

    unmatched = unsized_members.join(unmatched, ["group", "node"], "semi")
    unresolved_groups = (
        unmatched.groupBy("group")
        .agg(n_blocks.alias("n_stray_blocks"))
        .join(groups, "group")
    )
    unresolved_groups = store(unresolved_groups, "unsettled-groups")

    def assign_tiles(
        df: DataFrame, unmatched_block: Column, block: Column, is_pivot: bool
    ) -> DataFrame:
        assigned = df.join(unresolved_groups, "group")
        assigned = assigned.withColumn("stray_block", unmatched_block).withColumn(
            "block", block
        )
        tile = F.xxhash64("group", "stray_block", "block")
        return assigned.withColumns(
            {"tile": tile, "is_pivot": F.lit(is_pivot), "is_leader": F.lit(False)}
        )

    pivots = assign_tiles(
        unmatched,
        _node_block_id("n_stray_blocks"),
        F.explode(_all_block_ids("n_blocks")),
        True,
    )
    all_unmatched_blocks = F.explode(_all_block_ids("n_stray_blocks"))
    candidates = assign_tiles(
        unsized_members, all_unmatched_blocks, _node_block_id("n_blocks"), False
    )
    return edges.union(
        _merged(pivots.unionByName(candidates), test, block_weight)
    ).drop("group")
