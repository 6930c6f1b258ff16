"""Exact Jaccard similarity self-join on text n-grams, using prefix trees.

Sets are deduplicated and sorted in a global order (see `ordered_sets`), so the first common n-gram
of two similar sets falls in both their prefixes. Each set is assigned to one group, keyed by its
prefix n-gram that occurs in the most prefixes. Groups are split into blocks of bounded size, and a
task builds a `PrefixTree` for each block. A set probes its own tree, plus any other group where a
shared prefix n-gram leaves enough length on both sides to reach the threshold. The unit of work is
a tile: one block (the build side) and a batch of the sets that probe it (the probe side).

A large group of near duplicates has quadratically many links, but connected components need only a
few of them. To compute components, each group's most central set (its leader) probes first, which
connects nearly all sets. A second pass probes only the groups that a set is not yet connected to.
Link counting aggregates near duplicates a subtree at a time, and tasks emit only per-set totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import sizes_to_offsets, run_start_mask
from seriesflow.llm.components import connected_components
from seriesflow.llm.frames import join_salted, store
from seriesflow.llm.ordered_sets import (
    JaccardConfig,
    distinct_sets,
    ordered_sets,
    summaries,
)
from seriesflow.llm.prefix_tree import (
    UnionFind,
    CountingTree,
    Member,
    PrefixTree,
    to_bitsets,
)

BLOCK_GRAMS = 250_000
# Minimum weight of a set, in n-grams. This also bounds the number of sets per block.
MIN_SET_WEIGHT = 500
LINKS_PER_BATCH = 50_000
_LINK_COLUMNS = ("node", "other", "overlap", "union_size")
_PROBE_COLUMNS = ("node", "component", "weight")


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per tile from a stream sorted by `tile`."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(tile_ids)), len(batch)]
            ):
                yield tile_ids[start], batch[start:stop]

    for _, tile_slices in groupby(iter_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in tile_slices])


def _split_build_and_probe(
    tile: pa.RecordBatch,
) -> tuple[list[Member], list[Member], bool]:
    """Return a tile's build side, its probe side, and whether it is the block's first tile."""
    grams, frequencies = (
        tile[name].flatten().to_numpy() for name in ("grams", "frequencies")
    )
    bitsets = to_bitsets(
        grams, frequencies, sizes_to_offsets(tile["grams"].value_lengths().to_numpy())
    )
    build_side, probe_side = [], []
    for row, bits in zip(
        tile.select(["node", "size", "is_resident"]).to_pylist(), bitsets
    ):
        side = build_side if row["is_resident"] else probe_side
        side.append(Member(row["node"], row["size"], bits))
    return build_side, probe_side, tile["turn"][0].as_py() == 0


def _values_by_node(tile: pa.RecordBatch, column: str) -> dict[int, int]:
    return dict(zip(tile["node"].to_pylist(), tile[column].to_pylist()))


def _find_tile_links(
    tile: pa.RecordBatch, threshold: Fraction, every_link: bool
) -> Iterator[tuple]:
    """Yield probe-to-build links, plus links within the build side for a block's first tile."""
    build_side, probe_side, is_first_tile = _split_build_and_probe(tile)
    if not build_side:
        return
    tree = PrefixTree(build_side, threshold)
    union_find = UnionFind()
    for node, component in _values_by_node(tile, "component").items():
        union_find.add(node, component)
    for left, right, overlap in tree.join(
        probe_side, None if every_link else union_find, is_first_tile
    ):
        yield left.node, right.node, overlap, left.size + right.size - overlap


def _count_tile_matches(
    tile: pa.RecordBatch, threshold: Fraction
) -> Iterable[tuple[int, int]]:
    """Return each linked node in a tile with the total row count of the sets it matches there."""
    build_side, probe_side, is_first_tile = _split_build_and_probe(tile)
    if not build_side:
        return ()
    tree = CountingTree(build_side, threshold)
    return tree.partners(
        probe_side, _values_by_node(tile, "n_rows"), is_first_tile
    ).items()


def _find_shared_prefix_grams(
    ordered: DataFrame, resemblance: JaccardConfig
) -> DataFrame:
    """Return (`gram`, `node`) postings and prefix counts for n-grams in more than one prefix.

    `reach` is the maximum size of a matching set, given that `gram` is the first n-gram that the
    two sets share.
    """
    size, n_shared = F.col("size"), F.size("grams")
    prefix = F.slice(
        "grams", 1, (n_shared - resemblance.least_overlap(size) + 1).cast("int")
    )
    max_match_size = resemblance.largest_partner(
        size, F.col("n_shared") - F.col("place")
    )
    postings = ordered.select(
        "node",
        size,
        n_shared.alias("n_shared"),
        F.posexplode(prefix).alias("place", "gram"),
    ).select("gram", "node", size, max_match_size.alias("reach"))
    gram_counts = postings.groupBy("gram").agg(F.count("*").alias("n_prefixes"))
    shared_grams = store(gram_counts.filter("n_prefixes > 1"), "prefix-grams")
    return store(postings.join(shared_grams, "gram"), "prefixes")


def _assign_initial_groups(ordered: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Assign each `node` a `group`, `weight`, `centrality` and singleton `component`."""
    group_key = F.max(F.struct("n_prefixes", "gram"))["gram"]
    total_frequency = F.aggregate(
        "frequencies", F.lit(0.0), lambda acc, frequency: acc + frequency
    )
    node_stats = ordered.select(
        "node",
        F.greatest("size", F.lit(MIN_SET_WEIGHT)).alias("weight"),
        (total_frequency / F.col("size")).alias("centrality"),
        F.col("node").alias("component"),
    )
    return store(
        prefixes.groupBy("node").agg(group_key.alias("group")).join(node_stats, "node"),
        "homes",
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared self-join of a corpus. All its DataFrames are materialized.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A text with fewer than n words
    yields one n-gram; a null text, or one without words, has no links. Every row is a document,
    even if its id is null or duplicated, and duplicate rows are linked to each other. The threshold
    is inclusive. Very long texts are not truncated, and one may fill an entire block. Columns other
    than `doc_id` and `text` are ignored.
    """

    resemblance: JaccardConfig
    block_grams: int
    rows: DataFrame
    sets: DataFrame
    ordered: DataFrame
    prefixes: DataFrame
    homes: DataFrame

    @classmethod
    def prepare(
        cls,
        docs: DataFrame,
        resemblance: JaccardConfig = JaccardConfig(),
        block_grams: int = BLOCK_GRAMS,
    ) -> JaccardJoin:
        """Deduplicate, order and group the n-gram sets of `docs`.

        `block_grams` is the approximate number of n-grams per tree. It does not affect results.
        """
        docs = docs.select("doc_id", "text")
        rows = summaries(docs, resemblance)
        sets = distinct_sets(rows)
        ordered = ordered_sets(docs, rows, sets, resemblance)
        prefixes = _find_shared_prefix_grams(ordered, resemblance)
        group_assignments = _assign_initial_groups(ordered, prefixes)
        return cls(
            resemblance, block_grams, rows, sets, ordered, prefixes, group_assignments
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `representative_id` and `component_id` for each row.

        `representative_id` is the smallest id with an identical set, and `component_id` is the
        smallest id in the connected component. Either may be the row's own id.
        """
        groups = self._groups(self.homes)
        leader_links = self._links(self._seats(self.homes, groups, leaders_only=True))
        members = self._regrouped(groups, connected_components(leader_links))
        remaining_links = self._links(self._seats(members, self._groups(members)))

        components = connected_components(leader_links.union(remaining_links)).join(
            self.sets, "node"
        )
        components = store(components.select("node", "component", "doc_id"), "reached")
        component_ids = components.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        labeled_nodes = join_salted(
            components, component_ids, "component", F.col("node")
        )
        rows = self._per_row(labeled_nodes.select("node", "component_id"))
        component_id = F.coalesce("component_id", "representative_id").alias(
            "component_id"
        )
        return rows.select("doc_id", "n_shingles", "representative_id", component_id)

    def pairs(self) -> DataFrame:
        """Return one row per linked pair of distinct sets, with its `overlap` and `similarity`.

        `doc_id` and `other_id` are the representative ids of the sets; see `components`.
        """
        ids = self.sets.select("node", "doc_id")
        links = self._links(self._all_seats(), every_link=True)
        doc_links = links.join(ids, "node").join(ids.toDF("other", "other_id"), "other")
        sorted_ids = F.sort_array(F.array("doc_id", "other_id"))
        similarity = (F.col("overlap") / F.col("union_size")).alias("similarity")
        id_columns = sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
        return doc_links.select(*id_columns, "overlap", similarity)

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id`, `representative_id` and `n_links`, its links to other rows.

        Counts are pre-aggregated within each tile, so pairs are never materialized or shuffled.
        """
        tile_assignments = self._all_seats().join(
            self.sets.select("node", "n_rows"), "node"
        )
        count_matches = partial(
            _count_tile_matches, threshold=self.resemblance.fraction
        )
        tile_counts = self._per_tile(
            tile_assignments, count_matches, ("node", "n_partners"), "partners"
        )
        node_counts = tile_counts.groupBy("node").agg(
            F.sum("n_partners").alias("n_partners")
        )
        n_links = F.coalesce("n_partners", F.lit(0)) + F.coalesce(
            F.col("n_rows") - 1, F.lit(0)
        )
        rows = self._per_row(node_counts)
        return rows.select("doc_id", "representative_id", n_links.alias("n_links"))

    def _per_row(self, node_results: DataFrame) -> DataFrame:
        """Left-join `node_results` back to the input rows by set digest."""
        sets = self.sets.select(
            "node", "digest", F.col("doc_id").alias("smallest_id"), "n_rows"
        )
        set_results = store(
            sets.join(node_results, "node", "left").drop("node"), "findings"
        )
        rows = self.rows.select(
            "row", "digest", "doc_id", F.col("size").alias("n_shingles")
        )
        joined = join_salted(rows, set_results, "digest", F.col("row"))
        return joined.withColumn(
            "representative_id", F.coalesce("smallest_id", "doc_id")
        )

    def _all_seats(self) -> DataFrame:
        return self._seats(self.homes, self._groups(self.homes))

    def _n_blocks(self) -> Column:
        return F.least(F.ceil(F.sum("weight") / self.block_grams), F.count("*"))

    def _groups(self, members: DataFrame) -> DataFrame:
        """Compute `n_members`, `n_blocks`, `leader` and `common` for each group.

        `common` is the component shared by all members, or null if they span several.
        """
        min_component = F.min("component")
        groups = members.groupBy("group").agg(
            F.count("*").alias("n_members"),
            self._n_blocks().alias("n_blocks"),
            F.max(F.struct("centrality", "node"))["node"].alias("leader"),
            F.when(min_component == F.max("component"), min_component).alias("common"),
        )
        return store(groups, "groups")

    def _regrouped(self, groups: DataFrame, components: DataFrame) -> DataFrame:
        """Update member components and split each group by membership in its leader's component."""
        members = self.homes.drop("component").join(components, "node", "left")
        members = store(
            members.withColumn("component", F.coalesce("component", "node")), "members"
        )
        leaders = groups.select(F.col("leader").alias("node")).join(members, "node")
        leaders = store(
            leaders.select("group", F.col("component").alias("led")), "leaders"
        )
        group_key = F.xxhash64("group", F.col("component") == F.col("led"))
        return store(
            members.join(leaders, "group").withColumn("group", group_key).drop("led"),
            "members",
        )

    def _seats(
        self, members: DataFrame, groups: DataFrame, leaders_only: bool = False
    ) -> DataFrame:
        """Assign each `node`, with its `component`, to tiles. `is_resident` marks the build side.

        For any two blocks, only the one from the smaller group probes the other, so each pair is
        compared once. With `leaders_only`, only leaders probe, regardless of group size.
        """
        block_id = F.pmod(F.xxhash64("node"), F.col("n_blocks"))
        block_members = store(
            members.join(groups, "group").withColumn("block", block_id), "placed"
        )
        postings = self.prefixes.join(members.select("node", "group"), "node")
        inverted_index = postings.groupBy("gram", "group").agg(
            F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
        )
        target = F.struct("n_members", "group", "n_blocks", "common").alias("host")
        targets = inverted_index.join(groups, "group").select(
            "gram", "least_size", "most_reach", target
        )

        probe_nodes = (
            block_members.filter("node = leader") if leaders_only else block_members
        )
        source_key = F.struct("n_members", "group", "block").alias("own_place")
        target_key = F.struct("host.n_members", "host.group", "block")
        probes = (
            self.prefixes.join(probe_nodes.select(*_PROBE_COLUMNS, source_key), "node")
            .join(targets, "gram")
            .filter(
                "least_size <= reach AND size <= most_reach AND NOT component <=> host.common"
            )
            .select(*_PROBE_COLUMNS, "own_place", "host")
            .distinct()
            .withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.col("host.n_blocks") - 1))
            )
            .filter(
                target_key != F.col("own_place")
                if leaders_only
                else target_key > F.col("own_place")
            )
        )
        probes = store(probes.select("host.group", "block", *_PROBE_COLUMNS), "visits")
        return self._in_turns(block_members, probes)

    def _in_turns(self, block_members: DataFrame, probes: DataFrame) -> DataFrame:
        """Replicate each block once per block-sized batch of its probes, to bound tile size."""
        block_keys = ["group", "block"]
        n_tiles = F.col("n_turns")
        tile_counts = store(
            probes.groupBy(block_keys).agg(self._n_blocks().alias("n_turns")), "turns"
        )
        build_tile_indices = F.explode(
            F.sequence(F.lit(0), F.coalesce(n_tiles - 1, F.lit(0)))
        )
        # If a group is already a single component, only its probed blocks are needed.
        build_rows = block_members.join(tile_counts, block_keys, "left").filter(
            "common IS NULL OR n_turns > 0"
        )

        def assign_tiles(
            rows: DataFrame, tile_index: Column, is_build: bool
        ) -> DataFrame:
            tile_columns = F.xxhash64(*block_keys, "turn").alias("tile"), F.lit(
                is_build
            ).alias("is_resident")
            return rows.withColumn("turn", tile_index).select(
                "node", "component", "turn", *tile_columns
            )

        probe_tile_index = F.pmod(F.xxhash64("node", "block"), n_tiles)
        probe_side = assign_tiles(
            probes.join(tile_counts, block_keys), probe_tile_index, False
        )
        return assign_tiles(build_rows, build_tile_indices, True).union(probe_side)

    def _links(
        self, tile_assignments: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Find all links if `every_link` is set, otherwise enough to preserve connectivity."""
        find_links = partial(
            _find_tile_links, threshold=self.resemblance.fraction, every_link=every_link
        )
        return self._per_tile(tile_assignments, find_links, _LINK_COLUMNS, "links")

    def _per_tile(
        self,
        tile_assignments: DataFrame,
        tile_fn: Callable[[pa.RecordBatch], Iterable[tuple]],
        columns: Sequence[str],
        label: str,
    ) -> DataFrame:
        """Repartition the sets by tile, apply `tile_fn`, and materialize its rows of integers."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = chain.from_iterable(map(tile_fn, _iter_tiles(batches)))
            while rows := list(islice(results, LINKS_PER_BATCH)):
                yield pa.record_batch(list(np.array(rows, np.int64).T), names=columns)

        tiled = (
            tile_assignments.join(self.ordered, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        schema = ", ".join(f"{name} bigint" for name in columns)
        return store(tiled.mapInArrow(process_partition, schema), label)
