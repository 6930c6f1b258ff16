"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents by shingle set. Results are joined back to the duplicates at the end.
2. Index each set under every coordinate-value pair of its signature.
3. Apply prefix filtering. Two sets that collide in `min_matches` posting lists also collide outside
   their `min_matches - 1` longest ones, so only the shorter lists are merged, which skips common
   phrases.
4. Merge each posting list, skipping postings that are already connected. A pair's collisions are
   counted from the signatures, without scanning the skipped lists. Pairs that reach the match
   threshold form candidate groups.
5. Prune sets with too many shingles found nowhere else in their group, such as pages that share
   only a template. This filter is exact. Verify the remaining links on the full shingle sets.

Posting lists and candidate groups are never expanded into all pairs or collected in a single task;
see `tiles`.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm import minhash
from seriesflow.llm.batches import (
    sizes_to_offsets,
    get_bytes_and_offsets,
    map_texts,
    run_start_mask,
)
from seriesflow.llm.components import connected_components
from seriesflow.llm.frames import unique_column_name, join_salted, store
from seriesflow.llm.tiles import spanning_links

# Minimum cost of comparing a set, measured in shingles.
MIN_SET_WEIGHT = 1_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. The false negative rate is below `max_miss_rate` for pairs
    exactly at the threshold, and far lower for more similar pairs. `block_postings` and
    `block_shingles` bound the work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 64
    max_miss_rate: float = 1e-6
    block_postings: int = 1_024
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must lie in (0, 1]."
            )
        if self.n_coordinates > minhash.MAX_COORDINATES or self.min_matches < 1:
            raise ValueError(
                f"{self.n_coordinates} coordinates do not suit this threshold."
            )

    @property
    def min_matches(self) -> int:
        """The required number of matching coordinates, set as high as `max_miss_rate` allows."""
        n, p = self.n_coordinates, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_rate <= self.max_miss_rate for miss_rate in accumulate(binomial_pmf)
        )


def _make_collision_predicate(sketches: pa.Array, min_matches: int) -> Callable:
    values = np.frombuffer(get_bytes_and_offsets(sketches)[0], np.uint8).reshape(
        len(sketches), -1
    )
    return (
        lambda left, right: (values[left] == values[right]).sum(axis=1) >= min_matches
    )


def _make_jaccard_predicate(sets: pa.ListArray, threshold: Fraction) -> Callable:
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    offsets = sizes_to_offsets(sizes)
    encoded = sets.flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    in_pivot = np.zeros(len(encoded.dictionary), bool)

    def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.empty(len(left), np.int64)
        for start, stop in pairwise([*np.flatnonzero(run_start_mask(left)), len(left)]):
            pivot_shingles = shingles[offsets[left[start]] : offsets[left[start] + 1]]
            right_offsets = offsets[right[start] : right[stop - 1] + 2]
            in_pivot[pivot_shingles] = True
            hits = in_pivot.take(shingles[right_offsets[0] : right_offsets[-1]])
            in_pivot[pivot_shingles] = False
            counts = np.add.reduceat(
                hits, right_offsets[:-1] - right_offsets[0], dtype=np.int64
            )
            overlap[start:stop] = counts[right[start:stop] - right[start]]
        union_size = sizes[left] + sizes[right] - overlap
        return overlap * threshold.denominator >= union_size * threshold.numerator

    return meets_threshold


def _with_prefixes(sets: DataFrame, min_matches: int) -> DataFrame:
    """Return each set's `prefix` of shared posting lists and their total length (`centrality`).

    Sets with an empty prefix are dropped.
    """
    postings = sets.select("key", F.explode("signature").alias("entry"))
    shared_lists = (
        postings.groupBy("entry").agg(F.count("*").alias("length")).filter("length > 1")
    )
    # Materialize the lengths so that AQE can split the skewed posting list of a common phrase.
    shared_lists = store(shared_lists, "list-lengths").hint("merge")
    prefix = F.slice("lists", 1, F.size("lists") - (min_matches - 1))
    total_length = F.aggregate(
        "prefix.length", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        postings.join(shared_lists, "entry")
        .repartition("key")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("length", "entry"))).alias("lists"))
        .filter(F.size("lists") >= min_matches)
        .withColumn("prefix", prefix)
        .select("key", "prefix", total_length.alias("centrality"))
        .join(sets.select("key", "doc_id", "sketch"), "key")
    )


def _find_candidate_groups(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each `doc_id` that has a signature match, with its connected component as `group`."""
    prefixes = store(_with_prefixes(sets, config.min_matches), "prefixes")
    nodes = prefixes.withColumnRenamed("key", "node")
    postings = nodes.select("*", F.inline("prefix")).select(
        F.col("entry").alias("group"),
        (F.col("length") <= config.block_postings).alias("is_small"),
        "node",
        "centrality",
        F.lit(1).alias("weight"),
        F.col("sketch").alias("payload"),
    )
    make_predicate = partial(_make_collision_predicate, min_matches=config.min_matches)
    links = spanning_links(
        store(postings, "postings"), make_predicate, config.block_postings
    )
    components = connected_components(links)
    grouped = components.withColumnRenamed("component", "group").join(nodes, "node")
    return grouped.select("doc_id", "group", "centrality")


def _filter_by_group_overlap(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop members whose fraction of shingles shared within their group is below `threshold`.

    `members` should already be materialized.
    """
    unshared_counts = (
        members.select("node", "group", F.explode("payload").alias("shingle"))
        .groupBy(F.col("shingle").bitwiseXOR(F.col("group")))
        .agg(F.min("node").alias("node"), F.count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_lone"))
    )
    # Rows that share an id are counted together, so they are never pruned.
    sizes = members.groupBy("node").agg(
        F.max("size").alias("size"), F.count("*").alias("n_rows")
    )
    n_shared = F.col("size") - F.col("n_lone")
    size = F.col("size")
    is_below_threshold = n_shared * threshold.denominator < size * threshold.numerator
    pruned = unshared_counts.join(sizes, "node").filter(
        is_below_threshold & (F.col("n_rows") == 1)
    )
    return members.join(store(pruned.select("node"), "hopeless-sets"), "node", "anti")


def _verify_candidate_links(
    docs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    compute_shingles = partial(minhash.shingle_lists, size=config.shingle_words)
    members = (
        docs.join(candidates, "doc_id")
        .distinct()
        .withColumn("payload", map_texts(compute_shingles, "text", "array<bigint>"))
        .withColumn("size", F.size("payload").cast("bigint"))
        .withColumn("weight", F.greatest("size", F.lit(MIN_SET_WEIGHT)))
        .select(
            "group",
            F.col("doc_id").alias("node"),
            "centrality",
            "size",
            "weight",
            "payload",
        )
    )
    threshold = Fraction(config.threshold).limit_denominator()
    make_predicate = partial(_make_jaccard_predicate, threshold=threshold)
    members = _filter_by_group_overlap(store(members, "shingle-sets"), threshold)
    tiling_input = members.withColumn("is_small", F.lit(False))
    return spanning_links(tiling_input, make_predicate, config.block_shingles)


def _shared_id_links(signatures: DataFrame, representatives: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct sets to the representative document of each set."""
    has_multiple_sets = (F.min("digest") != F.max("digest")).alias("differ")
    shared_ids = signatures.groupBy("doc_id").agg(has_multiple_sets).filter("differ")
    links = signatures.join(shared_ids, "doc_id", "semi").join(
        representatives, "digest"
    )
    return store(links.select("node", F.col("doc_id").alias("other")), "shared-ids")


def _assign_components(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    compute_signatures = partial(
        minhash.sign, size=config.shingle_words, n_coordinates=config.n_coordinates
    )
    signatures = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        map_texts(compute_signatures, "text", minhash.SIGNATURE_SCHEMA).alias("signed"),
    )
    signatures = store(
        signatures.select("doc_id", "text_hash", "signed.*"), "signatures"
    )

    linkable = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    signature_aggs = (F.first(name).alias(name) for name in ("signature", "sketch"))
    sets = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *signature_aggs
    )
    sets = store(sets.withColumn("key", F.xxhash64("digest")), "distinct-sets")
    representatives = sets.select("digest", F.col("doc_id").alias("node"))

    links = _verify_candidate_links(docs, _find_candidate_groups(sets, config), config)
    components = connected_components(
        links.union(_shared_id_links(linkable, representatives))
    )
    set_components = representatives.join(components, "node", "left").select(
        "digest", "node", "component"
    )
    component_id = F.when(
        F.isnotnull("doc_id"), F.coalesce("component", "node", "doc_id")
    )
    rows = signatures.drop("signature", "sketch")
    return join_salted(
        rows, store(set_components, "reached"), "digest", F.col("doc_id")
    ).select(
        "doc_id",
        "text_hash",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row of `docs`.

    `component_id` is the smallest id in a connected component of near duplicates, and only that
    document is kept. Text is tokenized on ASCII whitespace, with A to Z lowercased. A text without
    words has no links. A row with a null id also has none; it is kept and has a null component.
    Rows that share an id are treated as one document, linked through each of its texts. Very long
    texts are not truncated, and one may fill an entire tile. Other columns are ignored.
    """
    return _assign_components(docs, config).drop("text_hash")


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicates` marks as kept, unchanged.

    Rows with the same id and text are deduplicated.
    """
    join_keys = {
        unique_column_name(docs, "_doc_id"): F.col("doc_id").cast("bigint"),
        unique_column_name(docs, "_text_hash"): F.xxhash64("text"),
    }
    duplicates = (
        _assign_components(docs, config)
        .filter(~F.col("kept"))
        .select("doc_id", "text_hash")
    )
    # The window and the join use the same keys, so the texts are shuffled only once.
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    row_number_column = unique_column_name(docs)
    return (
        docs.withColumns(join_keys)
        .withColumn(row_number_column, F.row_number().over(dedup_window))
        .filter(F.col(row_number_column) == 1)
        .join(duplicates.toDF(*join_keys), list(join_keys), "anti")
        .drop(row_number_column, *join_keys)
    )
