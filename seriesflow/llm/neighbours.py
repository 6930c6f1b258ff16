"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Each vector is represented by the ranked list of its nearest pivots. The index is partitioned into
segments, each with an inverted index from pivots to vectors. A query reads only the posting lists
of its own nearest pivots, ranks the vectors by Spearman's footrule distance between the two pivot
lists, and reranks the top candidates by exact cosine similarity.

A segment holds vectors with the same or a neighbouring first pivot, and oversized cells are split
across several segments; see `pivot_cells`. A query probes the segments of its own first pivot, and
then only those that could contain a closer neighbour. This prunes most segments for clustered
vectors, but none for vectors without any cluster structure.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from seriesflow.llm.batches import (
    sizes_to_offsets,
    lists,
    concat_ranges,
    make_struct_array,
)
from seriesflow.llm.frames import integer_divide, store, with_struct_fields
from seriesflow.llm.pivot_cells import (
    Cells,
    Pivots,
    group_by_dimension,
    normalize_vectors,
    distance,
    measure_cells,
)

N_PIVOTS = 1_024
SAMPLED_PER_PIVOT = 4
N_NEAREST_PIVOTS = 128
SEGMENT_ROWS = 8_192
ROWS_PER_BATCH = 1_024
RERANK_SHARE = 0.1
MIN_RERANKED_PER_NEIGHBOUR = 20
# Below this fraction of the maximum footrule distance, pivot lists are too similar to rank
# reliably (e.g. in a cluster of near-duplicates), so all such vectors are reranked.
SIMILARITY_THRESHOLD = 0.5


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    non_null_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").dropna()
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return non_null_df.filter(is_finite & F.exists("embedding", lambda x: x != 0))


def _with_permutations(vectors: DataFrame, pivots: Pivots, n_nearest: int) -> DataFrame:
    """Add each valid vector's nearest `pivots` and `closeness` (cosine similarity to the first)."""

    def rank_pivots(embeddings: pa.ListArray) -> pa.StructArray:
        row_indices, chunks = [], []
        for dim, indices, unit_vectors in group_by_dimension(embeddings):
            cosines = unit_vectors @ pivots.of(dim).T
            nearest = np.argsort(-cosines, axis=1)[:, :n_nearest].astype(np.int16)
            pivot_lists = lists(
                nearest.shape[1] * np.arange(len(indices) + 1), nearest.ravel()
            )
            row_indices.append(indices)
            chunks.append(
                make_struct_array(pivots=pivot_lists, closeness=cosines.max(axis=1))
            )
        return pa.concat_arrays(chunks).take(np.concatenate(row_indices).argsort())

    @F.arrow_udf("pivots array<smallint>, closeness double")
    def rank_pivots_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_BATCH):
                yield rank_pivots(batch[start : start + ROWS_PER_BATCH])

    return with_struct_fields(
        _filter_valid_vectors(vectors).distinct(), rank_pivots_udf("embedding")
    )


def footrule_distances(
    indexed_pivots: np.ndarray, queries: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each query's footrule distance to every indexed pivot list, using an inverted index.

    A pivot missing from a list is ranked just past its end. Disjoint lists have distance n (n + 1),
    and each shared pivot subtracts twice the smaller of its two distances from the end.
    """
    n_rows, n = indexed_pivots.shape
    pivot_order = np.argsort(indexed_pivots.ravel(), kind="stable")
    row_indices = pivot_order // n
    weights = n - pivot_order % n
    lengths = np.bincount(indexed_pivots.ravel(), minlength=int(queries.max()) + 1)
    offsets = sizes_to_offsets(lengths)
    for query in queries:
        postings = concat_ranges(offsets[query], lengths[query])
        min_weights = np.minimum(
            weights[postings], np.repeat(n - np.arange(n), lengths[query])
        )
        yield n * (n + 1) - 2 * np.bincount(row_indices[postings], min_weights, n_rows)


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    pivots = (
        table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    return (
        table["vec_id"].to_numpy(),
        normalize_vectors(table["embedding"].combine_chunks()),
        pivots,
    )


def _search_segment(
    queries: pa.Table, segment: pa.Table, k: int, share: float
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(segment):
        ids, vectors, indexed_pivots = _to_numpy_arrays(segment)
        query_ids, query_vectors, query_pivots = _to_numpy_arrays(queries)
        n_reranked = min(
            max(math.ceil(share * len(ids)), MIN_RERANKED_PER_NEIGHBOUR * k), len(ids)
        )
        min_cutoff = (
            SIMILARITY_THRESHOLD
            * indexed_pivots.shape[1]
            * (indexed_pivots.shape[1] + 1)
        )
        distances = footrule_distances(indexed_pivots, query_pivots)
        for query_id, query, footrule in zip(query_ids, query_vectors, distances):
            cutoff = max(
                np.partition(footrule, n_reranked - 1)[n_reranked - 1], min_cutoff
            )
            candidates = np.flatnonzero((footrule <= cutoff) & (ids != query_id))
            # Unlike a matrix product, this gives identical vectors exactly equal scores.
            scores = (vectors[candidates] * query).sum(axis=1)
            order = np.lexsort((ids[candidates], -scores))
            top_k = order[
                np.sort(np.unique(ids[candidates][order], return_index=True)[1])[:k]
            ]
            results["query_id"] += [query_id] * len(top_k)
            results["vec_id"] += ids[candidates][top_k].tolist()
            results["score"] += scores[top_k].tolist()
    return pa.table(
        results, pa.schema(zip(results, [pa.int64(), pa.int64(), pa.float64()]))
    )


def _searched(
    visits: DataFrame, placed: DataFrame, search: Callable, block_rows: int
) -> DataFrame:
    """Run `search` on each probed `segment`, cogrouped with query blocks of about `block_rows`."""
    n_blocks = F.ceil(F.count("*") / block_rows).alias("n_blocks")
    block_counts_df = store(visits.groupBy("segment").agg(n_blocks), "query-blocks")
    query_block = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("n_blocks"))
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))

    def group_by_block(df: DataFrame, block: Column) -> GroupedData:
        salted_df = (
            df.join(block_counts_df, "segment")
            .withColumn("block", block)
            .drop("n_blocks")
        )
        return salted_df.groupBy("segment", "block")

    cogrouped = group_by_block(visits, query_block).cogroup(
        group_by_block(placed, all_blocks)
    )
    schema = "query_id bigint, vec_id bigint, score double"
    return cogrouped.applyInArrow(lambda block, segment: search(block, segment), schema)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        candidates.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _segments_to_probe(
    pivots: Pivots, cells: Mapping[int, Cells], segment_rows: int, expand: bool
) -> Column:
    """Return the segments of a query's cell or, if `expand`, others that could beat its `score`."""

    def route_query(
        dim: int, query: np.ndarray, first_pivot: int, score: float
    ) -> np.ndarray:
        dim_cells = cells[dim]
        initial_segments = dim_cells.segments(
            dim_cells.pivot == first_pivot, segment_rows
        )
        if not expand:
            return initial_segments
        in_range = dim_cells.within(distance(score), pivots.of(dim), query)
        return np.setdiff1d(
            dim_cells.segments(in_range, segment_rows), initial_segments
        )

    @F.arrow_udf("array<bigint>")
    def route_queries_udf(
        vectors: pa.Array, first_pivots: pa.Array, scores: pa.Array
    ) -> pa.Array:
        segment_ids = [[]] * len(vectors)
        for dim, indices, queries in group_by_dimension(vectors):
            for i, query in zip(indices, queries) if dim in cells else ():
                segment_ids[i] = route_query(
                    dim, query, first_pivots[i].as_py(), scores[i].as_py()
                )
        return pa.array(segment_ids, pa.list_(pa.int64()))

    return route_queries_udf("embedding", F.get("pivots", 0), "score")


@dataclass(frozen=True)
class PermutationIndex:
    """An index of `pivots` and materialized `entries` (`vec_id`, `embedding`, nearest pivots)."""

    pivots: Pivots
    n_nearest: int
    entries: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = N_PIVOTS,
        n_nearest: int = N_NEAREST_PIVOTS,
    ) -> PermutationIndex:
        """Build an index over `vectors`, selecting pivots from a sample of `4 * n_pivots` rows.

        Indexing and search both skip rows whose id is null, or whose vector is null, zero or has a
        null or non-finite component. Only vectors of the same dimension can be neighbours.
        """
        if not 1 <= n_pivots <= np.iinfo(np.int16).max or n_nearest < 1:
            raise ValueError("Use 1 to 32,767 pivots, and at least the nearest one.")
        hash_ordered_df = _filter_valid_vectors(vectors).orderBy(
            F.xxhash64("vec_id", "embedding")
        )
        sample = (
            hash_ordered_df.limit(SAMPLED_PER_PIVOT * n_pivots)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        pivots = Pivots.choose(sample, n_pivots)
        entries_df = store(_with_permutations(vectors, pivots, n_nearest), "index")
        return cls(pivots, n_nearest, entries_df)

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = RERANK_SHARE,
        segment_rows: int = SEGMENT_ROWS,
    ) -> DataFrame:
        """Return each query's top `k`: `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

        At least `rerank_share` of every probed segment is reranked; at 1 the search is exact. Ties
        go to the smaller id. Rows that share an id count as one item, scored by its nearest vector,
        and self-matches are excluded.
        """
        cells = measure_cells(self.entries, segment_rows)
        segmented_df = self._in_segments(cells, segment_rows)
        search = partial(_search_segment, k=k, share=rerank_share)

        def probe_segments(df: DataFrame, expand: bool) -> DataFrame:
            segment = F.explode(
                _segments_to_probe(self.pivots, cells, segment_rows, expand)
            )
            probes_df = df.select(
                "vec_id", "embedding", "pivots", segment.alias("segment")
            )
            return _searched(
                store(probes_df, "visits"), segmented_df, search, segment_rows
            )

        queries_df = store(
            _with_permutations(queries, self.pivots, self.n_nearest), "queries"
        )
        first_pass_df = store(
            probe_segments(queries_df.withColumn("score", F.lit(-1.0)), False),
            "first-neighbours",
        )
        kth_score_df = (
            _select_top_k(first_pass_df, k)
            .filter(F.col("rank") == k)
            .select("query_id", "score")
        )
        bounded_queries_df = queries_df.join(
            kth_score_df.toDF("vec_id", "score"), "vec_id", "left"
        ).fillna(-1.0, "score")
        return _select_top_k(
            first_pass_df.union(probe_segments(bounded_queries_df, True)), k
        )

    def _in_segments(self, cells: Mapping[int, Cells], segment_rows: int) -> DataFrame:
        spans = [
            (dim, *map(int, span))
            for dim, dim_cells in cells.items()
            for span in zip(dim_cells.pivot, dim_cells.start, dim_cells.n_rows)
        ]
        columns = ["length", "pivot", "start", "n_rows"]
        cell_table = pa.table(
            list(np.array(spans, np.int64).reshape(-1, len(columns)).T), columns
        )
        join_keys = {"length": F.size("embedding"), "pivot": F.get("pivots", 0)}
        row_offset = F.col("start") + F.pmod(
            F.xxhash64("vec_id", "embedding"), F.col("n_rows")
        )
        return (
            self.entries.withColumns(join_keys)
            .join(
                F.broadcast(self.entries.sparkSession.createDataFrame(cell_table)),
                list(join_keys),
            )
            .select(
                "vec_id",
                "embedding",
                "pivots",
                integer_divide(row_offset, segment_rows).alias("segment"),
            )
        )
