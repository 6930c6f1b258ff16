"""Sharding produces contiguous shards, never splits a group, and minimizes the largest shard."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, count, groupby

import pytest
from pyspark.sql import functions as F

from seriesflow.llm.frames import store
from seriesflow.llm.queries import document_shards
from seriesflow.llm.sharding import assign_shards, group_key, minimax_cuts
from tests.comparison import assert_rows_equal
from tests.llm.corpus import read_rows, add_conflicting_columns


def optimal_shard_capacity(sizes, n_shards):
    """Compute the minimum size of the largest shard by dynamic programming over all cut points."""
    prefix_sums = best = [0, *accumulate(sizes)]
    for _ in range(n_shards - 1):
        best = [
            min(max(best[m], end - prefix_sums[m]) for m in range(n + 1))
            for n, end in enumerate(prefix_sums)
        ]
    return best[-1]


def greedy_cuts(groups, capacity):
    cuts, shard_size = [], 0
    for key, size in groups:
        if shard_size + size > capacity:
            cuts.append(key)
            shard_size = 0
        shard_size += size
    return cuts


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_each_document_is_assigned_one_shard_and_slot(spark, corpus):
    rows = document_shards(spark, corpus).collect()
    texts = [
        (doc_id, (text or "").encode())
        for doc_id, text, _ in read_rows(corpus, "documents")
    ]
    assert_rows_equal(
        [row[:3] for row in rows], [(n, len(t) + 1, zlib.crc32(t)) for n, t in texts]
    )
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} <= set(range(8))
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {text for _, text in texts}
    )


@pytest.mark.parametrize(
    ("n_shards", "n_copies"), [(1, 0), (7, 0), (2, 150), (8, 150), (500, 0)]
)
def test_minimizes_largest_shard(spark, n_shards, n_copies):
    rng = random.Random(n_shards)
    groups = [rng.randrange(120) for _ in range(300)] + [None] * n_copies
    rows = [(n, group, rng.randint(1, 900)) for n, group in enumerate(groups)]
    docs = add_conflicting_columns(
        spark.createDataFrame(rows, "id bigint, site bigint, bytes bigint")
    )
    sharded = assign_shards(docs, n_shards, F.col("bytes"), F.col("site"), F.col("id"))
    assert sharded.columns == [*docs.columns, "shard", "slot"]

    actual = (
        sharded.withColumn("order", group_key(F.col("site"))).orderBy("order").collect()
    )
    sizes = [
        sum(row.bytes for row in site_rows)
        for _, site_rows in groupby(actual, lambda row: row.site)
    ]
    shard_sizes = Counter()
    for row in actual:
        shard_sizes[row.shard] += row.bytes
    assert max(shard_sizes.values()) == optimal_shard_capacity(
        sizes, min(n_shards, len(sizes))
    )
    assert sorted(shard_sizes) == list(range(min(n_shards, len(sizes))))
    assert [row.shard for row in actual] == sorted(row.shard for row in actual)
    assert_contiguous_slots(actual)
    by_slot = sorted(actual, key=lambda row: (row.shard, row.slot))
    assert len(list(groupby(by_slot, lambda row: (row.shard, row.site)))) == len(sizes)


def test_multi_level_refinement_finds_optimal_cuts(spark):
    size = (F.pmod(F.xxhash64("id", F.lit(1)), 50) + 1).alias("size")
    groups = store(
        spark.range(40_000).select(group_key(F.col("id")).alias("key"), size), "groups"
    )
    sorted_groups = sorted(map(tuple, groups.collect()))
    candidates = (
        greedy_cuts(sorted_groups, n)
        for n in count(sum(size for _, size in sorted_groups) // 6)
    )
    expected = next(cuts for cuts in candidates if len(cuts) < 6)
    cuts = minimax_cuts(groups, 6, leaf_bits=7)
    assert [
        next(key for key, _ in sorted_groups if key >= cut) for cut in cuts
    ] == expected


def test_uses_all_available_shards(spark):
    def get_shard_sizes(df, group_col):
        sharded = assign_shards(df, 8, F.lit(1), group_col, F.col("id"))
        return sorted(n for _, n in sharded.groupBy("shard").count().collect())

    assert get_shard_sizes(spark.range(9), F.col("id")) == [1] * 7 + [2]
    *others, largest = get_shard_sizes(spark.range(3_000), F.greatest("id", F.lit(999)))
    assert largest == 1_000 and len(others) == 7 and max(others) < 2 * 2_000 / 7
