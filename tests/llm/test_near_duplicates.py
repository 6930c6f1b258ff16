"""The signature join finds the same connected components as an all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seriesflow import plain_sql
from seriesflow.llm import near_duplicates, tiles
from seriesflow.llm.components import connected_components
from seriesflow.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from seriesflow.llm.queries import near_duplicate_components
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    make_corpus_df,
    random_text,
    add_conflicting_columns,
    inject_words,
    words_of,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return [(node, min(component)) for node, component in components.items()]


def brute_force_clusters(texts, size):
    shingle_sets = [
        {tuple(w[n : n + size]) for n in range(len(w) - size + 1)}
        for w in map(words_of, texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)]
    return find_connected_components(range(len(texts)), edges)


def test_components_match_sql(spark, corpus):
    sql = plain_sql.load("near_duplicate_components")
    assert_matches_sql(near_duplicate_components(spark, corpus), sql, corpus)


def test_groups_spanning_many_blocks_match_brute_force(spark):
    base = random_text(0, 100, 10**6)
    chain_words = random_text(1, 400, 10**6).split()
    variants = [
        inject_words(base, [f"v{n}x{k}" for k in range(n % 10)], n) for n in range(120)
    ]
    texts = [
        *variants,
        *(f"{text} twin" for text in variants[9::10]),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{random_text(2, 60)} {random_text(n, 12, 10**6)}" for n in range(10, 70)),
    ]
    random.Random(0).shuffle(texts)
    small_block_config = SimilarityConfig(
        shingle_words=2, block_postings=16, block_shingles=12_000
    )
    actual = find_near_duplicates(
        make_corpus_df(spark, "documents", enumerate(texts)), small_block_config
    )
    assert_rows_equal(
        actual.select("doc_id", "component_id"), brute_force_clusters(texts, 2)
    )


def test_keeps_one_document_per_cluster_at_exact_threshold(spark):
    first, second = (random_text(seed, 104, 10**6).split() for seed in (1, 2))
    texts = [
        *map(" ".join, [first, first[:84], second, second[:83]]),
        "a b",
        "A\tb",
        "a b a",
        None,
        "",
    ]
    docs = add_conflicting_columns(
        make_corpus_df(
            spark, "documents", [*enumerate(texts), (4, "a b"), (None, "a b")]
        )
    )
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id"), [(n,) for n in (0, 2, 3, 4, 6, 7, 8, None)]
    )


def test_large_near_duplicate_cluster_takes_linear_work(spark, monkeypatch):
    original_merged = tiles._merged
    max_tile_sizes = []
    row_counts = []

    def merged_spy(tiled, *args):
        sizes = [row["count"] for row in tiled.groupBy("tile").count().collect()]
        max_tile_sizes.append(max(sizes))
        row_counts.append(sum(sizes))
        return original_merged(tiled, *args)

    monkeypatch.setattr(tiles, "_merged", merged_spy)
    docs = make_corpus_df(
        spark,
        "documents",
        [(n, f"{random_text(0, 150)} copy{n}") for n in range(3_000)],
    )
    actual = find_near_duplicates(
        docs, SimilarityConfig(block_postings=100, block_shingles=100_000)
    )
    assert_rows_equal(actual.groupBy("component_id").count(), [(0, 3_000)])
    assert max(max_tile_sizes) < 200 and sum(row_counts) < 40 * 3_000


def test_components_of_a_long_chain_and_a_random_graph(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.sample(range(-300, 0), 2) for _ in range(150)),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert_rows_equal(
        actual,
        find_connected_components({node for edge in edges for node in edge}, edges),
    )


def test_similarity_config_is_validated():
    assert SimilarityConfig(threshold=1).min_matches == 64
    for settings in [{"threshold": 0}, {"shingle_words": 0}, {"n_coordinates": 4}]:
        with pytest.raises(ValueError):
            SimilarityConfig(**settings)


def test_pages_sharing_a_template_skip_exact_comparison(spark, monkeypatch):
    original_spanning_links = near_duplicates.spanning_links
    member_counts = []

    def spanning_links_spy(members, *args):
        member_counts.append(members.count())
        return original_spanning_links(members, *args)

    monkeypatch.setattr(near_duplicates, "spanning_links", spanning_links_spy)
    texts = [
        f"{random_text(0, 140, 10**6)} {random_text(n, 60, 10**6)}"
        for n in range(1, 501)
    ]
    actual = find_near_duplicates(
        make_corpus_df(spark, "documents", enumerate([*texts, texts[0] + " x"]))
    )
    assert_rows_equal(
        actual.filter("NOT kept").select("doc_id", "component_id"), [(500, 0)]
    )
    assert member_counts[0] > 500 and member_counts[1] == 2


def test_large_exact_duplicate_cluster_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_corpus_df(
        session, "documents", [(n, "the same few words") for n in range(4_000)]
    )
    partition_counts = (
        find_near_duplicates(docs)
        .groupBy(F.spark_partition_id(), "component_id")
        .count()
    )
    assert partition_counts.agg(F.max("count")).first()[0] < 1_000
