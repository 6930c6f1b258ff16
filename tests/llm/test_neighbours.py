"""The permutation index achieves high nearest-neighbour recall and returns exact scores."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from seriesflow.llm import neighbours
from seriesflow.llm.neighbours import PermutationIndex, footrule_distances
from seriesflow.llm.queries import nearest_embeddings
from tests.comparison import assert_rows_equal
from tests.llm.corpus import make_corpus_df, read_rows


def recall_at_k(results, rows, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recalls = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        cosines = dict(zip(ids, vectors @ vectors[query_idx]))
        del cosines[ids[query_idx]]
        hits = sorted(row[1:] for row in results if row.query_id == ids[query_idx])
        assert [rank for rank, *_ in hits] == list(range(1, k + 1))
        assert all(
            score == pytest.approx(cosines[vec_id], abs=1e-12)
            for _, vec_id, score in hits
        )
        true_neighbours = sorted(cosines, key=cosines.get)[-k:]
        recalls.append(sum(vec_id in true_neighbours for _, vec_id, _ in hits) / k)
    return np.mean(recalls)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_against_brute_force(spark, sample_dir, scale):
    corpus_dir = str(Path(sample_dir).with_name(scale))
    results = nearest_embeddings(spark, corpus_dir).collect()
    assert recall_at_k(results, read_rows(corpus_dir, "embeddings"), 5) >= 0.9


def test_recall_with_a_dense_cluster_over_several_segments(spark):
    vectors = np.random.default_rng(0).normal(size=(3_000, 32)).astype(np.float32)
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    rows = list(enumerate(vectors.tolist()))
    embeddings = make_corpus_df(spark, "embeddings", rows)
    index = PermutationIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    assert index.entries.count() == len(rows)
    assert (
        recall_at_k(index.search(queries, 5, segment_rows=1_000).collect(), rows, 5)
        >= 0.9
    )
    assert (
        recall_at_k(
            index.search(queries, 3, rerank_share=1, segment_rows=40).collect(), rows, 3
        )
        == 1
    )


def test_handles_ties_and_invalid_vectors(spark, odd_corpus):
    expected = {0: [(1, 1.0), (2, 1.0), (3, 0.0), (-50, -1.0)], -50: [(3, 0.0)]}
    expected[-50] += [(vec_id, -1.0) for vec_id in range(3)]
    assert_rows_equal(
        nearest_embeddings(spark, odd_corpus),
        [
            (query_id, rank, *hit)
            for query_id, hits in expected.items()
            for rank, hit in enumerate(hits, 1)
        ],
    )


@pytest.mark.parametrize("folder", ["blank_corpus", "empty_corpus"])
def test_corpus_without_vectors_returns_no_neighbours(request, spark, folder):
    assert nearest_embeddings(spark, request.getfixturevalue(folder)).collect() == []


def test_footrule_distances_match_definition():
    prefixes = np.random.default_rng(1).random((30, 12)).argsort(axis=1)[:, :4]
    ranks = np.array(
        [[[*row, pivot].index(pivot) for pivot in range(12)] for row in prefixes]
    )
    expected = np.abs(ranks[:5, None] - ranks[None, 5:]).sum(axis=2)
    assert np.array_equal(
        list(footrule_distances(prefixes[5:], prefixes[:5])), expected
    )


@pytest.mark.parametrize("n_pivots", [1, 1_024])
def test_finds_neighbours_for_vectors_of_rare_dimensionality(spark, n_pivots):
    rows_2d = [(n, [1, n]) for n in range(1, 40)]
    rows = [*rows_2d, (50, [0, 3, 4]), (51, [0, 0, 2]), (100, [1])]
    index = PermutationIndex.build(make_corpus_df(spark, "embeddings", rows), n_pivots)
    queries = make_corpus_df(spark, "embeddings", [*rows[-3:], (150, [1, 2, 3, 4])])
    assert_rows_equal(index.search(queries, 5), [(50, 1, 51, 0.8), (51, 1, 50, 0.8)])


def test_search_probes_few_segments_on_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(40, 32)), 150, axis=0)
    vectors = (centres + 0.3 * rng.normal(size=centres.shape)).astype(np.float32)
    rows = list(enumerate(vectors.tolist()))
    original_searched = neighbours._searched
    probe_counts = []

    def searched_spy(probes, *args):
        probe_counts.append(probes.count())
        return original_searched(probes, *args)

    monkeypatch.setattr(neighbours, "_searched", searched_spy)
    embeddings = make_corpus_df(spark, "embeddings", rows)
    index = PermutationIndex.build(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    assert (
        recall_at_k(index.search(queries, 5, segment_rows=100).collect(), rows, 5) == 1
    )
    assert sum(probe_counts) < 0.06 * queries.count() * len(rows) / 100
