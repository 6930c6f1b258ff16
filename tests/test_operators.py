"""Tests for the selection, join, reshape, graph search and regression operators."""

from __future__ import annotations

import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.operators import graph, joins, reshape, selection
from seriesflow.operators.graph import find_chain_ends, shortest_paths
from seriesflow.operators.regression import fit_per_group
from seriesflow.operators.series import Series
from tests.builders import day, make_dataframe
from tests.comparison import assert_rows_equal

DAILY_SERIES = Series(["key"], ["date"])


def test_keep_first_and_keep_last_return_entire_rows(spark):
    rows = [
        ("a", 1, 8, None),
        ("b", 2, 10, "x"),
        ("a", 3, None, "y"),
        (None, 4, 1, "z"),
    ]
    df = make_dataframe(
        spark, "key string, pos int, size int, note string", rows
    ).repartition(3)
    assert_rows_equal(
        selection.keep_first(df, ["key"], ["pos"]), [rows[0], rows[1], rows[3]]
    )
    assert_rows_equal(selection.keep_last(df, ["key"], ["pos"]), rows[1:])
    assert_rows_equal(
        selection.keep_first(df, ["key"], [selection.reverse("pos")]), rows[1:]
    )


def test_take_while_stops_at_first_false_or_null(spark):
    flags = {
        "a": [True, True, False, True],
        "b": [True, None, True],
        "c": [False, True],
    }
    rows = [
        (key, day(n), flag)
        for key, values in flags.items()
        for n, flag in enumerate(values)
    ]
    df = make_dataframe(spark, "key string, date date, flag boolean", rows)
    result = selection.take_while(df, DAILY_SERIES, F.col("flag")).drop("flag")
    assert_rows_equal(result, [("a", day(0)), ("a", day(1)), ("b", day(0))])


@pytest.mark.parametrize(
    ("gaps", "base_days", "totals", "expected"),
    [
        ("zero", range(1, 8), {2: 1, 3: 3, 5: 7}, [0, 1, 3, 0, 7, 7, 7]),
        ("carry", range(1, 8), {2: 1, 3: 3, 5: 7}, [0, 1, 3, 3, 7, 7, 7]),
        ("zero", [2, 3, 4], {1: 1, 2: 3, 3: 7}, [3, 7, 7]),
        ("zero", [1, 3, 5], {2: 1, 4: 3}, [0, 0, 3]),
        ("carry", [1, 2], {}, [0, 0]),
    ],
)
def test_overlay_corrections(spark, gaps, base_days, totals, expected):
    base = make_dataframe(
        spark, "key string, date date", [("a", day(n)) for n in base_days]
    )
    rows = [
        ("other", day(1), 99),
        *(("a", day(n), total) for n, total in totals.items()),
    ]
    correction = make_dataframe(spark, "key string, date date, total bigint", rows)
    result = joins.overlay_corrections(base, correction, DAILY_SERIES, "total", gaps)
    assert_rows_equal(
        result.select("date", "total"), zip(map(day, base_days), expected)
    )


def test_require_unique_rejects_duplicate_dimension_key(spark):
    dimension = make_dataframe(spark, "key string", [("a",), ("b",), ("b",)])
    with pytest.raises(ValueError, match="'b'"):
        joins.require_unique(dimension, "key")


def test_pivot_averages_duplicates_and_drops_null_keys_and_empty_groups(spark):
    rows = [
        (1, "n", 10),
        (1, "n", 20),
        (1, "p", 3),
        (2, "n", 5),
        (3, "n", None),
        (None, "n", 1),
    ]
    df = make_dataframe(
        spark, "key int, outcome string, value int", [*rows, (4, "other", 1)]
    )
    pivoted = reshape.pivot_means(
        df, ["key"], "outcome", "value", {"n": "no", "p": "yes"}
    )
    assert_rows_equal(pivoted, [(1, 15.0, 3.0, 3), (2, 5.0, None, 1)])


def test_chain_ends_match_sequential_traversal(spark):
    rng = random.Random(5)
    successors = {n: n + 1 for n in range(70)} | {70: None, 71: 71, 72: 999}
    successors |= {n: rng.randrange(60, 200) for n in range(73, 190)}

    def traverse(node):
        visited = []
        while successors.get(node) is not None:
            if node in visited:
                return None, None
            visited.append(node)
            node = successors[node]
        return node, len(visited)

    edges = make_dataframe(spark, "node int, successor int", successors.items())
    assert_rows_equal(
        find_chain_ends(edges), [(node, *traverse(node)) for node in successors]
    )


@pytest.mark.parametrize("extra_edges", [0, 6, 90], ids=["chain", "sparse", "dense"])
def test_shortest_paths_match_breadth_first_search(spark, extra_edges):
    rng = random.Random(extra_edges)
    edges = [(n + 1, n) for n in range(50)]
    edges += [(rng.randrange(40), rng.randrange(40)) for _ in range(extra_edges)]
    targets = [0, 17, 99]

    def run_bfs(target):
        hops, queue = {}, deque([(target, 0)])
        while queue:
            current, distance = queue.popleft()
            for node in {
                node for node, parent in edges if parent == current
            } - hops.keys():
                hops[node] = distance + 1
                queue.append((node, distance + 1))
        return [(node, target, distance) for node, distance in hops.items()]

    paths = shortest_paths(
        make_dataframe(spark, "node int, parent int", edges),
        make_dataframe(spark, "target int", zip(targets)),
    )
    assert_rows_equal(paths, [path for target in targets for path in run_bfs(target)])


def test_shortest_paths_avoid_join_explosion_on_hub_node(spark, monkeypatch):
    materialize_and_count = graph.materialize_and_count
    row_counts = []

    def materialize_spy(*args):
        materialized_df, n_rows = materialize_and_count(*args)
        row_counts.append(materialized_df.count())
        return materialized_df, n_rows

    monkeypatch.setattr(graph, "materialize_and_count", materialize_spy)
    edges = [edge for n in range(1, 1001) for edge in ((-n, 0), (0, n))]
    paths = shortest_paths(
        make_dataframe(spark, "node int, parent int", edges),
        make_dataframe(spark, "target int", [(1,)]),
    )
    assert paths.count() == 1001 and max(row_counts) <= len(edges)


def test_regression_weights_are_equivalent_to_repeated_rows(spark):
    rows = [(0, 1, 3), (1, 5, 1), (2, 2, 2), (4, 9, 1)]
    df = make_dataframe(spark, "a double, y double, times int", rows)
    fit = fit_per_group(df, [], ["a"], "y", "times").first()
    a, y, weights = np.array(rows).T
    expected = np.polyfit(a.repeat(weights), y.repeat(weights), 1)
    assert [*fit.coefficients, fit.intercept] == pytest.approx(expected)


def test_regression_matches_numpy_per_group(spark):
    samples = {
        key: np.random.default_rng(key).normal(100, 5, (30, 3)) for key in range(3)
    }
    rows = [(key, *row) for key, sample in samples.items() for row in sample.tolist()]
    df = make_dataframe(spark, "key int, a double, b double, y double", rows)
    fits = fit_per_group(df, ["key"], ["a", "b"], "y").collect()
    assert len(fits) == len(samples)
    for fit in fits:
        sample = samples[fit.key]
        solution, (rss,), *_ = np.linalg.lstsq(
            np.c_[np.ones(30), sample[:, :2]], sample[:, 2]
        )
        assert [fit.intercept, *fit.coefficients] == pytest.approx(solution, rel=1e-9)
        assert fit.residual_sd == pytest.approx((rss / 27) ** 0.5, rel=1e-9)


def test_regression_ignores_collinear_and_constant_features(spark):
    rows = [(n, 3 * n, 7, 1 + 2 * n) for n in range(9)]
    df = make_dataframe(
        spark, "a double, multiple double, constant double, y double", rows
    )
    fit = fit_per_group(df, [], ["a", "multiple", "constant"], "y").first()
    expected = pytest.approx([1, 2, 0, 0, 0], abs=1e-6)
    assert [fit.intercept, *fit.coefficients, fit.residual_sd] == expected
