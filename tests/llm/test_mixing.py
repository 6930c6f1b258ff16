"""Mixing matches sorting each source by sampling key and truncating it at its target size."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from seriesflow.llm.mixing import (
    plan_mix,
    sampling_key,
    with_source_targets,
    sample_mix,
)
from seriesflow.llm.queries import source_mix
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    make_corpus_df,
    read_rows,
    add_conflicting_columns,
    words_of,
)

WEIGHTS_SCHEMA = "source string, weight double"


def redistribute_budget(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, cap sources at `max_epochs`, and redistribute the excess."""
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        s: float(max_epochs * sizes[s])
        for s in weights
        if targets[s] > max_epochs * sizes[s]
    }
    if not capped:
        return targets
    uncapped_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return capped | redistribute_budget(
        sizes, uncapped_weights, budget - sum(capped.values()), max_epochs
    )


def test_sources_reach_their_targets(spark, corpus):
    docs = [
        (n, len(words_of(text)), source)
        for n, text, source in read_rows(corpus, "documents")
    ]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = redistribute_budget(sizes, weights, 1.5 * sizes.total(), 2)

    rows = source_mix(spark, corpus).collect()
    assert_rows_equal(
        [row[:4] for row in rows],
        [(n, size, sizes[s], targets[s]) for n, size, s in docs],
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1} or epochs <= {1, 2}


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (1.0, [20, 60, 170, 0, 0]),
        (0.1, [12.5, 6.25, 6.25, 0, 0]),
        (9, [20, 60, 400, 0, 0]),
    ],
)
def test_excess_budget_is_redistributed(spark, share, targets):
    rows = [
        ("a", 10, 2.0),
        ("b", 30, 1.0),
        ("c", 200, 1.0),
        ("d", 10, None),
        ("e", 0, 5.0),
    ]
    sources = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    actual = with_source_targets(sources, share, max_epochs=2).select(
        "source", "target"
    )
    assert_rows_equal(actual, zip("abcde", map(float, targets)))


@pytest.mark.parametrize("unusable", ["nan", "inf", "-1"])
def test_invalid_weight_does_not_corrupt_other_targets(spark, unusable):
    rows = [("a", 40, 3.0), ("b", 40, 1.0), ("c", 20, float(unusable))]
    sources = spark.createDataFrame(
        rows, "source string, source_size bigint, weight double"
    )
    actual = with_source_targets(sources, 1.0, max_epochs=2).select("source", "target")
    assert_rows_equal(actual, [("a", 75.0), ("b", 25.0), ("c", 0.0)])


def test_budget_is_filled_in_key_order_weighted_by_quality(spark):
    docs = spark.range(40_000).withColumns(
        {"source": F.lit("hot"), "words": F.col("id") % 7 + 1}
    )
    docs = docs.withColumn("draw", sampling_key(F.col("id"), 1 + 3 * (F.col("id") % 2)))
    weights = spark.createDataFrame([("hot", 1.0)], WEIGHTS_SCHEMA)
    rows = (
        plan_mix(docs, weights, F.col("words"), F.col("draw"), 2.05)
        .orderBy("draw")
        .collect()
    )
    budget = rows[0].target - 2 * rows[0].source_size
    for row in rows:
        assert row.copies == 2 + (2 * budget >= row.words)
        budget -= row.words
    sampled_counts = Counter(row.id % 2 for row in rows if row.copies == 3)
    assert sampled_counts[1] / sampled_counts[0] == pytest.approx(4, rel=0.15)


def test_mix_repeats_unmodified_rows_regardless_of_partitioning(spark):
    rows = [
        (n, "text", ["small", "large", "large", "large", "unwanted"][n % 5])
        for n in range(50)
    ]
    docs = add_conflicting_columns(make_corpus_df(spark, "documents", rows))
    weights = spark.createDataFrame(
        [("small", 1.0), ("large", 1.0), ("absent", 1.0)], WEIGHTS_SCHEMA
    )
    key = sampling_key(F.col("doc_id"), F.lit(None).cast("double"))
    first, second = (
        sample_mix(docs.repartition(n), weights, F.lit(1), key).collect()
        for n in (1, 5)
    )
    assert sorted(first) == sorted(second) and set(first) <= set(docs.collect())
    assert Counter(row.source for row in first) == {"small": 25, "large": 25}
