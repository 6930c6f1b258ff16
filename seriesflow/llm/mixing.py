"""Mix sources to target weights using Efraimidis-Spirakis weighted sampling.

Each source first contributes as many full epochs as fit its target. To fill the remaining budget,
every document gets an exponential random key divided by its quality weight, and the source's
documents are selected in key order until their cumulative size reaches that budget.

This prefix sum yields one cutoff key per source. The cutoff is found by aggregating sizes over
progressively finer key buckets, so no task sorts a whole source, and the texts are never shuffled
unless the source lookup table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.frames import join_lookup, null_to_empty, store

# Buckets per unit of the log key. At the finest, a bucket holds under 4 in 100 million documents.
RESOLUTIONS = (2**5, 2**14, 2**23)
FULL_QUALITY_WORDS = 50
PLAUSIBLE_WORD_BYTES = (4, 12)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources of `docs`, sorted by code point, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def prose_quality(text: Column | str, n_words: Column) -> Column:
    """Return a quality weight up to 1, penalizing very short texts and implausible word lengths."""
    bytes_per_word = F.try_divide(F.octet_length(null_to_empty(text)), n_words)
    is_plausible = bytes_per_word.between(*PLAUSIBLE_WORD_BYTES)
    return F.least(n_words / FULL_QUALITY_WORDS, F.lit(1)) * F.when(
        is_plausible, 1
    ).otherwise(0.25)


def _is_valid_weight(weight: Column) -> Column:
    """Check that a weight is positive and finite. Spark orders NaN above infinity, so it fails."""
    return (weight > 0) & (weight < float("inf"))


def sampling_key(identity: Column, quality: Column, seed: int = 0) -> Column:
    """Return log(exponential variate / `quality`). The smallest keys are sampled first.

    The variate is derived from a hash of `identity`, so it is deterministic across reruns and
    retries. Rows whose quality is null or not a positive, finite number sort last.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 12) + 0.5
    ) / 2.0**52
    return F.log(-F.log(uniform)) - F.when(
        _is_valid_weight(quality), F.log(quality)
    ).otherwise(-1000.0)


def with_source_targets(
    sources: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Add each source's `target` size, computed from its `source_size` and `weight`.

    A budget of `share` times the total size is allocated by weight. Each source is capped at
    `max_epochs` times its own size, and the excess is redistributed by water-filling. The common
    level per unit of weight is the maximum obtained by capping sources in the order they saturate.
    """
    raw_weight = F.col("weight").cast("double")
    weight = F.when(_is_valid_weight(raw_weight), raw_weight).otherwise(0.0)
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    running_window = Window.orderBy(F.try_divide(cap, weight), "source")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_size = F.sum(cap).over(running_window) - cap
    uncapped_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    level = F.try_divide(
        share * F.sum("source_size").over(full_window) - capped_size, uncapped_weight
    )
    target = F.least(cap, weight * F.max("level").over(full_window))
    return sources.withColumn("level", level).withColumn("target", target).drop("level")


def _compute_cutoffs(doc_keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the cutoff key (`cut`) at which each source's cumulative size exceeds its `budget`.

    `takes_cut` indicates whether the cutoff is inclusive.
    """
    key = F.col("key")
    cutoffs = budgets.select("source", "budget", F.lit(0).alias("cut"))
    parent_bucket = F.lit(0)
    for bucket in [*(F.floor(key * resolution) for resolution in RESOLUTIONS), key]:
        parent_cutoffs = cutoffs.select(
            F.col("source").alias("open_source"), "budget", "cut"
        )
        in_cutoff_bucket = F.col("source").eqNullSafe(F.col("open_source")) & (
            parent_bucket == F.col("cut")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("cut")
        ) - F.col("size")
        cutoffs = store(
            doc_keys.join(parent_cutoffs, in_cutoff_bucket)
            .groupBy("source", "budget", bucket.alias("cut"))
            .agg(F.sum("size").alias("size"))
            .withColumn("budget", F.col("budget") - preceding_size)
            .filter("budget >= 0 AND budget < size"),
            "cut-offs",
        )
        parent_bucket = bucket
    return cutoffs.select(
        "source", "cut", F.expr("2 * budget >= size").alias("takes_cut")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: Column,
    share: float = 1.0,
    max_epochs: int = 4,
) -> DataFrame:
    """Add `source_size`, the source's `target`, and the number of `copies` to sample to each row.

    `weights` has a `weight` per `source`. Null is treated as a regular source, and sources without
    a positive, finite weight contribute nothing. `key` comes from `sampling_key`. Documents are
    never split, so a source misses its target by at most half a document. Duplicate rows share a
    key and are sampled together. A row whose `size` is null or 0 appears only in full epochs.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    doc_keys = store(
        docs.select("source", size.alias("size"), key.alias("key")), "keys"
    )

    def matches_source(lookup_row: Column) -> Column:
        return lookup_row["source"].eqNullSafe(F.col("source"))

    sources = join_lookup(
        doc_keys.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        matches_source,
        lambda lookup_row: {"weight": lookup_row["weight"]},
    )
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budget = F.col("target") - epochs * F.col("source_size")
    sources = with_source_targets(sources, share, max_epochs)
    sources = store(
        sources.withColumns({"epochs": epochs, "budget": budget}), "targets"
    )
    plan = join_lookup(
        sources,
        _compute_cutoffs(doc_keys, sources),
        matches_source,
        lambda cutoff: {"last": cutoff},
    )

    def build_mix_columns(source_plan: Column) -> dict[str, Column]:
        cutoff = source_plan["last"]["cut"]
        is_inclusive = source_plan["last"]["takes_cut"]
        is_sampled = F.when(is_inclusive, key <= cutoff).otherwise(key < cutoff) & (
            size > 0
        )
        copies = source_plan["epochs"] + F.when(is_sampled, 1).otherwise(0)
        return {
            "source_size": source_plan["source_size"],
            "target": source_plan["target"],
            "copies": copies,
        }

    return join_lookup(docs, store(plan, "mix"), matches_source, build_mix_columns)


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    key: Column,
    share: float = 1.0,
    max_epochs: int = 4,
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated as many times as `plan_mix` specifies."""
    packed = docs.select(
        F.struct("*").alias("row"), "source", size.alias("size"), key.alias("key")
    )
    planned = plan_mix(packed, weights, F.col("size"), F.col("key"), share, max_epochs)
    return planned.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
