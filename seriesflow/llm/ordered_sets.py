"""Build candidate n-gram sets for a similarity join, with n-grams globally ordered rarest first.

A set can match another only if the fraction of its n-grams that it shares reaches the threshold.
Most texts fall short and are pruned in two steps, neither of which causes false negatives:

1. Prefix filter: in hash order, the first k common n-grams of a similar pair lie within each set's
   first `size - minimum overlap + k` (Wang, Li and Feng, 2012). Only that prefix (`head`) is
   counted, and it must contain k n-grams that also occur in another prefix.
2. All n-grams of the remaining sets are counted. These frequencies give the global order and the
   exact number of n-grams that each set shares.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import (
    LOWERCASE_TABLE,
    Words,
    sizes_to_offsets,
    lists,
    map_texts,
    concat_ranges,
    make_struct_array,
)
from seriesflow.llm.frames import integer_divide, store, store_with_row_ids
from seriesflow.llm.minhash import shingle_lists, shingle_sets

# Extend each prefix by one n-gram per this many in the set. Longer prefixes prune more sets.
HEAD_SURPLUS = 12
_SUMMARY_SCHEMA = "size bigint, digest binary, head array<bigint>, max_lone bigint"


@dataclass(frozen=True)
class JaccardConfig:
    """The n-gram length (`n_words`) and minimum Jaccard similarity for two texts to match."""

    n_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "An n-gram needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator()

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of n-grams that a set of `size` shares with any match."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return integer_divide(size * numerator + (denominator - 1), denominator)

    def largest_partner(self, size: Column, overlap: Column) -> Column:
        """Return the maximum size of a set that matches one of `size` with the given `overlap`."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return (
            integer_divide(
                overlap.cast("bigint") * (numerator + denominator), numerator
            )
            - size
        )


def summarize(texts: pa.Array, resemblance: JaccardConfig) -> pa.StructArray:
    """Return each set's `size`, `digest`, prefix (`head`) and `max_lone`.

    `max_lone` is the maximum number of prefix n-grams that may be absent from all other prefixes.
    """
    grams, offsets = shingle_sets(
        Words.split(texts, LOWERCASE_TABLE), resemblance.n_words
    )
    numerator, denominator = resemblance.fraction.as_integer_ratio()
    sizes = np.diff(offsets)
    # The minimum overlap is also the minimum size of a match, whose prefix extension is shorter.
    min_overlap = -(-sizes * numerator // denominator)
    extension, min_prefix_overlap = -(-np.stack([sizes, min_overlap]) // HEAD_SURPLUS)
    prefix_lengths = np.minimum(sizes - min_overlap + extension, sizes)
    return make_struct_array(
        size=sizes,
        digest=pa.array(
            xxhash.xxh3_128_digest(grams[a:b]) for a, b in pairwise(offsets)
        ),
        head=lists(
            sizes_to_offsets(prefix_lengths),
            grams[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64),
        ),
        max_lone=prefix_lengths - min_prefix_overlap,
    )


def _source_row_key() -> Column:
    """Return a join key back to the source row that tolerates null or duplicate document ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("origin")


def summaries(docs: DataFrame, resemblance: JaccardConfig) -> DataFrame:
    """Materialize a summary of each row of `docs`, with its `doc_id` and a `row` id."""
    summary = map_texts(
        partial(summarize, resemblance=resemblance), "text", _SUMMARY_SCHEMA
    )
    summary_df = docs.select("doc_id", _source_row_key(), summary.alias("summary"))
    return store_with_row_ids(
        summary_df.select("doc_id", "origin", "summary.*"), "summaries", "row"
    )


def distinct_sets(summary_df: DataFrame) -> DataFrame:
    """Materialize one `node` per distinct non-empty set, with its minimum `doc_id` and `n_rows`."""
    sets_df = (
        summary_df.filter("size > 0")
        .groupBy("digest", "size", "max_lone")
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("doc_id"),
            F.min("origin").alias("origin"),
            F.count("*").alias("n_rows"),
        )
    )
    return store(sets_df, "distinct-sets")


def _filter_by_head_overlap(summary_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Apply the prefix filter. Only aggregates are shuffled, so frequent n-grams cause no skew."""
    # An n-gram is unique to one set if its row count equals that of its first row's set.
    unique_counts_df = (
        summary_df.select("row", F.explode("head").alias("gram"))
        .groupBy("gram")
        .agg(F.min("row").alias("node"), F.count("*").alias("n_rows"))
        .groupBy("node", "n_rows")
        .agg(F.count("*").alias("n_lone"))
    )
    candidates_df = sets_df.join(unique_counts_df, ["node", "n_rows"], "left").filter(
        "coalesce(n_lone, 0) <= max_lone"
    )
    return store(candidates_df.select("node", "size", "origin"), "screened-sets")


def ordered_sets(
    docs: DataFrame,
    summary_df: DataFrame,
    sets_df: DataFrame,
    resemblance: JaccardConfig,
) -> DataFrame:
    """Return each candidate `node` with its `size`, shared `grams` and their `frequencies`.

    Both lists are sorted by frequency, then by n-gram. The result is materialized. Every join input
    grows with the corpus, so none is broadcast and the query plan is the same at any scale.
    """
    candidates_df = _filter_by_head_overlap(summary_df, sets_df).hint("merge")
    texts_df = (
        docs.select(_source_row_key(), "text")
        .join(candidates_df, "origin")
        .select("node", "text")
    )
    grams = map_texts(
        partial(shingle_lists, size=resemblance.n_words), "text", "array<bigint>"
    )
    full_sets_df = store(
        texts_df.dropDuplicates(["node"]).select("node", grams.alias("grams")),
        "whole-sets",
    )

    postings_df = full_sets_df.select("node", F.explode("grams").alias("gram"))
    frequencies_df = postings_df.groupBy("gram").agg(F.count("*").alias("frequency"))
    # Materializing both sides lets AQE split the skewed partitions of frequent n-grams.
    shared_grams_df = store(
        frequencies_df.filter("frequency > 1"), "shared-grams"
    ).hint("merge")
    ordered_df = (
        postings_df.join(shared_grams_df, "gram")
        .repartition("node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "gram"))).alias("shared")
        )
        .join(candidates_df, "node")
        .filter(F.size("shared") >= resemblance.least_overlap(F.col("size")))
    )
    columns = F.col("shared.gram").alias("grams"), F.col("shared.frequency").alias(
        "frequencies"
    )
    return store(ordered_df.select("node", "size", *columns), "ordered-sets")
