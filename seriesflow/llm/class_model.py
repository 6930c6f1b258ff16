"""Text scoring with a Brown class-based bigram model.

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are ASCII-lowercased and tokenized on ASCII whitespace, and each text has one end token. Both
factors use add-one smoothing, and each class reserves one pseudocount for unknown words.

Classes are assigned by exchange clustering, which moves each word individually regardless of its
frequency rank. The exception is words seen only once or twice: these are grouped by suffix, which
also provides a class for unknown words. All words and bigrams in the training data are counted, and
the vocabulary is a table with no size limit. Only the most frequent words are broadcast; the rest
are looked up with a join, which therefore has no hot keys. Scores do not depend on the broadcast
limit or the number of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.batches import (
    LOWERCASE_TABLE,
    Words,
    sizes_to_offsets,
    get_bytes_and_offsets,
    lists,
    map_texts,
    lookup_word_indices,
    make_struct_array,
    iter_text_slices,
    encode_utf8,
)
from seriesflow.llm.bigram_blocks import (
    BLOCK_SCHEMA,
    BlockLayout,
    count_bigrams,
    compress_ints,
    iter_rows,
    aggregate_blocks,
    decompress_ints,
)
from seriesflow.llm.exchange import BOUNDARY, N_BROADCAST_UNITS, cluster
from seriesflow.llm.frames import store, store_with_row_ids

N_CLASSES = 48
# Clustering stops when a full pass improves perplexity by less than roughly this fraction.
TOLERANCE = 0.01
# Minimum count for a word to be its own clustering unit. Rarer words are a proxy for unknown words.
MIN_OCCURRENCES = 3
N_SUFFIX_BUCKETS = 509
FIRST_WORD_UNIT = BOUNDARY + 1 + N_SUFFIX_BUCKETS
N_BROADCAST_WORDS = 250_000
MAX_BROADCAST_WORD_BYTES = 64
# Bounds the number of words to sort: at most N words can each account for 1/N of all tokens.
MAX_RANKED_WORDS = 1 << 23
# Scale for summing logarithms as fixed-point integers, which makes the sum order-independent.
_FIXED_POINT = 2.0**34
_MIN_BUCKETS = 1_024
_BUCKET_WORDS = 100_000
_RARE_WORDS_FIELD = "rare array<struct<place: bigint, word: binary>>"
_PARTIAL_SCORE_SCHEMA = f"n_words bigint, n_frequent bigint, log_counts bigint, path binary, {_RARE_WORDS_FIELD}"


def _get_suffix_units(words: pa.Array) -> np.ndarray:
    """Map each word to a unit ID by its last two bytes. A vocabulary `unit` takes precedence."""
    data, offsets = get_bytes_and_offsets(words)
    data = np.frombuffer(data, np.uint8)
    penultimate_bytes = data[np.maximum(offsets[1:] - 2, offsets[:-1])].astype(np.int64)
    return (
        BOUNDARY
        + 1
        + (penultimate_bytes << 8 | data[offsets[1:] - 1]) % N_SUFFIX_BUCKETS
    )


def _take_or_default(
    values: pa.Array, indices: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    """Take `values` at `indices`, using `defaults` where the index is -1 or the value is null."""
    selected = values.take(pa.array(indices, mask=indices < 0))
    return selected.fill_null(pa.array(defaults, values.type)).to_numpy()


def _assign_unit_ids(counts_df: DataFrame, n_distinct: int) -> DataFrame:
    """Assign a unique `unit` ID to each word seen at least `MIN_OCCURRENCES` times.

    IDs are nearly contiguous, and frequent words get lower IDs. The bucket count is even, so an
    ID's parity depends only on the word's hash.
    """
    n_buckets = max(_MIN_BUCKETS, n_distinct // _BUCKET_WORDS // 2 * 2)
    rank = (
        F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc("n"), "word"))
        - 1
    )
    unit_id = FIRST_WORD_UNIT + rank.cast("bigint") * n_buckets + F.col("bucket")
    meets_min_count = F.col("n") >= MIN_OCCURRENCES
    return (
        counts_df.filter(meets_min_count)
        .withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(n_buckets)))
        .select("word", "n", unit_id.alias("unit"))
        .transform(store, "units")
        .unionByName(counts_df.filter(~meets_min_count), allowMissingColumns=True)
    )


def _broadcast_frequent_words(
    vocab_df: DataFrame, n_tokens: int, limit: int
) -> Broadcast[pa.RecordBatch]:
    word = F.col("word").cast("binary")
    is_short = F.length(word) <= MAX_BROADCAST_WORD_BYTES
    candidates_df = vocab_df.filter(
        is_short & (F.col("n") > n_tokens // MAX_RANKED_WORDS)
    )
    top_words = (
        candidates_df.withColumn("word", word)
        .orderBy(F.desc("n"), "word")
        .limit(limit)
        .toArrow()
    )
    batch = pa.record_batch(
        {name: top_words[name].combine_chunks() for name in top_words.column_names}
    )
    return vocab_df.sparkSession.sparkContext.broadcast(batch)


def _lookup_rare_words(
    df: DataFrame, vocab_df: DataFrame, value_col: str, *aggs: Column
) -> DataFrame:
    """Join each row's `rare` words to the vocabulary and aggregate the matches.

    Replaces `rare` with `found`, an array of `place << 32 | value`, and the `aggs` columns. Each
    value is read from `value_col`.
    """
    matched_df = (
        df.select("row", F.inline("rare"))
        .withColumn("word", F.col("word").cast("string"))
        .join(vocab_df, "word")
        .groupBy("row")
        .agg(
            F.collect_list(F.shiftleft("place", 32) + F.col(value_col)).alias("found"),
            *aggs,
        )
    )
    joined_df = df.drop("rare").join(matched_df, "row", "left")
    return joined_df.withColumn(
        "found", F.coalesce("found", F.array().cast("array<bigint>"))
    )


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        for batch_slice in iter_text_slices(batch["text"]):
            yield Words.split(batch["text"][batch_slice], LOWERCASE_TABLE)


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_batches(batches):
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.ids)}
            )

    counts_df = texts_df.mapInArrow(count_per_batch, "word binary, n bigint")
    return counts_df.groupBy(F.col("word").cast("string").alias("word")).agg(
        F.sum("n").alias("n")
    )


def _count_bigrams(
    texts_df: DataFrame,
    vocab_df: DataFrame,
    frequent_words: Broadcast,
    layout: BlockLayout,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _iter_word_batches(batches):
            indices = lookup_word_indices(
                words.vocabulary, frequent_words.value["word"]
            )
            units = _take_or_default(
                frequent_words.value["unit"],
                indices,
                _get_suffix_units(words.vocabulary),
            )
            units = np.append(units, BOUNDARY)
            ids = np.insert(words.ids, words.bounds, len(indices))
            rare_idx = np.flatnonzero(indices < 0)
            rare_words = lists(
                sizes_to_offsets([len(rare_idx)]),
                make_struct_array(place=rare_idx, word=words.vocabulary.take(rare_idx)),
            )
            yield pa.record_batch(
                {
                    "ids": [compress_ints(ids)],
                    "units": [compress_ints(units)],
                    "rare": rare_words,
                }
            )

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            units = decompress_ints(row["units"])
            matches = row["found"].values.to_numpy()
            units[matches >> 32] = matches & 0xFFFFFFFF
            yield count_bigrams(units[decompress_ints(row["ids"])], layout.steps[0])

    encoded_df = texts_df.mapInArrow(
        encode_batches, f"ids binary, units binary, {_RARE_WORDS_FIELD}"
    )
    units_df = vocab_df.filter(F.isnotnull("unit"))
    resolved_df = _lookup_rare_words(
        store_with_row_ids(encoded_df, "slabs", "row"), units_df, "unit"
    )
    return aggregate_blocks(
        resolved_df.mapInArrow(count_per_batch, BLOCK_SCHEMA), layout
    )


def _class_sizes(vocab_df: DataFrame, suffix_classes: np.ndarray) -> dict[int, int]:
    """Return the number of distinct words in each non-empty class."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fallback_classes = suffix_classes[_get_suffix_units(batch["word"])]
            sizes = np.bincount(
                _take_or_default(
                    batch["class"], np.arange(len(batch)), fallback_classes
                )
            )
            yield pa.record_batch({"class": np.arange(len(sizes)), "n": sizes})

    words_df = vocab_df.select(encode_utf8("word").alias("word"), "class")
    counts_df = words_df.mapInArrow(count_per_batch, "class bigint, n bigint")
    return dict(counts_df.groupBy("class").sum("n").collect())


def _log_count() -> Column:
    return (
        F.rint(F.log10(F.col("n") + 1) * _FIXED_POINT).cast("bigint").alias("log_count")
    )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based bigram model.

    `vocabulary` is a materialized table with the count `n` and `class` of each `word`, and
    `frequent` is a broadcast of its most frequent entries. Words with no assigned class fall back
    to their suffix's class in `by_ending`. `steps[a, b]` is the log10 probability of transitioning
    from class a to class b and emitting an unknown word; a word seen n times is n + 1 times as
    likely.
    """

    vocabulary: DataFrame
    frequent: Broadcast[pa.RecordBatch]
    by_ending: np.ndarray
    steps: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        n_classes: int = N_CLASSES,
        tolerance: float = TOLERANCE,
        n_broadcast_words: int = N_BROADCAST_WORDS,
        n_broadcast_units: int = N_BROADCAST_UNITS,
        n_blocks: int | None = None,
    ) -> ClassModel:
        """Train on the `text` column of `docs`, including duplicate rows.

        Empty input produces a uniform model. One of the `n_classes` is reserved for the end token.
        The last three parameters affect only the execution plan. A very long text is read in full
        by a single task.
        """
        if n_classes < 2 or tolerance < 0:
            raise ValueError(
                "Words and the end each need a class, and tolerance is at least 0."
            )
        texts_df = docs.select(encode_utf8("text").alias("text"))
        counts_df = store(_count_words(texts_df), "word-counts")
        n_distinct, n_words = counts_df.agg(
            F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
        ).first()
        vocab_df = _assign_unit_ids(counts_df, n_distinct)
        has_unit = F.isnotnull("unit")
        units_df = vocab_df.filter(has_unit)
        (n_units,) = units_df.agg(
            F.coalesce(F.max("unit") + 1, F.lit(FIRST_WORD_UNIT))
        ).first()
        seed_units = [
            row.unit
            for row in units_df.orderBy(F.desc("n"), "word").take(n_classes - 2)
        ]

        layout = BlockLayout.plan(n_units, n_words, n_blocks)
        unit_lookup = _broadcast_frequent_words(vocab_df, n_words, n_broadcast_words)
        bigrams_df = _count_bigrams(texts_df, vocab_df, unit_lookup, layout)
        unit_lookup.unpersist()
        clustering = cluster(
            bigrams_df, layout, seed_units, n_classes, tolerance, n_broadcast_units
        )

        suffix_table = (
            clustering.per_unit()
            .filter(F.col("unit") < FIRST_WORD_UNIT)
            .toArrow()
            .sort_by("unit")
        )
        suffix_classes = suffix_table["class"].to_numpy()
        pair_counts = clustering.pairs
        clustered_df = store(
            units_df.join(clustering.per_unit(), "unit"), "classed-words"
        )
        vocab_df = clustered_df.unionByName(
            vocab_df.filter(~has_unit), allowMissingColumns=True
        )
        vocab_df = vocab_df.select("word", "n", "class", _log_count())
        sizes = _class_sizes(vocab_df, suffix_classes)
        emission_totals = pair_counts.sum(axis=0) + [
            sizes.get(class_id, 0) + 1 for class_id in range(n_classes)
        ]
        emission_totals[BOUNDARY] = 1
        log_probs = np.log10(
            (pair_counts + 1)
            / (pair_counts + 1).sum(axis=1, keepdims=True)
            / emission_totals
        )
        n_texts = int(pair_counts[BOUNDARY].sum())
        corpus_stats = n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
        frequent_words = _broadcast_frequent_words(vocab_df, n_words, n_broadcast_words)
        return cls(vocab_df, frequent_words, suffix_classes, log_probs, *corpus_stats)

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each word, known or not. Words must be non-empty and lowercase."""
        fallback_classes = self.by_ending[
            _get_suffix_units(pa.array(words, pa.binary()))
        ].tolist()
        matched_df = self.vocabulary.filter(F.col("word").isin(words)).select(
            "word", "class"
        )
        return list(
            map(dict(matched_df.dropna().collect()).get, words, fallback_classes)
        )

    def _partial_scores(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores from the broadcast vocabulary, listing other words in `rare`.

        `path` holds the boundary class followed by each word's class. Rare words use their suffix
        class until they are looked up.
        """
        frequent_words = self.frequent
        suffix_classes = self.by_ending

        def score_batch(texts: pa.Array) -> pa.StructArray:
            words = Words.split(texts, LOWERCASE_TABLE)
            indices = lookup_word_indices(
                words.vocabulary, frequent_words.value["word"]
            )
            log_counts = np.append(frequent_words.value["log_count"], 0)[indices]
            fallback_classes = suffix_classes[_get_suffix_units(words.vocabulary)]
            is_rare = (indices < 0)[words.ids]
            class_ids = _take_or_default(
                frequent_words.value["class"], indices, fallback_classes
            )[words.ids]
            class_ids = np.insert(class_ids, words.bounds[:-1], BOUNDARY)
            starts = words.bounds[:-1] + np.arange(len(texts))
            rare_idx = np.flatnonzero(is_rare)
            rare_offsets = sizes_to_offsets(is_rare)[words.bounds]
            positions = (
                rare_idx + 1 - np.repeat(words.bounds[:-1], np.diff(rare_offsets))
            )
            rare_words = make_struct_array(
                place=positions, word=words.vocabulary.take(words.ids[rare_idx])
            )
            return make_struct_array(
                n_words=words.counts,
                n_frequent=words.sum_per_text(np.sign(log_counts)),
                log_counts=words.sum_per_text(log_counts),
                path=pa.array(
                    [sequence.tobytes() for sequence in np.split(class_ids, starts[1:])]
                ),
                rare=lists(rare_offsets, rare_words),
            )

        partial_score = map_texts(score_batch, "text", _PARTIAL_SCORE_SCHEMA)
        scored_df = docs.select("doc_id", partial_score.alias("partial")).select(
            "doc_id", "partial.*"
        )
        return store_with_row_ids(scored_df, "partial-scores", "row")

    def _log_steps(self) -> Column:
        """Update `path` with the classes in `found`, then sum `steps` over its transitions."""
        class_dtype = self.by_ending.dtype
        log_probs = self.steps

        @F.arrow_udf("double")
        def sum_log_probs(sequences: pa.Array, matches: pa.Array) -> pa.Array:
            data, offsets = get_bytes_and_offsets(sequences)
            class_ids = np.frombuffer(data, class_dtype)
            starts = offsets[:-1] // class_ids.itemsize
            flat_matches = matches.flatten().to_numpy()
            class_ids = np.insert(class_ids, len(class_ids), BOUNDARY)
            positions = np.repeat(starts, matches.value_lengths().to_numpy()) + (
                flat_matches >> 32
            )
            class_ids[positions] = flat_matches & 0xFFFFFFFF
            return pa.array(
                np.add.reduceat(log_probs[class_ids[:-1], class_ids[1:]], starts)
            )

        return sum_log_probs("path", "found")

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of `docs`.

        Returns `doc_id`, `n_tokens`, `n_known`, `score`, `perplexity` and `unigram_score`. `score`
        is the log10 probability of the text, and `unigram_score` is a baseline from a unigram model
        with add-one smoothing. Null or empty text is scored as just the end token. Input columns
        other than `doc_id` and `text` are ignored.
        """
        aggs = F.count("*").alias("n_rare"), F.sum("log_count").alias("log_rare")
        scored_df = _lookup_rare_words(
            self._partial_scores(docs), self.vocabulary, "class", *aggs
        )
        n_tokens = F.col("n_words") + 1
        log_counts = (F.col("log_counts") + F.col("log_rare")) / _FIXED_POINT
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        unigram_score = log_counts + math.log10(self.n_texts + 1) - n_tokens * log_total
        score = F.col("log_steps") + log_counts
        return (
            scored_df.withColumn("log_steps", self._log_steps())
            .fillna(0, ["n_rare", "log_rare"])
            .select(
                "doc_id",
                n_tokens.alias("n_tokens"),
                (F.col("n_frequent") + F.col("n_rare") + int(self.n_texts > 0)).alias(
                    "n_known"
                ),
                score.alias("score"),
                F.pow(10, -score / n_tokens).alias("perplexity"),
                unigram_score.alias("unigram_score"),
            )
        )
