"""Document toxicity scoring based on compression distance.

Each text window is compressed with two zstandard dictionaries, one trained on toxic text and one
on non-toxic text. A window is flagged if the toxic dictionary saves enough bytes, and the score is
derived from the flagged and total window counts. Both thresholds are calibrated on out-of-fold
measurements of all labelled documents. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesflow.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    lists,
    map_texts,
    make_struct_array,
    iter_text_slices,
    encode_utf8,
)
from seriesflow.llm.dictionaries import CompressionDictionaries
from seriesflow.llm.frames import store, with_struct_fields
from seriesflow.llm.minhash import shingle_sets

SAMPLE_ROWS = 5_000
SAMPLE_BYTES = 12 << 20
MAX_BROADCAST_LABELS = 1_000_000
N_FOLDS = 5
FAMILY_SHINGLE_WORDS = 5
# Candidate thresholds for flagging a window, in bytes saved.
GAIN_THRESHOLDS = (1, 3, 6, 9, 12)
RIDGE_PENALTY = 0.1


def _min_shingle_hashes(words: Words) -> np.ndarray:
    """Return each text's minimum shingle hash, shared by duplicates and most near-duplicates."""
    shingles, offsets = shingle_sets(words, FAMILY_SHINGLE_WORDS)
    return np.where(words.counts > 0, np.pad(shingles, (0, 1))[offsets[:-1]], 0)


def _count_flagged_windows(
    dictionaries: CompressionDictionaries, texts: pa.Array, thresholds: Sequence[int]
) -> np.ndarray:
    """Return each text's total window count and its flagged count at each gain threshold."""
    gains, offsets = dictionaries.gains(Words.split(texts, ALPHANUMERIC_TABLE))
    n_flagged = np.add.reduceat(
        gains[:, None] >= np.array(thresholds), offsets[:-1], dtype=np.int64
    )
    return np.column_stack([np.diff(offsets), n_flagged])


def _build_features(n_windows: np.ndarray, n_flagged: np.ndarray) -> np.ndarray:
    """Build the feature matrix: intercept, plus presence, log count and ratio of flagged windows.

    Text length alone is not a feature, as it does not indicate toxicity.
    """
    features = n_flagged > 0, np.log(np.maximum(n_flagged, 1)), n_flagged / n_windows
    return np.column_stack([np.ones(len(n_windows)), *features])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression on rows weighted by `counts`; return the loss and weights."""
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = _sigmoid(x @ weights)
        hessian = (x.T * (counts * p * (1 - p))) @ x + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, x.T @ (counts * (p - y)) + RIDGE_PENALTY * weights
        )
        weights -= step / max(np.abs(step).max(), 1)
    return float(counts @ np.logaddexp(0, (1 - 2 * y) * (x @ weights))), weights


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a pseudo-random sample of labelled texts, capped at `max_rows` and `max_bytes`."""
    sampled_ids = labels.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(max_rows)
    cumulative_window = Window.orderBy(F.xxhash64("text")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        docs.join(F.broadcast(sampled_ids), "doc_id", "semi")
        .select(encode_utf8("text").alias("text"))
        .filter(F.length("text") <= max_bytes)
        .distinct()
        .withColumn("so_far", F.sum(F.length("text")).over(cumulative_window))
        .filter(F.col("so_far") <= max_bytes)
        .toArrow()
    )


def _word_sets(sample: pa.Table) -> dict[int, np.ndarray]:
    """Return the distinct word hashes of one text per near-duplicate group, keyed by MinHash.

    Deduplicating prevents repeated texts from inflating word frequencies.
    """
    word_sets = {}
    texts = sample["text"].combine_chunks()
    for batch_slice in iter_text_slices(texts):
        words = Words.split(texts[batch_slice], ALPHANUMERIC_TABLE)
        word_hashes = words.hashes()
        for min_hash, (start, stop) in zip(
            _min_shingle_hashes(words).tolist(), pairwise(words.bounds)
        ):
            word_sets[min_hash] = np.unique(
                word_hashes[start:stop], return_counts=True
            )[0]
    return word_sets


def _measure_out_of_fold(
    texts: pa.Array, folds: Sequence[CompressionDictionaries]
) -> pa.ListArray:
    fold_ids = _min_shingle_hashes(Words.split(texts, ALPHANUMERIC_TABLE)) % len(folds)
    counts = np.zeros((len(texts), 1 + len(GAIN_THRESHOLDS)), np.int64)
    for fold in np.unique(fold_ids).tolist():
        counts[fold_ids == fold] = _count_flagged_windows(
            folds[fold], texts.filter(fold_ids == fold), GAIN_THRESHOLDS
        )
    return lists(counts.shape[1] * np.arange(len(texts) + 1), counts.ravel())


def _calibrate(
    docs: DataFrame, labels: DataFrame, folds: Sequence[CompressionDictionaries]
) -> tuple[int, np.ndarray]:
    """Return the gain threshold with the lowest log loss and its regression weights."""
    counts = map_texts(
        lambda texts: _measure_out_of_fold(texts, folds), "text", "array<bigint>"
    )
    join_strategy = "broadcast" if labels.count() <= MAX_BROADCAST_LABELS else "merge"
    counts_df = docs.join(labels.hint(join_strategy), "doc_id").withColumn(
        "counts", counts
    )

    # Round counts to powers of sqrt(2) to keep the histogram at a few thousand bins at any scale.
    binned_counts = F.transform(
        "counts", lambda n: F.round(F.pow(2, F.round(2 * F.log2(n)) / 2))
    )
    histogram = (
        counts_df.select("toxic", binned_counts.alias("counts"))
        .select(
            "toxic",
            F.get("counts", 0),
            F.posexplode(F.slice("counts", 2, len(GAIN_THRESHOLDS))),
        )
        .toDF("toxic", "n_windows", "level", "n_flagged")
        .groupBy("level", "toxic", "n_windows", F.coalesce("n_flagged", F.lit(0)))
        .count()
        .collect()
    )
    fits = {}
    for level, gain in enumerate(GAIN_THRESHOLDS):
        # Add one synthetic non-toxic example so scores stay below 0.5 when there are no labels.
        rows = [
            (0, 1, 0, 1),
            *sorted(row[1:] for row in histogram if row.level == level),
        ]
        toxic, n_windows, n_flagged, n_docs = np.array(rows, float).T
        fits[gain] = _fit_logistic_regression(
            _build_features(n_windows, n_flagged), toxic, n_docs
        )
    best_gain = min(fits, key=lambda gain: fits[gain][0])
    return best_gain, fits[best_gain][1]


@dataclass(frozen=True)
class ToxicityModel:
    """Compression-based toxicity classifier.

    Holds the toxic and non-toxic `dictionaries`, the `min_gain` in bytes required to flag a window,
    and the logistic regression `weights`.
    """

    dictionaries: CompressionDictionaries
    min_gain: int
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        dictionary_words: int | None = None,
    ) -> ToxicityModel:
        """Train on `docs` (`doc_id`, `text`) joined to `labels` (`doc_id`, `toxic` as 0 or 1).

        The dictionaries are trained on at most `sample_rows` documents and `sample_bytes` of text
        per class, and keep every learned word unless capped by `dictionary_words`. The thresholds
        are calibrated on all labelled documents. Null labels and ids are ignored, and a document
        with conflicting labels counts as toxic. Without toxic examples, nothing is predicted toxic.
        """
        docs = docs.select("doc_id", "text")
        valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
        labels = store(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
        )
        labels_by_class = labels.filter("toxic = 1"), labels.filter("toxic = 0")
        word_sets_by_class = [
            _word_sets(_sample_labelled_texts(docs, ids, sample_rows, sample_bytes))
            for ids in labels_by_class
        ]

        def train(held_out_fold: int | None) -> CompressionDictionaries:
            toxic, non_toxic = (
                [
                    words
                    for min_hash, words in word_sets.items()
                    if min_hash % N_FOLDS != held_out_fold
                ]
                for word_sets in word_sets_by_class
            )
            return CompressionDictionaries.train(toxic, non_toxic, dictionary_words)

        return cls(
            train(None), *_calibrate(docs, labels, [*map(train, range(N_FOLDS))])
        )

    def _scored(self) -> Column:
        dictionaries = self.dictionaries
        min_gain = self.min_gain
        weights = self.weights

        def score_batch(texts: pa.Array) -> pa.StructArray:
            n_windows, n_flagged = _count_flagged_windows(
                dictionaries, texts, [min_gain]
            ).T
            probabilities = _sigmoid(_build_features(n_windows, n_flagged) @ weights)
            return make_struct_array(
                score=probabilities, n_windows=n_windows, n_flagged=n_flagged
            )

        return map_texts(
            score_batch, "text", "score double, n_windows bigint, n_flagged bigint"
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the probability that `text` is toxic), `n_windows` and `n_flagged`.

        Scores depend only on the text, so duplicates get the same score. Null or empty text is
        scored as having no flagged windows. Long text is compressed per window, without truncation.
        """
        return with_struct_fields(docs, self._scored())

    def remove_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter `docs` to rows that score below `threshold`, leaving their columns unchanged."""
        return docs.filter(self._scored()["score"] < threshold)
