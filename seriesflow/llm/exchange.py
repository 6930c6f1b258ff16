"""Exchange clustering of words into the classes of a bigram model.

The objective is the likelihood of Brown's class model: with F(x) = x log x, the sum of F over the
class bigram counts, minus its sums over their row and column totals. Each word moves to the class
that improves the objective most. As in Uszkoreit and Brants (2008), words move in parallel against
the same class counts: even ids in one iteration and odd ids in the next. A move therefore depends
only on the word, not on the block or task that processes it.

Bigrams and classes are materialized tables with one row per block; see `bigram_blocks`. The classes
of a bounded number of words (`near`) are broadcast, and the rest (`far`) are joined to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.batches import sizes_to_offsets, lists
from seriesflow.llm.bigram_blocks import (
    SIDES,
    BlockLayout,
    iter_rows,
    decompress_counts,
)
from seriesflow.llm.frames import store

# The unit that marks text boundaries. It is always the only member of the class with the same id.
BOUNDARY = 0
BATCH_UNITS = 4_096
# Each broadcast unit takes two bytes.
N_BROADCAST_UNITS = 32_000_000


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def log_likelihood(pair_counts: np.ndarray) -> float:
    """Compute the class-dependent part of the training log-likelihood from class bigram counts."""
    totals = np.append(pair_counts.sum(axis=0), pair_counts.sum(axis=1))
    return float(_x_log_x(pair_counts).sum() - _x_log_x(totals).sum())


def find_best_classes(
    pair_counts: np.ndarray,
    current_classes: np.ndarray,
    contexts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the maximum-likelihood class for each word, assuming no other word moves.

    `contexts` counts the classes after and before each word, and `self_counts` counts how often
    each word follows itself.
    """
    current_idx = np.arange(len(current_classes)), current_classes
    after = contexts[:, 0].copy()
    before = contexts[:, 1].copy()
    after[current_idx] -= self_counts
    before[current_idx] -= self_counts
    # Removing a word changes only the row and column of its class.
    row = pair_counts[current_classes] - after
    column = pair_counts.T[current_classes] - before
    diagonal = np.tile(pair_counts.diagonal(), (len(current_classes), 1))
    diagonal[current_idx] -= after[current_idx] + before[current_idx] + self_counts
    row[current_idx] = column[current_idx] = diagonal[current_idx]

    gains = _x_log_x_delta(column, after[current_idx][:, None]) + _x_log_x_delta(
        row, before[current_idx][:, None]
    )
    for cells, counts in (pair_counts.T, after), (pair_counts, before):
        for context_class in range(len(pair_counts)):
            words = np.flatnonzero(
                (counts[:, context_class] > 0) & (current_classes != context_class)
            )
            unique_counts, inverse = np.unique(
                counts[words, context_class], return_inverse=True
            )
            gains[words] += _x_log_x_delta(
                cells[context_class], unique_counts[:, None]
            )[inverse]
    gains[current_idx] = (
        _x_log_x_delta(row, after) + _x_log_x_delta(column, before)
    ).sum(axis=1)
    gains += _x_log_x_delta(
        diagonal + after, before + self_counts[:, None]
    ) - _x_log_x_delta(diagonal, before)
    for class_totals, word_totals in zip(
        [pair_counts.sum(axis=1), pair_counts.sum(axis=0)], contexts.sum(axis=2).T
    ):
        costs = _x_log_x_delta(class_totals, word_totals[:, None])
        costs[current_idx] = _x_log_x_delta(
            class_totals[current_classes] - word_totals, word_totals
        )
        gains -= costs
    gains[:, BOUNDARY] = -np.inf
    should_move = (gains.max(axis=1) > gains[current_idx] + 1e-6) & (
        current_classes != BOUNDARY
    )
    return np.where(should_move, gains.argmax(axis=1), current_classes)


@dataclass(frozen=True)
class _BlockView:
    """Task-local view of one block, with the class of every unit it references."""

    row: pa.StructScalar
    units: np.ndarray
    near: np.ndarray

    def classes_of(self, units: np.ndarray) -> np.ndarray:
        classes = self.near.take(units, mode="clip")
        is_joined = units >= len(self.near)
        if is_joined.any():
            joined_units, joined_classes = (
                field.to_numpy() for field in self.row["far"].values.flatten()
            )
            classes[is_joined] = joined_classes[
                joined_units.searchsorted(units[is_joined])
            ]
        return classes

    def contexts(self, side: str, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's context class counts on one side, and its self-bigram count."""
        keys, counts = decompress_counts(self.row[side])
        row_indices = keys >> 32
        neighbours = keys & 0xFFFFFFFF
        cells = row_indices * n_classes + self.classes_of(neighbours)
        is_self_bigram = self.units[row_indices] == neighbours
        self_counts = np.bincount(
            row_indices[is_self_bigram], counts[is_self_bigram], len(self.units)
        )
        return (
            np.bincount(cells, counts, len(self.units) * n_classes).reshape(
                -1, n_classes
            ),
            self_counts,
        )


def _iter_block_views(
    batches: Iterator[pa.RecordBatch],
    layout: BlockLayout,
    broadcast_classes: Broadcast[np.ndarray],
) -> Iterator[_BlockView]:
    for row in iter_rows(batches):
        yield _BlockView(
            row, layout.units_of(row["block"].as_py()), broadcast_classes.value
        )


@dataclass(frozen=True)
class ClassAssignment:
    """The materialized unit `classes` per `block`, and the class bigram counts `pairs`."""

    layout: BlockLayout
    classes: DataFrame
    pairs: np.ndarray

    def per_unit(self) -> DataFrame:
        """Return one row per `unit` with its `class`."""
        return _explode_unit_classes(self.classes, self.layout)


def _explode_unit_classes(classes: DataFrame, layout: BlockLayout) -> DataFrame:
    rows = classes.select("block", F.posexplode("classes").alias("row", "class"))
    unit = F.col("row").cast("bigint") * layout.n_blocks + F.col("block")
    return rows.select(unit.alias("unit"), "class")


@dataclass(frozen=True)
class _ExchangeClustering:
    """Clustering steps over materialized `bigrams`. `far` lists non-broadcast units per block."""

    bigrams: DataFrame
    layout: BlockLayout
    n_classes: int
    n_near: int
    far: DataFrame | None

    def start(self, seeds: Sequence[int]) -> DataFrame:
        """Assign the boundary and `seeds` to singleton classes, and all other units to the last."""
        layout = self.layout
        singletons = F.lit([BOUNDARY, *seeds]).cast("array<bigint>")
        units = F.sequence("block", F.lit(layout.n_units - 1), F.lit(layout.n_blocks))
        positions = F.transform(
            units, lambda unit: F.array_position(singletons, unit) - 1
        )
        classes = F.transform(
            positions, lambda position: F.pmod(position, self.n_classes)
        )
        blocks = self.bigrams.sparkSession.range(
            min(layout.n_blocks, layout.n_units)
        ).toDF("block")
        return store(
            blocks.withColumn("classes", classes.cast("array<smallint>")), "classes"
        )

    def share(self, classes: DataFrame) -> tuple[DataFrame, Broadcast[np.ndarray]]:
        """Join the classes of the `far` units to the bigrams, and broadcast the other classes."""
        n_blocks = self.layout.n_blocks
        class_lookup = np.zeros(self.n_near, np.int16)
        n_rows = F.ceil((self.n_near - F.col("block")) / n_blocks).cast("int")
        broadcast_slices = classes.filter(n_rows > 0).withColumn(
            "classes", F.slice("classes", 1, n_rows)
        )
        for row in iter_rows(broadcast_slices.toArrow().to_batches()):
            class_lookup[row["block"].as_py() :: n_blocks] = row["classes"].values
        blocks = self.bigrams
        if self.far is not None:
            by_block = self.far.join(
                _explode_unit_classes(classes, self.layout), "unit"
            ).groupBy("block")
            joined_classes = by_block.agg(
                F.sort_array(F.collect_list(F.struct("unit", "class"))).alias("far")
            )
            blocks = blocks.join(store(joined_classes, "far-classes"), "block", "left")
        return blocks, classes.sparkSession.sparkContext.broadcast(class_lookup)

    def class_pairs(
        self, blocks: DataFrame, broadcast_classes: Broadcast[np.ndarray]
    ) -> np.ndarray:
        layout, n_classes = self.layout, self.n_classes

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pair_counts = np.zeros((n_classes, n_classes))
            for view in _iter_block_views(batches, layout, broadcast_classes):
                np.add.at(
                    pair_counts,
                    view.classes_of(view.units),
                    view.contexts("after", n_classes)[0],
                )
            yield pa.record_batch(
                {"cell": np.arange(pair_counts.size), "n": pair_counts.ravel()}
            )

        partial_counts = blocks.drop("before").mapInArrow(
            count_pairs, "cell bigint, n double"
        )
        totals = (
            partial_counts.groupBy("cell")
            .agg(F.sum("n").alias("n"))
            .toArrow()
            .sort_by("cell")
        )
        return totals["n"].to_numpy().reshape(n_classes, n_classes)

    def moved(
        self,
        blocks: DataFrame,
        broadcast_classes: Broadcast[np.ndarray],
        pair_counts: np.ndarray,
    ) -> DataFrame:
        """Return the classes of `blocks` after reassigning each unit to its best class."""
        layout = self.layout

        def reassign_units(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for view in _iter_block_views(batches, layout, broadcast_classes):
                (after, self_counts), (before, _) = (
                    view.contexts(side, len(pair_counts)) for side in SIDES
                )
                unit_classes = view.classes_of(view.units)
                contexts = np.stack([after, before], axis=1)
                for start in range(0, len(unit_classes), BATCH_UNITS):
                    chunk = slice(start, start + BATCH_UNITS)
                    unit_classes[chunk] = find_best_classes(
                        pair_counts,
                        unit_classes[chunk],
                        contexts[chunk],
                        self_counts[chunk],
                    )
                classes = lists(sizes_to_offsets([len(unit_classes)]), unit_classes)
                yield pa.record_batch({"block": view.units[:1], "classes": classes})

        return blocks.mapInArrow(
            reassign_units, "block bigint, classes array<smallint>"
        )


def _find_non_broadcast_units(
    bigrams: DataFrame, layout: BlockLayout, n_broadcast: int
) -> DataFrame:
    def extract_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            block_units = layout.units_of(row["block"].as_py())
            neighbours = [
                decompress_counts(row[side])[0] & 0xFFFFFFFF for side in SIDES
            ]
            units = np.unique(np.concatenate([block_units, *neighbours]))
            non_broadcast = units[units >= n_broadcast]
            yield pa.record_batch(
                {
                    "block": np.full(len(non_broadcast), block_units[0]),
                    "unit": non_broadcast,
                }
            )

    return store(
        bigrams.mapInArrow(extract_units, "block bigint, unit bigint"), "far-units"
    )


def cluster(
    bigrams: DataFrame,
    layout: BlockLayout,
    seeds: Sequence[int],
    n_classes: int,
    tolerance: float,
    n_broadcast_units: int = N_BROADCAST_UNITS,
) -> ClassAssignment:
    """Return the best assignment found for the materialized `bigrams` from `n_classes - 2` seeds.

    Stops once updating both halves of the units improves the natural log-likelihood by at most
    `tolerance` per token. The likelihood is bounded above, so termination is guaranteed.
    """
    n_broadcast = max(min(layout.n_units, n_broadcast_units), 1)
    non_broadcast = (
        _find_non_broadcast_units(bigrams, layout, n_broadcast)
        if n_broadcast < layout.n_units
        else None
    )
    exchange = _ExchangeClustering(
        bigrams, layout, n_classes, n_broadcast, non_broadcast
    )
    classes = exchange.start(seeds)
    assignments = []
    likelihoods = []
    while True:
        blocks, broadcast_classes = exchange.share(classes)
        pair_counts = exchange.class_pairs(blocks, broadcast_classes)
        assignments.append(ClassAssignment(layout, classes, pair_counts))
        likelihoods.append(log_likelihood(pair_counts))
        if (
            len(assignments) > 2
            and likelihoods[-1] - likelihoods[-3] <= tolerance * pair_counts.sum()
        ):
            broadcast_classes.unpersist()
            return assignments[np.argmax(likelihoods)]
        is_active_block = F.col("block") % 2 == len(assignments) % 2
        reassigned = exchange.moved(
            blocks.filter(is_active_block), broadcast_classes, pair_counts
        )
        updated = classes.join(reassigned.toDF("block", "moved"), "block", "left")
        classes = updated.select(
            "block", F.coalesce("moved", "classes").alias("classes")
        )
        classes = store(classes, "classes")
        broadcast_classes.unpersist()
