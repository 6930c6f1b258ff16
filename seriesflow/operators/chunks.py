"""Exact window functions over series that are too long for one task.

Window partitions can be heavily skewed: one region can account for a third of all reports, and a
global row number treats the table as one series. Such series are split into chunks of similar size,
each its own window partition. A chunk needs little data from the others, shared in one of two ways:

* `carry` combines per-chunk aggregates, such as row counts or minimums, over the preceding chunks;
* `apply` copies in the few overlap rows from other chunks that lags, rolling means and fills need.

Shorter series are not split. If no series needs splitting, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import any_of
from seriesflow.operators.cut_points import (
    CHUNK,
    CHUNKS_PER_SHARE,
    DEFAULT_CHUNK,
    CutPoints,
)
from seriesflow.operators.partitioning import divide, spread
from seriesflow.operators.series import Series

POSITION = "_position"
_OVERLAP_POSITION = "_lent_position"

SeriesTransform = Callable[[DataFrame, Series], DataFrame]


@dataclass(frozen=True)
class ChunkedSeries:
    """Rows of an ascending `Series`, each labelled with its chunk id. Build one with `split`."""

    labelled: DataFrame
    series: Series
    cuts: CutPoints | None
    n_rows: int

    @classmethod
    def split(
        cls, df: DataFrame, series: Series, chunk_rows: int | None = None
    ) -> ChunkedSeries:
        """Split the long series in `df` into chunks of about `chunk_rows` rows.

        By default, a series is split if it exceeds the table's rows per core or a million rows.
        The key and order columns are scanned eagerly, so materialize an expensive input first.
        """
        n_rows = df.count()
        cuts = CutPoints.sample(df, n_rows, series, chunk_rows)
        return cls(cuts.label(df) if cuts else df, series, cuts, n_rows)

    @property
    def rows(self) -> DataFrame:
        """The rows without the chunk id column."""
        return self.labelled.drop(CHUNK)

    @property
    def _chunk(self) -> Series:
        if self.cuts is None:
            return self.series
        return replace(self.series, keys=[*self.series.keys, CHUNK])

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> ChunkedSeries:
        return replace(self, labelled=transform(self.labelled))

    def carry(
        self,
        output_col: str,
        chunk_agg: Column,
        combine: Callable[[str], Column],
        backwards: bool = False,
    ) -> ChunkedSeries:
        """Compute `chunk_agg` per chunk and `combine` it over preceding chunks into `output_col`.

        With `backwards`, use the following chunks instead. The result is null if there are none.
        """
        if self.cuts is None:
            return self._map(lambda df: df.withColumn(output_col, F.lit(None)))
        chunks = Series(self.series.keys, [CHUNK], descending=backwards)
        cumulative_df = (
            self.labelled.filter(F.col(CHUNK) != DEFAULT_CHUNK)
            .groupBy(*self._chunk.keys)
            .agg(chunk_agg.alias(output_col))
            .select(CHUNK, combine(output_col).over(chunks.earlier).alias(output_col))
        )
        # Safe to broadcast: one row per chunk, so at most twice `cut_points.MAX_CUTS` rows.
        return self._map(lambda df: df.join(F.broadcast(cumulative_df), CHUNK, "left"))

    def number(self, output_col: str, in_order: bool = False) -> ChunkedSeries:
        """Add `output_col` with each row's zero-based position in its full series.

        With `in_order`, adjacent chunks go to adjacent partitions, so the same shuffle also sorts
        a table that consists of a single series.
        """
        chunk = self._chunk
        df = self.carry(output_col, F.count("*"), F.sum).labelled
        if in_order and self.cuts:
            n_ranges = self.cuts.n_chunks // CHUNKS_PER_SHARE + 1
            df = df.withColumn("_range", (F.col(CHUNK) / CHUNKS_PER_SHARE).cast("int"))
            df = df.repartitionById(n_ranges, "_range")
            chunk = replace(chunk, keys=["_range", *chunk.keys])
        position = F.coalesce(F.col(output_col), F.lit(0)) + chunk.position()
        return replace(
            self, labelled=df.withColumn(output_col, position).drop("_range")
        )

    def accumulate(self, output_col: str, value_col: str) -> ChunkedSeries:
        """Add the running total of `value_col` as `output_col`; null until its first non-null value."""
        preceding_total = F.col(output_col)
        chunk_total = self._chunk.running_total(value_col)
        total = F.coalesce(preceding_total + chunk_total, preceding_total, chunk_total)
        with_preceding_totals = self.carry(output_col, F.sum(value_col), F.sum)
        return with_preceding_totals._map(lambda df: df.withColumn(output_col, total))

    def apply(
        self,
        transform: SeriesTransform,
        *,
        reads: Sequence[str] = (),
        before: int = 1,
        after: int = 0,
        sparse: Sequence[str] = (),
    ) -> ChunkedSeries:
        """Run `transform(df, series)` over the chunks, with the same result as on unsplit series.

        Column `POSITION` gives the transform each row's position in its full series. It may read
        the `reads` and `sparse` columns up to `before` rows back and `after` rows ahead, and the
        nearest non-null value of a `sparse` column in either direction, at any distance.
        """
        if self.cuts is None:
            partitioned_df = divide(self.labelled, self.n_rows, *self.series.keys)
            numbered_df = partitioned_df.withColumn(POSITION, self.series.position())
            return replace(
                self, labelled=transform(numbered_df, self.series).drop(POSITION)
            )

        overlap_df = self._lent_rows(reads, max(before, 1), after, sparse)
        chunk = replace(self._chunk, order=[*self.series.order, _OVERLAP_POSITION])
        padded_df = spread(
            self.labelled.unionByName(overlap_df, allowMissingColumns=True), *chunk.keys
        )
        padded_df = divide(padded_df, self.n_rows, *chunk.keys)
        is_original = F.col(_OVERLAP_POSITION).isNull()
        # The overlap always includes the row just before the chunk, so positions continue from it.
        start = F.coalesce(chunk.last_known(_OVERLAP_POSITION), F.lit(-1))
        position = F.coalesce(
            _OVERLAP_POSITION, start + F.count_if(is_original).over(chunk.so_far)
        )
        result_df = transform(padded_df.withColumn(POSITION, position), chunk)
        return replace(
            self,
            labelled=result_df.filter(is_original).drop(POSITION, _OVERLAP_POSITION),
        )

    def lookup(self, dimension: DataFrame) -> ChunkedSeries:
        """Left-join a dimension table with one row per series.

        Dimension rows are replicated for each chunk of a split series, so the join reuses the
        window partitioning and has no hot key.
        """
        if self.cuts:
            dimension = self.cuts.repeat_per_chunk(dimension)
        return self._map(lambda df: df.join(dimension, list(self._chunk.keys), "left"))

    def _edge_rows(
        self, columns: Sequence[str], before: int, after: int, sparse: Sequence[str]
    ) -> DataFrame:
        """Select the boundary rows of each chunk that other chunks may need to read."""
        chunk = self._chunk
        position = F.col("_place")
        chunk_size = F.col("_size")
        in_tail = position >= chunk_size - before
        conditions = [position < after, in_tail]
        for name in sparse:
            non_null_position = F.when(F.col(name).isNotNull(), position)
            conditions.append(position == F.min(non_null_position).over(chunk.whole))
            conditions.append(
                position == F.max(F.when(~in_tail, non_null_position)).over(chunk.whole)
            )
        return (
            self.labelled.filter(F.col(CHUNK) != DEFAULT_CHUNK)
            .select(*columns, CHUNK)
            .withColumns(
                {"_place": chunk.position(), "_size": F.count("*").over(chunk.whole)}
            )
            .withColumn("_is_edge", any_of(conditions))
            .filter("_is_edge")
        )

    def _lent_rows(
        self, reads: Sequence[str], before: int, after: int, sparse: Sequence[str]
    ) -> DataFrame:
        """Replicate each boundary row, with its series position, to the other chunks that need it."""
        columns = list(
            dict.fromkeys([*self.series.keys, *self.series.order, *reads, *sparse])
        )
        boundaries = Series(self.series.keys, [CHUNK, "_place"])
        first_chunk = F.min(CHUNK).over(boundaries.whole)
        last_chunk = F.max(CHUNK).over(boundaries.whole)
        size_at_chunk_end = F.when(
            F.col("_place") == F.col("_size") - 1, F.col("_size")
        )
        offset = F.coalesce(F.sum(size_at_chunk_end).over(boundaries.earlier), F.lit(0))
        boundary_df = self._edge_rows(columns, before, after, sparse).withColumns(
            {
                _OVERLAP_POSITION: offset + F.col("_place"),
                "_from": F.coalesce(
                    F.lag(CHUNK, after).over(boundaries.window), first_chunk
                ),
                "_to": F.coalesce(
                    F.lead(CHUNK, before).over(boundaries.window), last_chunk
                ),
            }
        )

        # Extend a sparse value's chunk range to cover those of the adjacent non-null values.
        starts = [F.col(CHUNK), F.col("_from")]
        ends = [F.col(CHUNK), F.col("_to")]
        for name in sparse:
            has_value = F.col(name).isNotNull()
            start = F.last(F.when(has_value, F.col("_from")), ignorenulls=True).over(
                boundaries.earlier
            )
            end = boundaries.next_known(f"IF(`{name}` IS NOT NULL, _to, NULL)")
            starts.append(F.when(has_value, F.coalesce(start, first_chunk)))
            ends.append(F.when(has_value, F.coalesce(end, last_chunk)))
        target_chunks = F.array_remove(
            F.sequence(F.least(*starts), F.greatest(*ends)), F.col(CHUNK)
        )
        return boundary_df.withColumn("_borrowers", target_chunks).select(
            *columns, _OVERLAP_POSITION, F.explode("_borrowers").alias(CHUNK)
        )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_index"
) -> DataFrame:
    """Add a contiguous, zero-based row index ordered by `order_by`, avoiding a single-task sort."""
    return ChunkedSeries.split(df, Series([], order_by)).number(output_col).rows
