"""Detect series that are too long for one task and estimate their chunk boundaries.

As in Spark's range partitioning, the cut points are estimated from a sample. They affect only which
task processes a row, never the result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_of, evaluate_once, quoted
from seriesflow.operators.series import Series

CHUNK = "_chunk"
DEFAULT_CHUNK = 0

MIN_SERIES_ROWS = 2_000
MAX_SERIES_ROWS = 1_000_000
# Many small chunks distribute more evenly across hash partitions than a few large ones.
CHUNKS_PER_SHARE = 8
SAMPLES_PER_CHUNK = 32
MAX_CUTS = 250_000


def _estimate_cut_points(
    df: DataFrame, series: Series, chunk_rows: int, split_threshold: int
) -> DataFrame:
    """Estimate sorted cut points (`_points`) about `chunk_rows` apart for each long series.

    A series is long if its estimated row count is at least `split_threshold`.
    """
    stride = min(SAMPLES_PER_CHUNK, chunk_rows)
    fraction = stride / chunk_rows
    sample = Series(series.keys, ["_point"])
    position = F.col("_place")
    sample_size = F.col("_size")
    return (
        df.select(*series.keys, *series.order)
        .sample(fraction, seed=0)
        .select(*series.keys, series.sort_key().alias("_point"))
        .withColumns(
            {"_place": sample.position(), "_size": F.count("*").over(sample.whole)}
        )
        .filter(sample_size >= split_threshold * fraction)
        .filter(
            (position % stride == 0) & position.between(stride, sample_size - stride)
        )
        .limit(MAX_CUTS)
        .groupBy(*series.keys)
        .agg(F.sort_array(F.collect_list("_point")).alias("_points"))
        .withColumn("_n_cuts", F.array_size("_points"))
        .filter("_n_cuts > 0")
    )


@dataclass(frozen=True)
class CutPoints:
    """Cut points for all long series, capped at `MAX_CUTS` regardless of table size.

    The points form one list, grouped by series and sorted within each. `index` has one row per
    split series with its keys, its range in that list, and its first chunk id. `probes` maps each
    binary search step size to an array of the points that step may compare against. All are
    materialized data rather than lazy plans, so chunk ids are stable across tasks and retries.
    """

    series: Series
    index: DataFrame
    probes: Mapping[int, DataFrame]
    n_chunks: int

    @classmethod
    def sample(
        cls, df: DataFrame, n_rows: int, series: Series, chunk_rows: int | None
    ) -> CutPoints | None:
        """Sample cut points for chunks of about `chunk_rows` rows; return None if no series is long."""
        if chunk_rows is None:
            rows_per_core = n_rows // df.sparkSession.sparkContext.defaultParallelism
            split_threshold = min(max(rows_per_core, MIN_SERIES_ROWS), MAX_SERIES_ROWS)
            chunk_rows = split_threshold // CHUNKS_PER_SHARE
        else:
            split_threshold = 2 * chunk_rows
        if n_rows < split_threshold:
            return None

        # Scale up the chunk size so that any table needs at most about half of `MAX_CUTS`.
        chunk_rows = max(chunk_rows, 2 * n_rows // MAX_CUTS)
        return cls._fetch(
            _estimate_cut_points(df, series, chunk_rows, split_threshold), series
        )

    @classmethod
    def _fetch(cls, estimates: DataFrame, series: Series) -> CutPoints | None:
        cuts_table = estimates.toArrow()
        if not cuts_table.num_rows:
            return None
        spark = estimates.sparkSession
        n_cuts = cuts_table["_n_cuts"].to_numpy()
        index = cuts_table.drop_columns("_points")
        index_schema = estimates.drop("_points").schema
        for name, sizes in {"_first_cut": n_cuts, "_first_chunk": n_cuts + 1}.items():
            index = index.append_column(name, [sizes.cumsum(dtype="int32") - n_cuts])
            index_schema.add(name, "integer")

        points = pc.list_flatten(cuts_table["_points"]).combine_chunks()
        probes = {}
        probe_schema = estimates.select("_points").schema
        for step in (2**power for power in reversed(range(len(points).bit_length()))):
            pivots = points[step - 1 :: 2 * step]
            probe_table = pa.table(
                {"_points": pa.ListArray.from_arrays([0, len(pivots)], pivots)}
            )
            probes[step] = spark.createDataFrame(probe_table, probe_schema)
        n_chunks = len(points) + cuts_table.num_rows
        return cls(series, spark.createDataFrame(index, index_schema), probes, n_chunks)

    def label(self, df: DataFrame) -> DataFrame:
        """Add column `CHUNK` with each row's chunk id, or `DEFAULT_CHUNK` for unsplit series.

        Chunk ids increase along a split series and are unique to it. The binary search over the
        cut points is unrolled so that it runs as generated code.
        """
        if keys := self.series.keys:
            index = self.index.withColumnsRenamed({key: f"_cut_{key}" for key in keys})
            same_series = all_of(
                F.col(key).eqNullSafe(F.col(f"_cut_{key}")) for key in keys
            )
            search_df = df.join(F.broadcast(index), same_series, "left")
        else:
            index_values = {
                "_first_cut": 0,
                "_n_cuts": self.n_chunks - 1,
                "_first_chunk": DEFAULT_CHUNK + 1,
            }
            search_df = df.withColumns(
                {name: F.lit(value) for name, value in index_values.items()}
            )

        search_df = search_df.withColumn("_sort_key", self.series.sort_key())
        first_cut = F.col("_first_cut")
        sort_key = F.col("_sort_key")
        position = F.lit(0)
        for step, pivots in self.probes.items():
            pivot = F.get(pivots.scalar(), F.shiftright(position, step.bit_length()))
            candidate = position + step
            next_position = F.when(candidate <= first_cut, candidate).when(
                candidate <= first_cut + F.col("_n_cuts"),
                F.when(pivot <= sort_key, candidate),
            )
            search_df = search_df.withColumn(
                "_passed", F.coalesce(next_position, position)
            )
            position = F.col("_passed")
        chunk_id = evaluate_once(
            F.coalesce(
                F.col("_first_chunk") + position - first_cut, F.lit(DEFAULT_CHUNK)
            )
        )
        return search_df.select(*map(quoted, df.columns), chunk_id.alias(CHUNK))

    def repeat_per_chunk(self, dimension: DataFrame) -> DataFrame:
        """Add column `CHUNK` to a table with one row per series, replicating each row per chunk."""
        keys = list(self.series.keys)
        first_chunk = F.col("_first_chunk")
        chunk_id = F.explode(
            F.sequence(first_chunk, first_chunk + F.col("_n_cuts"))
        ).alias(CHUNK)
        chunks = F.broadcast(self.index.select(*keys, chunk_id))
        return dimension.join(chunks, keys, "left").fillna(DEFAULT_CHUNK, CHUNK)
