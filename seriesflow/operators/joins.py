"""Joins between series and dimensions."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.operators.partitioning import repartition_for_expansion
from seriesflow.operators.series import Series
from seriesflow.workspace import materialize

MAX_BROADCAST_ROWS = 250_000


def require_unique(dimension: DataFrame, key: str) -> DataFrame:
    """Return `dimension`, or raise if it has duplicate non-null keys, which would fan out a join."""
    duplicate_keys = (
        dimension.filter(all_not_null(key)).groupBy(key).count().filter("count > 1")
    )
    stats = duplicate_keys.agg(
        F.count("*").alias("n"), F.min(key).alias("example")
    ).first()
    if stats.n:
        raise ValueError(
            f"{stats.n} values of {key} occur twice or more, e.g. {stats.example!r}."
        )
    return dimension


def lookup(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left-join `facts` to a dimension with unique keys; unmatched keys get nulls.

    No join hint is used because dimensions grow. Spark broadcasts a dimension below the broadcast
    threshold, and otherwise shuffles both sides and splits skewed partitions. Neither optimization
    applies in time if the dimension comes directly from an aggregation, so `materialize` it first.
    """
    return facts.join(dimension, key, "left")


def prepare_hash_join_dimension(dimension: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow dimension with unique keys and hint a hash join to avoid sorting facts.

    Broadcasting is decided by row count, since millions of similar keys compress to a few megabytes.
    Larger dimensions use a shuffle hash join, where Spark can still split the facts' hot keys.
    """
    materialized_df = materialize(dimension, label)
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= MAX_BROADCAST_ROWS else "shuffle_hash"
    )


def align_series(
    left: DataFrame,
    right: DataFrame,
    series: Series,
    how: Literal["inner", "full"] = "inner",
) -> DataFrame:
    """Join two measures of the same series on key and time."""
    return left.join(right, [*series.keys, *series.order], how)


def as_of_join(
    left: DataFrame, right: DataFrame, series: Series, output_col: str
) -> DataFrame:
    """Add struct `output_col` with the key's latest `right` row at or before each `left` row's time.

    `right` must have at most one row per key and time. Both sides are unioned into one sorted series
    and forward-filled, which avoids the row pairs of a range join.
    """
    payload_cols = [column for column in right.columns if column not in series.keys]
    right_structs = right.select(
        *series.keys, *series.order, F.struct(*payload_cols).alias(output_col)
    )
    merged_series = Series(series.keys, [*series.order, "_is_left"])
    return (
        repartition_for_expansion(
            left.unionByName(right_structs, allowMissingColumns=True), *series.keys
        )
        .withColumn("_is_left", F.isnull(output_col))
        .withColumn(output_col, merged_series.last_known(output_col))
        .filter("_is_left")
        .drop("_is_left")
    )


def overlay_corrections(
    base: DataFrame,
    corrections: DataFrame,
    series: Series,
    total_col: str,
    gap_fill: Literal["zero", "carry"] = "zero",
) -> DataFrame:
    """Align the cumulative column `total_col` of `corrections` to the dates in `base`.

    The result has `total_col` and `corrected_on`, the latest correction date on or before the row's
    date. The total is 0 before the first correction and keeps its final value after the last. Dates
    missing in between get 0, or are forward-filled with `gap_fill="carry"`.
    """
    (time_col,) = series.order
    flagged_corrections = corrections.select(
        *series.keys,
        time_col,
        total_col,
        F.isnull(series.following(time_col)).alias("is_last"),
    )
    latest = F.col("_correction")
    is_applicable = (
        F.lit(gap_fill == "carry")
        | latest["is_last"]
        | (latest[time_col] == F.col(time_col))
    )
    corrected_total = F.coalesce(F.when(is_applicable, latest[total_col]), F.lit(0))
    return (
        as_of_join(base, flagged_corrections, series, "_correction")
        .withColumns({total_col: corrected_total, "corrected_on": latest[time_col]})
        .drop("_correction")
    )
