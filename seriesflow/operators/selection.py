"""Deduplication and row selection within groups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.operators.series import Series


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[str, Column | str], Column],
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else F.struct(*order_by)
    agg_exprs = [
        agg_func(name, sort_key).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(df.columns)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`, which must be non-null.

    Uses an aggregation instead of a window: each task reduces a key to one row before the shuffle,
    so skewed keys cost no more than other keys.
    """
    return _select_row_per_key(df, keys, order_by, F.max_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by the non-null `order_by`. See `keep_last`."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def keep_latest_payload(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Like `keep_last`, for rows with file payloads. Orders by `order_by`, or the unique `id_col`.

    Even with map-side aggregation, a hot key would send too many payloads to a single task. So the
    latest IDs are selected first, and the full rows are fetched with a skew-free semi join.
    """
    latest_id = F.max_by(id_col, F.struct(*order_by)) if order_by else F.max(id_col)
    latest_ids_df = df.groupBy(*keys).agg(latest_id.alias(id_col))
    return df.join(latest_ids_df.select(id_col), id_col, "semi").select(df.columns)


def reverse(integer: str) -> Column:
    """Invert the sort order of an integer column, for use as a descending key in `keep_last`."""
    return F.bitwise_not(integer)


def take_while(df: DataFrame, series: Series, condition: Column) -> DataFrame:
    """Return the rows of each series before the first row where `condition` is false or null."""
    return (
        df.withColumn("_holds", F.coalesce(condition, F.lit(False)))
        .withColumn("_holds", F.bool_and("_holds").over(series.so_far))
        .filter("_holds")
        .drop("_holds")
    )
