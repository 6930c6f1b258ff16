"""Reshaping operators: pivots, unions, row duplication and date gap filling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.operators.series import Series


def category_means(
    category_col: str, value_col: str, aliases: Mapping[str, str]
) -> list[Column]:
    """Build a conditional mean for each category in `aliases`, using the mapped column name."""
    return [
        F.avg(F.when(F.col(category_col) == category, F.col(value_col))).alias(name)
        for category, name in aliases.items()
    ]


def pivot_means(
    df: DataFrame,
    keys: Sequence[str],
    category_col: str,
    value_col: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Pivot long data to one row per key, with a column per category and the row count `n_rows`.

    Duplicates are averaged, not summed. Rows with a null key or value, or a category not in
    `aliases`, are dropped. This is a single aggregation, so it also supports streaming DataFrames.
    """
    return (
        df.filter(all_not_null(*keys, value_col))
        .filter(F.col(category_col).isin(*aliases))
        .groupBy(*keys)
        .agg(
            *category_means(category_col, value_col, aliases),
            F.count("*").alias("n_rows"),
        )
    )


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_alias_rows(df: DataFrame, key: str, alias: Column) -> DataFrame:
    """Duplicate rows with a non-null `alias`. Copies use it as their `key` and have `is_copy` set.

    Unlike a filtered self-union, this scans the input only once.
    """
    copy_flags = F.when(alias.isNull(), F.lit([False])).otherwise(F.lit([False, True]))
    return df.withColumn("is_copy", F.explode(copy_flags)).withColumn(
        key, F.when(F.col("is_copy"), alias).otherwise(F.col(key))
    )


def every_day(readings: DataFrame, series: Series, values: Sequence[str]) -> DataFrame:
    """Fill date gaps in a daily series by adding a row with null `values` for each missing day."""
    (date_col,) = series.order
    end_date = F.coalesce(F.date_sub(series.following(date_col), 1), F.col(date_col))
    daily_df = readings.withColumn("_until", end_date).withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    )
    value_cols = [
        F.when(F.col("_day") == F.col(date_col), F.col(name)).alias(name)
        for name in values
    ]
    return daily_df.select(*series.keys, F.col("_day").alias(date_col), *value_cols)
