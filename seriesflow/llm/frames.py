"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.workspace import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
N_SALTS = 256
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for the enclosed actions."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Let Spark delete the shuffle files of each enclosed action as soon as it finishes.

    By default they remain until garbage collection, so a job would need disk space for all its
    steps combined rather than just the largest.
    """
    return setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared storage so that the result survives executor loss."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, label)


def store_with_row_ids(rows: DataFrame, label: str, name: str) -> DataFrame:
    """Like `store`, but add a stable row id in column `name`, unique even for duplicate rows."""
    return store(rows.withColumn(name, F.monotonically_increasing_id()), label)


def unique_column_name(rows: DataFrame, name: str = "_helper") -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, evaluating the struct only once."""
    temp_col = unique_column_name(rows)
    rows = rows.withColumn(temp_col, struct)
    fields = rows.schema[temp_col].dataType.names
    return rows.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Callable[[Column], Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join `lookup` and add derived columns, avoiding column name collisions in the join.

    Both callbacks receive the `lookup` row as a struct.
    """
    temp_col = unique_column_name(rows)
    lookup_row = F.col(temp_col)
    joined = rows.join(
        lookup.select(F.struct("*").alias(temp_col)), on(lookup_row), "left"
    )
    return joined.withColumns(dict(build_columns(lookup_row))).drop(temp_col)


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: Column
) -> DataFrame:
    """Left-join `lookup`, which has one row per `key`, salting the join key to avoid skew.

    Rows are salted by a hash of `row_id`, and each `lookup` row is replicated only for the salts
    that occur with its key. `rows` is scanned twice.
    """
    salt_col = unique_column_name(rows, unique_column_name(lookup, "_salt"))
    salted = rows.withColumn(salt_col, F.pmod(F.xxhash64(row_id), F.lit(N_SALTS)))
    salted_lookup = salted.select(key, salt_col).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, salt_col], "left").drop(salt_col)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient. Spark's `/` casts its operands to double."""
    return F.call_function("div", dividend, F.lit(divisor))
