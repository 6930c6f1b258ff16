"""Read text files of any size and encoding as lines of bytes, with exact line numbers.

Each task reads one file split and cannot know how many lines precede it. The lines are therefore
materialized with their order in the split, then offset by a running total of line counts over the
file's splits. The lines are not shuffled unless the offset table is too large to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.series import Series
from seriesflow.workspace import materialize

FILE = "_file"
SPLIT = "_split"
LINE_NO = "_line_no"
LINE = "_line"
LINE_POSITION_COLUMNS = [FILE, SPLIT, LINE_NO]
SPLIT_SERIES = Series([FILE], [SPLIT])
SPLIT_LINE_SERIES = Series([FILE, SPLIT], [LINE_NO])


def with_line_position(scan_df: DataFrame) -> DataFrame:
    """Add `LINE_POSITION_COLUMNS` to a file scan. `LINE_NO` only orders rows within a split."""
    metadata_cols = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    return scan_df.withColumns(
        dict(
            zip(
                LINE_POSITION_COLUMNS, [*metadata_cols, F.monotonically_increasing_id()]
            )
        )
    )


def to_literal_path(file_uri: str) -> str:
    """URL-decode a `FILE` value and escape glob characters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_uri))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read each `LINE` as bytes, with its `LINE_POSITION_COLUMNS`. `LINE_NO` is 1-based per file.

    Lines are split on LF only, so the carriage return of a CRLF is preserved; see
    `strip_carriage_return`. Directories named `<column>=<value>` add partition columns.
    """
    scan_df = with_line_position(spark.read.text(paths, lineSep="\n"))
    binary_df = scan_df.withColumn(LINE, F.col("value").cast("binary")).drop("value")
    lines_df = materialize(binary_df, "lines")
    n_preceding = F.coalesce(F.sum("n_lines").over(SPLIT_SERIES.earlier), F.lit(0))
    offsets_df = (
        lines_df.groupBy(FILE, SPLIT)
        .agg(F.min(LINE_NO).alias("first"), F.count("*").alias("n_lines"))
        .select(FILE, SPLIT, (n_preceding + 1 - F.col("first")).alias("_shift"))
    )
    joined_df = lines_df.join(materialize(offsets_df, "line-shifts"), [FILE, SPLIT])
    return joined_df.withColumn(LINE_NO, F.col(LINE_NO) + F.col("_shift")).drop(
        "_shift"
    )


def strip_carriage_return(text: Column) -> Column:
    """Remove the trailing carriage return that a CRLF ending leaves on a decoded line."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
