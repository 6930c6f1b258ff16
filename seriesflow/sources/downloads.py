"""Read directories of raw downloads as DataFrames with one row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from seriesflow.functions.text import UTF_8, decode_text

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_id_from_path() -> Column:
    """Extract the file ID from `<id>.<extension>` or `file_id=<id>/<name>`; fail on other paths."""
    patterns = [r"/file_id=(-?\d+)/[^/]*\z", r"/(-?\d+)\.[^/]*\z"]
    candidate_ids = [
        F.regexp_extract("path", pattern, 1).try_cast("bigint") for pattern in patterns
    ]
    return F.coalesce(
        *candidate_ids, F.raise_error(F.concat(F.lit("Not a numbered file: "), "path"))
    )


def read_downloads(
    spark: SparkSession, folder: str, schema: str, by_path: bool = False
) -> DataFrame:
    """Read the files `<column>=<value>/.../<id>.<extension>` under `folder` as a DataFrame.

    The first column of `schema` holds the file ID, the second the modification time (unless it is
    a partition column), and the last the content. The others come from partition directories, or
    are null. With `by_path`, files are not opened and `path` replaces the content column.
    """
    id_field, time_field, *partition_fields, content_field = StructType.fromDDL(schema)
    read_schema = StructType([*StructType.fromDDL(FILE_SCHEMA)])
    reader = spark.read.format("binaryFile")
    discovered_cols = reader.load(folder).columns
    for field in (time_field, *partition_fields):
        if field.name in discovered_cols:
            read_schema.add(field)

    def get_column(name: str, default: Column) -> Column:
        return F.col(name) if name in discovered_cols else default

    is_binary = isinstance(content_field.dataType, BinaryType)
    payload = F.col("content") if is_binary else decode_text(F.col("content"), UTF_8)
    return (
        reader.schema(read_schema)
        .load(folder)
        .select(
            file_id_from_path().alias(id_field.name),
            get_column(time_field.name, F.col("modificationTime"))
            .cast(time_field.dataType)
            .alias(time_field.name),
            *(
                get_column(c.name, F.lit(None)).cast(c.dataType).alias(c.name)
                for c in partition_fields
            ),
            (
                F.col("_metadata.file_path").alias("path")
                if by_path
                else payload.alias(content_field.name)
            ),
        )
    )
