"""Load CSV files that have no declared schema by inferring one from their contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.plans.deliveries.report_files import (
    read_report_files,
    get_rejected_records,
)
from seriesflow.sources.delimited import explode_csv_headers, parse_csv_records
from seriesflow.sources.delivered_columns import (
    distinct_headers,
    headers_of,
    name_columns,
    typed_cells,
    with_headers,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.inference import null_if_missing, infer_numeric_columns
from seriesflow.sources.warehouse import Warehouse
from seriesflow.workspace import cached

RECORD_KEYS = ["file_id", "record_no"]


def write_typed_table(
    warehouse: Warehouse, table_name: str, files: DataFrame
) -> DataFrame:
    """Overwrite `table_name` with the records of `files`, using one typed column per header name.

    Names that differ only in case get trailing underscores; each column's `header` metadata keeps
    the original name. If a header has duplicate names, the first occurrence is used.
    """
    column_headers = name_columns(
        distinct_headers(explode_csv_headers(files)), RECORD_KEYS
    )

    def extract_field(column: str) -> Column:
        field_index = F.array_position("header", column_headers[column]).cast("int") - 1
        return null_if_missing(F.get("fields", field_index)).alias(column)

    with cached(parse_csv_records(files)) as records:
        untyped = records.filter(F.isnull("reason")).select(
            *RECORD_KEYS, *map(extract_field, column_headers)
        )
        typed = with_headers(
            infer_numeric_columns(untyped, list(column_headers)), column_headers
        )
        return warehouse.store(table_name, typed, get_rejected_records(records))


def load_typed_feed(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every column of the report files, inferring numeric types, and return the stored cells.

    Records with an unclosed quote or the wrong number of fields are quarantined.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    table = write_typed_table(
        warehouse, "typed_reports", read_report_files(Feeds(spark, data_dir))
    )
    return typed_cells(table, RECORD_KEYS, headers_of(table))
