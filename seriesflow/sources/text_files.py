"""Delimited text files: comma-separated input and lossless semicolon-separated exports."""

from __future__ import annotations

import csv
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from seriesflow.functions.dates import ISO_DATE, parse_date
from seriesflow.functions.expressions import quoted
from seriesflow.functions.numbers import parse_strict
from seriesflow.operators.chunks import with_row_index
from seriesflow.operators.reshape import union_tables
from seriesflow.sources.date_layouts import LAYOUTS, DateLayouts
from seriesflow.sources.inference import (
    column_names,
    null_if_missing,
    infer_numeric_columns,
)
from seriesflow.sources.lines import (
    FILE,
    LINE,
    LINE_NO,
    LINE_POSITION_COLUMNS,
    SPLIT,
    with_line_position,
)
from seriesflow.sources.paths import SharedPath
from seriesflow.sources.quoted_records import has_quoted_line_breaks, read_records
from seriesflow.sources.warehouse import Manifest, Partitioning, StoredTable
from seriesflow.workspace import materialize, new_shared_path

_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "FAILFAST"}
_EXPORT_OPTIONS = {
    **_CSV_OPTIONS,
    "sep": ";",
    "nullValue": r"\N",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_BACKSLASH = "\\"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
# Spark reads `""` as null unless nullValue is set to something else, so use a Unicode noncharacter.
_SENTINEL_CHAR = "\uffff"
_READING = "_reading"


def _group_files_by_header(lines_df: DataFrame) -> dict[str, list[str]]:
    """Group file paths by first non-blank `LINE`. Spark already holds a file list for each scan."""
    first_split_df = lines_df.filter((F.col(SPLIT) == 0) & (F.trim(LINE) != ""))
    headers_df = first_split_df.groupBy(FILE).agg(
        F.min_by(LINE, LINE_NO).alias("header")
    )
    return dict(
        sorted(headers_df.groupBy("header").agg(F.collect_list(FILE)).collect())
    )


def _parse_column_names(header: str, renames: Mapping[str, str]) -> list[str]:
    (raw_names,) = csv.reader([header.removeprefix("\ufeff")])
    return column_names(
        [renames.get(name, name) for name in raw_names],
        [*LINE_POSITION_COLUMNS, LINE, _READING],
    )


def _read_headers_and_data(
    spark: SparkSession, path: str
) -> tuple[dict[str, list[str]], DataFrame]:
    """Return the file paths grouped by header, and the non-blank data records."""
    records_df = read_records(spark, path).filter(F.trim(LINE) != "")
    first_split_df = records_df.filter(F.col(SPLIT) == 0)
    join_keys = [LINE_NO, FILE]
    headers_df = materialize(
        first_split_df.groupBy(FILE).agg(F.min(LINE_NO).alias(LINE_NO)), "header-lines"
    )
    files_by_header = _group_files_by_header(
        first_split_df.join(headers_df, join_keys, "semi")
    )
    return files_by_header, records_df.join(headers_df, join_keys, "anti")


def _with_parsed_fields(
    records_df: DataFrame, schema: StructType, **options: str
) -> DataFrame:
    """Replace the `LINE` column with its fields, using Spark's built-in CSV parser."""
    fields = F.from_csv(
        LINE, schema.toDDL(), {**_CSV_OPTIONS, "header": "false", **options}
    )
    passthrough_columns = map(quoted, records_df.drop(LINE).columns)
    return records_df.select(F.inline(F.array(fields)), *passthrough_columns)


def _read_as_strings(
    spark: SparkSession,
    path: str,
    renames: Mapping[str, str],
    reader: DataFrameReader | None,
) -> list[DataFrame]:
    """Return one DataFrame per distinct header, with string columns and `LINE_POSITION_COLUMNS`.

    If `reader` is None, multiline records are reassembled from individual lines.
    """
    is_multiline = reader is None
    if is_multiline:
        files_by_header, data_df = _read_headers_and_data(spark, path)
    else:
        files_by_header = _group_files_by_header(
            with_line_position(spark.read.text(path)).withColumnRenamed("value", LINE)
        )

    def read_file_group(header: str) -> DataFrame:
        string_schema = StructType(
            [
                StructField(name, StringType())
                for name in _parse_column_names(header, renames)
            ]
        )
        file_path = F.col(FILE if is_multiline else "_metadata.file_path")
        has_header = (
            file_path.isin(files_by_header[header])
            if len(files_by_header) > 1
            else F.lit(True)
        )
        if is_multiline:
            return _with_parsed_fields(
                data_df.filter(has_header), string_schema, nullValue=_SENTINEL_CHAR
            )
        raw_df = reader.csv(path, string_schema, nullValue=_SENTINEL_CHAR)
        return with_line_position(raw_df.filter(has_header))

    return [read_file_group(header) for header in files_by_header]


def _read_with_inferred_schema(
    spark: SparkSession, path: str, reader: DataFrameReader | None
) -> DataFrame:
    if reader:
        return reader.csv(path, inferSchema=True, enforceSchema=False)
    (header, *other_headers), data_df = _read_headers_and_data(spark, path)
    if other_headers:
        raise ValueError(
            f"The files in {path} differ in their headers, and so need a schema."
        )

    # Infer types from a copy without line breaks; the affected fields are strings either way.
    flattened_path = new_shared_path(spark, "flattened")
    data_df.select(F.translate(LINE, "\r\n", "??")).write.text(flattened_path)
    inferred_df = spark.read.options(**_CSV_OPTIONS).csv(
        flattened_path, header=False, inferSchema=True
    )
    data_types = (field.dataType for field in inferred_df.schema)
    fields = zip(
        _parse_column_names(header, {}), chain(data_types, repeat(StringType()))
    )
    return _with_parsed_fields(
        data_df, StructType([StructField(*field) for field in fields])
    ).drop(*LINE_POSITION_COLUMNS)


def _with_iso_dates(
    df: DataFrame, column_name: str, layouts: Sequence[str]
) -> DataFrame:
    """Normalize a string column to ISO dates in each file that matches one of the `layouts`."""
    if len(layouts) == 1:
        iso_date = parse_date(quoted(column_name), *layouts).cast("string")
        return df.withColumn(column_name, F.coalesce(iso_date, quoted(column_name)))
    inferred_layouts = DateLayouts.infer(
        df, null_if_missing(quoted(column_name)), [FILE], layouts
    )
    if inferred_layouts.verdicts.filter(F.col("layout") != ISO_DATE).isEmpty():
        return df
    text = F.coalesce(F.col(_READING)["date"].cast("string"), quoted(column_name))
    return (
        inferred_layouts.require_unambiguous()
        .read(df, _READING)
        .withColumn(column_name, text)
        .drop(_READING)
    )


def _cast_to_declared_type(text: Column, field: StructField) -> Column:
    """Cast `text` to the field's type. Integers may have an all-zero fraction, such as `12.0`."""
    if isinstance(field.dataType, StringType):
        return text

    def parse(value: Column) -> Column:
        if isinstance(field.dataType, IntegralType):
            integer_text = F.regexp_replace(value, r"(?<=\d)\.0*\z", "")
            value = F.when(value.contains("."), integer_text).otherwise(value)
        return value.try_cast(field.dataType)

    return null_if_missing(text, parse_strict(parse, text, field.name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    renames: Mapping[str, str] | None = None,
    line_id: str | None = None,
    multi_line: bool = True,
    other_columns: bool = True,
    date_layouts: Sequence[str] = LAYOUTS,
    whole_files: bool = False,
) -> DataFrame:
    """Read comma-separated UTF-8 files with a header. A malformed record or value fails the job.

    Without a `schema`, all files must share one header and a first pass infers the types. With a
    `schema`, columns are matched by name against each file's header after applying `renames`. If
    `other_columns` is set, undeclared columns are appended, and cast to numbers if all their values
    are numeric. Columns missing from a file are null. The exception is `line_id`: if no file has
    it, it is generated as a zero-based row index across the files in order. An empty field is null,
    and `""` is the empty string.

    Each file may use any of the `date_layouts` for a declared date column. If two layouts match but
    yield different dates, this raises `AmbiguousDatesError`; pass fewer layouts to resolve it.
    Passing a single layout saves a pass over the data.

    Large files are split across tasks, even if quoted fields contain line breaks. Detecting those
    line breaks takes one pass, which `multi_line=False` skips. Splitting files that contain them
    takes about three times the total work. With `whole_files`, Spark's built-in reader processes
    each file in a single task instead, which suits many small files.
    """
    is_multiline = (
        multi_line and not whole_files and has_quoted_line_breaks(spark, path)
    )
    reader = (
        None
        if is_multiline
        else spark.read.options(**_CSV_OPTIONS, multiLine=whole_files)
    )
    if schema is None:
        return _read_with_inferred_schema(spark, path, reader)

    declared_schema = StructType.fromDDL(schema)
    if not (dfs := _read_as_strings(spark, path, renames or {}, reader)):
        return spark.createDataFrame([], declared_schema)
    df = union_tables(*dfs)
    extra_columns = df.drop(*declared_schema.names, *LINE_POSITION_COLUMNS).columns
    if not other_columns:
        df, extra_columns = df.drop(*extra_columns), []
    needs_row_index = line_id and line_id not in df.columns
    if needs_row_index or is_multiline:
        # Materialize so records are parsed once and later passes read only the columns they need.
        df = materialize(df, "records")

    df = infer_numeric_columns(df, extra_columns, keep_digits=True)
    for field in declared_schema:
        if isinstance(field.dataType, DateType) and field.name in df.columns:
            df = _with_iso_dates(df, field.name, date_layouts)
    if needs_row_index:
        df = with_row_index(df, LINE_POSITION_COLUMNS, line_id)

    def cast_field(field: StructField) -> Column:
        text = quoted(field.name) if field.name in df.columns else F.lit(None)
        return _cast_to_declared_type(text.cast("string"), field).alias(field.name)

    return df.select(*map(cast_field, declared_schema), *map(quoted, extra_columns))


def _escape(text: Column) -> Column:
    for character, escape in {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES}.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _unescape(text: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    unescaped = F.array_join(
        F.transform(F.split(text, r"\\\\"), unescape_segment), _BACKSLASH
    )
    return F.when(text.contains(_BACKSLASH), unescaped).otherwise(text)


def _transform_string_columns(
    df: DataFrame, transform_fn: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: transform_fn(F.col(name)) for name in string_columns})


@dataclass(frozen=True)
class TextExport:
    r"""Semicolon-separated UTF-8 files with a header that round-trip losslessly.

    As in the bulk-load formats of SQL databases, null is `\N`, and line breaks and backslashes are
    escaped with a backslash. This keeps each record on one line, so large files are splittable.
    """

    path: SharedPath
    partitioning: Partitioning | None = None

    @property
    def table(self) -> StoredTable:
        """The underlying table. Use `table.folders()` to locate the current export."""
        return StoredTable(self.path, self.partitioning, "csv", _EXPORT_OPTIONS)

    def replace(self, df: DataFrame, base: Manifest | None = None) -> TextExport:
        """Overwrite the export with `df`. If given, `base` must still be the current version."""
        self.table.draft(_transform_string_columns(df, _escape), base=base).publish()
        return self

    def read(self) -> DataFrame:
        """Read the current export using the schema it was written with."""
        return _transform_string_columns(self.table.read(), _unescape)
