"""Parsers for downloaded delimited files, given as a binary `payload` column or a `path`.

Spark's CSV source requires the same header in all files and does not expose line numbers. These
files each have their own header, and invalid lines must be traceable, so they are parsed with
column expressions instead. This needs no Python UDFs. Parsing payloads also needs no shuffle, and
works the same on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.expressions import any_of, evaluate_once, first_matching_label
from seriesflow.functions.text import UTF_8, decode_text, matches
from seriesflow.sources.lines import (
    FILE,
    LINE,
    LINE_NO,
    SPLIT,
    to_literal_path,
    read_lines,
    strip_carriage_return,
)
from seriesflow.workspace import materialize

# A field is quoted only if it starts with a quote. An unclosed quote runs to the end of the file.
_QUOTED_TEXT_PATTERN = r'"((?:[^"]++|"")*+)'
_UNQUOTED_TEXT_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"?+)?+{_UNQUOTED_TEXT_PATTERN}'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_UNCLOSED_RECORD_PATTERN = rf"(?:{_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}"


@dataclass(frozen=True)
class Dialect:
    """The encoding and null token of a semicolon-delimited file format."""

    encoding: str
    null_token: str = ""


@dataclass(frozen=True)
class Field:
    """A declared column: source header, output name, and a parser that returns null if invalid."""

    header: str
    name: str
    parse: Callable[[Column], Column] = lambda text: text
    nullable: bool = True


def _passthrough_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [name for name in df.columns if name not in excluded]


def split_lines(text: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def _with_field_indexes(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Look up each declared column's index in `header`, once per file; -1 if it is missing."""
    indexes = [
        (F.array_position("header", field.header) - 1).cast("int").alias(field.name)
        for field in fields
    ]
    return files.withColumn("places", F.struct(*indexes))


def _with_parsed_fields(
    records: DataFrame, fields: Sequence[Field], clean: Callable[[Column], Column]
) -> DataFrame:
    """Add the declared columns and `fault`, the record's first validation error."""
    text_cols = {
        f"_text_{field.name}": clean(F.get("fields", F.col("places")[field.name]))
        for field in fields
    }
    values = {
        field.name: field.parse(F.col(text_col))
        for field, text_col in zip(fields, text_cols)
    }
    error_conditions = {
        "wrong field count": F.array_size("fields") != F.array_size("header")
    }
    for field, text_col in zip(fields, text_cols):
        is_missing = F.isnull(field.name)
        error_conditions[f"invalid {field.header}"] = (
            is_missing & F.isnotnull(text_col) if field.nullable else is_missing
        )
    parsed_df = records.withColumns(text_cols).withColumns(values)
    return parsed_df.withColumn(
        "fault", evaluate_once(first_matching_label(error_conditions))
    ).drop(*text_cols)


def explode_semicolon_fields(
    files: DataFrame, text: Column, null_token: Column
) -> DataFrame:
    """Return one row per field, skipping lines whose field count differs from the header's.

    Adds `line_no` (the header is 1), `column_no`, `column_name` and `field_text`. Each field is
    stripped of surrounding spaces, then one pair of quotes. Empty fields and `null_token` are null.
    """

    def trim_and_unquote(field: Column) -> Column:
        field = F.trim(field)
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return F.when(is_quoted, F.substring(field, 2, F.length(field) - 2)).otherwise(
            field
        )

    passthrough = _passthrough_columns(files, "payload")
    field = trim_and_unquote(F.col("field"))
    return (
        files.select(*passthrough, evaluate_once(split_lines(text)).alias("lines"))
        .withColumn(
            "header", F.transform(F.split(F.get("lines", 0), ";"), trim_and_unquote)
        )
        .select(
            *passthrough, "header", F.posexplode("lines").alias("line_index", "line")
        )
        .filter((F.col("line_index") > 0) & (F.col("line") != ""))
        .withColumn("fields", evaluate_once(F.split("line", ";")))
        .filter(F.array_size("fields") == F.array_size("header"))
        .select("*", F.posexplode("fields").alias("column_index", "field"))
        .select(
            *passthrough,
            (F.col("line_index") + 1).cast("bigint").alias("line_no"),
            (F.col("column_index") + 1).alias("column_no"),
            F.get("header", "column_index").alias("column_name"),
            F.when((field != "") & (field != null_token), field).alias("field_text"),
        )
    )


def _trim_spaces_and_quotes(field: Column) -> Column:
    return F.btrim(field, F.lit(' "'))


def _with_header(
    files: DataFrame, first_line: Column, is_empty: Column, fields: Sequence[Field]
) -> DataFrame:
    """Parse and validate the header once per file, setting `file_fault` for invalid files."""
    error_conditions = {
        "empty file": is_empty,
        "missing column": any_of(F.col("places")[field.name] < 0 for field in fields),
    }
    return (
        files.withColumn(
            "header", F.transform(F.split(first_line, ";"), _trim_spaces_and_quotes)
        )
        .transform(_with_field_indexes, fields)
        .withColumn("file_fault", first_matching_label(error_conditions))
        .withColumn(
            "others",
            F.array_except("header", F.lit([field.header for field in fields])),
        )
    )


def _read_lines_from_payloads(
    files: DataFrame, dialect: Dialect, fields: Sequence[Field]
) -> DataFrame:
    lines = split_lines(
        F.coalesce(decode_text(F.col("payload"), dialect.encoding), F.lit(""))
    )
    lines_df = files.select(
        *_passthrough_columns(files, "payload"), evaluate_once(lines).alias("lines")
    )
    headers_df = _with_header(
        lines_df, F.get("lines", 0), F.col("lines") == F.lit([""]), fields
    )
    return headers_df.select(
        *_passthrough_columns(headers_df, "lines"),
        F.posexplode("lines").alias("index", "line"),
    )


def _read_lines_from_paths(
    files: DataFrame, dialect: Dialect, fields: Sequence[Field]
) -> DataFrame:
    files = materialize(files, "chosen-files")
    # Collecting the paths is safe: Spark already holds every scan's file list on the driver.
    paths = [
        to_literal_path(path) for (path,) in files.select("path").distinct().collect()
    ]
    lines_df = read_lines(files.sparkSession, paths).select(
        F.col(FILE).alias("path"),
        (F.col(LINE_NO) - 1).alias("index"),
        strip_carriage_return(decode_text(F.col(LINE), dialect.encoding)).alias("line"),
        SPLIT,
    )
    first_lines_df = lines_df.filter(
        (F.col(SPLIT) == 0) & (F.col("index") == 0)
    ).select("path", "line")
    joined_df = files.join(first_lines_df, "path", "left")
    headers_df = materialize(
        _with_header(joined_df, F.col("line"), F.isnull("line"), fields), "headers"
    )
    valid_df = (
        headers_df.filter(F.isnull("file_fault"))
        .drop("line")
        .join(lines_df.drop(SPLIT), "path")
    )
    invalid_df = headers_df.filter(F.isnotnull("file_fault")).withColumn(
        "index", F.lit(0)
    )
    return valid_df.unionByName(invalid_df.fillna("", "line"))


def read_semicolon_files(
    files: DataFrame, dialect: Dialect, fields: Sequence[Field]
) -> DataFrame:
    """Return one row per non-empty data line, matching the declared `fields` by header name.

    Each row of `files` has either the file's `payload` or its `path`, as in `_metadata.file_path`.
    Files given by path are read in splits, so they can be of any size.

    Adds `line_no` (the header is 1) and `other_columns`, a map of the undeclared columns. Invalid
    lines also get their raw text in `line` and an error `reason`. A file that is empty or lacks a
    declared column produces a single row, for line 1, with that reason.
    """

    def clean(field: Column) -> Column:
        return F.when(
            ~_trim_spaces_and_quotes(field).isin("", dialect.null_token),
            _trim_spaces_and_quotes(field),
        )

    def get_value_by_header(name: Column) -> Column:
        return clean(
            F.try_element_at("fields", F.array_position("header", name).cast("int"))
        )

    source_col = "payload" if "payload" in files.columns else "path"
    line_reader = (
        _read_lines_from_payloads if source_col == "payload" else _read_lines_from_paths
    )
    reason = F.coalesce("file_fault", "fault")
    is_data = (F.col("index") > 0) & (F.col("line") != "")
    return (
        line_reader(files, dialect, fields)
        .filter(F.when(F.isnull("file_fault"), is_data).otherwise(F.col("index") == 0))
        .withColumn("fields", F.split("line", ";"))
        .transform(_with_parsed_fields, fields, clean)
        .select(
            *_passthrough_columns(files, source_col),
            (F.col("index") + 1).cast("bigint").alias("line_no"),
            *(field.name for field in fields),
            F.map_from_arrays(
                "others", F.transform("others", get_value_by_header)
            ).alias("other_columns"),
            F.when(reason.isNotNull(), F.col("line")).alias("line"),
            reason.alias("reason"),
        )
    )


def _split_csv_record(record: Column) -> Column:
    """Split a CSV record into unquoted fields. Most records have no quotes and use a plain split."""

    def unquote(field: Column) -> Column:
        pattern = rf'(?s)\A{_QUOTED_TEXT_PATTERN}"?+(.*+)'
        unescaped = F.replace(
            F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"')
        )
        unquoted = F.concat(unescaped, F.regexp_extract(field, pattern, 2))
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    unquoted_fields = F.transform(fields, unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _parse_csv_payloads(files: DataFrame) -> DataFrame:
    """Parse each `payload` into a `header` and an array of data `records`, dropping empty files."""
    text = F.col("text")
    records = F.when(
        text.contains('"'), F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)
    ).otherwise(split_lines(text))
    passthrough = _passthrough_columns(files, "payload")
    return (
        files.select(*passthrough, decode_text(F.col("payload"), UTF_8).alias("text"))
        .select(
            *passthrough, evaluate_once(F.array_remove(records, "")).alias("records")
        )
        .filter(F.array_size("records") > 0)
        .select(
            *passthrough,
            _split_csv_record(F.get("records", 0)).alias("header"),
            F.slice("records", 2, F.array_size("records")).alias("records"),
        )
    )


def explode_csv_fields(files: DataFrame) -> DataFrame:
    """Return one row per CSV field, skipping records whose field count differs from the header's.

    Adds `record_no`, `column_no`, `column_name` and `field_text` (null if empty). The header is
    included as record 0, so a file without data still reports its columns.
    """
    passthrough = _passthrough_columns(files, "payload")
    records = F.array_prepend("records", F.lit(None).cast("string"))
    fields = F.coalesce(_split_csv_record(F.col("record")), F.col("header"))
    return (
        _parse_csv_payloads(files)
        .select(
            *passthrough, "header", F.posexplode(records).alias("record_no", "record")
        )
        .withColumn("fields", evaluate_once(fields))
        .filter(F.array_size("fields") == F.array_size("header"))
        .select("*", F.posexplode("fields").alias("index", "field"))
        .select(
            *passthrough,
            "record_no",
            (F.col("index") + 1).alias("column_no"),
            F.get("header", "index").alias("column_name"),
            F.nullif("field", F.lit("")).alias("field_text"),
        )
    )


def has_unclosed_quote(record: Column) -> Column:
    """Return whether CSV text ends inside a quoted field."""
    return record.contains('"') & matches(record, _UNCLOSED_RECORD_PATTERN)


def explode_csv_headers(files: DataFrame) -> DataFrame:
    """Return one row per column name in each CSV file's header."""
    return _parse_csv_payloads(files).select(F.explode("header").alias("name"))


def parse_csv_records(files: DataFrame) -> DataFrame:
    """Like `read_csv_payloads`, but return each record's `header` and `fields` as string arrays."""
    passthrough = _passthrough_columns(files, "payload")
    error_conditions = {
        "unclosed quote": has_unclosed_quote(F.col("record")),
        "wrong field count": F.array_size("fields") != F.array_size("header"),
    }
    return (
        _parse_csv_payloads(files)
        .select(
            *passthrough, "header", F.posexplode("records").alias("record_no", "record")
        )
        .withColumn("record_no", F.col("record_no").cast("bigint") + 1)
        .withColumn("fields", evaluate_once(_split_csv_record(F.col("record"))))
        .withColumn("reason", first_matching_label(error_conditions))
    )


def read_csv_payloads(files: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse UTF-8 CSV payloads into one row per record, matching `fields` by header name.

    Quoted fields may contain commas, line breaks and doubled quotes. Values are not trimmed; empty
    fields and missing columns are null. Adds `record_no` (1-based), the raw `record`, and an error
    `reason`, which is null for valid records.
    """
    passthrough = _passthrough_columns(files, "payload")
    record = F.col("record")
    is_unclosed = has_unclosed_quote(record)
    return (
        _with_field_indexes(_parse_csv_payloads(files), fields)
        .select(
            *passthrough,
            "header",
            "places",
            F.posexplode("records").alias("index", "record"),
        )
        .withColumn("fields", _split_csv_record(record))
        .transform(
            _with_parsed_fields, fields, lambda field: F.when(field != "", field)
        )
        .select(
            *passthrough,
            (F.col("index") + 1).cast("bigint").alias("record_no"),
            *(field.name for field in fields),
            "record",
            F.when(is_unclosed, "unclosed quote")
            .otherwise(F.col("fault"))
            .alias("reason"),
        )
    )
