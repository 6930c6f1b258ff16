"""Decode XLSX cells on executors, since Spark has no built-in function for reading ZIP archives."""

from __future__ import annotations

import io
import posixpath
import re
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from itertools import islice
from lzma import LZMAError
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import BadZipFile, ZipFile

import pyarrow as pa

CELL_FIELDS = [
    pa.field("sheet_no", pa.int32()),
    pa.field("sheet_name", pa.string()),
    pa.field("row_no", pa.int32()),
    pa.field("col_no", pa.int32()),
    pa.field("date_value", pa.date32()),
    pa.field("number_value", pa.float64()),
    pa.field("text_value", pa.string()),
    pa.field("reason", pa.string()),
]

_BATCH_ROWS = 50_000
_MAX_ADDRESS = 2**31 - 1
_ARCHIVE_ERRORS = (BadZipFile, zlib.error, LZMAError, OSError, EOFError, RuntimeError)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)
# Built-in XLSX number format IDs for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return the archive members referenced by `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    members = {}
    for rel in ElementTree.XML(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        members[rel.attrib["Id"]] = members[posixpath.basename(rel.attrib["Type"])] = (
            member
        )
    return members


def _find_date_styles(styles: Element) -> set[int]:
    format_codes = {
        int(num_fmt.attrib["numFmtId"]): _FORMAT_LITERALS.sub(
            "", num_fmt.get("formatCode", "")
        )
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
    }
    custom_date_ids = {
        format_id
        for format_id, code in format_codes.items()
        if re.search("(?i)[ymdhs]", code)
    }
    date_format_ids = (_DATE_FORMAT_IDS - format_codes.keys()) | custom_date_ids
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if format_id in date_format_ids
    }


def _extract_rich_text(item: Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _serial_to_date(serial: float, uses_1904_epoch: bool) -> date | None:
    if uses_1904_epoch:
        epoch = date(1904, 1, 1)
    else:
        # Excel's 1900 date system counts the nonexistent 29 February 1900 as day 60.
        epoch = date(1899, 12, 31) if 0 < serial < 60 else date(1899, 12, 30)
    in_range = (date.min - epoch).days <= serial < (date.max - epoch).days + 1
    return epoch + timedelta(days=serial // 1) if in_range else None


def _iter_sheet_cells(
    sheet: io.IOBase,
    shared_strings: list[str],
    date_styles: set[int],
    uses_1904_epoch: bool,
) -> Iterator[tuple]:
    row_no = 0
    for _, row in ElementTree.iterparse(sheet):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row:
            col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
            if not (0 < row_no <= _MAX_ADDRESS and 0 < col_no <= _MAX_ADDRESS):
                raise ValueError("Impossible cell address.")
            cell_type = cell.get("t", "n")
            value = cell.findtext(f"{namespace}v")
            if (inline_string := cell.find(f"{namespace}is")) is not None:
                yield row_no, col_no, None, None, _extract_rich_text(inline_string)
            elif value and cell_type != "n":
                yield row_no, col_no, None, None, (
                    shared_strings[int(value)] if cell_type == "s" else value
                )
            elif value:
                has_date_style = int(cell.get("s", 0)) in date_styles
                date_value = (
                    _serial_to_date(float(value), uses_1904_epoch)
                    if has_date_style
                    else None
                )
                yield row_no, col_no, date_value, (
                    None if date_value else float(value)
                ), None
        row.clear()


def _iter_workbook_cells(
    archive: ZipFile, sheet_filter: int | str | None
) -> Iterator[tuple]:
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.XML(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)

    def read_optional_part(rel_type: str) -> Element:
        return (
            ElementTree.XML(archive.read(parts[rel_type]))
            if rel_type in parts
            else Element(rel_type)
        )

    shared_strings = [
        _extract_rich_text(item)
        for item in read_optional_part("sharedStrings").iterfind("{*}si")
    ]
    date_styles = _find_date_styles(read_optional_part("styles"))
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )
    sheets = [
        (sheet_no, sheet)
        for sheet_no, sheet in enumerate(
            workbook.iterfind("{*}sheets/{*}sheet"), start=1
        )
        if sheet_filter in (None, sheet_no, sheet.get("name"))
    ]
    if sheet_filter is not None and not sheets:
        yield _make_error_row("missing sheet")
    for sheet_no, sheet in sheets:
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        with archive.open(parts[attributes["id"]]) as sheet_file:
            for cell in _iter_sheet_cells(
                sheet_file, shared_strings, date_styles, uses_1904_epoch
            ):
                yield sheet_no, attributes["name"], *cell, None


def _make_error_row(reason: str) -> tuple:
    return (None,) * (len(CELL_FIELDS) - 1) + (reason,)


def _decode_workbook(
    payload: bytes | None, sheet_filter: int | str | None
) -> list[tuple]:
    try:
        with ZipFile(io.BytesIO(payload or b"")) as archive:
            return list(_iter_workbook_cells(archive, sheet_filter))
    except _ARCHIVE_ERRORS + _CONTENT_ERRORS:
        return [_make_error_row("unreadable workbook")]


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet_filter: int | str | None
) -> Iterator[pa.RecordBatch]:
    """Explode `payload` into one row of `CELL_FIELDS` per cell, passing other columns through."""
    for batch in batches:
        passthrough_batch = batch.drop_columns("payload")
        cells = (
            (index, *cell)
            for index, payload in enumerate(batch["payload"])
            for cell in _decode_workbook(payload.as_py(), sheet_filter)
        )
        while chunk := list(islice(cells, _BATCH_ROWS)):
            indices, *columns = zip(*chunk)
            result = passthrough_batch.take(pa.array(indices))
            for cell_field, values in zip(CELL_FIELDS, columns):
                result = result.append_column(
                    cell_field, pa.array(values, cell_field.type)
                )
            yield result
