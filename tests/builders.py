"""Test data builders for small feeds, tracker documents and workbooks."""

from __future__ import annotations

import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from seriesflow.sources.feeds import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def day(number: int) -> date:
    """Return the date of day `number`, where day 1 is Monday, 1 March 2021."""
    return date(2021, 2, 28) + timedelta(days=number)


def hour(number: float) -> datetime:
    """Return the timestamp `number` hours after the start of day 1."""
    return datetime(2021, 3, 1) + timedelta(hours=number)


def make_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted fields are null."""
    columns = [column.split() for column in schema.split(",")]
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_feeds(data_dir: Path, **feeds: Iterable[Sequence | Mapping]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, feeds.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not feeds, f"Unknown feeds: {list(feeds)}"
    return str(data_dir)


def read_feed(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_report(
    report_id: int, region: str | None, day_number: int | None, **overrides: object
) -> dict:
    """Build a regional report, by default received `report_id` hours after the start of day 1."""
    return {
        "report_id": report_id,
        "received_at": hour(report_id),
        "region_code": region,
        "report_date": None if day_number is None else day(day_number),
        **overrides,
    }


def make_tracker_body(
    **metrics: Iterable[tuple[str | None, str | None, Mapping | None]],
) -> str:
    """Build a tracker JSON document from (country code, province, history) tuples per metric."""
    fields = ["country_code", "province", "history"]
    return json.dumps(
        {
            metric: {
                "locations": [dict(zip(fields, location)) for location in locations]
            }
            for metric, locations in metrics.items()
        }
    )


def make_bindings_file(*bindings: tuple[str | None, str | None, str | None]) -> bytes:
    """Build a SPARQL response to the population query from (code, label, population) tuples."""
    variables = ["countrycode", "countryLabel", "population"]
    rows = [
        {
            name: {"value": value}
            for name, value in zip(variables, binding)
            if value is not None
        }
        for binding in bindings
    ]
    return json.dumps(
        {"head": {"vars": variables}, "results": {"bindings": rows}}
    ).encode()


def make_xlsx_from_xml(
    sheets: Mapping[str, str], shared_strings: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX file from the XML of each sheet's rows and of the shared strings.

    Style indices: 0 general, 1 built-in date, 2 custom date, 3 custom number.
    """

    def render_relationships(*relationships: tuple[str, str, str]) -> str:
        tags = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f"<Relationships>{''.join(tags)}</Relationships>"

    # Worksheet parts are numbered in reverse sheet order.
    part_names = {
        name: f"sheet{len(sheets) - index}" for index, name in enumerate(sheets)
    }
    sheet_tags = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part_names[name]}"/>' for name in sheets
    )
    parts = {
        "_rels/.rels": render_relationships(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("formats", "styles", "/xl/styles.xml"),
            ("strings", "sharedStrings", "sharedStrings.xml"),
            *(
                (part_name, "worksheet", f"worksheets/{part_name}.xml")
                for part_name in part_names.values()
            ),
        ),
        "xl/workbook.xml": f"""<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}">
            <workbookPr date1904="{int(from_1904)}"/><sheets>{sheet_tags}</sheets></workbook>""",
        "xl/sharedStrings.xml": f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings}</sst>',
        "xl/styles.xml": f"""<styleSheet xmlns="{SHEET_NAMESPACE}"><numFmts>
            <numFmt numFmtId="164" formatCode="d\\.m\\.yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
            <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
    }
    for name, rows_xml in sheets.items():
        content = f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/{part_names[name]}.xml"] = content
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], from_1904: bool = False
) -> bytes:
    """Build an XLSX file from each sheet's rows of dates, numbers, strings or `None` (empty)."""
    epoch = date(1904, 1, 1) if from_1904 else date(1899, 12, 30)

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c r="{address}" s="1"><v>{(value - epoch).days}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = (
            render_cell(f"{letter}{number}", value)
            for letter, value in zip("ABCDEFGH", values)
        )
        return f'<row r="{number}">{"".join(cells)}</row>'

    xml_by_sheet = {
        name: "".join(
            render_row(number, values) for number, values in enumerate(rows, start=1)
        )
        for name, rows in sheets.items()
    }
    return make_xlsx_from_xml(xml_by_sheet, from_1904=from_1904)
