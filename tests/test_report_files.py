"""Tests for the CSV ingestion jobs, using Python's csv module as the reference."""

from __future__ import annotations

import csv
import io
import random
import re
from collections import defaultdict
from datetime import date

from seriesflow.plans.deliveries import report_files
from seriesflow.plans.regional.readings import HOSPITAL_COUNTS
from seriesflow.sources.delimited import explode_csv_fields
from seriesflow.streaming.report_files import stream_report_files
from tests.builders import day, make_dataframe, read_feed
from tests.comparison import assert_rows_equal

EOF_MARKER = "end of file"


def as_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def as_count(text):
    return int(text) if re.fullmatch(r"-?\d{1,18}", text) else None


def parse_report_files(data_dir):
    """Yield each report file's ID, header, records and whether it has an unclosed quote."""
    for file in read_feed(data_dir, "landed_files"):
        if file["kind"] == "regional_reports" and file["payload"]:
            text = file["payload"].decode(errors="replace")
            records = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
            *_, last_record = csv.reader(
                io.StringIO(f"{text}\n{EOF_MARKER}", newline="")
            )
            yield file["file_id"], records[0], records[1:], last_record != [EOF_MARKER]


def expected_records(data_dir):
    parsers = {"abbreviation_canton_and_fl": str, "date": as_date}
    parsers |= {**dict.fromkeys(HOSPITAL_COUNTS, as_count), "remark": str}
    rows = []
    for file_id, header, records, has_unclosed_quote in parse_report_files(data_dir):
        for record_no, record in enumerate(records, start=1):
            raw_values = [dict(zip(header, record)).get(name) for name in parsers]
            values = [
                parse(text) if text else None
                for parse, text in zip(parsers.values(), raw_values)
            ]
            is_malformed = (
                len(record) != len(header)
                or (has_unclosed_quote and record_no == len(records))
                or any(
                    bool(text) and value is None
                    for text, value in zip(raw_values, values)
                )
            )
            rows.append(
                (
                    file_id,
                    record_no,
                    is_malformed,
                    *(None if is_malformed else v for v in values),
                )
            )
    return rows


def records_by_day(data_dir):
    grouped_records = defaultdict(list)
    for file_id, _, _, region, report_date, *counts, _ in sorted(
        expected_records(data_dir)
    ):
        if region and report_date:
            grouped_records[region, report_date].append((file_id, counts))
    return grouped_records


def test_rejected_records_include_reason_and_raw_text(spark):
    # Synthetic file with one malformed record per error type.
    long_text = 'a,"\n' * 30_000
    quoted_text = long_text.replace('"', '""')
    lines = [
        "remark,date",
        f'"{quoted_text}",2021-03-01',
        "x",
        "x,3.1.2021",
        '"open,\n2021-03-01',
    ]
    files_df = make_dataframe(
        spark, "file_id bigint, payload binary", [(1, "\r\n".join(lines).encode())]
    )
    records_df = report_files.report_records(files_df)
    valid_df = records_df.filter("reason IS NULL").select("remark", "report_date")
    assert_rows_equal(valid_df, [(long_text, day(1))])
    reasons = ["wrong field count", "invalid date", "unclosed quote"]
    rejected_df = report_files.get_rejected_records(records_df).select(
        "record", "reason"
    )
    assert_rows_equal(rejected_df, zip(lines[2:], reasons))


def test_field_splitting_matches_python_csv_on_random_input(spark):
    rng = random.Random(4)
    tokens = ["x", " ", ",", ",", '"', '"', "\n", "\r\n", "\\"]
    texts = ["a,b\n" + "".join(rng.choices(tokens, k=20)) for _ in range(2_000)]
    files_df = make_dataframe(
        spark, "file_id int, payload binary", enumerate(map(str.encode, texts))
    )
    expected = [
        (file_id, record_no, column_no, field or None)
        for file_id, text in enumerate(texts)
        for record_no, record in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
        if len(record) == 2
        for column_no, field in enumerate(record, start=1)
    ]
    assert_rows_equal(explode_csv_fields(files_df).drop("column_name"), expected)
