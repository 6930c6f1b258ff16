"""Tests for inferring the date format of each delivery."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from seriesflow.plans.regional.undeclared_dates import load_dated_reports
from seriesflow.sources.date_layouts import AmbiguousDatesError
from seriesflow.sources.text_files import read_csv
from tests.builders import make_dataframe
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal

SCHEMA = """
    report_id int, region_code string, received_at timestamp_ntz, date_text string, reason int"""
# Region, month received and date string, then the expected format, date and ambiguity flag.
PARSEABLE_CASES = [
    ("iso", 3, "2021-03-04", "yyyy-MM-dd", date(2021, 3, 4), False),
    ("iso", 3, None, "yyyy-MM-dd", None, False),
    ("A", 3, "3/4/2021", "M/d/yyyy", date(2021, 3, 4), False),
    ("A", 3, "3/13/2021", "M/d/yyyy", date(2021, 3, 13), False),
    ("A", 4, "3/4/2021", "d/M/yyyy", date(2021, 4, 3), False),
    ("A", 4, "13/04/2021", "d/M/yyyy", date(2021, 4, 13), False),
    ("a", 3, "3/4/2021", "M/d/yyyy", date(2021, 3, 4), True),
    ("a", 3, "5/5/2021", "M/d/yyyy", date(2021, 5, 5), True),
    ("a", 3, None, "M/d/yyyy", None, True),
    ("same", 3, "5/5/2021", "M/d/yyyy", date(2021, 5, 5), False),
    (None, 3, "29.2.2020", "d.M.yyyy", date(2020, 2, 29), False),
    (None, 4, "12/1/70", "M/d/yy", date(2070, 12, 1), False),
    ("silent", 3, None, None, None, False),
]
UNPARSEABLE_CASES = [
    ("mixed", 3, "13/1/2021"),
    ("mixed", 3, "1/13/2021"),
    ("mixed", 3, None),
    ("unreal", 3, "29.2.2021"),
]


@pytest.fixture
def reports(spark):
    rows = [
        (report_id, region, datetime(2021, month, 28), text, 7)
        for report_id, (region, month, text, *_) in enumerate(
            PARSEABLE_CASES + UNPARSEABLE_CASES
        )
    ]
    return make_dataframe(spark, SCHEMA, rows)


def test_each_delivery_uses_first_format_matching_all_its_dates(warehouse, reports):
    assert_rows_equal(
        load_dated_reports(warehouse, reports).drop("report_id", "received_at"),
        [
            (region, text, 7, *expected)
            for region, _, text, *expected in PARSEABLE_CASES
        ],
    )
    assert_rows_equal(
        warehouse.quarantine("dated_reports").read().drop("report_id", "received_at"),
        [(region, text, 7, "no layout fits") for region, _, text in UNPARSEABLE_CASES],
    )


def test_strict_mode_error_lists_ambiguous_deliveries(warehouse, reports):
    with pytest.raises(
        AmbiguousDatesError, match=r"of 1 deliveries .*: \{a, 2021-03\}$"
    ):
        load_dated_reports(warehouse, reports, strict=True)
    assert not warehouse.table("dated_reports").exists()


def write_report_files(data_dir, **files):
    (data_dir / "regions.csv").write_text("region_code,population_k\nA,50\n")
    (data_dir / "region_reports.csv").mkdir()
    for name, lines in files.items():
        text = "\n".join(["date,abbreviation_canton_and_fl,ncumul_conf", *lines])
        (data_dir / "region_reports.csv" / f"{name}.csv").write_text(text)
    return str(data_dir)


def test_read_csv_fails_when_no_date_format_matches(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day\n13/1/2021\n1/13/2021\n")
    with pytest.raises(SPARK_JOB_ERRORS, match="Invalid day: '13/1/2021'"):
        read_csv(spark, str(tmp_path), "day date").collect()
    with pytest.raises(ValueError, match="Unknown date layout 'yy'"):
        read_csv(spark, str(tmp_path), "day date", date_layouts=["yy"])
