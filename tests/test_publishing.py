"""Tests for tables whose schema follows their input, and the database state between refreshes.

All files, workbooks and failures are synthetic.
"""

from __future__ import annotations
from datetime import date

import pytest
from seriesflow.plans.laboratory.outcome_table import laboratory_outcome_table
from seriesflow.plans.operations.publishing import (
    publish_mortality_tables,
)
from tests.builders import day, hour, make_workbook
from tests.comparison import assert_rows_equal

LONG_NAME = "Ständige Wohnbevölkerung " * 6 + "am Jahresende"
SHEET_HEADER = ["Datum", "Outcome_tests", "Number_of_tests"]


def test_outcome_table_has_one_column_per_outcome(spark, land, warehouse):
    sheet = [
        SHEET_HEADER,
        [day(3), "Positive", 1.5],
        [day(3), "date", 4],
        [day(3), 7, 1],
    ]
    workbooks = [
        (
            1,
            hour(1),
            "lab_tests",
            "A",
            None,
            None,
            make_workbook({"Old": [*sheet, [day(9), "x", 1]]}),
        ),
        (2, hour(2), "lab_tests", "A", None, None, make_workbook({"New": sheet})),
        (3, hour(2), "lab_tests", "B", None, None, b"cut"),
    ]
    lab_tests = [
        *[("A", None, day(3), "Positive", 3)] * 2,
        *(("A", None, day(1), "positive", 5), ("B", None, day(3), " a.`b` ", 6)),
        *(
            ("A", None, day(2), "", 1),
            (None, None, day(2), "x", 1),
            ("A", None, day(2), "y", None),
        ),
    ]
    outcomes = ["Positive", "positive", "date", " a.`b` "]
    expected = {
        ("A", day(1), 0): [None, 5.0, None, None],
        ("A", day(3), 1): [2.5, None, 4.0, None],
        ("B", day(3), 0): [None, None, None, 6.0],
    }
    assert_rows_equal(
        laboratory_outcome_table(
            spark, land(workbooks=workbooks, lab_tests=lab_tests), warehouse
        ),
        [
            (*key, *cell)
            for key, values in expected.items()
            for cell in zip(outcomes, values)
        ],
    )
    assert warehouse.quarantine("laboratory_outcomes").read().count() == 5

    laboratory_outcome_table(
        spark, land(lab_tests=[("C", None, day(1), "Void", 2)]), warehouse
    )
    outcomes_df = warehouse.table("laboratory_outcomes").read()
    assert outcomes_df.first().asDict() == {
        "region_code": "C",
        "date": day(1),
        "row_index": 0,
        "Void": 2,
    }
