"""Tests for patient flow and long-run mortality, using hand-calculated examples."""

from __future__ import annotations

from datetime import date, timedelta

from seriesflow.plans.mortality.long_run import long_run_mortality
from seriesflow.plans.regional.patient_flow import hospital_patient_flow
from tests.builders import make_report
from tests.comparison import assert_rows_equal


def test_departures_equal_admissions_minus_occupancy_change(spark, land):
    # Day number, admissions and occupancy. Day 31 is March 31.
    readings = [
        *((1, 9, 10), (2, 0, 99), (2, 4, 11), (2, 7, None), (3, 1, 14)),
        *((5, 2, 10), (6, None, 9), (7, 1, -1), (8, 1, 5)),
        *((31, 0, 6), (32, 2, 8)),
    ]
    reports = [
        make_report(n, "A", day_no, new_hosp=admissions, current_hosp=occupancy)
        for n, (day_no, admissions, occupancy) in enumerate(readings)
    ]
    assert_rows_equal(
        hospital_patient_flow(spark, land(region_reports=reports)),
        [
            ("A", date(2021, 3, 1), 2, 5, 3 - 2, 21, 1, 21.0),
            ("A", date(2021, 4, 1), 1, 2, 0, 6, 0, None),
        ],
    )


def make_weekly_deaths(region, age_band, week_offsets, deaths=7):
    """Build weekly death rows. Week 0 is the first week of 2020, starting on 2019-12-30."""
    week_ends = (date(2020, 1, 5) + timedelta(weeks=offset) for offset in week_offsets)
    return [
        (region, date(2023, 1, 1), None, None, week_end, age_band, deaths)
        for week_end in week_ends
    ]
