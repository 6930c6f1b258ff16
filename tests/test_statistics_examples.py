"""Tests for mortality, laboratory and log jobs, using small inputs with hand-computed results."""

from __future__ import annotations

from datetime import date, timedelta
from seriesflow.plans.mortality import unexplained, weekly
from tests.builders import day, make_report
from tests.comparison import assert_rows_equal

_ = None


def make_weekly_deaths_row(end_date, deaths, age_band="old", delay=40):
    return "A", end_date + timedelta(days=delay), _, _, end_date, age_band, deaths


def week_end(year, week):
    return date.fromisocalendar(year, week, 7)


def test_week_53_uses_week_52_baseline(spark, land):
    counts = {
        (2015, 52): 8,
        (2016, 52): 10,
        (2017, 52): 12,
        (2015, 53): 99,
        (2018, 1): 5,
    }
    counts |= {(2020, 52): 11, (2020, 53): 15, (2021, 1): 7}
    rows = [
        make_weekly_deaths_row(week_end(*week), deaths)
        for week, deaths in counts.items()
    ]
    excess_df = weekly.excess_mortality(spark, land(weekly_deaths=rows))
    assert_rows_equal(
        excess_df.select(excess_df.columns[3:]),
        [(11, 10.0, 1.0, 1.1, 1.0), (15, 10.0, 5.0, 1.5, 6.0), (7, _, _, _, 6.0)],
    )


def test_nowcast_scales_provisional_weeks_by_growth_of_finalized_weeks(spark, land):
    counts = [(0, 7, 10), (0, 35, 20), (7, 7, 30), (7, 35, 40), (14, 7, 8), (21, 34, 5)]
    rows = [
        make_weekly_deaths_row(day(day_no), deaths, delay=delay)
        for day_no, delay, deaths in counts
    ]
    assert_rows_equal(
        weekly.mortality_nowcast(spark, land(weekly_deaths=rows)).drop(
            "region_code", "age_band"
        ),
        [(day(14), 7, 8, 1.5, 12.0), (day(21), 34, 5, _, _)],
    )


def test_unexplained_deaths_require_all_age_bands_and_both_totals(spark, land):
    years = (2015, 2016, 2017)
    age_bands = ("old", "young")
    baseline_rows = [
        make_weekly_deaths_row(week_end(year, week), 10, band)
        for year in years
        for week in range(9, 13)
        for band in age_bands
    ]
    recent_rows = [
        make_weekly_deaths_row(day(day_no), 15, band)
        for day_no in (7, 14, 21, 28)
        for band in age_bands
    ]
    reports = [
        make_report(n, "A", day_no, ncumul_deceased=n)
        for day_no, n in [(1, 2), (14, 5), (14, 6), (15, 9), (28, 20)]
    ]
    data_dir = land(
        weekly_deaths=baseline_rows + recent_rows[:-1], region_reports=reports
    )
    assert_rows_equal(
        unexplained.unexplained_deaths(spark, data_dir).drop("region_code"),
        [
            (day(7), 10.0, _, _, 0, _, _),
            (day(14), 10.0, 4, 6.0, 1, 4, 6.0),
            (day(21), 10.0, 3, 7.0, 2, 7, 13.0),
            (day(28), _, 11, _, 2, 7, 13.0),
        ],
    )
