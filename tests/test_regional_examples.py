"""Tests for the regional analyses, using small inputs with hand-computed results."""

from __future__ import annotations

import pytest

from seriesflow.plans.regional import cases, loading, occupancy, transmission
from tests.builders import day, hour, make_report
from tests.comparison import assert_rows_equal

_ = None
REGIONS = [("A", _, "AA", 50.0), ("B", _, "AA", 150.0)]


def series(measure, values, region="A", first_id=0):
    """Build one report per (day, value) pair, with arrival times in input order."""
    indexed_values = enumerate(
        values.items() if isinstance(values, dict) else values, first_id
    )
    return [
        make_report(report_id, region, day_no, **{measure: value})
        for report_id, (day_no, value) in indexed_values
    ]


@pytest.fixture
def run(spark, land):
    def run_job(job, reports, regions=REGIONS, **feeds):
        return job(spark, land(region_reports=reports, regions=regions, **feeds))

    return run_job


def test_downward_correction_caps_earlier_cumulative_counts(run):
    repaired_df = run(
        cases.repair_cumulative_counts, series("ncumul_conf", {1: 5, 2: 12, 3: 8, 4: 9})
    )
    assert_rows_equal(
        repaired_df.drop("report_id", "region_code", "report_date"),
        [(5, 5, 0, 0), (12, 8, 3, 0), (8, 8, 0, 4), (9, 9, 1, 0)],
    )


def test_incidence_lookback_uses_calendar_days(run):
    incidence_df = run(
        cases.regional_incidence, series("ncumul_conf", {1: 10, 7: 20, 8: 40, 20: 35})
    )
    assert_rows_equal(
        incidence_df.drop("region_code", "report_date"),
        [(_, _, _, _), (_, _, _, _), (30, _, 60.0, _), (-5, 25, -10.0, 50.0)],
    )


def test_weekly_growth_and_doubling_time(run):
    totals = {7: 0, 14: 10, 15: 20, 21: 50, 28: 70, 42: 99}
    assert_rows_equal(
        run(cases.weekly_case_growth, series("ncumul_conf", totals)).drop(
            "region_code"
        ),
        [
            (day(1), 0, _, _, _),
            (day(8), 10, 10, _, _),
            (day(15), 50, 40, 4.0, 3.5),
            (day(22), 70, 20, 0.5, -7.0),
            (day(36), 99, _, _, _),
        ],
    )


def test_ranking_breaks_ties_at_six_decimals_by_region_code(run):
    populations = {
        "a": 100.0,
        "B": 100.00000001,
        "C": 50.0,
        "D": 200.0,
        "E": 300.0,
        "F": 400.0,
    }
    reports = [
        r
        for n, code in enumerate(populations)
        for r in series("ncumul_conf", {1: 0, 8: 1}, code, 2 * n)
    ]
    top_regions_df = run(
        cases.top_incidence_regions,
        reports,
        [(code, _, "AA", n) for code, n in populations.items()],
    )
    assert_rows_equal(
        top_regions_df.select("place", "region_code"), enumerate("CBaDE", 1)
    )


def test_rollup_totals_are_consistent_across_levels(run):
    reports = series("ncumul_conf", {1: 5, 9: 12}) + series(
        "ncumul_conf", {1: 9, 2: 7}, "X", 5
    )
    reports[0]["new_hosp"] = 3
    rollup_df = run(
        cases.monthly_case_rollup,
        reports,
        countries=[("AA", "AAA", "A", "North", True)],
    )
    matched_keys = [("region", "A"), ("country", "AA"), ("continent", "North")]
    unmatched_keys = [("region", "X"), ("country", "unknown"), ("continent", "unknown")]
    assert_rows_equal(
        rollup_df.drop("month_start"),
        [
            *((*key, 7, 3, 1) for key in matched_keys),
            *((*key, -2, _, 1) for key in unmatched_keys),
            ("all", "all", 5, 3, 2),
        ],
    )


def test_wave_starts_at_exactly_100_per_100k(run):
    totals = {1: 0, 8: 50, 15: 110, 22: 170, 29: 219, 60: 300}
    assert_rows_equal(
        run(cases.high_incidence_waves, series("ncumul_conf", totals)).drop(
            "region_code"
        ),
        [
            (day(8), day(22), 3, 60, day(15), False),
            (day(60), day(60), 1, 81, day(60), True),
        ],
    )


def test_flags_spikes_above_five_times_median_and_drops_without_history(run):
    increments = [0, -1, *[20] * 14, 100, 101]
    totals = {
        day_no: sum(increments[: day_no + 1]) for day_no in range(len(increments))
    }
    assert_rows_equal(
        run(cases.case_spikes, series("ncumul_conf", totals)),
        [("A", day(1), -1, _, "drop"), ("A", day(17), 101, 20, "spike")],
    )


def test_case_admission_correlation_peaks_at_true_lag(run):
    reports = [
        make_report(
            day_no, "A", day_no, ncumul_conf=(day_no + 1) // 2, new_hosp=1 - day_no % 2
        )
        for day_no in range(33)
    ]
    assert_rows_equal(
        run(cases.case_admission_lag, reports).drop("region_code"),
        [(0, 32, -1.0), (1, 31, 1.0), (2, 30, -1.0)],
    )


def test_latest_status_tracks_date_per_measure(run):
    reports = [
        make_report(1, "A", 3, ncumul_conf=9),
        make_report(2, "A", 2, ncumul_conf=5, current_hosp=4),
        make_report(3, "elsewhere", 10),
    ]
    assert_rows_equal(
        run(occupancy.latest_region_status, reports),
        [("A", 9, day(3), 4, day(2), _, _, 8.0, 7), ("B", *[_] * 8)],
    )


def test_daily_grid_interpolates_by_calendar_day(run):
    grid_df = run(occupancy.daily_region_grid, series("current_hosp", {1: 0, 11: 10}))
    means = [*[_] * 6, 3.0, 4.0, 5.0, 6.0, 7.0]
    assert_rows_equal(
        grid_df,
        [("A", day(n + 1), n in (0, 10), float(n), means[n]) for n in range(11)],
    )


def test_country_totals_forward_fill_readings_for_two_weeks(run):
    reports = series("current_hosp", {1: 5}) + series("current_hosp", {2: 15}, "B", 5)
    overlap_rows = [
        (day(day_no), 2, int(day_no == 2), 20, 200e3, 10.0) for day_no in range(2, 15)
    ]
    assert_rows_equal(
        run(occupancy.country_hospital_totals, reports).drop("alpha2"),
        [
            (day(1), 1, 1, 5, 50e3, 10.0),
            *overlap_rows,
            (day(15), 1, 0, 15, 150e3, 10.0),
        ],
    )


def test_reporting_gaps_require_at_least_four_days(run):
    reports = series("current_hosp", {1: 1, 5: 1, 7: _, 10: 1}) + [
        make_report(9, "B", 15)
    ]
    assert_rows_equal(
        run(occupancy.reporting_gaps, reports),
        [("A", day(6), day(9), 4, False, 1), ("A", day(11), day(15), 5, True, 0)],
    )


def test_chart_buckets_preserve_min_and_max(run):
    reports = series(
        "current_hosp", [(7, 4), (1, 3), (5, 9), (2, 9), (2, -1), (7, 6), (8, 2)]
    )
    assert_rows_equal(
        run(occupancy.chart_buckets, reports).drop("region_code"),
        [(day(1), 3, 6, -1, 9, day(2), 6), (day(8), 2, 2, 2, 2, day(8), 1)],
    )


def test_reverting_to_earlier_values_creates_new_version(run):
    reports = series("current_hosp", [(1, 5), (1, 5), (1, _), (1, 5)])
    versions_df = run(loading.report_version_history, reports)
    assert_rows_equal(
        versions_df.select(
            "version_no", "current_hosp", "valid_from", "valid_to", "n_reports"
        ),
        [
            (1, 5, hour(0), hour(2), 2),
            (2, _, hour(2), hour(3), 1),
            (3, 5, hour(3), _, 1),
        ],
    )


def test_weekday_only_reporting_shifts_weekend_cases_to_monday(run):
    totals = {
        day_no: 10 * day_no for day_no in range(1, 30) if day(day_no).weekday() < 5
    }
    effects_df = run(
        transmission.weekday_reporting_effects, series("ncumul_conf", totals)
    )
    assert_rows_equal(
        effects_df.select("weekday", "factor"),
        enumerate([3.0, *[1.0] * 4, 0.0, 0.0], 1),
    )
