"""Tests for individual job stages, using small inputs with hand-computed results."""

from __future__ import annotations

from seriesflow.plans.countries import stages as countries
from seriesflow.plans.laboratory.stages import delivered_tests
from seriesflow.plans.regional import stages as regional
from tests.builders import day, hour, make_report, make_tracker_body
from tests.comparison import assert_rows_equal

TRIPLES = [
    *((city, "P31", "Q515") for city in ("town", "town", "port", "camp")),
    *(("town", "P17", "land"), ("port", "P17", "land"), ("camp", "P17", "ice")),
    *(("hamlet", "P17", "moor"), ("port", "P17", None)),
    *(("land", "P298", "LAN"), ("moor", "P298", "MOO")),
    *(("town", "label", "Town", "en"), ("port", "label", "Hafen", "de")),
]


def test_rows_differing_only_in_export_time_are_not_deduplicated(spark, land):
    data_dir = land(lab_tests=[("A", hour(n), day(1), "Positive", 4) for n in (1, 2)])
    assert_rows_equal(
        delivered_tests(spark, data_dir), [("A", day(1), "Positive", 4)] * 2
    )


def test_care_levels_are_disjoint_and_preserve_nulls(spark, land):
    reports = [
        make_report(1, "A", 1, current_hosp=10, current_icu=4, current_vent=1),
        make_report(2, "A", 2, current_hosp=3, current_icu=4),
    ]
    levels_df = regional.care_levels(spark, land(region_reports=reports))
    assert_rows_equal(levels_df, [(1, 6, 3, 1), (2, -1, None, None)])


def test_daily_admissions_fill_nulls_with_zero(spark, land):
    reports = [
        make_report(1, "A", 1, new_hosp=5),
        make_report(2, "A", 1),
        make_report(3, "A", 2, new_hosp=0),
    ]
    admissions_df = regional.daily_admissions(spark, land(region_reports=reports))
    assert_rows_equal(admissions_df, [("A", day(1), 0, False), ("A", day(2), 0, True)])


def test_overall_mean_uses_seven_row_window_across_regions(spark, land):
    days = [1, 2, 3, 4, 5, 6, 20, 21]
    reports = [
        *(make_report(n, "A", n, new_hosp=1) for n in days),
        make_report(30, "B", 1, new_hosp=7),
    ]
    assert_rows_equal(
        regional.overall_admission_trend(spark, land(region_reports=reports)),
        zip(map(day, days), [8, *[1] * 7], [*[None] * 6, 2.0, 1.0]),
    )


def test_labelled_cities_require_country_code_and_use_only_english_labels(spark, land):
    cities_df = countries.labelled_cities(spark, land(graph_triples=TRIPLES))
    assert_rows_equal(
        cities_df, [("town", "Town", "land", "LAN"), ("port", None, "land", "LAN")]
    )


def test_countries_with_cities_are_deduplicated(spark, land):
    countries_df = countries.countries_with_cities(spark, land(graph_triples=TRIPLES))
    assert_rows_equal(countries_df, [("land",), ("ice",)])


def test_series_is_copied_once_only_for_countries_with_workbook(spark, land):
    locations = [("AA", "", {"3/1/21": 5}), ("BB", "", {"3/1/21": 6})]
    body = make_tracker_body(confirmed=locations, deaths=locations)
    data_dir = land(
        countries=[(code * 2, code * 3, code, None, True) for code in "AB"],
        tracker_responses=[(1, hour(1), 1, 1, "mirror", 200, body)],
        workbooks=[
            (n, hour(n), "corrected_deaths", None, feed_id, code)
            for n, (feed_id, code) in enumerate([(1, "AA"), (1, "AA"), (2, "BB")])
        ],
    )
    series_df = countries.series_before_correction(spark, data_dir)
    assert_rows_equal(
        series_df.select("alpha2", "countrycode", "deaths", "is_copy"),
        [("AA", "AAA", 5, False), ("AA", "AA2", 5, True), ("BB", "BBB", 6, False)],
    )
