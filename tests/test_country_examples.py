"""Tests for the country analyses, using small examples with hand-calculated results."""

from __future__ import annotations

import pytest

from seriesflow.plans.countries import graph, overview, polls, tracker, wide_feed
from seriesflow.streaming.aggregates import stream_mirror_health
from tests.builders import make_bindings_file, day, hour, make_tracker_body
from tests.comparison import assert_rows_equal

_ = None


def lines(*days, code="AAA", first_id=0):
    """Build wide feed rows from (day number, *counts) tuples, with counts in column order."""
    numbered = enumerate(days, first_id)
    return [
        (n, 1, code, _, _, day(day_no).isoformat(), *counts)
        for n, (day_no, *counts) in numbered
    ]


def make_tracker_response(response_id, *provinces, polled=0, priority=1, status=200):
    """Build a tracker response row for country AA from (province, counts by day) pairs."""
    locations = [
        ("AA", name, {f"3/{day_no}/21": n for day_no, n in counts.items()})
        for name, counts in provinces
    ]
    body = make_tracker_body(confirmed=locations, deaths=locations)
    return response_id, hour(polled), 1, priority, "mirror", status, body


@pytest.fixture
def run(spark, land):
    countries = [("AA", "AAA", "Aland", _, True), ("BB", "BBB", "Beland", _, True)]
    files = [
        (
            1,
            hour(0),
            "population_bindings",
            _,
            "u",
            make_bindings_file(("AAA", "A", "2000000")),
        )
    ]
    return lambda job, **feeds: job(
        spark, land(countries=countries, landed_files=files, **feeds)
    )


def test_population_from_graph_excludes_countries_without_cities(run):
    triples = [
        *[("town", "P31", "Q515"), ("town", "P17", "land"), ("hamlet", "P17", "moor")]
        * 2,
        *((entity, "P298", entity[:3]) for entity in ("land", "moor")),
        *(
            (entity, "P1082", text)
            for entity in ("land", "moor")
            for text in ("7", "07", "8", "?")
        ),
        ("land", "label", "Land", "de"),
    ]
    populations = run(graph.population_from_graph, graph_triples=triples)
    assert_rows_equal(populations, [("land", "lan", _, 7), ("land", "lan", _, 8)])


def test_revisions_skip_failed_polls(run):
    responses = [
        make_tracker_response(1, ("", {1: 5, 2: 6, 3: 7})),
        make_tracker_response(2, polled=1, status=503),
        make_tracker_response(3, ("", {1: 5, 2: 9, 3: _, 4: 10}), polled=2),
    ]
    changes = run(polls.tracker_revisions, tracker_responses=responses).filter(
        "metric = 'deaths'"
    )
    assert_rows_equal(
        changes.select("date", "change", "old_total", "new_total"),
        [
            (day(2), "revised", 6, 9),
            (day(3), "removed", 7, _),
            (day(4), "added", _, 10),
        ],
    )


def test_failed_poll_falls_back_to_last_successful_response(run):
    responses = [
        make_tracker_response(1, status=_),
        make_tracker_response(2, polled=1, priority=3),
        make_tracker_response(3, polled=1, priority=2),
        make_tracker_response(4, polled=1, status=500),
        make_tracker_response(5, polled=3, status=404),
    ]
    assert_rows_equal(
        run(polls.mirror_failover, tracker_responses=responses).drop(
            "feed_id", "mirror_host"
        ),
        [(hour(0), _, 1, _, _), (hour(1), 3, 1, 3, 0), (hour(3), _, 1, 3, 7200)],
    )


def test_mirror_health_counts_each_response_in_seven_sliding_windows(run):
    health = run(
        stream_mirror_health,
        tracker_responses=[
            make_tracker_response(1),
            make_tracker_response(2, polled=24, status=_),
        ],
    )
    shared_windows = [(day(start), 2, 1, 1, 0.5) for start in range(-4, 2)]
    assert_rows_equal(
        health.drop("mirror_host"),
        [(day(-5), 1, 1, 0, 1.0), *shared_windows, (day(2), 1, 0, 1, 0.0)],
    )


def test_province_sum_is_used_only_when_country_total_is_missing(run):
    response = make_tracker_response(
        1, ("", {1: 10}), ("N", {1: 99}), ("N", {1: 3, 2: 4}), ("S", {1: 5, 2: _})
    )
    totals = run(tracker.province_totals, tracker_responses=[response]).filter(
        "metric = 'deaths'"
    )
    assert_rows_equal(
        totals.select(totals.columns[3:]),
        [(day(1), 10, 8, 2, 10), (day(2), _, 4, 1, 4)],
    )


def test_curves_start_at_the_hundredth_case(run):
    curves = run(
        wide_feed.aligned_outbreak_curves,
        country_days=lines((1, 99), (2, 100), (5, 90)),
    )
    assert_rows_equal(
        curves.drop("feed_id", "iso_code"),
        [(day(2), 0, 100, 50.0), (day(5), 3, 90, 45.0)],
    )


def test_case_fatality_lags_cases_by_two_weeks(run):
    rows = lines((1, 10, _), (15, 80, 20), (16, 0, 20))
    assert_rows_equal(
        run(wide_feed.lagged_case_fatality, country_days=rows).drop(
            "feed_id", "iso_code"
        ),
        [(day(15), 20, 10, 0.25, 2.0), (day(16), 20, _, _, _)],
    )


def test_reconciliation_reports_earliest_date_of_max_difference(run):
    reconciliation = run(
        wide_feed.source_reconciliation,
        tracker_responses=[make_tracker_response(1, ("", {1: 5, 2: 10, 3: 20, 4: 30}))],
        country_days=lines((1, 5), (2, 13), (3, 17), (4, _), (5, 1), (6, 1)),
    )
    assert_rows_equal(reconciliation, [(1, "AAA", 1, 2, 1, 2, 3, day(2))])


def test_coverage_counts_zero_as_a_value(run):
    coverage = run(
        wide_feed.wide_feed_coverage, country_days=lines((1, 4), (2, 0), (3, 9), (3, _))
    )
    unreported = [(measure, 3, 0, _, _, _) for measure in wide_feed.MEASURES[1:]]
    assert_rows_equal(
        coverage.drop("feed_id", "iso_code"),
        [("total_cases", 3, 2, day(1), day(2), 0), *unreported],
    )


def test_back_projection_of_two_days(run):
    # Day 2 alone accounts for all 10 reported deaths and day 1 for only half, so each iteration
    # doubles their ratio. After nine it is 512, and the tenth scales them by 50/513 and 100/513.
    projected = run(
        wide_feed.back_project_deaths, country_days=lines((1, _, 5), (2, _, 15))
    )
    assert_rows_equal(
        projected.select("reported", "estimated"), [(0, 50 / 513), (10, 51_200 / 513)]
    )


def test_overview_does_not_mix_sources_and_requires_complete_weeks(run):
    wide_counts = [(day_no, 1000 + day_no, 1, 4, _, 10) for day_no in range(2, 10)]
    result = run(
        overview.country_daily_overview,
        tracker_responses=[make_tracker_response(1, ("", {1: 5, 8: 40}))],
        country_days=lines(*wide_counts)
        + lines(wide_counts[0], wide_counts[7], code="BBB", first_id=20),
    )
    assert_rows_equal(
        result.drop("feed_id"),
        [
            ("AAA", day(1), "tracker", 5, 5, _, _, _, _, _),
            *(
                ("AAA", day(day_no), "tracker", _, _, _, _, _, _, 2.0)
                for day_no in range(2, 8)
            ),
            ("AAA", day(8), "tracker", 40, 40, 35, 70, 0.5, 35.0, 2.0),
            ("AAA", day(9), "tracker", _, _, _, 70, _, 35.0, 2.0),
            ("BBB", day(2), "wide", 1002, 1, _, _, _, _, _),
            ("BBB", day(9), "wide", 1009, 1, 7, _, _, _, _),
        ],
    )
