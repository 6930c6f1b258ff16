"""Tests that the approximate jobs match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from seriesflow.plans.regional import sketches
from tests.builders import make_report
from tests.comparison import collect_rows, query_duckdb


def assert_quantiles(result_df, groups, probabilities, relative_error):
    groups = dict(groups)
    rows = collect_rows(result_df)
    assert {key: count for key, count, *_ in rows} == {
        key: len(v) for key, v in groups.items()
    }
    for key, count, *estimates in rows:
        values = sorted(groups[key])
        assert estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates):
            min_rank = bisect_left(values, estimate - 1e-9) + 1
            max_rank = bisect_right(values, estimate + 1e-9)
            rank_tolerance = relative_error * count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= probability * count
                <= max_rank + rank_tolerance
            )


def assert_coverage(spark, data_dir):
    daily_regions = query_duckdb(
        data_dir,
        """
        SELECT report_date, list(region_code) FROM region_reports
        WHERE report_date IS NOT NULL AND region_code IS NOT NULL
        GROUP BY ALL ORDER BY report_date
        """,
    )
    estimates = sorted(
        collect_rows(sketches.approx_reporting_coverage(spark, data_dir))
    )
    assert [row[:2] for row in estimates] == [
        (report_date, len(codes)) for report_date, codes in daily_regions
    ]
    regions_by_date = dict(daily_regions)
    seen_regions = set()
    for report_date, _, *approx_counts in estimates:
        seen_regions.update(regions_by_date[report_date])
        weekly_regions = {
            code
            for lag in range(7)
            for code in regions_by_date.get(report_date - timedelta(days=lag), [])
        }
        exact_counts = [
            len(set(regions_by_date[report_date])),
            len(weekly_regions),
            len(seen_regions),
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_approx_coverage_is_within_tolerance_at_high_cardinality(spark, land):
    rows = [make_report(n, f"R{n % 30_000}", n // 5_000 * 2) for n in range(45_000)]
    assert_coverage(spark, land(region_reports=rows))
