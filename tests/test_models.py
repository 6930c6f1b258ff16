"""Tests for the modelling jobs, using holdout accuracy and reference calculations."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from seriesflow.operators.kmeans import fit_centres
from seriesflow.plans.models.curves import cluster_region_curves
from seriesflow.plans.models.occupancy import (
    TRAINING_END_DATE,
    hospital_forecast,
    impute_icu_occupancy,
)
from seriesflow.plans.mortality.weekly import mortality_baseline_model
from seriesflow.plans.regional.transmission import (
    reproduction_number,
    serial_interval_weights,
)
from tests.builders import read_feed, make_report
from tests.comparison import assert_rows_equal, collect_rows, query_duckdb


def mean_absolute_error(pairs):
    return np.mean(
        [abs(actual - estimate) for actual, estimate in pairs if actual is not None]
    )


def load_readings(data_dir):
    sql = "SELECT region_code, report_date, current_hosp, current_icu FROM {{hospital_readings}}"
    return query_duckdb(data_dir, sql)


def test_forecast_beats_naive_baseline_without_data_leakage(spark, sample_dir, land):
    forecasts = collect_rows(hospital_forecast(spark, sample_dir))
    baseline_mae = mean_absolute_error(
        (actual, occupancy) for _, _, occupancy, actual, _ in forecasts
    )
    assert mean_absolute_error(row[-2:] for row in forecasts) < 0.75 * baseline_mae

    cutoff = TRAINING_END_DATE + timedelta(days=3)
    reports = read_feed(sample_dir, "region_reports")
    reports_at_cutoff = [
        row for row in reversed(reports) if (row["report_date"] or cutoff) <= cutoff
    ]
    forecasts_at_cutoff = collect_rows(
        hospital_forecast(spark, land(region_reports=reports_at_cutoff))
    )
    assert sorted(row[:2] + row[-1:] for row in forecasts_at_cutoff) == sorted(
        row[:2] + row[-1:] for row in forecasts if row[1] <= cutoff
    )


def test_forecast_is_robust_to_training_outliers(spark, sample_dir, land):
    reports = read_feed(sample_dir, "region_reports")
    for row in reports[::500]:
        if (row["report_date"] or date.max) < TRAINING_END_DATE - timedelta(days=30):
            row["current_hosp"] = 1_000_000
    forecasts = collect_rows(hospital_forecast(spark, land(region_reports=reports)))
    baseline_mae = mean_absolute_error(
        (actual, occupancy) for _, _, occupancy, actual, _ in forecasts
    )
    assert mean_absolute_error(row[-2:] for row in forecasts) < 0.75 * baseline_mae


def test_models_fall_back_without_training_data(spark, land):
    rows = [
        make_report(1, "A", 300, current_hosp=8),
        make_report(2, "B", 300, current_hosp=-1),
    ]
    data_dir = land(region_reports=rows)
    assert_rows_equal(
        hospital_forecast(spark, data_dir).select("predicted"), [(8.0,), (0.0,)]
    )
    assert_rows_equal(
        impute_icu_occupancy(spark, data_dir).select("estimated_icu"), [(0.0,), (0.0,)]
    )


def test_reproduction_number_matches_known_growth_rate(spark, land):
    growth_rates = {"rising": 1.1, "steady": 1.0, "falling": 0.9}
    rows = [
        make_report(
            100 * index + day_no,
            region,
            day_no,
            ncumul_conf=int(sum(1e6 * rate**n for n in range(day_no))),
        )
        for index, (region, rate) in enumerate(growth_rates.items())
        for day_no in range(22)
    ]
    result = reproduction_number(spark, land(region_reports=rows))
    estimates = result.select("region_code", "r_mean")
    expected = {
        region: 1
        / sum(weight / rate**days for days, weight in serial_interval_weights().items())
        for region, rate in growth_rates.items()
    }
    assert dict(collect_rows(estimates)) == pytest.approx(expected, rel=1e-4)


def test_clusters_are_a_deterministic_kmeans_solution(
    spark, sample_dir, land, warehouse
):
    new_cases = query_duckdb(
        sample_dir,
        """
        SELECT region_code, strftime(report_date, '%Y-%m'),
            greatest(ncumul_conf - lag(ncumul_conf) OVER (w ORDER BY report_date), 0)
        FROM {{case_readings}}
        WINDOW w AS (PARTITION BY region_code)
        QUALIFY count(*) OVER w >= 100
        """,
    )
    monthly_cases = pd.DataFrame(new_cases).pivot_table(
        2, 0, 1, aggfunc="sum", fill_value=0
    )
    totals = monthly_cases.sum(axis=1).loc[lambda total: total > 0]
    profiles = monthly_cases.loc[totals.index].div(totals, axis=0).to_numpy()

    result = sorted(collect_rows(cluster_region_curves(spark, sample_dir, warehouse)))
    assert [row[:2] for row in result] == list(totals.items())
    labels = np.array([row[2] for row in result])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[3] for row in result] == pytest.approx(distances.min(axis=1))
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert (distances.min(axis=1) ** 2).sum() < 0.7 * total_sum_of_squares

    stored_clusters = (
        warehouse.table("models/curve_clusters").read().orderBy("cluster_id").collect()
    )
    assert np.array([row.mean_profile for row in stored_clusters]) == pytest.approx(
        centroids
    )
    reversed_dir = land(
        region_reports=reversed(read_feed(sample_dir, "region_reports"))
    )
    assert_rows_equal(cluster_region_curves(spark, reversed_dir), result)


@pytest.mark.parametrize("outbreak_days", [[5], [5, 5, 40], [5] * 30 + [40, 70, 99]])
def test_cluster_count_matches_number_of_distinct_curves(spark, land, outbreak_days):
    rows = [
        make_report(
            100 * region + day_no,
            f"R{region}",
            day_no,
            ncumul_conf=(region + 1) * (day_no >= start),
        )
        for region, start in enumerate(outbreak_days)
        for day_no in range(100)
    ]
    result = cluster_region_curves(spark, land(region_reports=rows)).collect()
    assert len({row.cluster_id for row in result}) == len(set(outbreak_days))
    assert [row.distance for row in result] == [0] * len(outbreak_days)


def test_centroids_are_independent_of_partitioning(spark):
    rows = list(enumerate(np.random.default_rng(0).random((60, 3)).tolist()))
    points = spark.createDataFrame(
        pd.DataFrame(rows), "id bigint, point array<double>"
    ).cache()
    single_partition_fit, multi_partition_fit = (
        fit_centres(points.coalesce(n), "id", "point", 4) for n in (1, 7)
    )
    assert (
        single_partition_fit == multi_partition_fit and len(single_partition_fit) == 4
    )


def test_forecast_trains_on_all_examples(spark, land, warehouse):
    rows = [
        make_report(n, "A", n, current_hosp=1_000_000 if n == 20 else n)
        for n in range(40)
    ]
    hospital_forecast(spark, land(region_reports=rows), warehouse)
    assert warehouse.table("models/hospital_forecast").read().first().n_rows == 40 - 7
