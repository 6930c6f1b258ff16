"""Tests that the amount of data per task stays bounded as tables grow."""

from __future__ import annotations

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from seriesflow.operators import joins, partitioning
from seriesflow.operators.series import Series
from seriesflow.plans.countries.stages import reported_series
from seriesflow.plans.countries.tracker import province_totals
from seriesflow.plans.mortality.long_run import aggregate_complete_years
from seriesflow.plans.regional.undeclared_dates import load_dated_reports
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import StoredTable
from seriesflow.streaming import arrivals
from seriesflow.streaming.replay import NUM_BATCHES, replay_rows
from seriesflow.streaming.sinks import create_checkpointed_writer
from tests.builders import day, make_dataframe, hour, make_report, make_tracker_body
from tests.comparison import assert_rows_equal, collect_rows
from tests.test_plans import get_final_plan

TASK_ROWS = 200


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "TASK_ROWS", TASK_ROWS)


@pytest.fixture
def small_shares(monkeypatch):
    monkeypatch.setattr(partitioning, "UNFOLDING_BYTES", 400)


def max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_yearly_aggregation_uses_small_partitions_without_exploding_days(
    spark, land, small_tasks
):
    week_ends = [date(2021, 1, 3) + timedelta(weeks=n) for n in range(53)]
    calendars = {f"R{n}": week_ends for n in range(60)}
    calendars["gap"] = week_ends[:20] + week_ends[21:]
    calendars["overlap"] = [*week_ends, date(2021, 6, 1)]
    calendars["gap and overlap"] = [
        *week_ends[:20],
        week_ends[20] + timedelta(days=2),
        *week_ends[21:],
    ]
    calendars["overlap next year"] = [*week_ends, date(2022, 1, 7)]
    rows = [
        (code, date(2022, 3, 1), None, None, week_end, "80+", 14)
        for code, calendar in calendars.items()
        for week_end in calendar
    ]
    yearly_df = aggregate_complete_years(
        Feeds(spark, land(weekly_deaths=rows)).read("weekly_deaths")
    )
    complete_codes = calendars.keys() - {"gap", "overlap", "gap and overlap"}
    assert_rows_equal(
        yearly_df, [(code, date(2021, 1, 1), 730.0) for code in complete_codes]
    )
    assert not re.search(r"explode\(sequence", get_final_plan(yearly_df))
    assert yearly_df.rdd.getNumPartitions() >= len(rows) / TASK_ROWS


def test_missing_days_are_filled_in_small_partitions_after_last_shuffle(
    spark, small_tasks
):
    codes = [None, *(f"R{n}" for n in range(999))]
    arrival_days = [1, 1, 4, 9]
    schema = "region_code string, received_on date, n_reports int, n_late int, latest_day date"
    rows = [(code, day(n), 1, None, day(0)) for code in codes for n in arrival_days]
    daily_df = arrivals._aggregate_daily_totals(
        make_dataframe(spark, schema, rows), F.lit(day(6))
    )
    expected = [
        (code, day(n), arrival_days.count(n), 0, day(0) if n in arrival_days else None)
        for code in codes
        for n in (1, 2, 3, 4, 5, 6, 9)
    ]
    assert_rows_equal(daily_df, expected)
    assert not re.search(
        "Aggregate|Exchange|Sort", get_final_plan(daily_df).partition("Generate")[0]
    )
    assert max_partition_size(daily_df) < len(expected) / 10


def test_backfill_shuffle_partitions_scale_with_batch_size(spark, small_tasks):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")

    def job(stream, warehouse):
        def write_batch(batch_df, batch_id):
            num_partitions = batch_df.sparkSession.conf.get(
                "spark.sql.shuffle.partitions"
            )
            warehouse.table("tasks").append(
                batch_df.select(F.lit(num_partitions).alias("n")), batch_id
            )

        return create_checkpointed_writer(stream, warehouse, "tasks").foreachBatch(
            write_batch
        )

    df = session.range(20 * TASK_ROWS * NUM_BATCHES)
    assert_rows_equal(
        replay_rows(df, F.col("id"), job, "tasks", None).distinct(), [("20",)]
    )


def test_report_dates_across_deliveries_are_parsed_without_sorting(
    spark, warehouse, monkeypatch
):
    original_draft, plans = StoredTable.draft, []

    def draft_spy(table, df):
        assert table.partitioning is None
        plans.append(get_final_plan(df))
        return original_draft(table, df)

    monkeypatch.setattr(StoredTable, "draft", draft_spy)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    raw_reports = [
        ("A", "13/3/2021"),
        ("A", "1/3/2021"),
        ("B", None),
        (None, "soon"),
        (None, None),
    ]
    schema = "report_id bigint, received_at timestamp_ntz, region_code string, date_text string"
    reports_df = make_dataframe(
        spark, schema, [(n, hour(n), *report) for n, report in enumerate(raw_reports)]
    )
    loaded_df = load_dated_reports(warehouse, reports_df)
    assert_rows_equal(
        loaded_df.select("report_id", "date"), [(0, day(13)), (1, day(1)), (2, None)]
    )
    assert_rows_equal(
        warehouse.quarantine("dated_reports").read().select("report_id"), [(3,), (4,)]
    )
    assert len(plans) == 2
    assert not re.search(r"Sort \[|SortMerge|Broadcast", "".join(plans))


@pytest.mark.parametrize("job", [province_totals, reported_series])
def test_exploded_history_partitions_scale_with_file_size(
    spark, land, monkeypatch, job
):
    locations = [
        ("AA", province, {"3/1/21": 1, "3/2/21": 2})
        for province in ("", "North", "South")
    ]
    body = make_tracker_body(confirmed=locations, deaths=locations)
    landing_dir = land(
        tracker_responses=[(n, hour(1), n, 1, "mirror", 200, body) for n in range(400)],
        countries=[("AA", "AAA", "A", None, True)],
    )
    expected = collect_rows(job(spark, landing_dir))
    monkeypatch.setattr(partitioning, "UNFOLDING_BYTES", 400)
    assert_rows_equal(job(spark, landing_dir), expected)
    assert max_partition_size(job(spark, landing_dir)) < len(expected) / 12


def test_correction_overlay_partitions_scale_with_file_size(spark, land, small_shares):
    reports = [make_report(n, f"R{n // 2}", n % 2, ncumul_conf=n) for n in range(600)]
    reports_df = Feeds(spark, land(region_reports=reports)).read("region_reports")
    series = Series(["region_code"], ["report_date"])
    first_day_df = reports_df.filter("report_id % 2 = 0")
    corrected_df = joins.overlay_corrections(
        reports_df.drop("ncumul_conf"), first_day_df, series, "ncumul_conf"
    )
    assert_rows_equal(
        corrected_df.select("report_id", "ncumul_conf"),
        [(n, n - n % 2) for n in range(600)],
    )
    assert max_partition_size(corrected_df) < len(reports) / 10


def make_skewed_reports(n_hot):
    """Build 8,000 reports: `n_hot` for one hot region and ten for each other region."""
    return [
        make_report(
            n,
            "hot" if n < n_hot else f"R{n // 10}",
            n % 50,
            current_icu=n if n % 3 else None,
        )
        for n in range(8_000)
    ]
