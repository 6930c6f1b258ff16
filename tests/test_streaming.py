"""Tests that streaming output is unaffected by micro-batch boundaries or a crash at any write."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from seriesflow import plain_sql
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.sources.feeds import SCHEMAS, Feeds
from seriesflow.sources.warehouse import Draft, StoredTable
from seriesflow.streaming import (
    aggregates,
    arrivals,
    overdue_runs,
    region_series,
    resends,
)
from seriesflow.streaming.replay import watch_files
from seriesflow.streaming.report_files import delivered_days_writer
from seriesflow.streaming.tracker_reload import (
    country_histories_writer,
    read_current_histories,
)
from tests.builders import make_arrow_table, day, hour, make_report, make_tracker_body
from tests.comparison import assert_matches_sql, assert_rows_equal

_ = None
REGIONS = [("A", None, "AA", 50.0)]


@pytest.fixture
def crash_after_each_commit(monkeypatch):
    """Return a callable that injects a simulated crash right after each table's next commit."""
    original_publish = Draft.publish
    crashed_uris = set()

    def publish_then_crash(draft):
        table = original_publish(draft)
        if table.path.uri not in crashed_uris:
            crashed_uris.add(table.path.uri)
            raise OSError("made-up crash")
        return table

    return lambda: monkeypatch.setattr(Draft, "publish", publish_then_crash)


def run_until_success(writer):
    """Retry the streaming query until it succeeds, and return the number of crashes."""
    for n_crashes in range(6):
        try:
            writer.trigger(availableNow=True).start().awaitTermination()
        except StreamingQueryException as error:
            assert "made-up crash" in str(error)
        else:
            return n_crashes
    raise AssertionError("The stream does not recover.")


@pytest.fixture
def deliver(spark, tmp_path, crash_after_each_commit):
    """Stream batches of feed rows to a job, crashing after each table's commit in the second batch."""

    def run_batches(feed, job, *batches):
        (input_dir := tmp_path / "inbox").mkdir()
        writer = job(spark.readStream.schema(SCHEMAS[feed]).parquet(str(input_dir)))
        for batch_index, rows in enumerate(batches):
            pq.write_table(
                make_arrow_table(SCHEMAS[feed], rows),
                input_dir / f"{batch_index}.parquet",
            )
            if batch_index == 1:
                crash_after_each_commit()
            assert bool(run_until_success(writer)) == (batch_index == 1)

    return run_batches


def test_late_reports_do_not_overwrite_latest_occupancy(
    spark, land, warehouse, deliver
):
    regions_df = Feeds(spark, land(regions=REGIONS)).read("regions")
    deliver(
        "region_reports",
        partial(
            aggregates.latest_occupancy_writer, regions=regions_df, warehouse=warehouse
        ),
        [
            make_report(5, "A", 2, current_hosp=10),
            make_report(1, "B", 1, current_hosp=1),
        ],
        [
            make_report(9, "A", 1, current_hosp=99),
            make_report(4, "A", 2, current_hosp=7),
            make_report(8, "A", 3),
        ],
    )
    expected = [("A", day(2), 5, 10, 3, 20.0), ("B", day(1), 1, 1, 1, None)]
    assert_rows_equal(warehouse.table("latest_occupancy").read(), expected)


def test_lab_rows_with_same_key_are_averaged_across_batches(warehouse, deliver):
    deliver(
        "lab_tests",
        partial(aggregates.outcome_counts_writer, warehouse=warehouse),
        [("A", _, day(1), "Negative", 10), ("A", _, day(400), "Positive", 1)],
        [("A", _, day(1), "Negative", 20), ("A", _, day(1), "Positive", 3)],
    )
    expected = [("A", day(1), 15.0, 3.0, 18.0, 3), ("A", day(400), None, 1.0, None, 1)]
    assert_rows_equal(warehouse.table("outcome_counts").read(), expected)


def test_daily_arrivals_are_emitted_once_after_window_closes(warehouse, deliver):
    deliver(
        "region_reports",
        partial(arrivals.daily_arrivals_writer, warehouse=warehouse),
        [make_report(1, "A", 1), make_report(24, "A", 2)],
        [make_report(23, "A", -5), make_report(25, "A", 2)],
        [make_report(49, "B", 3), make_report(22, "A", 1)],
        [make_report(97, "B", 5)],
    )
    active_days = [
        ("A", day(1), 2, 1, day(1)),
        ("A", day(2), 2, 0, day(2)),
        ("B", day(3), 1, 0, day(3)),
    ]
    empty_days = [
        (region, day(day_no), 0, 0, _)
        for region, day_no in [("A", 3), ("A", 4), ("B", 4)]
    ]
    assert_rows_equal(
        warehouse.table("daily_arrivals").read(), active_days + empty_days
    )
    assert_rows_equal(
        warehouse.quarantine("daily_arrivals").read().select("report_id"), [(22,)]
    )


def test_rolling_case_means_span_batches(spark, land, warehouse, deliver):
    days = [1, 2, 2, 3, 4, 6, 5, 7, 8, 9, 10, 10, 11, None, 12]
    rows = [
        make_report(n, "A", day_no, ncumul_conf=None if n == 8 else n * n)
        for n, day_no in enumerate(days)
    ]
    data_dir = land(region_reports=rows, regions=REGIONS)
    regions_df = Feeds(spark, data_dir).read("regions")
    job = partial(
        region_series.case_trend_writer, regions=regions_df, warehouse=warehouse
    )
    deliver("region_reports", job, rows[:2], rows[2:11], rows[11:12], rows[12:])
    sql = plain_sql.load("stream_case_metrics")
    assert_matches_sql(warehouse.table("case_trend").read(), sql, data_dir)
    quarantine_df = (
        warehouse.quarantine("case_trend").read().select("report_id", "reason")
    )
    assert_rows_equal(
        quarantine_df, [*((n, "late or repeated") for n in (2, 6, 11)), (13, "no key")]
    )


def test_null_occupancy_reports_are_buffered_across_restarts(warehouse, deliver):
    occupancies = [_, _, 10, _, _, _, 18, _]
    rows = [
        make_report(n, "A", n * n, current_hosp=occupancy)
        for n, occupancy in enumerate(occupancies)
    ]
    job = partial(region_series.filled_occupancy_writer, warehouse=warehouse)
    deliver("region_reports", job, rows[:1], rows[1:4], rows[4:5], rows[5:])
    interpolated_df = (
        warehouse.table("filled_occupancy")
        .read()
        .select("report_id", "current_hospinterp")
    )
    assert_rows_equal(interpolated_df, enumerate([_, _, 10.0, 12.0, 14.0, 16.0, 18.0]))


def test_each_resend_extends_deduplication_window(warehouse, deliver):
    hours = [0, 24, 48, 73, 10, 60]
    rows = [
        make_report(n, "A", 1, received_at=hour(hour_no), remark=str(n))
        for n, hour_no in enumerate(hours)
    ]
    correction = make_report(9, "A", 1, received_at=hour(60), current_hosp=1)
    job = partial(resends.report_journal_writer, warehouse=warehouse)
    deliver(
        "region_reports", job, rows[:1], rows[1:2], rows[2:5], [rows[5], correction]
    )
    deduplicated_df = resends.drop_resends(
        warehouse.table("report_journal").read()
    ).select("report_id")
    assert_rows_equal(deduplicated_df, [(0,), (3,), (5,), (9,)])


def test_alerts_fire_only_after_deadline_and_grace_period(warehouse, deliver):
    deliver(
        "run_events",
        partial(overdue_runs.overdue_runs_writer, warehouse=warehouse),
        [(n, site, hour(0), "started") for n, site in enumerate([1, 2, 3, 3, 4])],
        [
            (5, 1, hour(0), "finished"),
            (6, 2, hour(1), "finished"),
            (7, 3, hour(2), "finished"),
        ],
        [
            (8, 4, hour(1), "finished"),
            (9, 5, hour(2), "started"),
            (10, 6, hour(4), "failed"),
        ],
    )
    expected = [(entry_id, 3, hour(0), hour(1)) for entry_id in (2, 3)]
    assert_rows_equal(warehouse.table("overdue_runs").read(), expected)


def test_only_newer_valid_response_replaces_feed_history(
    spark, land, warehouse, deliver
):
    def make_response(response_id, feed_id, poll_hour, history):
        locations = [("AA", "", history)]
        body = (
            "{}"
            if history is None
            else make_tracker_body(confirmed=locations, deaths=locations)
        )
        return response_id, hour(poll_hour), feed_id, 1, "mirror", 200, body

    country_codes_df = Feeds(
        spark, land(countries=[("AA", "AAA", "Aland", None, True)])
    ).read("countries")
    countries_df = get_configured_countries(country_codes_df)
    old = {"3/1/21": 1, "3/2/21": 2}
    new = {"3/3/21": 3}
    deliver(
        "tracker_responses",
        partial(country_histories_writer, countries=countries_df, warehouse=warehouse),
        [
            make_response(1, 1, 5, old),
            make_response(2, 2, 5, new),
            make_response(3, 3, 5, new),
            make_response(4, 4, 5, old),
        ],
        [
            make_response(5, 1, 6, new),
            make_response(6, 2, 4, old),
            make_response(7, 3, 6, None),
            make_response(8, 4, 6, {}),
        ],
    )
    histories_df = read_current_histories(warehouse).select(
        "feed_id", "date", "response_id"
    )
    assert_rows_equal(histories_df, [(1, day(3), 5), (2, day(3), 2), (3, day(3), 3)])
    quarantine_df = warehouse.quarantine("country_histories").read()
    assert_rows_equal(
        quarantine_df.select("response_id", "reason"), [(7, "missing metric")]
    )


def test_reload_writes_only_rows_from_current_batch(spark, land, warehouse, deliver):
    locations = [("AA", "", {"3/1/21": 1})]
    body = make_tracker_body(confirmed=locations, deaths=locations)
    responses = [(n, hour(n), n % 30, 1, "mirror", 200, body) for n in range(90)]
    country_codes_df = Feeds(
        spark, land(countries=[("AA", "AAA", "Aland", None, True)])
    ).read("countries")
    job = partial(
        country_histories_writer,
        countries=get_configured_countries(country_codes_df),
        warehouse=warehouse,
    )
    deliver("tracker_responses", job, responses[:30], responses[30:50], responses[50:])

    write_dirs = sorted(Path(warehouse.root, "country_histories").glob("write-*"))
    # The last write is a compaction that drops the rows superseded by the three batches.
    assert [spark.read.parquet(str(write_dir)).count() for write_dir in write_dirs] == [
        30,
        20,
        30,
        30,
    ]
    assert_rows_equal(
        warehouse.table("country_histories").read().select("response_id"),
        zip(range(60, 90)),
    )


def test_resends_are_detected_without_reading_journal(warehouse, deliver, monkeypatch):
    original_read = StoredTable.read
    tables_read = set()

    def track_read(table, *args):
        tables_read.add(table.path.uri.removeprefix(warehouse.root))
        return original_read(table, *args)

    monkeypatch.setattr(StoredTable, "read", track_read)
    rows = [make_report(n, "A", 1) for n in range(0, 720, 12)]
    job = partial(resends.report_journal_writer, warehouse=warehouse)
    deliver("region_reports", job, rows[:20], rows[20:41], rows[41:])
    assert tables_read == {"/state/report_journal"}
    assert warehouse.table("state/report_journal").read().count() == 4
    assert resends.drop_resends(warehouse.table("report_journal").read()).count() == 1


def test_backfill_raises_on_second_run(spark, land, warehouse):
    data_dir = land(lab_tests=[("A", _, day(1), "Negative", 10)])
    counts_df = aggregates.stream_test_outcomes(spark, data_dir, warehouse)
    with pytest.raises(FileExistsError, match="outcome_counts"):
        aggregates.stream_test_outcomes(spark, data_dir, warehouse)
    assert counts_df.first().n_rows == 1


def test_files_are_counted_exactly_once(
    spark, tmp_path, warehouse, crash_after_each_commit
):
    (input_dir := tmp_path / "inbox").mkdir()
    writer = delivered_days_writer(watch_files(spark, str(input_dir)), warehouse)
    header = "date,abbreviation_canton_and_fl,ncumul_conf\n"
    (input_dir / "20.csv").write_text(f"{header}2021-03-01,A,5\n2021-03-01,A,\n")
    run_until_success(writer)
    (input_dir / "3.csv").write_text(f"{header}2021-03-01,A,4\n,A,1\n")
    crash_after_each_commit()
    assert run_until_success(writer)
    days_df = (
        warehouse.table("delivered_days")
        .read()
        .select("file_id", "ncumul_conf", "n_records")
    )
    assert_rows_equal(days_df, [(20, None, 3)])
    assert_rows_equal(
        warehouse.quarantine("delivered_days").read(), [(3, 2, ",A,1", "no key")]
    )
