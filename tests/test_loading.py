"""Tests for the side outputs of load jobs: quarantined rows, extra columns and progress state."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from seriesflow.plans.countries.codes import UnknownCountryError
from seriesflow.plans.countries.stages import mirror_statuses, stated_populations
from seriesflow.plans.countries.tracker import explode_histories, map_country_codes
from seriesflow.plans.deliveries.report_files import all_received_reports
from seriesflow.plans.regional import loading
from seriesflow.sources.feeds import Feeds
from tests.builders import day, hour, make_report, make_tracker_body
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal

COUNTRIES = [("AA", "AAA", "Aland", None, True), ("BB", "BBB", "Beland", None, False)]


def landed(kind, *files):
    return [
        (n, hour(n), kind, region, "u", payload)
        for n, (region, payload) in enumerate(files)
    ]


def test_non_integer_count_becomes_null_without_affecting_other_entries(spark, land):
    history = {"3/1/21": 5, "3/2/21": "n/a", "note": {"by": "hand"}, "3/3/21": 7}
    body = make_tracker_body(confirmed=[("AA", "", history)])
    entries = explode_histories(
        spark, land(tracker_responses=[(1, hour(1), 1, 1, "m", 200, body)])
    )
    assert_rows_equal(
        entries.select("date", "total"), [(day(1), 5), (day(2), None), (day(3), 7)]
    )


def test_union_of_feed_and_files_keeps_duplicates(spark, land):
    payload = b"date,abbreviation_canton_and_fl\n2021-03-01,A\n2021-03-01,A\nnever,A\n"
    files = landed("regional_reports", ("A", payload))
    data_dir = land(region_reports=[make_report(7, "A", 1)], landed_files=files)
    reports = all_received_reports(spark, data_dir).select(
        "report_date", "report_id", "record_no"
    )
    assert_rows_equal(
        reports, [(day(1), 7, None), (day(1), None, 1), (day(1), None, 2)]
    )


def test_merge_handles_out_of_order_and_replayed_batches(spark, land, warehouse):
    batches = [
        [
            make_report(5, "A", 1, current_hosp=None),
            make_report(6, "A", 40, current_hosp=4),
        ],
        [
            make_report(1, "A", 1, current_hosp=9),
            make_report(2, None, 1),
            make_report(3, "a", 1, current_hosp=1),
        ],
        [make_report(4, "A", None)],
    ]
    for batch in [*batches, *batches[:2]]:
        reports = Feeds(spark, land(region_reports=batch)).read("region_reports")
        table = loading.merge_reports(warehouse, reports)
    assert_rows_equal(
        table.read().select(
            "region_code", "report_id", "first_received_at", "current_hosp"
        ),
        [("A", 5, hour(1), None), ("A", 6, hour(6), 4), ("a", 3, hour(3), 1)],
    )
    assert_rows_equal(
        warehouse.quarantine("daily_reports").read().select("report_id"), [(2,), (4,)]
    )


def test_strict_mode_lists_every_unknown_code(spark, land):
    codes = [f"X{number:03}" for number in range(150)]
    body = make_tracker_body(confirmed=[(code, "", {}) for code in [*codes, "AA"]])
    data_dir = land(
        tracker_responses=[(1, hour(1), 1, 1, "m", 200, body)], countries=COUNTRIES
    )
    with pytest.raises(
        UnknownCountryError, match="and 50 more; all 150 are listed in"
    ) as exc_info:
        map_country_codes(spark, data_dir, strict=True)
    assert_rows_equal(spark.read.parquet(exc_info.value.path), zip(codes))


def test_strict_mode_rejects_non_numeric_population(spark, land):
    valid_row = ("Q1", "P1082", "12")
    invalid_row = ("Q2", "P1082", "about 12")
    assert_rows_equal(
        stated_populations(spark, land(graph_triples=[valid_row]), strict=True),
        [("Q1", "12", 12)],
    )
    assert_rows_equal(
        stated_populations(spark, land(graph_triples=[invalid_row])),
        [("Q2", "about 12", None)],
    )
    with pytest.raises(SPARK_JOB_ERRORS, match="Invalid population: 'about 12'"):
        stated_populations(
            spark, land(graph_triples=[valid_row, invalid_row]), strict=True
        ).collect()
