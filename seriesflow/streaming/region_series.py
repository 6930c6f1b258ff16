"""Append-only metrics, emitted as each region's next daily report arrives.

A report is accepted if its date is later than that of every earlier report for its region. Late
and duplicate reports go to a side output, since emitted rows are never updated. Batches must arrive
in `report_id` order; the order within a batch does not matter.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from seriesflow.functions.expressions import first_matching_label, all_not_null
from seriesflow.functions.numbers import per_100k
from seriesflow.operators.joins import lookup
from seriesflow.operators.selection import keep_first
from seriesflow.operators.series import Series
from seriesflow.plans.regional.hospital_metrics import SMOOTHING_ROWS
from seriesflow.plans.regional.readings import REGION_DAY_KEYS, get_region_populations
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.streaming.replay import replay_rows
from seriesflow.streaming.sinks import append_with_state

REPORT_KEYS = ["report_id", *REGION_DAY_KEYS]
ARRIVAL_SERIES = Series(["region_code"], ["report_id"])


def _filter_in_order_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that advance their region's latest date, and add their `position` in the series.

    Only the first report of a day can qualify. Duplicates are dropped before the shuffle, which
    reduces even a high-volume region to one row per day.
    """
    first_of_day = keep_first(
        reports.filter(all_not_null(*REGION_DAY_KEYS)), REGION_DAY_KEYS, ["report_id"]
    )
    return (
        first_of_day.withColumn(
            "latest", F.max("report_date").over(ARRIVAL_SERIES.so_far)
        )
        .filter(F.col("report_date") == F.col("latest"))
        .withColumn("position", ARRIVAL_SERIES.position())
    )


def _get_rejected_reports(batch: DataFrame, accepted: DataFrame) -> DataFrame:
    reason = first_matching_label(
        {"no key": ~all_not_null(*REGION_DAY_KEYS)}, otherwise="late or repeated"
    )
    return batch.join(accepted, "report_id", "anti").withColumn("reason", reason)


def case_trend_writer(
    reports: DataFrame, warehouse: Warehouse, regions: DataFrame
) -> DataStreamWriter:
    """Append each accepted report's new cases and their 7-row rolling mean to `case_trend`."""

    def compute_case_trend(rows: DataFrame) -> DataFrame:
        rows_to_end = F.count("*").over(ARRIVAL_SERIES.whole) - F.col("position")
        return (
            _filter_in_order_reports(rows)
            .withColumn(
                "new_conf", ARRIVAL_SERIES.change(F.col("ncumul_conf")).cast("double")
            )
            .withColumns(
                {
                    "new_conffilt7d": ARRIVAL_SERIES.rolling_mean(
                        "new_conf", SMOOTHING_ROWS
                    ),
                    "is_due": F.col("is_new"),
                    "is_remembered": rows_to_end <= SMOOTHING_ROWS,
                }
            )
            .transform(lookup, get_region_populations(regions), "region_code")
            .withColumn("new_confper100kfilt7d", per_100k(F.col("new_conffilt7d")))
        )

    output_columns = [
        *REPORT_KEYS,
        "new_conf",
        "new_conffilt7d",
        "new_confper100kfilt7d",
    ]
    totals = reports.select(*REPORT_KEYS, "ncumul_conf")
    return append_with_state(
        totals,
        warehouse,
        "case_trend",
        compute_case_trend,
        output_columns,
        _get_rejected_reports,
    )


def stream_case_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Emit new cases and their 7-row rolling mean per 100,000 for each new regional report date."""
    feeds = Feeds(spark, data_dir)
    reports = feeds.read("region_reports").select(*REPORT_KEYS, "ncumul_conf")
    job = partial(case_trend_writer, regions=feeds.read("regions"))
    return replay_rows(reports, F.col("report_id"), job, "case_trend", warehouse)


def _fill_closed_gaps(rows: DataFrame) -> DataFrame:
    """Interpolate occupancy gaps that have a known value on both sides.

    The state for a region is its last emitted report, followed by any buffered null reports.
    """
    has_value_before = F.isnotnull(ARRIVAL_SERIES.last_known("current_hosp"))
    has_value_after = F.isnotnull(ARRIVAL_SERIES.next_known("current_hosp"))
    is_buffered = F.isnull("current_hosp") & has_value_before & ~has_value_after
    was_emitted = ~F.col("is_new") & (F.col("position") == 0)
    return (
        _filter_in_order_reports(rows)
        .withColumn(
            "current_hospinterp", ARRIVAL_SERIES.interpolate("current_hosp", "position")
        )
        .withColumn("is_held", is_buffered)
        .withColumn("is_due", ~F.col("is_held") & ~was_emitted)
        .withColumn(
            "is_remembered",
            F.coalesce(ARRIVAL_SERIES.following("is_held"), F.lit(True)),
        )
    )


def filled_occupancy_writer(
    reports: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append accepted reports to the `filled_occupancy` table once their value is final."""
    occupancy = reports.select(*REPORT_KEYS, "current_hosp")
    output_columns = [*occupancy.columns, "current_hospinterp"]
    return append_with_state(
        occupancy,
        warehouse,
        "filled_occupancy",
        _fill_closed_gaps,
        output_columns,
        _get_rejected_reports,
    )


def stream_gap_filling(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Interpolate occupancy on a stream, buffering null reports until the next value arrives."""
    reports = (
        Feeds(spark, data_dir)
        .read("region_reports")
        .select(*REPORT_KEYS, "current_hosp")
    )
    arrival_order = F.col("report_id")
    return replay_rows(
        reports, arrival_order, filled_occupancy_writer, "filled_occupancy", warehouse
    )
