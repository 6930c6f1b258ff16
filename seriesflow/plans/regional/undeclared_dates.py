"""Load regional reports whose date format varies by sender."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.dates import month_label
from seriesflow.sources.date_layouts import LAYOUTS, DateLayouts
from seriesflow.sources.inference import column_names
from seriesflow.sources.warehouse import Warehouse

PARSED_DATE_COLUMNS = ["layout", "date", "is_ambiguous"]


def delivery_keys() -> list[Column]:
    """Return the keys that identify a delivery: the region and the month received."""
    return [F.col("region_code"), month_label(F.col("received_at")).alias("month")]


def load_dated_reports(
    warehouse: Warehouse,
    reports: DataFrame,
    strict: bool = False,
    formats: Sequence[str] = LAYOUTS,
) -> DataFrame:
    """Parse each report's `date_text` into `date` and overwrite the `dated_reports` table.

    Each delivery uses the first of `formats` that parses all its dates, recorded in `layout`. If
    another format also matches but yields different dates, the delivery is flagged `is_ambiguous`;
    with `strict`, this fails the job before any write. If no format matches, the entire delivery
    is quarantined.

    The table and its quarantine are written separately, as a combined write would sort all reports.
    """
    date_text = F.col("date_text")
    inferred = DateLayouts.infer(
        reports, date_text, delivery_keys(), formats, dates_repeat=False
    )
    if strict:
        inferred.require_unambiguous()
    parse_result = F.col("_reading")
    parsed_df = inferred.read(reports, "_reading").withColumns(
        {name: parse_result[name] for name in PARSED_DATE_COLUMNS}
    )
    (reason_col,) = column_names(["reason"], reports.columns)
    valid_df = parsed_df.filter(~parse_result["is_unreadable"]).drop("_reading")
    rejected_df = inferred.unreadable(reports).withColumn(
        reason_col, F.lit("no layout fits")
    )
    return warehouse.store("dated_reports", valid_df, rejected_df)
