"""Combine all laboratory sources into one daily table, with a column per reported outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import first_matching_label, all_not_null, quoted
from seriesflow.operators.reshape import union_tables
from seriesflow.plans.laboratory.outcomes import DAYS, newest_sheet_rows
from seriesflow.sources.delivered_columns import (
    distinct_headers,
    headers_of,
    name_columns,
    with_headers,
)
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.workspace import materialize

ROW_KEYS = ["region_code", "date", "row_index"]


def union_test_sources(feeds: Feeds) -> DataFrame:
    """Union the feed's rows with each region's latest workbook; invalid rows have a `reason`."""
    rejection_rules = {
        "no region": F.isnull("region_code"),
        "no date": F.isnull("datum"),
        "no number": F.isnull("number_of_tests"),
        "no outcome": F.coalesce("outcome_tests", F.lit("")) == "",
    }
    # Materialize so the workbooks are parsed only once, however often the union is read.
    sheet_rows = materialize(newest_sheet_rows(feeds), "sheet-rows")
    all_tests = union_tables(sheet_rows, feeds.read("lab_tests"))
    return all_tests.withColumn(
        "reason", F.coalesce("reason", first_matching_label(rejection_rules))
    )


def pivot_outcomes(tests: DataFrame) -> DataFrame:
    """Pivot to one row per region and date, numbered by date, with the mean count per outcome.

    Outcomes are matched exactly. Each column's `header` metadata keeps the original outcome name.
    """
    outcomes = name_columns(distinct_headers(tests.select("outcome_tests")), ROW_KEYS)
    group_keys = "region_code", "datum"
    if outcomes:
        pivoted = tests.groupBy(*group_keys).pivot(
            "outcome_tests", list(outcomes.values())
        )
        daily_outcomes = pivoted.agg(F.avg("number_of_tests"))
    else:
        daily_outcomes = tests.select(*group_keys)
    indexed = daily_outcomes.toDF(*ROW_KEYS[:2], *outcomes).withColumn(
        "row_index", DAYS.position()
    )
    return with_headers(indexed.select(*ROW_KEYS, *map(quoted, outcomes)), outcomes)


def laboratory_outcome_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily test counts from all sources pivoted by outcome, and return them in long format.

    New outcomes reported by a laboratory are picked up without a code change.
    Unreadable workbooks, and rows without a region, date, outcome or count, are quarantined.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    all_tests = union_test_sources(Feeds(spark, data_dir))
    daily_outcomes = pivot_outcomes(all_tests.filter(F.isnull("reason")))
    table = warehouse.store(
        "laboratory_outcomes", daily_outcomes, all_tests.filter(all_not_null("reason"))
    )

    cell_type = "struct<outcome: string, tests: double>"
    cells = (
        F.struct(F.lit(outcome), quoted(name)).cast(cell_type)
        for name, outcome in headers_of(table).items()
    )
    return table.select(
        *ROW_KEYS, F.inline(F.array(*cells).cast(f"array<{cell_type}>"))
    )
