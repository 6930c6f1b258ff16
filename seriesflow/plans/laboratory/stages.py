"""Intermediate stages of the laboratory jobs, exposed as standalone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.plans.laboratory.outcomes import outcome_counts, sheet_rows
from seriesflow.sources.feeds import Feeds


def laboratory_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all valid laboratory workbooks, including superseded versions."""
    rows = sheet_rows(Feeds(spark, data_dir).workbooks("lab_tests"))
    return rows.filter(F.isnull("reason")).drop("reason")


def delivered_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts from the row-based laboratory feed, with one column per outcome."""
    return outcome_counts(Feeds(spark, data_dir).read("lab_tests"))


def delivered_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laboratory feed without its export timestamp, which does not affect counts."""
    return Feeds(spark, data_dir).read("lab_tests").drop("replikation_dt")
