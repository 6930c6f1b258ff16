"""Infer the date format of each delivery, such as a file, from all of its values.

A single value like 3/4/2021 is ambiguous, and inferring per value silently mixes day-first and
month-first dates. A format therefore matches only if it parses every date in the delivery.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesflow.functions.dates import (
    DAY_FIRST_DATE,
    DOTTED_DATE,
    ISO_DATE,
    MONTH_FIRST_DATE,
    SLASHED_DATE,
    parse_date,
)
from seriesflow.functions.expressions import any_of, first_matching_label
from seriesflow.operators.joins import prepare_hash_join_dimension

# Candidate date formats, in order of preference.
LAYOUTS = (ISO_DATE, MONTH_FIRST_DATE, DAY_FIRST_DATE, DOTTED_DATE, SLASHED_DATE)
MAX_DELIVERIES_IN_MESSAGE = 20


class AmbiguousDatesError(ValueError):
    """Raised when a delivery matches multiple formats that yield different dates."""


@dataclass(frozen=True)
class DateLayouts:
    """Inferred date formats of the `text` column for each `delivery` with non-null values.

    `verdicts` holds the materialized results. `layout` is the first matching format, or null.
    `is_ambiguous` is true if another format also matches but parses some date differently.
    """

    text: Column
    delivery: Column
    layouts: Sequence[str]
    verdicts: DataFrame

    @classmethod
    def infer(
        cls,
        df: DataFrame,
        date_text: Column,
        keys: Sequence[Column | str],
        formats: Sequence[str] = LAYOUTS,
        dates_repeat: bool = True,
    ) -> DateLayouts:
        """Infer the format of each delivery identified by `keys`, treating null as a valid key.

        If `dates_repeat`, each task first deduplicates a delivery's date strings to reduce parsing.
        Otherwise it parses every value and holds only one row per delivery. Results are identical.
        """
        delivery_key = F.struct(*keys)
        indices = range(len(formats))
        dates = [F.col(f"reading_{i}") for i in indices]
        parse_exprs = [
            parse_date(F.col("text"), formats[i]).alias(f"reading_{i}") for i in indices
        ]
        format_matches = [F.bool_and(date.isNotNull()) for date in dates]
        conflicts = (
            format_matches[i] & format_matches[j] & F.bool_or(dates[i] != dates[j])
            for i, j in combinations(indices, 2)
        )
        text_df = df.filter(date_text.isNotNull()).select(
            delivery_key.alias("delivery"), date_text.alias("text")
        )
        formats_df = (
            (text_df.distinct() if dates_repeat else text_df)
            .select("delivery", *parse_exprs)
            .groupBy("delivery")
            .agg(
                first_matching_label(dict(zip(formats, format_matches))).alias(
                    "layout"
                ),
                any_of(conflicts).alias("is_ambiguous"),
            )
        )
        return cls(
            date_text,
            delivery_key,
            formats,
            prepare_hash_join_dimension(formats_df, "date-layouts"),
        )

    def require_unambiguous(self) -> DateLayouts:
        """Raise `AmbiguousDatesError` listing ambiguous deliveries, if any; else return self."""
        ambiguous_df = self.verdicts.filter("is_ambiguous").select(
            F.col("delivery").cast("string")
        )
        if examples := ambiguous_df.orderBy("delivery").take(MAX_DELIVERIES_IN_MESSAGE):
            raise AmbiguousDatesError(
                f"The dates of {ambiguous_df.count()} deliveries fit several of the layouts "
                f"{', '.join(self.layouts)}: {', '.join(name for (name,) in examples)}"
            )
        return self

    def unreadable(self, df: DataFrame) -> DataFrame:
        """The rows of the deliveries with dates that no layout fits."""
        unmatched_df = self.verdicts.filter(F.isnull("layout"))
        unmatched_df = prepare_hash_join_dimension(
            unmatched_df.select(F.col("delivery").alias("_misfit")), "misfits"
        )
        return df.join(unmatched_df, self.delivery == unmatched_df["_misfit"], "semi")

    def read(self, df: DataFrame, output_col: str) -> DataFrame:
        """Parse dates with each delivery's inferred format and add the struct column `output_col`.

        The struct holds the parsed `date` and the delivery's `layout`, `is_ambiguous` and
        `is_unreadable` (true if no format parses all its dates).
        """
        inferred = F.col(output_col)
        formats_df = self.verdicts.select(F.struct("*").alias(output_col))
        date_format = inferred["layout"]
        dates = (
            F.when(date_format == fmt, parse_date(self.text, fmt))
            for fmt in self.layouts
        )
        parse_result = F.struct(
            date_format.alias("layout"),
            F.coalesce(*dates).alias("date"),
            inferred["is_ambiguous"].eqNullSafe(True).alias("is_ambiguous"),
            (inferred.isNotNull() & date_format.isNull()).alias("is_unreadable"),
        )
        joined_df = df.join(formats_df, self.delivery == inferred["delivery"], "left")
        return joined_df.withColumn(output_col, parse_result)
