"""Strict number parsing, ratios and per-capita rates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.functions.text import matches


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(matches(text, r"\d{1,18}"), text.try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse like `parse_count`, allowing an optional minus sign."""
    return F.when(matches(text, r"-?\d{1,18}"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction as a double, or return null."""
    return F.when(matches(text, r"-?\d+(?:\.\d+)?"), text.try_cast("double"))


def parse_scientific(text: Column) -> Column:
    """Parse like `parse_decimal`, allowing an optional exponent."""
    return F.when(
        matches(text, r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"), text.try_cast("double")
    )


def parse_strict(
    parser: Callable[[Column], Column], text: Column, field_name: str
) -> Column:
    """Apply `parser` to `text`, failing the job on unparseable input. Nulls pass through."""
    error_message = F.concat(F.lit(f"Invalid {field_name}: '"), text, F.lit("'"))
    return F.coalesce(
        parser(text), F.when(text.isNotNull(), F.raise_error(error_message))
    )


def whole_number(number: Column) -> Column:
    """Cast a double to bigint, returning null if it is fractional or out of range."""
    return F.when(number == F.rint(number), number.try_cast("bigint"))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def clip_at_zero(number: Column) -> Column:
    """Replace negative values with 0. Unlike `greatest`, this preserves nulls."""
    return F.when(number < 0, 0).otherwise(number)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def per_capita(value: Column, population: Column, scale: float) -> Column:
    """Return `value` per `scale` people, or null if the population is null or zero."""
    return F.try_divide(F.lit(float(scale)), population) * value


def per_100k(value: Column) -> Column:
    """Return `value` per 100,000 people, based on `population`. Used for regional metrics."""
    return per_capita(value, F.col("population"), 100_000)


def per_million(value: Column) -> Column:
    """Return `value` per million people, based on `population`. Used for national metrics."""
    return per_capita(value, F.col("population"), 1_000_000)
