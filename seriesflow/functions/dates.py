"""Strict date parsing and local time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesflow.functions.text import matches

# Date formats used by the feeds.
ISO_DATE = "yyyy-MM-dd"
DOTTED_DATE = "d.M.yyyy"
SLASHED_DATE = "M/d/yy"
MONTH_FIRST_DATE = "M/d/yyyy"
DAY_FIRST_DATE = "d/M/yyyy"
YEAR = "yyyy"

_UNIX_EPOCH = datetime(1970, 1, 1)
_DATE_PATTERNS = {
    ISO_DATE: r"(?!0000)\d{4}-\d\d-\d\d",
    DOTTED_DATE: r"\d\d?\.\d\d?\.(?!0000)\d{4}",
    SLASHED_DATE: r"\d\d?/\d\d?/\d\d",
    MONTH_FIRST_DATE: r"\d\d?/\d\d?/(?!0000)\d{4}",
    DAY_FIRST_DATE: r"\d\d?/\d\d?/(?!0000)\d{4}",
    YEAR: r"[1-9]\d{3}",
}


def _split_date_parts(text: Column, separator: str) -> list[Column]:
    first_two = F.substring_index(text, separator, 2)
    part_specs = [(first_two, 1), (first_two, -1), (text, -1)]
    return [F.substring_index(source, separator, count) for source, count in part_specs]


def parse_date(text: Column, layout: str = ISO_DATE) -> Column:
    """Parse `text` strictly in the given format, returning null for invalid dates.

    Two-digit years are read as 20yy, and year-only values as 1 January. The parts are reordered to
    ISO format and cast, which is twice as fast as `to_date` and does not depend on the session's
    time parser policy.
    """
    if layout not in _DATE_PATTERNS:
        raise ValueError(
            f"Unknown date layout {layout!r}; use one of {', '.join(_DATE_PATTERNS)}."
        )
    iso_text = text
    if layout in (DOTTED_DATE, DAY_FIRST_DATE):
        day, month, year = _split_date_parts(text, layout[1])
        iso_text = F.concat_ws("-", year, month, day)
    elif layout in (SLASHED_DATE, MONTH_FIRST_DATE):
        month, day, year = _split_date_parts(text, "/")
        full_year = F.concat(F.lit("20"), year) if layout == SLASHED_DATE else year
        iso_text = F.concat_ws("-", full_year, month, day)
    return F.when(matches(text, _DATE_PATTERNS[layout]), iso_text.try_cast("date"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return F.trunc(date, "week")


def month_label(date: Column) -> Column:
    """Format a date or local timestamp as yyyy-MM, returning `unknown` for null."""
    return F.coalesce(
        F.substring_index(date.cast("date").cast("string"), "-", 2), F.lit("unknown")
    )


def local_time_literal(timestamp: datetime) -> Column:
    """Build a wall-clock `timestamp_ntz` literal, avoiding the time zone conversion of `lit`."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def to_wall_clock_seconds(time: Column) -> Column:
    """Convert a date or local timestamp to whole seconds since 0001-01-01."""
    return (time.cast("timestamp_ntz") - local_time_literal(datetime.min)).cast(
        "bigint"
    )


def as_event_time(time: Column) -> Column:
    """Interpret a local timestamp as UTC, because watermarks do not accept `timestamp_ntz`."""
    return F.timestamp_seconds(
        to_wall_clock_seconds(time)
        - to_wall_clock_seconds(local_time_literal(_UNIX_EPOCH))
    )


def event_day(event_time: Column) -> Column:
    """Return the original local date of a timestamp produced by `as_event_time`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(event_time) / 86_400).cast("int")
    )


def truncate_to_second(time: Column) -> Column:
    """Drop the fractional seconds from a local timestamp."""
    return local_time_literal(datetime.min) + to_wall_clock_seconds(time).cast(
        "interval second"
    )
