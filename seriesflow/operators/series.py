"""Window expressions over keyed series: fills, differences, rolling means and running totals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Series:
    """A window definition partitioned by `keys` and sorted by `order`, with nulls last.

    All expressions of one `Series` share a shuffle and a sort. Each window partition is processed
    by a single task, so use this directly only for series bounded by the calendar (one row per day
    or week). For longer series, use `seriesflow.operators.chunks.ChunkedSeries`.
    """

    keys: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    @property
    def whole(self) -> WindowSpec:
        """The unordered window over the entire partition."""
        return Window.partitionBy(*self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over the partition."""
        direction = F.desc_nulls_first if self.descending else F.asc_nulls_last
        return self.whole.orderBy(*map(direction, self.order))

    @property
    def so_far(self) -> WindowSpec:
        """The frame of all preceding rows and the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def earlier(self) -> WindowSpec:
        """The frame of all preceding rows, excluding the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def backwards(self) -> Series:
        """The reversed series. Avoids unbounded following frames, which are quadratic in Spark."""
        return replace(self, descending=not self.descending)

    def days(self, start: int | None, end: int) -> WindowSpec:
        """Return a range frame between two calendar day offsets. A `None` start is unbounded."""
        lower_bound = Window.unboundedPreceding if start is None else start
        return self.whole.orderBy(F.unix_date(self.order[0])).rangeBetween(
            lower_bound, end
        )

    def sort_key(self) -> Column:
        """Return a struct that sorts like the `order` columns, ascending with nulls last."""
        parts = [part for name in self.order for part in (F.isnull(name), F.col(name))]
        return F.struct(
            *(part.alias(f"part{index}") for index, part in enumerate(parts))
        )

    def position(self) -> Column:
        """Return the zero-based row index within the series."""
        return F.row_number().over(self.window).cast("bigint") - 1

    def previous(self, value: Column | str) -> Column:
        """Return `value` from the previous row."""
        return F.lag(value).over(self.window)

    def following(self, value: Column | str) -> Column:
        """Return `value` from the next row."""
        return F.lead(value).over(self.window)

    def last_known(self, value: Column | str) -> Column:
        """Forward-fill `value` with the last non-null value up to and including the current row."""
        return F.last(value, ignorenulls=True).over(self.so_far)

    def next_known(self, value_sql: str) -> Column:
        """Return a SQL expression's first non-null value after the current row, in linear time."""
        return F.expr(f"lead({value_sql}) IGNORE NULLS").over(self.window)

    def difference(self, value: Column) -> Column:
        """Return the difference from the previous row, or null if either value is missing."""
        return value - self.previous(value)

    def change(self, value: Column) -> Column:
        """Return `difference`, or 0 if either value is missing. Negatives are not clipped."""
        return F.coalesce(self.difference(value), F.lit(0))

    def running_total(self, value: Column | str) -> Column:
        """Return the cumulative sum, ignoring nulls."""
        return F.sum(value).over(self.so_far)

    def rolling_mean(self, value_col: str, size: int) -> Column:
        """Return the trailing mean over `size` rows, or null if any value in them is missing."""
        # Spark recomputes a sliding frame for every row. Propagating nulls as NaN through a single
        # sum takes half the time of computing both an average and a count.
        value_or_nan = F.coalesce(F.col(value_col).cast("double"), F.lit(math.nan))
        total = F.sum(value_or_nan).over(
            self.window.rowsBetween(1 - size, Window.currentRow)
        )
        is_full_window = F.row_number().over(self.window) >= size
        return F.when(is_full_window, F.nanvl(total, F.lit(None)) / size)

    def interpolate(self, value_col: str, position_col: str) -> Column:
        """Linearly interpolate nulls in `value_col` along `position_col`.

        Leading nulls stay null, and trailing nulls are forward-filled.
        """
        position_sql = f"IF(`{value_col}` IS NOT NULL, `{position_col}`, NULL)"
        prev_value = self.last_known(value_col).cast("double")
        prev_pos = self.last_known(F.expr(position_sql))
        slope = F.try_divide(
            self.next_known(f"`{value_col}`") - prev_value,
            self.next_known(position_sql) - prev_pos,
        )
        interpolated = slope * (F.col(position_col) - prev_pos) + prev_value
        return F.coalesce(F.col(value_col).cast("double"), interpolated, prev_value)
