"""Chart table definitions: sources, sort order and output options."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from seriesflow.operators.chunks import with_row_index
from seriesflow.plans.regional.hospital_metrics import CLUSTERING
from seriesflow.sources.clustering import Clustering
from seriesflow.sources.delivered_columns import unfold_texts
from seriesflow.sources.fingerprints import Source
from seriesflow.sources.inference import column_names
from seriesflow.sources.warehouse import Draft, Warehouse

OTHER_COLUMNS = "other_columns"
COUNTRY_CODES_SOURCE = Source("countries")
POPULATIONS_SOURCE = Source("landed_files", "population_bindings")


@dataclass(frozen=True)
class ChartTable:
    """A chart table's `sources` and row index sort `order` (empty if it always has an index)."""

    sources: Sequence[Source]
    order: Sequence[str] = ()
    clustering: Clustering | None = None


_LINE_KEYS = ["file_id", "line_no"]
_COUNTRY_DAY_KEYS = ["feed_id", "countrycode", "date"]
_TRACKER_SOURCES = [
    Source("tracker_responses"),
    COUNTRY_CODES_SOURCE,
    POPULATIONS_SOURCE,
]
CHART_TABLES = {
    "weekly_mortality": ChartTable(
        [Source("portal_pages"), Source("landed_files", "weekly_mortality")], _LINE_KEYS
    ),
    "annual_population": ChartTable(
        [Source("landed_files", "annual_population")], _LINE_KEYS
    ),
    "annual_mortality_rate": ChartTable(
        [Source("landed_files", "annual_mortality")], _LINE_KEYS
    ),
    "daily_test_outcomes": ChartTable(
        [Source("workbooks", "lab_tests")], ["region_code", "date"]
    ),
    "regional_hospital_metrics": ChartTable(
        [Source("region_reports"), Source("regions")], ["report_id"], CLUSTERING
    ),
    "corrected_country_metrics": ChartTable(
        [*_TRACKER_SOURCES, Source("workbooks", "corrected_deaths")], _COUNTRY_DAY_KEYS
    ),
    "country_case_metrics": ChartTable(_TRACKER_SOURCES, _COUNTRY_DAY_KEYS),
    "country_info": ChartTable(
        [COUNTRY_CODES_SOURCE, POPULATIONS_SOURCE], ["countrycode"]
    ),
    "country_extract": ChartTable([Source("country_days"), COUNTRY_CODES_SOURCE]),
}


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Expand the `other_columns` map, if present, into typed columns."""
    has_map_column = dict(df.dtypes).get(OTHER_COLUMNS, "").startswith("map<")
    return unfold_texts(df, OTHER_COLUMNS) if has_map_column else df


def apply_output_options(
    warehouse: Warehouse, name: str, draft: Draft, row_index: bool, typed_columns: bool
) -> Draft:
    """Apply the output options to the draft of chart table `name`, rewriting it only if needed.

    `row_index` adds a zero-based row index. `typed_columns` expands the source columns that are
    not in the declared schema into typed columns.
    """
    table = CHART_TABLES[name]
    if not (row_index or typed_columns):
        return draft
    df = original_df = draft.read()
    if row_index and table.order:
        df = with_row_index(df, table.order, *column_names(["row_index"], df.columns))
    if typed_columns:
        df = with_typed_columns(df)
    if df is original_df:
        return draft
    if clustering := table.clustering:
        rewritten = clustering.draft(
            warehouse, name, df.hint("rebalance", clustering.order[0])
        )
    else:
        rewritten = warehouse.draft(name, df)
    return replace(rewritten, quarantine=draft.quarantine)
