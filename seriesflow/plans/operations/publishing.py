"""Publish individual chart tables to the SQL database between full refreshes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.reshape import union_tables
from seriesflow.plans.countries.case_metrics import case_metrics, with_populations
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.plans.countries.population import checked_bindings, populations
from seriesflow.plans.countries.tracker import (
    build_country_series,
    get_latest_documents,
)
from seriesflow.plans.mortality.files import (
    draft_annual_mortality,
    draft_annual_population,
    draft_weekly_mortality,
)
from seriesflow.plans.operations.chart_tables import apply_output_options
from seriesflow.sources.database import Database
from seriesflow.sources.delivered_columns import headers_of, typed_cells
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Draft, Warehouse
from seriesflow.workspace import run_concurrently

METRICS_TABLE_SETTING = "spark.seriesflow.database.countryTable"
METRICS_KEY = ["feed_id", "countrycode", "date"]
# Rates and means within this tolerance are treated as unchanged to avoid unnecessary writes.
METRICS_TOLERANCE = 1e-6
HEADLINE_METRICS = [
    "confirmed",
    "deaths",
    "newconfirmedperpopfilt7d",
    "newdeathsperpopfilt14d",
]

_MORTALITY_JOBS = {
    "weekly_mortality": draft_weekly_mortality,
    "annual_mortality_rate": partial(draft_annual_mortality, with_file_id=True),
    "annual_population": partial(draft_annual_population, with_file_id=True),
}


def publish_mortality_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish the three mortality tables with a row index and all source columns, typed.

    Rows are indexed by file and line. An extra column is cast to bigint or double if all its values
    allow it, so that it can be charted. The three database tables are replaced atomically, and
    invalid lines are quarantined in the warehouse. Returns the extra columns' cells as read back
    from the database, with their original headers.
    """
    feeds, warehouse = Feeds(spark, data_dir), warehouse or Warehouse.temporary(spark)
    database = database or Database.configured_or_temporary(spark)

    def build_draft(name: str) -> Draft:
        base_draft = _MORTALITY_JOBS[name](feeds, warehouse)
        return apply_output_options(
            warehouse, name, base_draft, row_index=True, typed_columns=True
        )

    def read_extra_cells(name: str) -> DataFrame:
        stored_df = database.read(spark, name, "row_index")
        id_columns = "row_index", "file_id", "line_no", "date"
        extra_cells = typed_cells(stored_df, id_columns, headers_of(tables[name]))
        return extra_cells.select(F.lit(name).alias("table_name"), "*")

    drafts = run_concurrently(
        spark, *(partial(build_draft, name) for name in _MORTALITY_JOBS)
    )
    tables = {
        name: draft.publish().read() for name, draft in zip(_MORTALITY_JOBS, drafts)
    }
    database.replace_all(spark, tables)
    return union_tables(*map(read_extra_cells, tables))


def compute_polled_metrics(feeds: Feeds, responses: DataFrame) -> DataFrame:
    """Compute case and death metrics for the configured countries from tracker `responses`."""
    countries = get_configured_countries(feeds.read("countries"))
    series = build_country_series(get_latest_documents(responses), countries)
    return case_metrics(
        with_populations(series, countries, populations(checked_bindings(feeds)))
    )


def sync_country_metrics(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str | None = None,
) -> DataFrame:
    """Sync the database's country metrics with the latest poll, writing only the changed rows.

    Each poll is a full snapshot that typically adds one day and revises a few. The sync is
    idempotent and runs in a single transaction. Returns every key in the old or new state with its
    `action` and its headline metrics as stored after the sync.
    """
    feeds = Feeds(spark, data_dir)
    database = database or Database.configured_or_temporary(spark)
    table = table or spark.conf.get(METRICS_TABLE_SETTING, "country_case_metrics")
    metrics = compute_polled_metrics(feeds, feeds.read("tracker_responses"))
    actions = database.sync(table, metrics, METRICS_KEY, METRICS_TOLERANCE)
    stored_metrics = database.read(spark, table).select(*METRICS_KEY, *HEADLINE_METRICS)
    return actions.join(stored_metrics, METRICS_KEY, "left")
