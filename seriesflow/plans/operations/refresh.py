"""Rebuild the chart tables from the landed feeds, logging the start and outcome of each run."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.operators.reshape import union_tables
from seriesflow.plans.countries.case_metrics import (
    draft_case_metrics,
    draft_corrected_metrics,
)
from seriesflow.plans.countries.codes import (
    get_default_country_codes,
    get_configured_countries,
)
from seriesflow.plans.countries.population import draft_country_info, draft_populations
from seriesflow.plans.countries.wide_feed import draft_country_extract
from seriesflow.plans.laboratory.outcomes import draft_test_outcomes
from seriesflow.plans.mortality.files import (
    draft_annual_mortality,
    draft_annual_population,
    draft_weekly_mortality,
)
from seriesflow.plans.operations.chart_tables import (
    CHART_TABLES,
    COUNTRY_CODES_SOURCE,
    POPULATIONS_SOURCE,
    apply_output_options,
    with_typed_columns,
)
from seriesflow.plans.operations.run_log import (
    FAILED,
    FINISHED,
    STARTED,
    DatabaseLog,
    RunLog,
)
from seriesflow.plans.regional.hospital_metrics import draft_hospital_metrics
from seriesflow.sources.database import Database
from seriesflow.sources.feeds import DATE_LAYOUTS_SETTING, Feeds
from seriesflow.sources.fingerprints import (
    FileListing,
    is_up_to_date,
    shelve,
    find_reusable_draft,
    with_fingerprint,
)
from seriesflow.sources.warehouse import Draft, Warehouse
from seriesflow.workspace import run_concurrently_as_futures

# Chart tables in publish order.
TABLES = [
    "weekly_mortality",
    "annual_population",
    "annual_mortality_rate",
    "daily_test_outcomes",
    "regional_hospital_metrics",
    "corrected_country_metrics",
    "country_info",
    "country_extract",
]
TOGGLEABLE_TABLES = [name for name in TABLES if name != "country_info"]
# Replacement tables used when `corrected_copy` is disabled.
UNCORRECTED_TABLES = {"corrected_country_metrics": "country_case_metrics"}
FLAGS = ["corrected_copy", "strict", "reuse", "row_index", "typed_columns"]
DATE_COLUMNS = ["date", "report_date", "last_update_time"]


@dataclass(frozen=True)
class RefreshConfig:
    """Refresh settings: the tables to rebuild, two-letter country codes and the site ID to log.

    Without `corrected_copy`, the country table needs no workbooks. `table_names` overrides database
    table names, including `run_log`. With `strict`, a non-numeric population fails the run.

    With `reuse`, a table is skipped if its source files and settings are unchanged. With
    `row_index`, every table gets a row index, and the annual tables include `file_id`. With
    `typed_columns`, the mortality tables have typed columns instead of the `other_columns` map.
    """

    switches: Mapping[str, bool]
    countries: Sequence[str]
    site_id: int = 0
    corrected_copy: bool = True
    table_names: Mapping[str, str] = field(default_factory=dict)
    strict: bool = False
    reuse: bool = True
    row_index: bool = False
    typed_columns: bool = False

    def __post_init__(self) -> None:
        if invalid := [
            name
            for name in TOGGLEABLE_TABLES
            if not isinstance(self.switches.get(name), bool)
        ]:
            raise ValueError(
                f"These switches must be true or false: {', '.join(invalid)}"
            )
        if unknown := [name for name in self.switches if name not in TOGGLEABLE_TABLES]:
            raise ValueError(f"Unknown switches: {', '.join(unknown)}")
        if invalid := [
            name for name in FLAGS if not isinstance(getattr(self, name), bool)
        ]:
            raise ValueError(
                f"These options must be true or false: {', '.join(invalid)}"
            )
        if unknown := sorted(
            {*self.table_names} - {*TABLES, *UNCORRECTED_TABLES.values(), "run_log"}
        ):
            raise ValueError(f"Unknown tables: {', '.join(unknown)}")
        target_names = [
            self.name_in_database(name).lower() for name in [*self.tables, "run_log"]
        ]
        if len(set(target_names)) < len(target_names):
            raise ValueError("Two tables have the same name in the database.")

    @classmethod
    def from_file(cls, path: str | Path) -> RefreshConfig:
        """Load the config from a JSON file with `switches`, `countries` and any optional fields."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def everything(cls, feeds: Feeds) -> RefreshConfig:
        """Return a config that enables all tables for the code list's default countries."""
        return cls(
            dict.fromkeys(TOGGLEABLE_TABLES, True),
            get_default_country_codes(feeds.read("countries")),
        )

    @property
    def tables(self) -> list[str]:
        """The tables to rebuild. `country_info` has no switch and is always included."""
        names = [name for name in TABLES if self.switches.get(name, True)]
        return (
            names
            if self.corrected_copy
            else [UNCORRECTED_TABLES.get(name, name) for name in names]
        )

    def name_in_database(self, table: str) -> str:
        """Return the database table name that the charts query for `table`."""
        return self.table_names.get(table, table)


def _compute_fingerprints(feeds: Feeds, config: RefreshConfig) -> dict[str, str]:
    """Fingerprint the source files and settings of each table and of the population dimension."""
    sources_by_table = {name: CHART_TABLES[name].sources for name in config.tables}
    listing = FileListing.of(
        feeds, [source for sources in sources_by_table.values() for source in sources]
    )
    fingerprints = {
        name: listing.fingerprint(
            sources,
            countries=(
                sorted(config.countries) if COUNTRY_CODES_SOURCE in sources else None
            ),
            form=[config.row_index, config.typed_columns],
            date_layouts=feeds.setting(DATE_LAYOUTS_SETTING),
        )
        for name, sources in sources_by_table.items()
    }
    return {
        **fingerprints,
        "population_dim": listing.fingerprint(
            [POPULATIONS_SOURCE], strict=config.strict
        ),
    }


def _rebuild_stale_tables(
    feeds: Feeds,
    warehouse: Warehouse,
    config: RefreshConfig,
    countries: DataFrame,
    fingerprints: Mapping[str, str],
) -> list[str]:
    def is_stale(name: str) -> bool:
        return not (config.reuse and is_up_to_date(warehouse, name, fingerprints[name]))

    if is_stale("population_dim"):
        population_draft = draft_populations(feeds, warehouse, config.strict)
        with_fingerprint(population_draft, fingerprints["population_dim"]).publish()
    population_dim = warehouse.table("population_dim").read()
    jobs = {
        "weekly_mortality": partial(draft_weekly_mortality, feeds, warehouse),
        "annual_population": partial(
            draft_annual_population, feeds, warehouse, config.row_index
        ),
        "annual_mortality_rate": partial(
            draft_annual_mortality, feeds, warehouse, config.row_index
        ),
        "daily_test_outcomes": partial(draft_test_outcomes, feeds, warehouse),
        "regional_hospital_metrics": partial(draft_hospital_metrics, feeds, warehouse),
        "corrected_country_metrics": partial(
            draft_corrected_metrics, feeds, warehouse, countries, population_dim
        ),
        "country_case_metrics": partial(
            draft_case_metrics, feeds, warehouse, countries, population_dim
        ),
        "country_info": partial(
            draft_country_info, warehouse, countries, population_dim
        ),
        "country_extract": partial(draft_country_extract, feeds, warehouse, countries),
    }

    def build_draft(name: str) -> Draft:
        if config.reuse and (
            cached_draft := find_reusable_draft(warehouse, name, fingerprints[name])
        ):
            return cached_draft
        draft = apply_output_options(
            warehouse, name, jobs[name](), config.row_index, config.typed_columns
        )
        return with_fingerprint(draft, fingerprints[name])

    stale_tables = list(filter(is_stale, config.tables))
    futures = run_concurrently_as_futures(
        feeds.spark, *(partial(build_draft, name) for name in stale_tables)
    )
    for index, future in enumerate(futures):
        if future.exception():
            save_draft_tasks = [
                partial(shelve, remaining_future.result(), fingerprints[name])
                for name, remaining_future in zip(stale_tables[index:], futures[index:])
                if not remaining_future.exception()
            ]
            # Best effort: unsaved drafts are rebuilt, so a failed save must not mask the error.
            run_concurrently_as_futures(feeds.spark, *save_draft_tasks)
        future.result().publish()
    return stale_tables


def refresh(
    feeds: Feeds,
    warehouse: Warehouse,
    config: RefreshConfig,
    clock: Callable[[], datetime] = datetime.now,
    database: Database | None = None,
) -> list[str]:
    """Refresh the configured tables in `warehouse` and return the names of those rebuilt.

    Tables are built concurrently and published in `TABLES` order. If one fails, it and all later
    tables are left unchanged, `failed` is logged and the error is raised. The next run needs no
    cleanup and reuses every completed table, published or not. Disabled sources are never read.

    If `database` is given, all configured tables are replaced in it atomically, always with typed
    columns. Any existing run log in the database is appended to, and is then the log that is
    exported as text.
    """
    spark = feeds.spark
    countries = get_configured_countries(feeds.read("countries"), config.countries)
    site_df = spark.range(config.site_id, config.site_id + 1, numPartitions=1).toDF(
        "site_id"
    )
    run_log = RunLog(warehouse)
    database_log = database and DatabaseLog(
        spark, database, config.name_in_database("run_log")
    )

    def log_status(status: str) -> None:
        timestamp = clock()
        run_log.append(site_df, status, timestamp)
        if database_log:
            database_log.append(config.site_id, status, timestamp)
        if status != STARTED:
            run_log.export(database_log)

    def prepare_for_database(name: str) -> tuple[str, DataFrame]:
        return config.name_in_database(name), with_typed_columns(
            warehouse.table(name).read()
        )

    startup_tasks = partial(log_status, STARTED), partial(
        _compute_fingerprints, feeds, config
    )
    log_future, fingerprints_future = run_concurrently_as_futures(spark, *startup_tasks)
    log_future.result()
    try:
        rebuilt = _rebuild_stale_tables(
            feeds, warehouse, config, countries, fingerprints_future.result()
        )
        if database:
            database.replace_all(spark, dict(map(prepare_for_database, config.tables)))
    except Exception:
        log_status(FAILED)
        raise
    log_status(FINISHED)
    return rebuilt


def get_database_table_stats(
    spark: SparkSession, database: Database, config: RefreshConfig
) -> DataFrame:
    """Return `row_count`, `first_day` and `last_day` for each configured table and the run log.

    The aggregation is pushed down to the database, which returns one row per table.
    """

    def summarize_table(table: str) -> DataFrame:
        name = config.name_in_database(table)
        df = database.table(spark, name)
        date_col = next(
            (column for column in df.columns if column.lower() in DATE_COLUMNS), None
        )
        date_bounds = [
            (agg(date_col) if date_col else F.lit(None)).cast("date")
            for agg in (F.min, F.max)
        ]
        stats = df.agg(F.lit(name.lower()), F.count("*"), *date_bounds)
        return stats.toDF("table_name", "row_count", "first_day", "last_day")

    return union_tables(*map(summarize_table, [*config.tables, "run_log"]))


def get_row_counts(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Return each table's `table_name` and current `row_count` (null if it does not exist)."""

    def count_rows(name: str) -> DataFrame:
        table = warehouse.table(name)
        if table.exists():
            count_df = table.read().agg(F.count("*").alias("row_count"))
        else:
            count_df = warehouse.spark.sql("SELECT CAST(NULL AS BIGINT) AS row_count")
        return count_df.select(F.lit(name).alias("table_name"), "row_count")

    return union_tables(*map(count_rows, names))


def refresh_tables(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all chart tables and return their row counts with the latest run status."""
    warehouse = warehouse or Warehouse.temporary(spark)
    feeds = Feeds(spark, data_dir)
    config = RefreshConfig.everything(feeds)
    refresh(feeds, warehouse, config)
    log_entries = (
        RunLog(warehouse).table.read().filter(F.col("site_id") == config.site_id)
    )
    last_status = log_entries.agg(F.max_by("status", "entry_no")).scalar()
    return get_row_counts(warehouse, [*TABLES, "run_log"]).withColumn(
        "last_status", last_status
    )
