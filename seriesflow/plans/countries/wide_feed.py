"""The wide country feed, with one row per outbreak, country and day and one column per measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import parse_date
from seriesflow.functions.expressions import evaluate_once, all_not_null, quoted
from seriesflow.functions.numbers import per_million, safe_ratio
from seriesflow.operators.chunks import with_row_index
from seriesflow.operators.joins import align_series, lookup
from seriesflow.operators.partitioning import spread
from seriesflow.operators.reshape import every_day
from seriesflow.operators.selection import keep_last
from seriesflow.operators.series import Series
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.plans.countries.population import checked_bindings, populations
from seriesflow.plans.countries.tracker import (
    build_country_series,
    get_latest_documents,
)
from seriesflow.sources.database import Database
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Draft, Warehouse
from seriesflow.workspace import materialize

MEASURES = [
    "total_cases",
    "total_deaths",
    "hosp_patients",
    "icu_patients",
    "new_tests",
    "people_vaccinated",
]
CHARTED_COLUMNS = [
    "line_id",
    "feed_id",
    "iso_code",
    "location_name",
    "date_text",
    "total_cases",
    "total_deaths",
    "new_tests",
    "stringency_index",
]
OUTBREAK_START_CASES = 100
DAYS_FROM_CASE_TO_DEATH = 14
REPORTING_DELAY_DAYS = 10
DECONVOLUTION_STEPS = 10

COUNTRY_KEYS = ["feed_id", "iso_code"]
DAILY_SERIES = Series(COUNTRY_KEYS, ["date"])


def deduplicate_daily_lines(lines: DataFrame, *measures: str) -> DataFrame:
    """Return `measures` from the latest row for each feed, country code and valid `date`."""
    date = evaluate_once(parse_date(F.col("date_text"))).alias("date")
    parsed = lines.filter(all_not_null("iso_code")).select(
        *COUNTRY_KEYS, date, "line_id", *measures
    )
    return keep_last(
        parsed.filter(all_not_null("date")), [*COUNTRY_KEYS, "date"], ["line_id"]
    ).drop("line_id")


def is_configured(countries: DataFrame) -> Column:
    """Return a predicate that is true when `iso_code` exactly matches a configured country.

    The few codes are collected into an IN filter, which unlike a join is pushed down to the scan.
    """
    codes = [row.countrycode for row in countries.select("countrycode").collect()]
    return F.col("iso_code").isin(codes)


def extract_countries(lines: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the configured countries' rows, each with its `row_index` in the unfiltered feed.

    Rows of other countries also count towards the index, but only their ids are shuffled.
    """
    row_struct = F.struct(*map(quoted, lines.columns))
    masked = lines.select(
        "line_id", F.when(is_configured(countries), row_struct).alias("kept")
    )
    return (
        with_row_index(masked, ["line_id"])
        .filter(all_not_null("kept"))
        .select("row_index", "kept.*")
    )


def draft_country_extract(
    feeds: Feeds, warehouse: Warehouse, countries: DataFrame
) -> Draft:
    """Stage the next version of the `country_extract` table without publishing it."""
    lines = feeds.read("country_days", all_columns=True)
    return warehouse.draft("country_extract", extract_countries(lines, countries))


def country_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the configured countries' rows unchanged, with their row numbers in the feed.

    Row numbers are assigned before filtering, so a charted value can be traced to its source row.
    Columns added to the feed later are passed through.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    feeds = Feeds(spark, data_dir)
    countries = get_configured_countries(feeds.read("countries"))
    return draft_country_extract(feeds, warehouse, countries).publish().read()


def publish_country_lines(feeds: Feeds, database: Database, table: str) -> DataFrame:
    """Overwrite a database table with configured countries' charted columns and read it back."""
    is_charted = is_configured(get_configured_countries(feeds.read("countries")))
    database.replace(
        table, feeds.read("country_days").filter(is_charted).select(CHARTED_COLUMNS)
    )
    return database.read(feeds.spark, table, split_by="line_id")


def aligned_outbreak_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cases per million by days since each country's 100th case, to compare outbreaks."""
    feeds = Feeds(spark, data_dir)
    cases = F.col("total_cases")
    day_zero = F.min(F.when(cases >= OUTBREAK_START_CASES, F.col("date"))).over(
        DAILY_SERIES.whole
    )
    curves = (
        deduplicate_daily_lines(feeds.read("country_days"), "total_cases")
        .filter(cases.isNotNull())
        .select(
            *COUNTRY_KEYS, "date", F.datediff("date", day_zero).alias("day_no"), cases
        )
        .filter(F.col("day_no") >= 0)
    )
    population_dim = materialize(populations(checked_bindings(feeds)), "populations")
    population_lookup = population_dim.withColumnRenamed("countrycode", "iso_code")
    return lookup(curves, population_lookup, "iso_code").select(
        *curves.columns, per_million(cases).alias("cases_per_million")
    )


def lagged_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case fatality ratios against same-day cases and cases lagged by two weeks.

    The crude ratio underestimates fatality while cases are growing, because deaths lag cases.
    """
    deaths = F.col("total_deaths")
    lag_window = DAILY_SERIES.days(-DAYS_FROM_CASE_TO_DEATH, -DAYS_FROM_CASE_TO_DEATH)
    return (
        deduplicate_daily_lines(
            Feeds(spark, data_dir).read("country_days"), "total_cases", "total_deaths"
        )
        .withColumn("cases_before", F.max("total_cases").over(lag_window))
        .filter(deaths.isNotNull())
        .withColumn("crude_ratio", safe_ratio(deaths, F.col("total_cases")))
        .withColumn("lagged_ratio", safe_ratio(deaths, F.col("cases_before")))
        .drop("total_cases")
    )


def wide_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per country: value count, date range and latest value.

    A measure that a country never reports still gets a row.
    """

    def profile_measure(measure: str) -> Column:
        observed_date = F.when(all_not_null(measure), F.col("date"))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("n_days"),
            F.count(measure).alias("n_values"),
            F.min(observed_date).alias("first_date"),
            F.max(observed_date).alias("last_date"),
            F.max_by(measure, observed_date).alias("latest_value"),
        )

    return (
        deduplicate_daily_lines(Feeds(spark, data_dir).read("country_days"), *MEASURES)
        .groupBy(COUNTRY_KEYS)
        .agg(F.array(*map(profile_measure, MEASURES)).alias("profiles"))
        .select(*COUNTRY_KEYS, F.inline("profiles"))
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each configured country's cumulative cases between the tracker and the wide feed.

    Counts the dates on which the sources match, differ or only one has a value, and finds the
    largest absolute difference.
    """
    feeds = Feeds(spark, data_dir)
    countries = get_configured_countries(feeds.read("countries"))
    documents = get_latest_documents(feeds.read("tracker_responses"))
    tracker = build_country_series(documents, countries).filter(
        all_not_null("confirmed")
    )
    wide = (
        deduplicate_daily_lines(
            feeds.read("country_days").filter(is_configured(countries)), "total_cases"
        )
        .filter(all_not_null("total_cases"))
        .withColumnRenamed("iso_code", "countrycode")
    )
    series = Series(["feed_id", "countrycode"], ["date"])
    abs_diff = F.abs(F.col("confirmed") - F.col("total_cases"))
    return (
        align_series(tracker, wide, series, "full")
        .groupBy(*series.keys)
        .agg(
            F.count_if(abs_diff == 0).alias("n_equal"),
            F.count_if(abs_diff > 0).alias("n_different"),
            F.count_if(F.isnull("total_cases")).alias("n_tracker_only"),
            F.count_if(F.isnull("confirmed")).alias("n_wide_only"),
            F.max(abs_diff).alias("max_gap"),
            F.min_by("date", F.when(abs_diff >= 0, F.struct(-abs_diff, "date"))).alias(
                "max_gap_date"
            ),
        )
    )


def back_project_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate deaths by date of death from deaths by report date.

    Uses Richardson-Lucy deconvolution, assuming a uniform reporting delay of 0 to 9 days. All
    iterations use the same window partitioning and ordering, so they share one shuffle and sort.
    """
    new_deaths = F.greatest(DAILY_SERIES.change(F.col("total_deaths")), F.lit(0))
    totals = deduplicate_daily_lines(
        Feeds(spark, data_dir).read("country_days"), "total_deaths"
    )
    daily_deaths = (
        spread(totals.filter(all_not_null("total_deaths")), *COUNTRY_KEYS)
        .withColumn("reported", new_deaths)
        .transform(every_day, DAILY_SERIES, ["reported"])
        .fillna(0, "reported")
        .withColumn("estimated", F.lit(1.0))
    )
    death_window = DAILY_SERIES.window.rowsBetween(1 - REPORTING_DELAY_DAYS, 0)
    report_window = DAILY_SERIES.window.rowsBetween(0, REPORTING_DELAY_DAYS - 1)
    fitted = F.sum("estimated").over(death_window) / REPORTING_DELAY_DAYS
    correction_ratio = F.coalesce(F.try_divide("reported", fitted), F.lit(0.0))
    next_estimate = F.col("estimated") * F.avg("misfit").over(report_window)
    for _ in range(DECONVOLUTION_STEPS):
        daily_deaths = daily_deaths.withColumn("misfit", correction_ratio).withColumn(
            "estimated", next_estimate
        )
    return daily_deaths.drop("misfit")
