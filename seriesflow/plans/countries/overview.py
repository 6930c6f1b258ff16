"""Daily country overview combining cases and deaths with testing and hospitalization metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import per_million, safe_ratio
from seriesflow.operators.joins import lookup
from seriesflow.operators.reshape import union_tables
from seriesflow.operators.series import Series
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.plans.countries.population import checked_bindings, populations
from seriesflow.plans.countries.tracker import (
    METRICS,
    build_country_series,
    get_latest_documents,
)
from seriesflow.plans.countries.wide_feed import deduplicate_daily_lines, is_configured
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse

DAILY_SERIES = Series(["feed_id", "countrycode"], ["date"])
COUNTRY_DAY_KEYS = [*DAILY_SERIES.keys, *DAILY_SERIES.order]
WIDE_FEED_MEASURES = ["total_cases", "total_deaths", "new_tests", "hosp_patients"]


def _combine_sources(feeds: Feeds, countries: DataFrame) -> DataFrame:
    """Merge both sources into one row per country and day. Later windows reuse the shuffle."""
    tracker_df = build_country_series(
        get_latest_documents(feeds.read("tracker_responses")), countries
    )
    wide_df = deduplicate_daily_lines(
        feeds.read("country_days").filter(is_configured(countries)), *WIDE_FEED_MEASURES
    )
    union_df = union_tables(
        tracker_df.select(*COUNTRY_DAY_KEYS, *METRICS, F.lit(True).alias("is_tracked")),
        wide_df.withColumnRenamed("iso_code", "countrycode"),
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in union_df.columns
        if name not in COUNTRY_DAY_KEYS
    ]
    return (
        union_df.repartition(*DAILY_SERIES.keys)
        .groupBy(COUNTRY_DAY_KEYS)
        .agg(*agg_exprs)
    )


def country_daily_overview(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write cases, deaths, 7-day tests and hospitalizations for each configured country.

    Cases and deaths come from the tracker if it has any data for the country, and otherwise from
    the wide feed. The sources disagree, so mixing them would create discontinuities. Weekly metrics
    cover the trailing seven calendar days, and the test total is null unless all seven have data.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    feeds = Feeds(spark, data_dir)
    countries = get_configured_countries(feeds.read("countries"))
    # Safe to broadcast: at most one row per alpha-2 code.
    populations_df = F.broadcast(
        populations(checked_bindings(feeds)).join(countries, "countrycode", "semi")
    )

    is_tracked = F.max("is_tracked").over(DAILY_SERIES.whole)
    window_7d = DAILY_SERIES.days(-6, 0)
    case_cols = {
        "case_source": F.when(is_tracked, "tracker").otherwise("wide"),
        "confirmed": F.when(is_tracked, F.col("confirmed")).otherwise(
            F.col("total_cases")
        ),
        "deaths": F.when(is_tracked, F.col("deaths")).otherwise(F.col("total_deaths")),
    }
    weekly_cols = {
        "cases_7d": F.col("confirmed")
        - F.max("confirmed").over(DAILY_SERIES.days(-7, -7)),
        "tests_7d": F.when(
            F.count("new_tests").over(window_7d) == 7,
            F.sum("new_tests").over(window_7d),
        ),
    }
    daily_df = (
        _combine_sources(feeds, countries)
        .withColumns(case_cols)
        .withColumns(weekly_cols)
    )
    overview_df = lookup(daily_df, populations_df, "countrycode").select(
        *COUNTRY_DAY_KEYS,
        *case_cols,
        *weekly_cols,
        safe_ratio(F.col("cases_7d"), F.col("tests_7d")).alias("cases_per_test"),
        per_million(F.col("tests_7d")).alias("tests_per_million"),
        per_million(F.col("hosp_patients")).alias("hosp_per_million"),
    )
    return warehouse.store("country_daily_overview", overview_df)
