"""Intermediate stages of the country jobs, exposed as tables for tracing data lineage."""

from __future__ import annotations

from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import DOTTED_DATE, parse_date
from seriesflow.functions.numbers import parse_count, parse_strict
from seriesflow.operators.chunks import with_row_index
from seriesflow.operators.joins import lookup, overlay_corrections
from seriesflow.operators.reshape import with_alias_rows
from seriesflow.operators.selection import keep_last
from seriesflow.plans.countries import graph, tracker, wide_feed
from seriesflow.plans.countries.case_metrics import (
    CORRECTED_DAYS,
    copy_codes,
    series_with_corrections,
)
from seriesflow.plans.countries.codes import get_configured_countries, with_alpha3
from seriesflow.plans.countries.corrections import (
    CORRECTED_COUNTRY,
    WORKBOOK,
    dated_rows,
    death_cells,
)
from seriesflow.plans.countries.population import raw_bindings
from seriesflow.plans.deliveries.contents import typed_cells
from seriesflow.sources.feeds import Feeds

SPARSE_MEASURES = ["hosp_patients", "icu_patients", "people_vaccinated"]


def mirror_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses by mirror and HTTP status, and add each status's reason phrase."""
    status_lookup = pa.table(
        {
            "status": pa.array([status.value for status in HTTPStatus], pa.int32()),
            "meaning": [status.phrase for status in HTTPStatus],
        }
    )
    responses_df = Feeds(spark, data_dir).read("tracker_responses")
    counts_df = responses_df.groupBy("mirror_host", "status").agg(
        F.count("*").alias("n_responses")
    )
    return lookup(counts_df, spark.createDataFrame(status_lookup), "status")


def poll_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first successful mirror for each poll, omitting polls where all mirrors failed."""
    responses_df = tracker.get_first_successful_responses(
        Feeds(spark, data_dir).read("tracker_responses")
    )
    return responses_df.select(*tracker.POLL_KEYS, *tracker.MIRROR_ORDER, "mirror_host")


def answered_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations in every successful response, with their history entry counts."""
    responses_df = (
        Feeds(spark, data_dir)
        .read("tracker_responses")
        .filter(tracker.is_successful_response())
    )
    locations_df = tracker.locations(
        tracker.parse_response_bodies(responses_df), "response_id"
    )
    return locations_df.withColumn(
        "n_entries", F.array_size(F.map_keys("history"))
    ).drop("history")


def configured_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national locations of the configured countries in each feed's latest document."""
    feeds = Feeds(spark, data_dir)
    documents = tracker.get_latest_documents(feeds.read("tracker_responses"))
    locations_df = tracker.get_configured_locations(
        documents, get_configured_countries(feeds.read("countries"))
    )
    return locations_df.select("feed_id", "metric", "countrycode", "pos")


def chosen_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the configured locations, keeping each country's last entry in each array."""
    locations_df = configured_locations(spark, data_dir)
    return keep_last(locations_df, ["feed_id", "metric", "countrycode"], ["pos"])


def polled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all national totals from the first successful response of each poll."""
    responses_df = tracker.get_first_successful_responses(
        Feeds(spark, data_dir).read("tracker_responses")
    )
    locations_df = tracker.national_locations(
        tracker.parse_response_bodies(responses_df), *tracker.POLL_KEYS
    )
    return tracker.unfold_history(locations_df)


def reported_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cases and deaths by outbreak, configured country and date."""
    feeds = Feeds(spark, data_dir)
    documents = tracker.get_latest_documents(feeds.read("tracker_responses"))
    return tracker.build_country_series(
        documents, get_configured_countries(feeds.read("countries"))
    )


def series_before_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported series, plus an uncorrected copy for each country with a workbook."""
    codes_df = copy_codes(Feeds(spark, data_dir).workbooks("corrected_deaths"))
    series_df = reported_series(spark, data_dir).join(
        codes_df, CORRECTED_COUNTRY, "left"
    )
    return with_alias_rows(series_df, "countrycode", F.col("copy_code")).drop(
        "copy_code"
    )


def overlaid_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corrected country's reported deaths and the totals that replace them."""
    series_df, totals_df = series_with_corrections(Feeds(spark, data_dir))
    corrected_df = overlay_corrections(
        series_df, totals_df, CORRECTED_DAYS, "total_deaths"
    )
    return corrected_df.select(
        "feed_id", "countrycode", "date", "deaths", "total_deaths"
    )


def correction_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the daily deaths sheet in each country's latest workbook."""
    return typed_cells(
        death_cells(Feeds(spark, data_dir).workbooks("corrected_deaths"))
    )


def correction_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of each daily deaths sheet, before workbook-level validation."""
    parsed_df = dated_rows(
        death_cells(Feeds(spark, data_dir).workbooks("corrected_deaths"))
    )
    return parsed_df.filter(F.isnull("reason")).select(
        *WORKBOOK, "row_no", "date", "deaths"
    )


def population_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bindings from well-formed population query responses, as strings."""
    return (
        raw_bindings(Feeds(spark, data_dir))
        .filter(~F.col("is_malformed"))
        .drop("is_malformed")
    )


def stated_populations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return every population value in the graph, both raw and parsed.

    Unparseable values become null, or fail the job if `strict` is set.
    """
    triples_df = Feeds(spark, data_dir).read("graph_triples")
    populations_df = graph.select_statements(
        triples_df, graph.POPULATION, "entity", "population_text"
    )
    text = F.col("population_text")
    population = (
        parse_strict(parse_count, text, "population") if strict else parse_count(text)
    )
    return populations_df.withColumn("population", population)


def countries_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities that at least one city references as its country."""
    return graph.get_entities_with_cities(Feeds(spark, data_dir).read("graph_triples"))


def labelled_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities, with English labels, that qualify an entity with a code as a country."""
    triples_df = Feeds(spark, data_dir).read("graph_triples")
    codes_df = graph.select_statements(
        triples_df, graph.COUNTRY_CODE, "entity", "countrycode"
    )
    return (
        graph.select_city_countries(triples_df)
        .join(
            graph.select_english_labels(triples_df, "city", "citylabel"), "city", "left"
        )
        .join(codes_df, "entity")
        .select("city", "citylabel", "entity", "countrycode")
        .distinct()
    )


def region_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's alpha-3 country code, which links regional charts to national ones."""
    feeds = Feeds(spark, data_dir)
    regions_df = feeds.read("regions").select("region_code", "alpha2")
    return with_alpha3(regions_df, "alpha2", feeds.read("countries"))


def configured_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the wide feed to the configured countries."""
    feeds = Feeds(spark, data_dir)
    countries = get_configured_countries(feeds.read("countries"))
    return feeds.read("country_days").filter(wide_feed.is_configured(countries))


def line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive row index to each line of the wide feed."""
    lines_df = Feeds(spark, data_dir).read("country_days").select("line_id", "feed_id")
    return with_row_index(lines_df, ["line_id"])


def line_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each wide feed line's date, with a separate best-effort parse of dotted dates."""
    text = F.col("date_text")
    date_cols = {"date": parse_date(text), "dotted_date": parse_date(text, DOTTED_DATE)}
    return (
        Feeds(spark, data_dir)
        .read("country_days")
        .select("line_id", text)
        .withColumns(date_cols)
    )


def filled_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the wide feed's sparse measures by row position."""
    daily_df = wide_feed.deduplicate_daily_lines(
        Feeds(spark, data_dir).read("country_days"), *SPARSE_MEASURES
    )
    interpolated_cols = {
        name: wide_feed.DAILY_SERIES.interpolate(name, "position")
        for name in SPARSE_MEASURES
    }
    indexed_df = daily_df.withColumn("position", wide_feed.DAILY_SERIES.position())
    return indexed_df.withColumns(interpolated_cols).drop("position")
