"""Parse outbreak tracker responses into totals by location and date.

Each mirror response is a JSON document with the full history of every location for each metric.
Locations are filtered and shuffled while their histories are still compact maps, and only then
exploded into one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import SLASHED_DATE, parse_date
from seriesflow.functions.expressions import (
    evaluate_once,
    first_matching_label,
    all_not_null,
)
from seriesflow.operators.partitioning import spread, repartition_for_expansion
from seriesflow.operators.selection import keep_last, keep_latest_payload, reverse
from seriesflow.plans.countries.codes import with_alpha3
from seriesflow.sources.documents import with_parsed_json
from seriesflow.sources.feeds import Feeds
from seriesflow.workspace import materialize

METRICS = ["confirmed", "deaths"]
POLL_KEYS = ["feed_id", "polled_at"]
MIRROR_ORDER = ["priority", "response_id"]
HTTP_OK = 200
NATIONAL_PROVINCE = ""
LOCATION_FIELDS = "country_code: string, province: string, history: map<string, bigint>"


def is_successful_response() -> Column:
    """Return whether a response succeeded. Null-safe, because timeouts have no status."""
    return F.col("status").eqNullSafe(HTTP_OK)


def response_preference_order() -> list[Column | str]:
    """Return sort keys that put the preferred response last: latest poll, then first mirror."""
    return ["polled_at", *map(reverse, MIRROR_ORDER)]


def get_first_successful_responses(responses_df: DataFrame) -> DataFrame:
    """Return the first successful response for each poll, in mirror priority order."""
    return keep_latest_payload(
        responses_df.filter(is_successful_response()),
        POLL_KEYS,
        "response_id",
        response_preference_order(),
    )


def parse_response_bodies(
    responses_df: DataFrame, fields: str = LOCATION_FIELDS
) -> DataFrame:
    """Replace `body` with a `document` parsed with these location `fields`; null if malformed."""
    metric_schema = f"struct<locations: array<struct<{fields}>>>"
    schema = f"struct<{', '.join(f'{name}: {metric_schema}' for name in METRICS)}>"
    return with_parsed_json(
        spread(responses_df, "response_id"), F.col("body"), schema
    ).drop("body")


def get_latest_documents(responses_df: DataFrame) -> DataFrame:
    """Return one row per feed, with its preferred response's `document` or a failure `reason`."""
    order_by = [is_successful_response(), *response_preference_order()]
    latest_df = keep_latest_payload(responses_df, ["feed_id"], "response_id", order_by)
    latest_df = latest_df.withColumn(
        "body", F.when(is_successful_response(), F.col("body"))
    )
    error_conditions = {
        "no mirror answered": ~is_successful_response(),
        "malformed document": F.isnull("document"),
    }
    return parse_response_bodies(latest_df).select(
        "feed_id",
        "response_id",
        "document",
        first_matching_label(error_conditions).alias("reason"),
    )


def locations(documents: DataFrame, *carried: str) -> DataFrame:
    """Explode each metric's locations into rows with `metric`, `pos` and the location fields."""
    location_arrays = [F.col("document")[metric]["locations"] for metric in METRICS]
    locations_by_metric = F.map_from_arrays(F.lit(METRICS), F.array(*location_arrays))
    return (
        documents.select(
            *carried, F.explode(locations_by_metric).alias("metric", "locations")
        )
        .select(*carried, "metric", F.posexplode("locations").alias("pos", "location"))
        .select(*carried, "metric", "pos", "location.*")
    )


def national_locations(documents: DataFrame, *carried: str) -> DataFrame:
    """Return only country-level `locations`. Provinces are dropped, not aggregated."""
    is_national = (F.col("province") == NATIONAL_PROVINCE) & all_not_null(
        "country_code"
    )
    return locations(documents, *carried).filter(is_national).drop("province")


def unfold_history(rows: DataFrame) -> DataFrame:
    """Explode the `history` map into `date` and `total` rows, skipping keys that are not dates."""
    passthrough_cols = rows.drop("history").columns
    date = evaluate_once(parse_date(F.col("day"), SLASHED_DATE))
    return (
        rows.select(*passthrough_cols, F.explode_outer("history").alias("day", "total"))
        .select(*passthrough_cols, date.alias("date"), "total")
        .filter(all_not_null("date"))
    )


def pivot_histories(
    locations_df: DataFrame, keys: Sequence[str], pivot_col: str, sides: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, with the last location's history for each value in `sides`."""
    histories = [
        F.max_by("history", F.when(F.col(pivot_col) == name, F.col("pos"))).alias(name)
        for name in sides
    ]
    return repartition_for_expansion(locations_df, *keys).groupBy(*keys).agg(*histories)


def unfold_pairs(pairs: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Explode the two history columns in `sides` into counts, with one row per date in either.

    `in_both` distinguishes a null count from a missing date. No additional shuffle is needed.
    """
    keys = pairs.drop(*sides).columns
    totals = [
        F.max(F.when(F.col("side_no") == index, F.col("total"))).alias(name)
        for index, name in enumerate(sides)
    ]
    return (
        pairs.select(
            *keys, F.posexplode_outer(F.array(*sides)).alias("side_no", "history")
        )
        .transform(unfold_history)
        .groupBy(*keys, "date")
        .agg(*totals, (F.min("side_no") < F.max("side_no")).alias("in_both"))
    )


def get_configured_locations(
    documents: DataFrame, countries: DataFrame, *carried: str
) -> DataFrame:
    """Return each feed's `national_locations` for the configured countries, with both codes."""
    national_df = national_locations(documents, "feed_id", *carried)
    return national_df.withColumnRenamed("country_code", "alpha2").join(
        countries, "alpha2"
    )


def build_country_series(
    documents: DataFrame, countries: DataFrame, *carried: str
) -> DataFrame:
    """Return `confirmed` and `deaths` by feed, configured country and date in both histories."""
    locations_df = get_configured_locations(documents, countries, *carried)
    keys = ["feed_id", "alpha2", "countrycode", *carried]
    pairs = pivot_histories(locations_df, keys, "metric", METRICS)
    return unfold_pairs(pairs, METRICS).filter("in_both").drop("in_both")


def explode_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed's latest document to long format, with provinces and unknown countries."""
    documents = get_latest_documents(Feeds(spark, data_dir).read("tracker_responses"))
    return unfold_history(locations(documents, "feed_id"))


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national totals and province sums, falling back to the sum if the total is missing.

    Both levels cover the same people, so they are never added together.
    """
    documents = get_latest_documents(Feeds(spark, data_dir).read("tracker_responses"))
    country_keys = ["feed_id", "metric", "country_code"]
    locations_df = locations(documents, "feed_id").filter(
        all_not_null("country_code", "province")
    )
    is_national = F.col("province") == NATIONAL_PROVINCE
    return (
        keep_last(
            repartition_for_expansion(locations_df, *country_keys),
            [*country_keys, "province"],
            ["pos"],
        )
        .transform(unfold_history)
        .filter(all_not_null("total"))
        .groupBy(*country_keys, "date")
        .agg(
            F.max(F.when(is_national, F.col("total"))).alias("country_total"),
            F.sum(F.when(~is_national, F.col("total"))).alias("province_sum"),
            F.count_if(~is_national).alias("n_provinces"),
        )
        .withColumn("total", F.coalesce("country_total", "province_sum"))
    )


def map_country_codes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Map each distinct raw country code in successful tracker responses to its alpha-3 code.

    Unknown codes map to null. If `strict` is set, the job fails with a list of them instead.
    """
    feeds = Feeds(spark, data_dir)
    responses_df = feeds.read("tracker_responses").filter(is_successful_response())
    raw_codes_df = (
        locations(
            parse_response_bodies(responses_df, "country_code: string"), "feed_id"
        )
        .filter(all_not_null("country_code"))
        .groupBy("country_code")
        .agg(
            F.count("*").alias("n_locations"),
            F.count_distinct("feed_id").alias("n_feeds"),
        )
    )
    if strict:
        raw_codes_df = materialize(raw_codes_df, "spellings")
    mapped_df = with_alpha3(
        raw_codes_df, "country_code", feeds.read("countries"), strict
    )
    return mapped_df.select("country_code", "alpha3", "n_locations", "n_feeds")
