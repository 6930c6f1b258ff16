"""ISO 3166 country codes, the fallback for deployments without their own country list."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def load_iso_countries(spark: SparkSession) -> DataFrame:
    """Load the JVM's country codes in the `countries` feed schema, with `of_interest` false."""
    locale = getattr(spark._jvm, "java.util.Locale")
    countries = {code: locale("", code) for code in locale.getISOCountries()}
    columns = {
        "alpha2": list(countries),
        "alpha3": [country.getISO3Country() for country in countries.values()],
        "country_name": [
            country.getDisplayCountry(locale.ENGLISH) for country in countries.values()
        ],
        "continent": pa.nulls(len(countries), pa.string()),
        "of_interest": [False] * len(countries),
    }
    return spark.createDataFrame(pa.table(columns))
