"""Country and city queries over the knowledge graph's triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.numbers import parse_count
from seriesflow.operators.graph import shortest_paths
from seriesflow.sources.feeds import Feeds
from seriesflow.workspace import materialize, run_concurrently

# Knowledge graph IDs of the properties and the class used in this module.
POPULATION = "P1082"
COUNTRY_CODE = "P298"
INSTANCE_OF = "P31"
SUBCLASS_OF = "P279"
COUNTRY = "P17"
LOCATED_IN = "P131"
LABEL = "label"
CITY = "Q515"


def select_statements(
    triples_df: DataFrame, predicate: str, subject_col: str, object_col: str
) -> DataFrame:
    """Select a predicate's subjects and non-null objects as `subject_col` and `object_col`."""
    matching_df = triples_df.filter(
        (F.col("predicate") == predicate) & F.isnotnull("obj")
    )
    return matching_df.select(
        F.col("subject").alias(subject_col), F.col("obj").alias(object_col)
    )


def select_english_labels(
    triples_df: DataFrame, subject_col: str, label_col: str
) -> DataFrame:
    """Select each subject's distinct English labels as `subject_col` and `label_col`."""
    return select_statements(
        triples_df.filter(F.col("lang") == "en"), LABEL, subject_col, label_col
    ).distinct()


def select_city_countries(triples_df: DataFrame) -> DataFrame:
    """Return each `city` with its country `entity`."""
    cities_df = select_statements(triples_df, INSTANCE_OF, "city", "kind").filter(
        F.col("kind") == CITY
    )
    return select_statements(triples_df, COUNTRY, "city", "entity").join(
        cities_df.distinct(), "city", "semi"
    )


def get_entities_with_cities(triples_df: DataFrame) -> DataFrame:
    """Return the distinct entities that have a city. Map-side aggregation handles the key skew."""
    return select_city_countries(triples_df).select("entity").distinct()


def population_from_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country code, English label and population of every entity that has a city.

    Only the label is nullable. An entity with multiple values produces one row per combination.
    """
    triples_df = Feeds(spark, data_dir).read("graph_triples")
    codes_df = select_statements(triples_df, COUNTRY_CODE, "entity", "countrycode")
    populations_df = (
        select_statements(triples_df, POPULATION, "entity", "population")
        .withColumn("population", parse_count(F.col("population")))
        .filter(F.isnotnull("population"))
    )
    return (
        codes_df.distinct()
        .join(get_entities_with_cities(triples_df), "entity")
        .join(populations_df.distinct(), "entity")
        .join(
            select_english_labels(triples_df, "entity", "countrylabel"),
            "entity",
            "left",
        )
        .select("entity", "countrycode", "countrylabel", "population")
    )


def _shortest_paths_by_predicate(
    triples_df: DataFrame, predicate: str, targets_df: DataFrame
) -> DataFrame:
    return shortest_paths(
        select_statements(triples_df, predicate, "node", "parent"), targets_df
    )


def resolve_city_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city to every enclosing country or territory that has a country code.

    City subclasses and `located in` relationships are both resolved transitively. `hops` is the
    length of the shortest path.
    """
    triples_df = Feeds(spark, data_dir).read("graph_triples")
    codes_df = select_statements(
        triples_df, COUNTRY_CODE, "entity", "countrycode"
    ).distinct()
    city_class_df = spark.range(1).select(F.lit(CITY).alias("target"))
    subclasses_df, ancestors_df = run_concurrently(
        spark,
        lambda: _shortest_paths_by_predicate(triples_df, SUBCLASS_OF, city_class_df),
        lambda: _shortest_paths_by_predicate(
            triples_df, LOCATED_IN, codes_df.select(F.col("entity").alias("target"))
        ),
    )

    city_types_df = city_class_df.union(subclasses_df.select("node")).toDF("kind")
    cities_df = select_statements(triples_df, INSTANCE_OF, "city", "kind").join(
        city_types_df, "kind", "semi"
    )
    return (
        ancestors_df.withColumnsRenamed({"node": "city", "target": "entity"})
        .join(cities_df, "city", "semi")
        .join(materialize(codes_df, "codes"), "entity")
        .select("city", "entity", "countrycode", "hops")
    )
