"""Cluster regions by the shape of their case curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.dates import month_label
from seriesflow.operators.kmeans import fit_centres, nearest_centre, squared_distance
from seriesflow.plans.regional.readings import DAILY_SERIES, get_daily_readings
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.warehouse import Warehouse
from seriesflow.workspace import materialize

NUM_CLUSTERS = 4
MIN_READINGS = 100


def compute_monthly_increases(reports: DataFrame) -> DataFrame:
    """Return monthly case increases (map `rises`) and totals for regions with enough readings."""
    increase = F.greatest(DAILY_SERIES.change(F.col("ncumul_conf")), F.lit(0))
    return (
        get_daily_readings(reports, "ncumul_conf")
        .withColumn("rise", increase)
        .groupBy("region_code", month_label(F.col("report_date")).alias("month"))
        .agg(F.sum("rise").alias("rise"), F.count("*").alias("n_readings"))
        .groupBy("region_code")
        .agg(
            F.sum("rise").alias("total_rise"),
            F.sum("n_readings").alias("n_readings"),
            F.map_from_entries(F.collect_list(F.struct("month", "rise"))).alias(
                "rises"
            ),
        )
        .filter((F.col("n_readings") >= MIN_READINGS) & (F.col("total_rise") > 0))
        .drop("n_readings")
    )


def _compute_cluster_profiles(clustered: DataFrame, months: list[str]) -> DataFrame:
    mean_shares = [F.avg(F.col("profile")[index]) for index in range(len(months))]
    return clustered.groupBy("cluster_id").agg(
        F.count("*").alias("n_regions"),
        F.lit(months).cast("array<string>").alias("months"),
        F.array(*mean_shares).cast("array<double>").alias("mean_profile"),
    )


def cluster_region_curves(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign regions to four k-means clusters by the share of their cases in each month.

    Stores each cluster's centroid (mean profile) and returns each region's distance to its centroid.
    """
    warehouse = warehouse or Warehouse.temporary(spark)
    monthly_increases = compute_monthly_increases(
        Feeds(spark, data_dir).read("region_reports")
    )
    n_partitions = spark.sparkContext.defaultParallelism
    regions = materialize(
        monthly_increases.repartition(n_partitions, "region_code"), "rises"
    )
    distinct_months = regions.select(F.explode(F.map_keys("rises"))).distinct()
    months = sorted(month for (month,) in distinct_months.collect())
    profile = F.transform(
        F.lit(months).cast("array<string>"),
        lambda month: F.coalesce(F.try_element_at("rises", month), F.lit(0))
        / F.col("total_rise"),
    )
    profiles = regions.select("region_code", "total_rise", profile.alias("profile"))
    profiles = materialize(profiles, "profiles")
    fitted_centroids = fit_centres(profiles, "region_code", "profile", NUM_CLUSTERS)
    clustered = profiles.withColumn(
        "cluster_id", nearest_centre("profile", fitted_centroids)["cluster"]
    )
    centroids = warehouse.store(
        "models/curve_clusters", _compute_cluster_profiles(clustered, months)
    )

    distance = F.sqrt(squared_distance("profile", "mean_profile"))
    return clustered.join(centroids, "cluster_id").select(
        "region_code", "total_rise", "cluster_id", distance.alias("distance")
    )
