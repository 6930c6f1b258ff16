"""Intermediate stages of the portal jobs, exposed as standalone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import all_not_null
from seriesflow.plans.portal.links import announced_files, page_links
from seriesflow.sources.feeds import Feeds


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links to each absolute URL in the crawled pages."""
    links = page_links(Feeds(spark, data_dir).read("portal_pages")).filter(
        all_not_null("absolute_url")
    )
    return links.groupBy("absolute_url").agg(F.count("*").alias("n_links"))


def announced_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads linked from notices, with the latest landed file (null if not fetched)."""
    feeds = Feeds(spark, data_dir)
    return announced_files(feeds.read("portal_pages"), feeds.read("landed_files"))
