"""Tests for the physical plan properties that determine how jobs behave at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from seriesflow import catalog
from seriesflow.operators import partitioning
from seriesflow.operators.chunks import ChunkedSeries
from seriesflow.operators.cut_points import CHUNK
from seriesflow.operators.series import Series
from seriesflow.plans.regional import loading
from seriesflow.sources.feeds import Feeds
from tests.builders import hour, make_report, write_feeds

JOBS = catalog.discover_jobs()


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Return a session that plans small tables like large ones, with auto-broadcast disabled."""
    monkeypatch.setattr(partitioning, "SPLIT_BYTES", 0)
    session = spark.newSession()
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "maxMetadataStringLength": "1000",
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle, from last to first."""
    keys = re.findall(r"\bExchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", names) for names in keys]


def test_salting_splits_identical_rows_across_chunks(spark, land):
    events = Feeds(spark, land(events=[(1, hour(1), "view", 1.0)] * 8_000)).read(
        "events"
    )
    salted = events.withColumn("salt", partitioning.stable_salt(events))
    chunked = ChunkedSeries.split(salted, Series(["event_type"], ["ts", "salt"]))
    assert (
        chunked.labelled.groupBy(CHUNK).count().agg(F.max("count")).first()[0] < 1_000
    )
    assert (
        spark.range(1).select(partitioning.stable_salt(spark.range(1))).first()[0] == 0
    )


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Write multi-file feeds with reports skewed towards one region and return the directory."""
    codes = [f"R{n}" for n in range(40)]
    rows = [
        make_report(
            n,
            codes[0 if n % 4 else n // 4 % 40],
            n // 20,
            current_hosp=n if n % 3 else None,
        )
        for n in range(8_000)
    ]
    regions = [(code, None, "AA", 1.0) for code in codes]
    countries = [("AA", "AAA", "A", None, True)]
    landing_dir = write_feeds(
        tmp_path_factory.mktemp("landed"),
        region_reports=rows,
        regions=regions,
        countries=countries,
    )
    output_dir = tmp_path_factory.mktemp("skewed")
    for name in ("region_reports", "regions", "countries"):
        Feeds(spark, landing_dir).read(name).repartition(8).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "job", ["approx_reporting_delay", "report_populations", "configured_region_reports"]
)
def test_region_lookup_uses_skew_join(at_scale, skewed_dir, job):
    assert "skew=true" in get_final_plan(JOBS[job](at_scale, skewed_dir))


def test_report_validation_uses_skew_join(at_scale, skewed_dir):
    feeds = Feeds(at_scale, skewed_dir)
    validated = loading.with_validation_verdicts(
        feeds.read("region_reports"), feeds.read("regions")
    )
    assert "skew=true" in get_final_plan(validated)
