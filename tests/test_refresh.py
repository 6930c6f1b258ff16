"""Tests for the refresh job, its log, the panels that query its tables, and the CLI."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seriesflow import cli
from seriesflow.plans.operations.refresh import (
    TOGGLEABLE_TABLES,
    refresh,
    refresh_tables,
)
from seriesflow.sources.feeds import Feeds
from tests.builders import day

ALL_SWITCHES_OFF = dict.fromkeys(TOGGLEABLE_TABLES, False)
ANNUAL_PANELS = ["deaths_per_1000", "inhabitants"]


class FeedsWithBrokenReports(Feeds):
    def read(self, name, all_columns=False):
        df = super().read(name, all_columns)
        if name != "region_reports":
            return df
        return df.withColumn("remark", F.raise_error("made-up fault").cast("string"))


def test_cli_refresh_fails_without_countries(spark, land, warehouse):
    with pytest.raises(SystemExit, match="No country"):
        cli.main(["refresh", "--feeds", land(), "--warehouse", warehouse.root])
    assert not Path(warehouse.root).exists()
