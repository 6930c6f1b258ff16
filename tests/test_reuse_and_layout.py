"""Tests for draft reuse across refreshes, table layouts, and data skipping in panel queries."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from seriesflow.plans.operations.refresh import refresh
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.fingerprints import (
    FileListing,
    Source,
    shelve,
    find_reusable_draft,
)


def drop_rows(data_dir, feed, n_rows):
    path = Path(data_dir) / f"{feed}.parquet"
    pq.write_table(pq.read_table(path)[n_rows:], path)


@pytest.mark.parametrize("change", ["input", "table", "quarantine", "files"])
def test_cached_draft_is_invalidated_by_any_change(spark, warehouse, change):
    draft = warehouse.draft("numbers", spark.range(3), spark.range(1))
    shelve(draft, "old")
    cached_draft = find_reusable_draft(warehouse, "numbers", "old")
    assert (cached_draft.manifest, cached_draft.quarantine) == (
        draft.manifest,
        draft.quarantine,
    )

    if change in ("table", "quarantine"):
        getattr(warehouse, change)("numbers").replace(spark.range(2))
    elif change == "files":
        next(Path(draft.table.path.uri).glob("write-*/*.parquet")).unlink()
    assert (
        find_reusable_draft(warehouse, "numbers", "new" if change == "input" else "old")
        is None
    )


def test_new_file_changes_only_fingerprints_of_matching_sources(spark, tmp_path):
    sources = [
        Source("landed_files", "a"),
        Source("landed_files", "b"),
        Source("landed_files"),
    ]

    def add_file_and_get_fingerprints(relative_path):
        (path := tmp_path / "landed_files" / relative_path).parent.mkdir(
            parents=True, exist_ok=True
        )
        path.write_text("x")
        listing = FileListing.of(
            Feeds(spark, str(tmp_path)), [*sources, Source("absent")]
        )
        return [listing.fingerprint([source]) for source in sources]

    before = add_file_and_get_fingerprints("kind=a/1.csv")
    after = add_file_and_get_fingerprints("kind=b/region_code=Z/2.csv")
    assert [old == new for old, new in zip(before, after)] == [True, False, False]


def count_scanned_rows(df):
    """Run the query and return the total number of rows output by its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )
