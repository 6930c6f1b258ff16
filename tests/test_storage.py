"""Tests for stored tables, text exports, the database, the shared directory and feed formats."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seriesflow import workspace
from seriesflow.plans.countries.codes import get_configured_countries
from seriesflow.plans.countries.wide_feed import country_extract
from seriesflow.sources.database import Database
from seriesflow.sources.feeds import SPLITTABLE_SETTING, Feeds
from seriesflow.sources.text_files import read_csv
from seriesflow.sources.warehouse import Draft, Manifest, Partitioning
from tests.builders import day, make_dataframe
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal, collect_rows

SCHEMA = "id int, date date, note string"


def with_injected_failure(df):
    return df.filter(F.isnull(F.assert_true(F.col("id") < 2, "made-up fault")))


def test_replace_overwrites_data_and_schema_without_affecting_earlier_reads(
    spark, warehouse
):
    table = warehouse.table("t")
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(2)).read()
    (first_folder,) = table.folders()
    table.replace(make_dataframe(spark, SCHEMA, [(7, day(1), "x")]))
    assert_rows_equal(table.read(), [(7, day(1), "x")])
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert table.unused_folders() == [first_folder]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t").replace(spark.range(1))
    failing_df = with_injected_failure(spark.range(3))
    for write in (table.replace, table.append, lambda df: table.upsert(df, ["id"])):
        with pytest.raises(SPARK_JOB_ERRORS, match="made-up fault"):
            write(failing_df)
        assert_rows_equal(table.read(), [(0,)])


def test_only_one_of_two_concurrent_drafts_is_published(spark, warehouse):
    table = warehouse.table("t")
    first_draft = table.draft(spark.range(1))
    second_draft = table.draft(spark.range(2))
    assert not table.exists()
    first_draft.publish()
    with pytest.raises(FileExistsError):
        second_draft.publish()
    assert table.read().count() == 1


def test_manifest_resolves_to_latest_version(warehouse):
    table = warehouse.table("t")
    for version in range(1, 20):
        Draft(table, Manifest(version)).publish()
        assert table.manifest().version == version


def test_append_skips_duplicate_batches_and_rejects_schema_mismatch(spark, warehouse):
    table = warehouse.table("t", Partitioning.by_hash("id", 2))
    for batch_id in (0, 1, 1, 0):
        table.append(spark.range(batch_id + 1), batch_id)
    assert_rows_equal(table.read(), [(0,), (0,), (1,)])
    with pytest.raises(ValueError, match="holds"):
        table.append(make_dataframe(spark, SCHEMA, []))


@pytest.mark.parametrize("buckets", [0, 2])
def test_appends_are_compacted_up_to_largest_merge_span(
    spark, warehouse, monkeypatch, buckets
):
    monkeypatch.setattr("seriesflow.sources.warehouse.MERGE_SPANS", (2, 4))
    table = warehouse.table(
        "t", Partitioning.by_hash("id", buckets) if buckets else None
    )
    for batch_id in range(11):
        table.append(spark.range(batch_id, batch_id + 2, numPartitions=1), batch_id)
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up fault"):
        table.append(with_injected_failure(spark.range(3)), 11)
    assert_rows_equal(table.read(), [(n,) for n in [*range(11), *range(1, 12)]])
    assert {int(folder.split("-")[1]) for folder in table.manifest().folders} == {
        4,
        8,
        10,
        11,
    }


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t", Partitioning.by_month("date"))
    rows = [(1, day(1), "a"), (2, day(40), "b"), (3, day(41), "c"), (4, None, "d")]
    initial_folders = set(
        table.upsert(make_dataframe(spark, SCHEMA, rows), ["id"]).folders()
    )
    changes = [(2, day(40), "changed"), (5, day(70), "new")]
    table.upsert(make_dataframe(spark, SCHEMA, changes), ["id"])
    assert_rows_equal(table.read(), [rows[0], *rows[2:], *changes])
    unchanged_partitions = {
        Path(folder).name for folder in initial_folders & set(table.folders())
    }
    assert unchanged_partitions == {"month=2021-03", "month=unknown"}


def test_database_url_is_read_from_session_config(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    session.conf.set("spark.seriesflow.database.url", "jdbc:mysql://host/db")
    assert Database.from_settings(session).url == "jdbc:mysql://host/db"


def test_database_repr_hides_credentials():
    # The password is a dummy value.
    assert "secret" not in repr(
        Database("jdbc:mysql://host/db?password=secret", {"x": "secret"})
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = workspace.materialize(spark.range(3), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077", "local[2]"])
def test_shared_dir_is_required_outside_local_mode(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master == "local[2]":
        assert workspace.get_shared_dir(session).startswith("file:///")
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_dir(session)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,x,day,note\n1,1.5,2021-03-01,"a,""b""\nc"\n')
    assert collect_rows(read_csv(spark, str(tmp_path))) == [
        (1, 1.5, day(1), 'a,"b"\nc')
    ]


def test_country_extract_from_csv_files_with_iso_codes(spark, tmp_path):
    countries_df = get_configured_countries(
        Feeds(spark, str(tmp_path)).read("countries"), ["SE", "ch", "GB"]
    )
    assert_rows_equal(countries_df, [("CH", "CHE"), ("GB", "GBR"), ("SE", "SWE")])

    (tmp_path / "countries.csv").write_text("alpha2,alpha3,of_interest\nSE,SWE,true\n")
    (feed_dir := tmp_path / "country_days.csv").mkdir()
    (feed_dir / "1.csv").write_text("iso_code,date,extra\nNOR,one,1\nSWE,two,2\n")
    (feed_dir / "2.csv").write_text(
        "iso_code,date,extra\nSWE,three,3\nNOR,four,4\nSWE,five,\n"
    )
    extract_df = country_extract(spark, str(tmp_path)).select(
        "row_index", "date_text", "extra"
    )
    assert_rows_equal(extract_df, [(1, "two", 2), (2, "three", 3), (4, "five", None)])


def test_read_csv_merges_schemas_across_files(spark, tmp_path):
    (tmp_path / "1 a.csv").write_text('\ufeffid,note,rate\n14.0,"",0.25\n,,NA\n')
    (tmp_path / "2.csv").write_text(
        'code,rate,note,id\r\nNA,1e2,"a\nb",3\r\nx,7,c,""\r\n'
    )
    df = read_csv(
        spark, str(tmp_path), "line bigint, id int, note string", line_id="line"
    )
    assert df.dtypes[3:] == [("code", "string"), ("rate", "double")]
    first_file_rows = [(0, 14, "", None, 0.25), (1, None, None, None, None)]
    assert_rows_equal(
        df, [*first_file_rows, (2, 3, "a\nb", "NA", 100.0), (3, None, "c", "x", 7.0)]
    )

    (tmp_path / "3.csv").write_text("id\n14.5\n")
    with pytest.raises(SPARK_JOB_ERRORS, match="Invalid id: '14.5'"):
        read_csv(spark, str(tmp_path), "id int").collect()


def test_large_csv_file_is_read_in_splits_and_numbered_in_order(spark, tmp_path):
    lines = "".join(f"SWE,{n}\n" for n in range(20_000))
    (path := tmp_path / "country_days.csv").write_text(f"iso_code,total_cases\n{lines}")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    session.conf.set(SPLITTABLE_SETTING, "regions, country_days")
    raw_df = read_csv(
        session, str(path), "iso_code string, total_cases int", multi_line=False
    )
    assert raw_df.select(F.spark_partition_id()).distinct().count() > 10
    numbered_df = Feeds(session, str(tmp_path)).read("country_days")
    assert numbered_df.filter("line_id = total_cases").count() == 20_000


def test_failed_job_leaves_table_and_quarantine_unchanged(spark, warehouse):
    warehouse.store("t", spark.range(1), spark.range(1))
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up fault"):
        warehouse.store("t", with_injected_failure(spark.range(3)), spark.range(5))
    assert (
        warehouse.table("t").read().count()
        == warehouse.quarantine("t").read().count()
        == 1
    )


def test_small_month_partition_is_written_as_one_file_regardless_of_task_count(
    spark, warehouse
):
    date_col = F.date_add(F.lit(day(1)), (F.col("id") % 90).cast("int")).alias("date")
    table = warehouse.table("t", Partitioning.by_month("date"))
    assert (
        len(
            table.replace(spark.range(0, 1600, 1, 16).select(date_col))
            .read()
            .inputFiles()
        )
        == 3
    )


def test_split_evaluates_each_row_once_and_selects_columns_per_output(spark, warehouse):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def get_rejection_reason(row_id):
        udf_calls.add(1)
        return "odd" if row_id % 2 else None

    df = spark.range(6).select(
        "id", (-F.col("id")).alias("value"), get_rejection_reason("id").alias("reason")
    )
    draft = warehouse.split("t", df, F.isnotnull("reason"), ["value"], ["reason", "id"])
    assert not warehouse.table("t").exists() and not warehouse.quarantine("t").exists()
    assert_rows_equal(draft.publish().read(), [(0,), (-2,), (-4,)])
    assert_rows_equal(
        warehouse.quarantine("t").read(), [("odd", 1), ("odd", 3), ("odd", 5)]
    )
    assert udf_calls.value == 6
