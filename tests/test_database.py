"""Tests for replacing, reading and syncing database tables. All failures are simulated."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from seriesflow.sources.database import Database
from tests.builders import day, make_dataframe, hour
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal, collect_rows

SCHEMA = "code string, date date, cases bigint, rate double, note string"
KEYS = ["code", "date"]
EXISTING_ROWS = [
    ("a", day(1), 2**60, 1.0, None),
    ("a", day(2), 2**60, 1.0, None),
    ("A", day(1), None, None, "kept"),
    ("b", day(1), 1, 1.0, ""),
    ("b", day(2), 1, 1.0, "x"),
    ("it's", day(1), 1, 1.0, "withdrawn"),
]
INCOMING_ROWS = [
    ("a", day(1), 2**60, 1.0 + 1e-9, None),
    ("a", day(2), 2**60 + 1, 1.0, None),
    ("A", day(1), None, None, "kept"),
    ("b", day(1), 1, None, ""),
    ("b", day(2), 1, 1.001, None),
    ("€", day(3), None, None, None),
]


def table_names(spark, database):
    tables = database.table(spark, "sys.systables").select("TABLENAME", "TABLETYPE")
    return sorted(name for name, table_type in tables.collect() if table_type == "T")


def make_failing_df(spark):
    """Build a DataFrame whose last write task fails after earlier tasks have committed."""
    df = spark.range(0, 400, 1, 4)
    return df.withColumn(
        "note", F.assert_true(F.col("id") < 399, "made-up fault").cast("string")
    )


def test_failed_write_leaves_existing_tables_unchanged(spark, database):
    database.replace_all(
        spark,
        dict.fromkeys(["one", "two"], make_dataframe(spark, SCHEMA, EXISTING_ROWS)),
    )
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up fault"):
        database.replace_all(
            spark, {"one": spark.range(1), "two": make_failing_df(spark)}
        )
    with pytest.raises(SPARK_JOB_ERRORS, match="made-up fault"):
        database.replace("three", make_failing_df(spark))
    assert table_names(spark, database) == ["ONE", "TWO"]
    assert_rows_equal(database.read(spark, "one"), EXISTING_ROWS)
    assert_rows_equal(database.read(spark, "two"), EXISTING_ROWS)


def test_duplicates_from_task_retry_are_never_visible(spark, database, monkeypatch):
    database.replace("charts", spark.range(1))
    original_write, snapshots = Database._write, []

    def write_with_duplicates_once(self, table, rows, **options):
        original_write(
            self, table, rows if snapshots else rows.union(rows.limit(2)), **options
        )
        snapshots.append(collect_rows(database.read(spark, "charts")))

    monkeypatch.setattr(Database, "_write", write_with_duplicates_once)
    database.replace("charts", spark.range(5))
    assert snapshots == [[(0,)], [(0,)]]
    assert_rows_equal(database.read(spark, "charts"), [(n,) for n in range(5)])
    assert table_names(spark, database) == ["CHARTS"]


def test_replace_creates_date_index(spark, database):
    for _ in range(2):
        database.replace("charts", make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    with database.connect(spark) as connection:
        index_info = connection.link.getMetaData().getIndexInfo(
            None, None, "CHARTS", False, True
        )
        assert [
            index_info.getString("COLUMN_NAME") for _ in iter(index_info.next, False)
        ] == ["date"]


def create_indexed_table(spark, database, table):
    """Create `table` with a user-defined unique key and two secondary indexes."""
    columns = (
        '"code" VARCHAR(9), "date" DATE, "cases" BIGINT, "note" VARCHAR(20), "gone" INT'
    )
    with database.connect(spark) as connection:
        connection.execute(f'CREATE TABLE {table} ({columns}, UNIQUE ("code", "date"))')
        connection.create_index(table, ["cases"])
        connection.create_index(table, ["gone", "cases"])


def get_indexes(spark, database, table):
    with database.connect(spark) as connection:
        return connection.indexes(table)


@pytest.mark.parametrize("name", ["charts", '"Health data"."daily.charts"'])
def test_replace_preserves_existing_indexes(spark, database, name):
    create_indexed_table(spark, database, name)
    for rows in ([], EXISTING_ROWS * 2, EXISTING_ROWS):
        database.replace(name, make_dataframe(spark, SCHEMA, rows))
        assert get_indexes(spark, database, name) == {
            ("code", "date"),
            ("cases",),
            ("date",),
        }
        assert_rows_equal(database.read(spark, name), rows)
    sync_result = database.sync(
        name, make_dataframe(spark, SCHEMA, INCOMING_ROWS), KEYS, tolerance=1e-6
    )
    assert sync_result.filter("action = 'unchanged'").count() == 2
    assert set(collect_rows(database.read(spark, name))) == {
        EXISTING_ROWS[0],
        *INCOMING_ROWS[1:],
    }


@pytest.mark.parametrize("code", ["long " * 100, None], ids=["long", "null"])
def test_replace_logs_indexes_it_cannot_recreate(spark, database, caplog, code):
    create_indexed_table(spark, database, "charts")
    rows = [*EXISTING_ROWS, (code, day(1), 1, 1.0, None)]
    database.replace("charts", make_dataframe(spark, SCHEMA, rows))
    assert get_indexes(spark, database, "charts") == {("cases",), ("date",)}
    assert_rows_equal(database.read(spark, "charts"), rows)
    assert "('code', 'date')" in caplog.text and "('gone', 'cases')" in caplog.text


def test_sync_replaces_table_when_string_exceeds_indexed_column_length(spark, database):
    create_indexed_table(spark, database, "charts")
    database.replace("charts", make_dataframe(spark, SCHEMA, EXISTING_ROWS[:2]))
    rows = [EXISTING_ROWS[0], ("long " * 100, *EXISTING_ROWS[1][1:])]
    database.sync("charts", make_dataframe(spark, SCHEMA, rows), ["date"])
    assert_rows_equal(database.read(spark, "charts"), rows)


def test_replace_ignores_indexes_of_same_named_table_in_other_schema(spark, database):
    create_indexed_table(spark, database, "archive.charts")
    for _ in range(2):
        database.replace("charts", make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    assert get_indexes(spark, database, "charts") == {("date",)}


@pytest.mark.parametrize("name", ["health.Charts", '"Health data"."daily.charts"'])
def test_supports_schema_qualified_and_quoted_table_names(spark, database, name):
    database.replace(name, spark.range(1))
    database.replace(name, make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    database.sync(name, make_dataframe(spark, SCHEMA, INCOMING_ROWS), KEYS)
    assert_rows_equal(database.table(spark, name), INCOMING_ROWS)


@pytest.mark.parametrize(
    ("kind", "value", "outliers"),
    [
        ("date", lambda n: day(n // 5), [date(1803, 1, 1), date(9999, 12, 31)]),
        (
            "timestamp_ntz",
            lambda n: hour(n * 0.7),
            [datetime(1901, 1, 1), datetime.max],
        ),
        ("bigint", lambda n: n * n, [-(2**31), 2**32]),
    ],
)
def test_read_partitions_are_balanced_despite_outliers(
    spark, database, kind, value, outliers
):
    rows = [("x", key) for key in [*map(value, range(2_000)), *outliers, None, None]]
    database.replace("charts", make_dataframe(spark, f"note string, key {kind}", rows))
    stored_df = database.read(spark, "charts")
    assert_rows_equal(stored_df, rows)
    partition_sizes = Counter(collect_rows(stored_df.select(F.spark_partition_id())))
    assert len(partition_sizes) == database.max_connections
    assert max(partition_sizes.values()) <= 1.5 * len(rows) / len(partition_sizes)


@pytest.mark.parametrize("busy_day", [None, day(0), day(150), date.max])
@pytest.mark.parametrize("n_others", [0, 1_200])
def test_read_splits_skewed_date_across_partitions(spark, database, busy_day, n_others):
    dates = [*[busy_day] * 600, *(day(n // 4) for n in range(n_others))]
    rows = [
        (row_date, None, 7, n if n % 50 else None) for n, row_date in enumerate(dates)
    ]
    database.replace(
        "charts",
        make_dataframe(spark, "date date, empty bigint, same bigint, id int", rows),
    )
    stored_df = database.read(spark, "charts")
    assert_rows_equal(stored_df, rows)
    partition_sizes = Counter(collect_rows(stored_df.select(F.spark_partition_id())))
    assert len(partition_sizes) == database.max_connections
    assert max(partition_sizes.values()) <= 1.5 * len(rows) / len(partition_sizes)


def test_rows_appended_after_partition_planning_are_read_once(spark, database):
    rows = [(row_date, n) for row_date in (None, day(5), day(9)) for n in range(100)]
    late_rows = [
        (row_date, n)
        for row_date in (None, *map(day, range(3, 12)))
        for n in (None, -1, 50, 999)
    ]
    database.replace("charts", make_dataframe(spark, "date date, id bigint", rows))
    stored_df = database.read(spark, "charts")
    make_dataframe(spark, "date date, id bigint", late_rows).write.jdbc(
        database.url, "charts", "append"
    )
    assert_rows_equal(stored_df, [*rows, *late_rows])


@pytest.mark.parametrize("keys", [[], [None, None], [day(1)] * 3, [None, day(1)]])
@pytest.mark.parametrize("n_connections", [1, 8])
def test_read_returns_all_rows_with_low_cardinality_partition_column(
    spark, database, keys, n_connections
):
    rows = [(key,) for key in keys]
    database.replace("charts", make_dataframe(spark, "date date", rows))
    assert_rows_equal(
        replace(database, max_connections=n_connections).read(spark, "charts"), rows
    )


def test_read_rejects_string_partition_column(spark, database):
    database.replace("charts", make_dataframe(spark, "note string", [("x",)]))
    assert_rows_equal(database.read(spark, "charts"), [("x",)])
    with pytest.raises(ValueError, match="Cannot split by note"):
        database.read(spark, "charts", split_by="note")


def test_sync_writes_only_changed_rows_and_is_idempotent(spark, database, monkeypatch):
    database.replace("charts", make_dataframe(spark, SCHEMA, EXISTING_ROWS))
    original_write = Database._write
    written_counts = []

    def write_spy(self, table, rows, **options):
        written_counts.append(rows.count())
        original_write(self, table, rows, **options)

    monkeypatch.setattr(Database, "_write", write_spy)
    actions = [
        "unchanged",
        "updated",
        "unchanged",
        "updated",
        "updated",
        "inserted",
        "deleted",
    ]
    assert_rows_equal(
        database.sync(
            "charts", make_dataframe(spark, SCHEMA, INCOMING_ROWS), KEYS, tolerance=1e-6
        ),
        [
            (*row[:2], action)
            for row, action in zip([*INCOMING_ROWS, EXISTING_ROWS[-1]], actions)
        ],
    )
    assert set(collect_rows(database.read(spark, "charts"))) == {
        EXISTING_ROWS[0],
        *INCOMING_ROWS[1:],
    }

    rerun_result = database.sync(
        "charts", make_dataframe(spark, SCHEMA, INCOMING_ROWS), KEYS, tolerance=1e-6
    )
    assert_rows_equal(rerun_result, [(*row[:2], "unchanged") for row in INCOMING_ROWS])
    assert written_counts == [5] and table_names(spark, database) == ["CHARTS"]


def test_sync_handles_missing_table_schema_change_and_empty_input(spark, database):
    assert_rows_equal(
        database.sync("charts", spark.range(1), ["id"]), [(0, "inserted")]
    )
    schema_change_result = database.sync(
        "charts", make_dataframe(spark, SCHEMA, EXISTING_ROWS), KEYS
    )
    assert_rows_equal(
        schema_change_result, [(*row[:2], "inserted") for row in EXISTING_ROWS]
    )
    empty_input_result = database.sync(
        "charts", make_dataframe(spark, SCHEMA, []), KEYS
    )
    assert_rows_equal(
        empty_input_result, [(*row[:2], "deleted") for row in EXISTING_ROWS]
    )
    assert database.read(spark, "charts").isEmpty()


@pytest.mark.parametrize("faulty", [EXISTING_ROWS[0], (None, day(1))])
def test_sync_rejects_duplicate_and_null_keys(spark, database, faulty):
    with pytest.raises(ValueError, match="incomplete or repeated"):
        database.sync(
            "charts", make_dataframe(spark, SCHEMA, [*EXISTING_ROWS, faulty]), KEYS
        )
    assert not database.has(spark, "charts")
