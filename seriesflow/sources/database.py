"""JDBC access to the SQL database that serves the charts.

Spark commits each task's rows separately, so a failed job would leave a partial write and a rerun
task would duplicate rows. Executors therefore write only to staging tables. Once those are complete
and their row counts are verified, a single database transaction publishes the data.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.functions.expressions import any_of, quoted
from seriesflow.operators.changes import DELETED, INSERTED, UNCHANGED, compare_states
from seriesflow.sources.connection import (
    Connection,
    WriteConflictError,
    literal,
    name_beside,
)
from seriesflow.sources.grants import pass_on_grants
from seriesflow.sources.indexes import (
    MAX_KEY_LENGTH,
    Index,
    indexable_text,
    inherited_indexes,
    outgrows,
)
from seriesflow.sources.key_ranges import SCALES, balanced_ranges
from seriesflow.sources.retry import retry_on
from seriesflow.workspace import materialize, materialize_and_count

URL_SETTING = "spark.seriesflow.database.url"
MAX_WRITE_ATTEMPTS = 3

_JDBC_CATALOG_CLASS = (
    "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
)
_IS_KEPT = "_is_kept"


def _serialize_map_columns(df: DataFrame) -> DataFrame:
    map_cols = [name for name, dtype in df.dtypes if dtype.startswith("map<")]
    return df.withColumns({name: F.to_json(quoted(name)) for name in map_cols})


def _get_range_columns(df: DataFrame) -> list[str]:
    return [
        name
        for range_type in SCALES
        for name, dtype in df.dtypes
        if dtype == range_type
    ]


def _validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    key = F.struct(*map(quoted, keys)).alias("key")
    is_invalid = (F.col("count") > 1) | any_of(
        F.col("key")[name].isNull() for name in keys
    )
    if invalid_row := df.groupBy(key).count().filter(is_invalid).first():
        raise ValueError(
            f"This key is incomplete or repeated: {invalid_row.key.asDict()}"
        )


@dataclass(frozen=True)
class Database:
    """A database defined by a JDBC URL, extra options such as `user`, and a connection limit."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database | None:
        """The database that `spark.seriesflow.database.url` names, if it is set."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else None

    @classmethod
    def configured_or_temporary(cls, spark: SparkSession) -> Database:
        """Return the configured database, falling back to a new in-memory one in local mode."""
        if database := cls.from_settings(spark):
            return database
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Executors cannot see an embedded database; set {URL_SETTING}."
            )
        spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
        return cls(f"jdbc:derby:memory:charts_{uuid.uuid4().hex[:8]};create=true")

    @property
    def _options(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "numPartitions": str(self.max_connections),
            "preferTimestampNTZ": "true",
        }
        return {**defaults, **self.options, "url": self.url}

    def connect(self, spark: SparkSession) -> AbstractContextManager[Connection]:
        """Open a connection for executing individual SQL statements."""
        return Connection.open(spark, self._options)

    def has(self, spark: SparkSession, table: str) -> bool:
        """Return whether `table` exists."""
        with self.connect(spark) as connection:
            return connection.has(table)

    def table(self, spark: SparkSession, table: str) -> DataFrame:
        """Return `table` with filter and aggregate pushdown, for queries with small results.

        The URL and options are stored in the session config under `spark.sql.catalog`.
        """
        options = {**self._options, "numPartitions": "1", "pushDownAggregate": "true"}
        digest = hashlib.sha256(
            json.dumps(options, sort_keys=True).encode()
        ).hexdigest()
        catalog = f"database_{digest[:16]}"
        for option, value in options.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG_CLASS)
        with self.connect(spark) as connection:
            parts = [catalog, *connection.stored_name(table)]
        return spark.table(".".join(f"`{part}`" for part in parts))

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read `table` over parallel connections, using balanced range partitions on `split_by`.

        The default partition column is the first date, timestamp or integer column, in that order
        of preference. The remaining columns of those types are used to split skewed values. A table
        with no such column is read over a single connection.
        """
        table_df = spark.read.jdbc(self.url, table, properties=self._options)
        if not (
            partition_cols := [*filter(None, [split_by]), *_get_range_columns(table_df)]
        ):
            return table_df
        dtypes = dict(table_df.dtypes)
        partition_dtypes = {name: dtypes.get(name, "absent") for name in partition_cols}
        with self.connect(spark) as connection:
            predicates = balanced_ranges(
                connection, table, partition_dtypes, self.max_connections
            )
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._options
        )

    def create_if_absent(self, spark: SparkSession, table: str, schema: str) -> None:
        """Create an empty `table` unless it exists or a concurrent writer creates it first."""
        if self.has(spark, table):
            return
        try:
            self._write(table, spark.createDataFrame([], schema).limit(0))
        except Exception:
            if not self.has(spark, table):
                raise

    def replace(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite `table` with `df`; see `replace_all`."""
        self.replace_all(df.sparkSession, {table: df})

    def replace_all(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace all `tables`, allowing schema changes. On failure, none is modified.

        Each DataFrame is evaluated more than once. Maps have no SQL type and are stored as JSON.
        Before the swap, each new table inherits the old one's indexes (see `inherited_indexes`) and
        is indexed on the default partition column of `read`, which is the date that charts filter
        on. Grants are copied too, but constraints are not: unique indexes become non-unique.

        A table with dependent objects, such as views, is kept and only its rows are replaced. This
        fails if its schema would change or a foreign key would cascade the delete.
        """
        tables = {table: _serialize_map_columns(df) for table, df in tables.items()}
        indexes = {table: self._next_indexes(table, df) for table, df in tables.items()}
        with self._staging(spark) as stage:
            staging_tables = {
                table: stage(table, df, **indexable_text(df, indexes[table]))
                for table, df in tables.items()
            }
            with self.connect(spark) as connection:
                for table, staging_table in staging_tables.items():
                    for index in sorted(indexes[table]):
                        connection.create_index(staging_table, index)
                    pass_on_grants(connection, table, staging_table)
                # Retry the swap so that a deadlock with a reader does not discard the staged rows.
                retry_on(
                    WriteConflictError,
                    lambda: connection.swap_in(staging_tables),
                    MAX_WRITE_ATTEMPTS,
                )

    def sync(
        self, table: str, df: DataFrame, keys: Sequence[str], tolerance: float = 0.0
    ) -> DataFrame:
        """Synchronize `table` with `df`, writing only the inserts, updates and deletes.

        Returns the `keys` from both sides with their `action`; see `compare_states`. Keys must be
        unique and non-null. Changes are applied atomically. If the table is missing, has a
        different schema or has columns that are too narrow, it is replaced and all rows are
        reported as inserted. Changes are rejected if deleting a row's old version would cascade
        through a foreign key.
        """
        spark = df.sparkSession
        df = materialize(_serialize_map_columns(df), "next-state")
        _validate_primary_key(df, keys)
        target_df = self.read(spark, table) if self.has(spark, table) else None
        if (
            target_df is None
            or dict(target_df.dtypes) != dict(df.dtypes)
            or outgrows(df, target_df)
        ):
            self.replace(table, df)
            return df.select(*map(quoted, keys), F.lit(INSERTED).alias("action"))

        is_changed = F.col("action") != UNCHANGED
        diff_df = compare_states(target_df, df, keys, tolerance)
        diff_df = diff_df.withColumn("new", F.when(is_changed, F.col("new")))
        diff_df, n_changed = materialize_and_count(diff_df, "changes", is_changed)
        if n_changed:
            self._apply(table, diff_df.filter(is_changed), keys, dict(df.dtypes))
        return diff_df.select("key.*", "action")

    def insert_numbered(
        self,
        spark: SparkSession,
        table: str,
        row: Mapping[str, int | date | str],
        sequence_col: str | None,
        group_cols: Sequence[str] = (),
    ) -> None:
        """Insert `row`, setting `sequence_col` (if given) to the next number within `group_cols`.

        Sequences start at 0. Concurrent writers to the same group each get a distinct number.
        """
        bind_params = [value for value in row.values() if isinstance(value, str)]
        values = {
            name: "?" if isinstance(row[name], str) else literal(row[name])
            for name in row
        }

        def insert_row() -> None:
            with self.connect(spark) as connection, connection.transaction(
                locking=table
            ):
                quote = connection.quoted
                if sequence_col:
                    predicate = " AND ".join(
                        f"{quote(name)} = {values[name]}" for name in group_cols
                    )
                    query = f"SELECT MAX({quote(sequence_col)}) FROM {table} WHERE {predicate or '1 = 1'}"
                    (max_sequence,) = connection.first_row(query)
                    values[sequence_col] = literal(
                        0 if max_sequence is None else int(max_sequence) + 1
                    )
                columns_sql = ", ".join(map(quote, values))
                values_sql = ", ".join(values.values())
                connection.execute(
                    f"INSERT INTO {table} ({columns_sql}) VALUES ({values_sql})",
                    *bind_params,
                )

        retry_on(WriteConflictError, insert_row)

    def _next_indexes(self, table: str, df: DataFrame) -> set[Index]:
        with self.connect(df.sparkSession) as connection:
            existing_indexes = connection.indexes(table)
            supports_null_varchar = connection.takes_null_varchar
        range_indexes = {(name,) for name in _get_range_columns(df)[:1]}
        return range_indexes | inherited_indexes(
            table, existing_indexes, df, supports_null_varchar
        )

    def _write(self, table: str, df: DataFrame, **options: str) -> None:
        df.write.jdbc(self.url, table, properties={**self._options, **options})

    @contextmanager
    def _staging(self, spark: SparkSession) -> Iterator[Callable[..., str]]:
        """Yield a function that writes staging tables, and drop any that remain on exit."""
        staging_tables = []

        def stage(target_table: str, df: DataFrame, **options: str) -> str:
            n_rows = df.count()

            def write_and_verify() -> str:
                staging_tables.append(name := name_beside(target_table, "staged"))
                self._write(name, df, **options)
                with self.connect(spark) as connection:
                    (n_written,) = connection.first_row(f"SELECT COUNT(*) FROM {name}")
                if int(n_written) != n_rows:
                    raise WriteConflictError(
                        f"{n_written} rows arrived for {target_table}, not {n_rows}."
                    )
                return name

            return retry_on(WriteConflictError, write_and_verify, MAX_WRITE_ATTEMPTS)

        try:
            yield stage
        finally:
            with self.connect(spark) as connection:
                for name in filter(connection.has, staging_tables):
                    connection.execute(f"DROP TABLE {name}")

    def _apply(
        self,
        table: str,
        changes: DataFrame,
        keys: Sequence[str],
        dtypes: Mapping[str, str],
    ) -> None:
        """Stage the changes, then delete old row versions and insert new ones atomically."""
        spark = changes.sparkSession
        action = F.col("action")
        n_to_delete = changes.filter(action != INSERTED).count()
        values = [
            F.col("key" if name in keys else "new")[name].alias(name) for name in dtypes
        ]
        staging_df = changes.select(
            *values, (action != DELETED).cast("int").alias(_IS_KEPT)
        )

        with self._staging(spark) as stage:
            staging_table = stage(
                table, staging_df, **indexable_text(staging_df, [keys])
            )
            with self.connect(spark) as connection:
                quote = connection.quoted
                columns_sql = ", ".join(map(quote, dtypes))
                join_condition = " AND ".join(
                    f"s.{quote(name)} = {connection.comparable(table, name, 2 * MAX_KEY_LENGTH)}"
                    for name in keys
                )
                is_staged = (
                    f"EXISTS (SELECT 1 FROM {staging_table} s WHERE {join_condition})"
                )
                upserts_query = f"SELECT {columns_sql} FROM {staging_table} WHERE {quote(_IS_KEPT)} = 1"
                connection.create_index(staging_table, keys)
                if n_to_delete:
                    connection.require_no_cascade(table)
                with connection.transaction(locking=table):
                    if (
                        connection.execute(f"DELETE FROM {table} WHERE {is_staged}")
                        != n_to_delete
                    ):
                        raise WriteConflictError(
                            f"{table} has changed meanwhile, or does not tell its keys apart."
                        )
                    connection.execute(
                        f"INSERT INTO {table} ({columns_sql}) {upserts_query}"
                    )
