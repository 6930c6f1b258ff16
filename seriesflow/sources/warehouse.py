"""Versioned tables with atomic commits.

Spark's overwrite mode deletes a table before it writes the new one, so a failed job leaves charts
without data. Here every write goes to a new folder and is committed by creating a small versioned
manifest that lists the table's folders. Until the commit, readers see the previous snapshot.

Nothing is ever deleted: `StoredTable.unused_folders` lists what a retention policy may remove.
Concurrency is optimistic: if two writers start from the same snapshot, only one can commit and the
other may retry.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriesflow.functions.dates import month_label
from seriesflow.sources.paths import SharedPath
from seriesflow.workspace import cached, new_shared_path

# Compaction intervals, in versions. At each one, an append compacts that interval's writes.
MERGE_SPANS = (32, 1_024)


@dataclass(frozen=True)
class Partitioning:
    """A partition spec for `<name>=<label>` folders.

    Partition values must be low-cardinality, path-safe and non-null. If `gathered` is set, a
    rebalance shuffle colocates each partition's rows and splits large partitions. Otherwise every
    task writes a file to every partition it has rows for.
    """

    name: str
    label: Column
    gathered: bool = True

    @classmethod
    def by_month(cls, date_column: str, gathered: bool = True) -> Partitioning:
        """Partition by the month of `date_column`."""
        return cls("month", month_label(F.col(date_column)), gathered)

    @classmethod
    def by_hash(cls, key: str, num_buckets: int) -> Partitioning:
        """Hash-partition by `key` into a fixed number of buckets."""
        return cls("bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("string"))

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions `df` according to this spec."""
        labelled_df = df.withColumn(self.name, self.label)
        output_df = (
            labelled_df.hint("rebalance", self.name) if self.gathered else labelled_df
        )
        return output_df.write.partitionBy(self.name)


@dataclass(frozen=True)
class Manifest:
    """Metadata for a table snapshot: its schema, data folders and ingestion progress."""

    version: int = 0
    schema: Mapping[str, Any] | None = None
    folders: Sequence[str] = ()
    progress: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Draft:
    """A fully written but uncommitted snapshot of a table and, optionally, its quarantine."""

    table: StoredTable
    manifest: Manifest
    quarantine: Draft | None = None

    def read(self) -> DataFrame:
        """Read the staged rows so they can be validated before publishing."""
        return self.table.read(self.manifest)

    def publish(self) -> StoredTable:
        """Commit the draft as the current snapshot. Fails if another writer committed first."""
        self.table.manifest_path(self.manifest.version).create_text(
            json.dumps(asdict(self.manifest))
        )
        if self.quarantine:
            self.quarantine.publish()
        return self.table


@dataclass(frozen=True)
class StoredTable:
    """A file-based table that is updated atomically from one snapshot to the next."""

    path: SharedPath
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def manifest_path(self, version: int) -> SharedPath:
        """Return the path of the manifest for `version`."""
        return self.path / f"manifests/{version:010d}.json"

    def manifest(self) -> Manifest:
        """Return the current manifest, or an empty one at version 0 if nothing is committed."""
        version = self._latest_version()
        if not version:
            return Manifest()
        return Manifest(**json.loads(self.manifest_path(version).read_text()))

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self.manifest_path(1).exists()

    def folders(self) -> list[str]:
        """Return the current snapshot's folder URIs, for external readers."""
        return [(self.path / folder).uri for folder in self.manifest().folders]

    def unused_folders(self) -> list[str]:
        """List superseded or failed write folders that the current snapshot does not reference."""
        referenced = {folder.split("/")[0] for folder in self.manifest().folders} | {
            "manifests"
        }
        return [
            (self.path / name).uri
            for name in self.path.children()
            if name not in referenced
        ]

    def read(self, manifest: Manifest | None = None) -> DataFrame:
        """Read a snapshot, by default the current one. Later writes do not affect the result."""
        manifest = manifest or self.manifest()
        if not manifest.version:
            raise FileNotFoundError(f"There is no table at {self.path.uri}.")
        return self._load(StructType.fromJson(manifest.schema), manifest.folders)

    def draft(
        self,
        df: DataFrame,
        progress: Mapping[str, Any] | None = None,
        base: Manifest | None = None,
    ) -> Draft:
        """Stage `df` as the snapshot after `base` or the current one. The schema may change."""
        return self._write(df, base or self.manifest(), [], progress or {})

    def replace(
        self, df: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> StoredTable:
        """Atomically overwrite the table with `df`."""
        return self.draft(df, progress).publish()

    def append(
        self, df: DataFrame, batch_id: int | None = None, base: Manifest | None = None
    ) -> StoredTable:
        """Append `df`, creating the table if needed. Replaying a `batch_id` is a no-op.

        If `base` is given, this fails unless it is still the current snapshot.

        Recent appends are compacted periodically, so a stream leaves about one write per thousand
        batches. A row is rewritten at most once for each interval in `MERGE_SPANS`.
        """
        manifest = base or self.manifest()
        if batch_id is not None and batch_id <= manifest.progress.get("batch_id", -1):
            return self
        self._require_same_columns(df, manifest)
        progress = manifest.progress if batch_id is None else {"batch_id": batch_id}
        version = manifest.version + 1
        cutoff_version = version - max(
            span for span in (1, *MERGE_SPANS) if version % span == 0
        )
        retained_folders = [
            folder
            for folder in manifest.folders
            if int(folder.split("-")[1]) <= cutoff_version
        ]
        if folders_to_compact := sorted({*manifest.folders} - {*retained_folders}):
            df = df.union(self._load(df.schema, folders_to_compact))
        return self._write(df, manifest, retained_folders, progress).publish()

    def rewrite(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        schema: StructType,
        progress: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Overwrite the partitions affected by `changes_df` with `merge_fn` applied to their rows.

        Other partitions are neither read nor written. A missing table is treated as an empty table
        with `schema`.
        """
        manifest = self.manifest()
        retained_folders = []
        if (partitioning := self.partitioning) and manifest.folders:
            partition_values = (
                changes_df.select(partitioning.label).distinct().collect()
            )
            if not partition_values:
                return self
            affected_suffixes = tuple(
                f"/{partitioning.name}={value}" for (value,) in partition_values
            )
            retained_folders = [
                folder
                for folder in manifest.folders
                if not folder.endswith(affected_suffixes)
            ]
        merged_df = merge_fn(
            self._load(schema, sorted({*manifest.folders} - {*retained_folders}))
        )
        self._require_same_columns(merged_df, manifest)
        return self._write(
            merged_df, manifest, retained_folders, progress or manifest.progress
        ).publish()

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        progress: Mapping[str, Any] | None = None,
    ) -> StoredTable:
        """Upsert `df`, replacing existing rows that match on `keys`.

        Keys must be non-null and must not move between partitions.
        """
        with cached(df):

            def merge(existing_df: DataFrame) -> DataFrame:
                return (
                    existing_df.join(df, list(keys), "anti")
                    .select(df.columns)
                    .union(df)
                )

            return self.rewrite(df, merge, df.schema, progress)

    def _latest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so a few probes suffice even after thousands of streaming commits.
        """

        def is_missing(version: int) -> bool:
            return not self.manifest_path(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _require_same_columns(self, df: DataFrame, manifest: Manifest) -> None:
        table_schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else df.schema
        )
        if table_schema.simpleString() != df.schema.simpleString():
            raise ValueError(
                f"{self.path.uri} holds {table_schema.simpleString()}, not {df.schema.simpleString()}."
            )

    def _load(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        reader = self.path.spark.read.format(self.file_format).options(**self.options)
        return reader.schema(schema).load(
            [(self.path / folder).uri for folder in folders]
        )

    def _write(
        self,
        df: DataFrame,
        manifest: Manifest,
        retained_folders: Sequence[str],
        progress: Mapping[str, Any],
    ) -> Draft:
        version = manifest.version + 1
        name = f"write-{version:06d}-{uuid.uuid4().hex[:8]}"
        target = self.path / name
        partitioning = self.partitioning
        writer = partitioning.writer(df) if partitioning else df.write
        writer.format(self.file_format).options(**self.options).save(target.uri)
        new_folders = (
            [f"{name}/{child}" for child in target.children() if "=" in child]
            if partitioning
            else [name]
        )
        return Draft(
            self,
            Manifest(
                version,
                df.schema.jsonValue(),
                [*retained_folders, *new_folders],
                progress,
            ),
        )


@dataclass(frozen=True)
class Warehouse:
    """A root folder for tables, their quarantine tables and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder for a one-off run."""
        return cls(spark, new_shared_path(spark, "warehouse"))

    def path(self, name: str) -> SharedPath:
        """Resolve `name` relative to the warehouse root."""
        return SharedPath(self.spark, self.root) / name

    def table(self, name: str, partitioning: Partitioning | None = None) -> StoredTable:
        """Return table `name`. Only writers need to specify `partitioning`."""
        return StoredTable(self.path(name), partitioning)

    def quarantine(
        self, name: str, partitioning: Partitioning | None = None
    ) -> StoredTable:
        """Return the quarantine for table `name`: rejected input rows with their reasons."""
        return self.table(f"quarantine/{name}", partitioning)

    def draft(
        self,
        name: str,
        df: DataFrame,
        rejected_df: DataFrame | None = None,
        **options: str,
    ) -> Draft:
        """Stage the next snapshots of table `name` and its quarantine, to be published together.

        `options` are passed to the table's Parquet writer.
        """
        quarantine_draft = (
            None if rejected_df is None else self.quarantine(name).draft(rejected_df)
        )
        return replace(
            replace(self.table(name), options=options).draft(df),
            quarantine=quarantine_draft,
        )

    def split(
        self,
        name: str,
        df: DataFrame,
        is_rejected: Column,
        columns: Sequence[str] = (),
        quarantine_columns: Sequence[str] = (),
    ) -> Draft:
        """Route each row to table `name` or its quarantine, in one pass and without caching.

        The table exposes `columns` and the quarantine exposes `quarantine_columns`; both default to
        all columns. Their files come from a single write and contain every column, so external
        readers should select the columns listed in the manifest.
        """
        table = self.table(
            name, Partitioning("rejected", is_rejected.cast("string"), False)
        )
        quarantine = self.quarantine(name)
        staged_manifest = table.draft(df).manifest
        rejected_folders = [
            folder for folder in staged_manifest.folders if folder.endswith("=true")
        ]
        for folder in rejected_folders:
            (quarantine.path / folder.partition("/")[0]).make_folder()
            (table.path / folder).move_to(quarantine.path / folder)
        accepted_folders = [
            folder
            for folder in staged_manifest.folders
            if folder not in rejected_folders
        ]

        def build_manifest(
            version: int, column_names: Sequence[str], folders: Sequence[str]
        ) -> Manifest:
            schema = StructType(
                [df.schema[column] for column in column_names or df.columns]
            )
            return Manifest(version, schema.jsonValue(), folders)

        quarantine_manifest = build_manifest(
            quarantine.manifest().version + 1, quarantine_columns, rejected_folders
        )
        return Draft(
            table,
            build_manifest(staged_manifest.version, columns, accepted_folders),
            Draft(quarantine, quarantine_manifest),
        )

    def store(
        self, name: str, df: DataFrame, rejected_df: DataFrame | None = None
    ) -> DataFrame:
        """Overwrite table `name` and its quarantine, then read the table back."""
        return self.draft(name, df, rejected_df).publish().read()
