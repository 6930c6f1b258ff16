"""Change detection for job inputs, based only on file metadata."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow import __version__
from seriesflow.operators.reshape import union_tables
from seriesflow.sources.feeds import Feeds
from seriesflow.sources.paths import SharedPath
from seriesflow.sources.warehouse import Draft, Manifest, StoredTable, Warehouse


@dataclass(frozen=True)
class Source:
    """A feed, or one `kind` of its files. Kinds in `kind=<kind>` partitions are tracked separately."""

    feed: str
    kind: str = ""


def _list_feed_files(feeds: Feeds, feed: str, uri: str) -> DataFrame:
    files_df = feeds.spark.read.load(uri, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        F.lit(feed).alias("feed"),
        F.regexp_extract("path", "/kind=([^/]+)/", 1).alias("kind"),
        F.xxhash64("path", "length", "modificationTime").alias("hash"),
    )


@dataclass(frozen=True)
class FileListing:
    """The file count and a hash of file paths, sizes and modification times, per feed and kind."""

    digests: list[tuple[str, str, int, int]]

    @classmethod
    def of(cls, feeds: Feeds, sources: Collection[Source]) -> FileListing:
        """List the source files in one job without opening them. Call this before reading them."""
        paths = {
            feed: feeds.locate(feed) for feed in {source.feed for source in sources}
        }
        listings = [
            _list_feed_files(feeds, feed, path.uri)
            for feed, path in paths.items()
            if path
        ]
        if not listings:
            return cls([])
        digests_df = (
            union_tables(*listings)
            .groupBy("feed", "kind")
            .agg(F.count("*"), F.bit_xor("hash"))
        )
        return cls(sorted(map(tuple, digests_df.collect())))

    def fingerprint(self, sources: Collection[Source], **settings: object) -> str:
        """Return a hash of the sources' listings, the job's `settings` and the library version."""
        source_digests = [
            (feed, kind, *stats)
            for feed, kind, *stats in self.digests
            if any(
                s.feed == feed and (s.kind == kind or "" in (s.kind, kind))
                for s in sources
            )
        ]
        serialized = json.dumps([__version__, source_digests, settings], sort_keys=True)
        return hashlib.sha256(serialized.encode()).hexdigest()


def _fingerprint_metadata(manifest: Manifest, fingerprint: str) -> dict[str, object]:
    # Appends and upserts carry `progress` forward, so record the version to detect them.
    return {"fingerprint": fingerprint, "stamped_version": manifest.version}


def with_fingerprint(draft: Draft, fingerprint: str) -> Draft:
    """Return the draft with the input fingerprint recorded in its table and quarantine manifests."""
    manifest = replace(
        draft.manifest, progress=_fingerprint_metadata(draft.manifest, fingerprint)
    )
    return Draft(
        draft.table,
        manifest,
        draft.quarantine and with_fingerprint(draft.quarantine, fingerprint),
    )


def is_up_to_date(warehouse: Warehouse, name: str, fingerprint: str) -> bool:
    """Return whether table `name` and its quarantine, if any, were last built with `fingerprint`."""
    table = warehouse.table(name)
    quarantine = warehouse.quarantine(name)
    targets = [table, quarantine] if quarantine.exists() else [table]
    manifests = (target.manifest() for target in targets)
    return all(
        manifest.progress == _fingerprint_metadata(manifest, fingerprint)
        for manifest in manifests
    )


def _unpublished_manifest_path(
    table: StoredTable, version: int, fingerprint: str
) -> SharedPath:
    return table.path / f"manifests/unpublished/{version:010d}-{fingerprint}.json"


def _count_draft_files(draft: Draft) -> int:
    return sum(
        len((draft.table.path / folder).children()) for folder in draft.manifest.folders
    )


def shelve(draft: Draft, fingerprint: str) -> None:
    """Save a completed draft that cannot be published yet. It stays invisible to readers."""
    entries = [
        (asdict(d.manifest), _count_draft_files(d))
        for d in (draft, draft.quarantine)
        if d
    ]
    with suppress(FileExistsError):
        _unpublished_manifest_path(
            draft.table, draft.manifest.version, fingerprint
        ).create_text(json.dumps(entries))


def find_reusable_draft(
    warehouse: Warehouse, name: str, fingerprint: str
) -> Draft | None:
    """Return an earlier run's unpublished draft of table `name` with the same fingerprint, if any.

    A draft is invalidated when the table or its quarantine changes, or any of its files is deleted.
    """
    table = warehouse.table(name)
    manifest_path = _unpublished_manifest_path(
        table, table.manifest().version + 1, fingerprint
    )
    if not manifest_path.exists():
        return None
    drafts = []
    entries = json.loads(manifest_path.read_text())
    for target, (manifest_dict, n_files) in zip(
        [table, warehouse.quarantine(name)], entries
    ):
        drafts.append(draft := Draft(target, Manifest(**manifest_dict)))
        if (
            draft.manifest.version != target.manifest().version + 1
            or _count_draft_files(draft) != n_files
        ):
            return None
    return Draft(table, drafts[0].manifest, *drafts[1:])
