"""Paths on any file system accessible to the Spark session."""

from __future__ import annotations

import errno
import os
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{child}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _link_to(self, source: SharedPath) -> bool:
        """Create this path as a hard link to `source`, or return False if that is unsupported.

        On a locally mounted file system, only linking fails atomically if the target exists.
        """
        source_uri, target_uri = (
            self._file_system.makeQualified(path._path).toUri()
            for path in (source, self)
        )
        if target_uri.getScheme() != "file":
            return False
        try:
            os.link(source_uri.getPath(), target_uri.getPath())
        except OSError as error:
            if error.errno not in (errno.EPERM, errno.ENOTSUP, errno.ENOSYS):
                raise
            return False
        return True

    def qualified(self) -> str:
        """Return the fully qualified URI, which is unambiguous across libraries and machines."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        statuses = self._file_system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        """Create this directory and its parents."""
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this path. An existing target is never overwritten."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self.uri} to {target.uri}.")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file.

        With concurrent writers, one succeeds and the rest get a `FileExistsError`.
        """
        temp_path = SharedPath(self.spark, f"{self.uri}.{uuid.uuid4().hex}.pending")
        with closing(self._file_system.create(temp_path._path)) as stream:
            stream.write(text.encode())
        try:
            if not self._link_to(temp_path):
                temp_path.move_to(self)
        finally:
            self._file_system.delete(temp_path._path, False)
