"""Path abstraction over any file system configured in Spark: local, HDFS or an object store."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

_STAGING_FOLDER = "_staging"
_IO_CHUNK_BYTES = 4 << 20


class Location:
    """A file or folder path. All of the library's Hadoop FileSystem API calls go through this class.

    ``is_own`` is true for paths that this process generated with :meth:`fresh` and their descendants.
    Only those can be deleted, so a path from an argument, a config setting or a table is never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, parent: Location | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.is_own = parent is not None and parent.is_own
        self._parent = parent

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self)

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def fresh(self, prefix: str = "") -> Location:
        """Return a unique child path, owned by this process, for the caller to write to."""
        child = self / f"{prefix}{uuid.uuid4().hex}"
        child.is_own = True
        return child

    def qualified_path(self) -> str:
        """Return the absolute path including its scheme, as Spark reports it."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def children(self, *, hidden: bool = False) -> list[Location]:
        """List the folder's entries by name, skipping hidden ones by default. Empty if the folder doesn't exist."""
        if not self.exists():
            return []
        names = sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return [
            self / name for name in names if hidden or not name.startswith((".", "_"))
        ]

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes | memoryview) -> None:
        """Create this file atomically, so readers never see partial ``content``.

        With concurrent writers, exactly one succeeds and the rest get ``FileExistsError``. Without hard
        links, this guarantee requires a rename that atomically rejects an existing target, as on HDFS.
        """
        temp_file = Location(self.spark, self.path.rpartition("/")[0], self).fresh(".")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            with closing(stream):
                for offset in range(0, len(content), _IO_CHUNK_BYTES):
                    stream.write(bytes(content[offset : offset + _IO_CHUNK_BYTES]))
            if not (self._is_local and temp_file._link_as(self)):
                temp_file.move_to(self)
        finally:
            temp_file.delete()

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not exist. A move never overwrites."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            error_type = FileExistsError if target.exists() else OSError
            raise error_type(f"could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete this path recursively. Raise ``PermissionError`` unless this process owns it."""
        if not self.is_own:
            raise PermissionError(
                f"{self.path} was not made by this process, and is left for its owner to remove"
            )
        self._file_system.delete(self._hadoop_path, True)

    def new_draft(self) -> Location:
        """Return a new hidden staging path under this folder, for output that is moved into place once complete."""
        return (self / _STAGING_FOLDER).fresh()

    def drafts(self) -> list[Location]:
        """List the staging folders under this folder, whether in progress or orphaned by a crashed process."""
        return (self / _STAGING_FOLDER).children()

    @contextmanager
    def staging(self) -> Iterator[Location]:
        """Yield a staging folder from :meth:`new_draft` and delete it on exit. It holds only this call's output."""
        staging_folder = self.new_draft()
        try:
            yield staging_folder
        finally:
            staging_folder.delete()

    def _link_as(self, target: Location) -> bool:
        """Hard-link this file to ``target``, returning False if the mount doesn't support links.

        Unlike a local rename, a link never overwrites a concurrent writer's file.
        """
        try:
            os.link(
                *(
                    location.qualified_path().removeprefix("file:")
                    for location in (self, target)
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    @cached_property
    def _is_local(self) -> bool:
        return (
            self.qualified_path().startswith("file:")
            if self._parent is None
            else self._parent._is_local
        )

    @cached_property
    def _path_class(self):
        if self._parent is not None:
            return self._parent._path_class
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _hadoop_path(self):
        return self._path_class(self.path)

    @cached_property
    def _file_system(self):
        if self._parent is not None:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )
