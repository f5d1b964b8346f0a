"""Lightweight file operations on any Hadoop file system configured for Spark."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Backup subfolder for previous versions of overwritten tables.
REPLACED = ".replaced"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A local, HDFS or object-store folder, for marker files and listings. Spark does data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str = ""):
        return self._hadoop_path(self.child(name))

    def child(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return posixpath.join(self.path, name)

    def uri(self) -> str:
        """Return the folder's fully qualified URI, in the format Spark uses."""
        return self._file_system.makeQualified(self._locate()).toString()

    def absolute_path(self) -> str:
        """Return the folder's absolute path, without the scheme and host."""
        return self._file_system.makeQualified(self._locate()).toUri().getPath()

    def pattern(self) -> str:
        """Return the path for Spark readers: escaped if it exists, otherwise left as a glob."""
        return escape_glob_path(self.path) if self.has("") else self.path

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._locate())

    def has(self, name: str) -> bool:
        """Check whether the named file or subfolder exists."""
        return self._file_system.exists(self._locate(name))

    def has_folder(self, name: str = "") -> bool:
        """Check whether the named entry (by default, this path itself) is a directory."""
        return self._file_system.isDirectory(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._file_system.listStatus(self._locate(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def matching_files(self, pattern: str) -> list[str]:
        """Return the sorted names of files matching a glob pattern, including hidden files."""
        entries = self._file_system.globStatus(self._locate(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries if entry.isFile())

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._file_system.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._file_system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. The file must not already exist."""
        temp_path = self._locate(
            posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        )
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._locate(name)
        ):
            raise FileExistsError(self.child(name))

    def _move(self, source, target) -> None:
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(source, target):
            raise OSError(f"cannot move {source} to {target}")

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield a staging path that replaces this folder when the block exits successfully.

        Existing content stays in place until then and is preserved on failure. On success it is
        moved to the sibling ``.replaced`` folder, where it can be restored or deleted. If this
        folder does not exist yet, its own path is yielded and nothing is staged.
        """
        current_path = self._file_system.makeQualified(self._locate())
        if not self._file_system.exists(current_path):
            yield self.path
            return
        version = f"{current_path.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_path = self._hadoop_path(current_path.getParent(), f".{version}")
        backup_path = self._hadoop_path(
            current_path.getParent(), f"{REPLACED}/{version}"
        )
        try:
            yield staging_path.toString()
            self._move(current_path, backup_path)
            self._move(staging_path, current_path)
        except BaseException:
            if not self._file_system.exists(current_path):
                self._move(backup_path, current_path)
            self._file_system.delete(staging_path, True)
            raise
