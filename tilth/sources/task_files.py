"""Direct file I/O from tasks, for formats that have no Spark source or sink."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

from tilth.folders import Folder


@dataclass(frozen=True)
class TaskFolder:
    """A shared directory accessed through Arrow, by absolute path or a URI such as ``s3://...``."""

    uri: str

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "TaskFolder":
        """Create a ``TaskFolder``, resolving the path the same way Spark does."""
        return cls(
            Folder(spark, path)
            .uri()
            .removeprefix("file:")
            .replace("s3a://", "s3://", 1)
        )

    def __reduce__(self):
        return TaskFolder, (self.uri,)

    @cached_property
    def _opened(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(self.uri)

    def is_supported(self) -> bool:
        """Return whether Arrow can access the directory's file system."""
        try:
            return bool(self._opened)
        except (pa.ArrowException, OSError):
            return False

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the directory for random-access reads."""
        file_system, root = self._opened
        return file_system.open_input_file(posixpath.join(root, name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write a staging file and rename it on success, so failed tasks expose no partial data."""
        file_system, root = self._opened
        path = posixpath.join(root, name)
        file_system.create_dir(posixpath.dirname(path))
        staging_path = posixpath.join(root, f".{uuid.uuid4().hex}")
        with file_system.open_output_stream(
            staging_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        file_system.move(staging_path, path)
